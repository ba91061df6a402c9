"""Reference SQL (DuckDB dialect) for the dimension jobs.

Tables are expected as views named ``rule_changes`` and ``db_changes``.
"""

from clickledger.plans.trade_sql import PARSED_CHANGES_CTE, _wide_cte

RULES_CTE = r"""
rule_raw AS (
  SELECT seq, CASE WHEN json_valid(value) THEN value END AS j FROM rule_changes
),
rule_msgs AS (SELECT seq, j FROM rule_raw WHERE json_type(j) = 'OBJECT'),
rule_actions AS (
  SELECT seq, json_extract_string(j, '$.after.source_table') AS tbl, TRUE AS keep, j FROM rule_msgs
  WHERE json_type(j, '$.after') = 'OBJECT' AND json_extract_string(j, '$.after.source_table') IS NOT NULL
  UNION ALL
  SELECT seq, json_extract_string(j, '$.before.source_table'), FALSE, j FROM rule_msgs
  WHERE json_type(j, '$.before') = 'OBJECT' AND json_extract_string(j, '$.before.source_table') IS NOT NULL
    AND (json_type(j, '$.after') IS DISTINCT FROM 'OBJECT'
         OR json_extract_string(j, '$.after.source_table')
            IS DISTINCT FROM json_extract_string(j, '$.before.source_table'))
),
rule_latest AS (SELECT *, row_number() OVER (PARTITION BY tbl ORDER BY seq DESC) AS rn FROM rule_actions),
rules AS (
  SELECT tbl AS source_table, json_extract_string(j, '$.after.sink_table') AS sink_table,
    json_extract_string(j, '$.after.sink_columns') AS sink_columns,
    COALESCE(NULLIF(trim(json_extract_string(j, '$.after.sink_pk')), ''), 'id') AS key_column,
    COALESCE(json_extract_string(j, '$.after.sink_extend'), '') AS sink_extend
  FROM rule_latest WHERE rn = 1 AND keep
)
"""

ROUTED_CTE = r"""
upserts AS (SELECT * FROM changes WHERE type IN ('insert', 'update', 'bootstrap-insert')),
routed AS (
  SELECT u.seq, r.sink_table, u.data[r.key_column] AS row_key,
    map_from_entries(list_filter(map_entries(u.data),
      lambda e: e.key = r.key_column OR list_contains(string_split(r.sink_columns, ','), e.key))) AS data
  FROM upserts u JOIN rules r ON u.table_name = r.source_table
),
cells AS (
  SELECT sink_table, row_key, seq, e.key AS column_name, e.value AS value
  FROM (SELECT sink_table, row_key, seq, unnest(map_entries(data)) AS e FROM routed WHERE row_key IS NOT NULL)
)
"""


def _rules(body: str) -> str:
    return "WITH " + RULES_CTE.strip() + "\n" + body.strip() + "\n"


def _routed(body: str) -> str:
    return ("WITH " + RULES_CTE.strip() + ",\n" + PARSED_CHANGES_CTE.strip() + ",\n" + ROUTED_CTE.strip()
            + "\n" + body.strip() + "\n")


CURRENT_RULES_SQL = _rules("SELECT * FROM rules")

DIMENSION_TABLE_SPECS_SQL = _rules("""
SELECT sink_table, key_column,
  list_concat([key_column], COALESCE(list_filter(string_split(sink_columns, ','),
    lambda x: x <> '' AND x <> key_column), [])) AS columns,
  sink_extend
FROM rules
""")

ROUTED_DIMENSION_ROWS_SQL = _routed("SELECT seq, sink_table, row_key, data FROM routed")

UNROUTED_CHANGE_TABLES_SQL = _routed("""
SELECT table_name, count(*) AS rows, max(seq) AS last_seq FROM upserts
WHERE table_name NOT IN (SELECT source_table FROM rules) GROUP BY table_name
""")

DIMENSION_JOB_SQL = _routed("""
, latest AS (
  SELECT *, row_number() OVER (PARTITION BY sink_table, row_key, column_name ORDER BY seq DESC) AS rn FROM cells
)
SELECT sink_table, row_key, column_name, value FROM latest WHERE rn = 1
""")

DIMENSION_VERSIONS_SQL = _routed("""
, versions AS (SELECT sink_table, row_key, seq FROM routed WHERE row_key IS NOT NULL),
cv AS (
  SELECT v.sink_table, v.row_key, v.seq AS version_seq, c.column_name, c.value,
    row_number() OVER (PARTITION BY v.sink_table, v.row_key, v.seq, c.column_name ORDER BY c.seq DESC) AS rn
  FROM versions v JOIN cells c ON c.sink_table = v.sink_table AND c.row_key = v.row_key AND c.seq <= v.seq
),
merged AS (
  SELECT sink_table, row_key, version_seq, map_from_entries(list({'k': column_name, 'v': value})) AS row_values
  FROM cv WHERE rn = 1 GROUP BY sink_table, row_key, version_seq
)
SELECT v.sink_table, v.row_key, v.seq AS version_seq,
  lead(v.seq) OVER (PARTITION BY v.sink_table, v.row_key ORDER BY v.seq) AS next_seq, m.row_values
FROM versions v LEFT JOIN merged m ON m.sink_table = v.sink_table AND m.row_key = v.row_key AND m.version_seq = v.seq
""")

# The stream's final store content equals the batch merge.
DIMENSION_STREAM_UPSERT_SQL = DIMENSION_JOB_SQL

_LATEST = """
, latest AS (
  SELECT sink_table, row_key, column_name, arg_max(struct_pack(v := value), seq).v AS value FROM cells
  GROUP BY sink_table, row_key, column_name
)
"""

DIMENSION_TABLES_WIDE_SQL = _routed(_LATEST + """
, listed AS (
  SELECT sink_table, source_table, generate_subscripts(cols, 1) AS i, unnest(cols) AS column_name FROM (
    SELECT sink_table, source_table, list_concat([key_column], COALESCE(list_filter(string_split(sink_columns, ','),
      lambda x: x <> '' AND x <> key_column), [])) AS cols FROM rules)
),
firsts AS (
  SELECT sink_table, column_name, min(struct_pack(s := source_table, i := i)) AS place FROM listed GROUP BY ALL
),
placed AS (
  SELECT sink_table, column_name, CAST(row_number() OVER (PARTITION BY sink_table ORDER BY place) AS INTEGER) AS position
  FROM firsts
),
keys AS (SELECT DISTINCT sink_table, row_key FROM latest)
SELECT k.sink_table, k.row_key, p.position, p.column_name, l.value
FROM keys k JOIN placed p ON p.sink_table = k.sink_table
LEFT JOIN latest l ON l.sink_table = k.sink_table AND l.row_key = k.row_key AND l.column_name = p.column_name
""")


def _cell(table: str, key: str, column: str) -> str:
    return (f"(SELECT value FROM latest WHERE sink_table = '{table}' AND row_key = {key} AND column_name = '{column}')")


ORDER_DETAIL_STAR_JOB_SQL = _routed(_wide_cte("order_id") + _LATEST + f"""
, branded AS (
  SELECT *, {_cell('dim_sku_info', 'facts.sku_id', 'category3_id')} AS category3_id,
    {_cell('dim_sku_info', 'facts.sku_id', 'tm_id')} AS tm_id
  FROM facts WHERE type = 'insert'
)
SELECT id, order_id, user_id, sku_id, province_id, create_time, sku_num, split_total_amount, category3_id, tm_id,
  {_cell('dim_base_trademark', 'branded.tm_id', 'tm_name')} AS tm_name,
  {_cell('dim_base_province', 'branded.province_id', 'name')} AS province_name,
  {_cell('dim_base_province', 'branded.province_id', 'region_id')} AS region_id,
  {_cell('dim_user_info', 'branded.user_id', 'user_level')} AS user_level,
  {_cell('dim_user_info', 'branded.user_id', 'gender')} AS gender
FROM branded
""")
