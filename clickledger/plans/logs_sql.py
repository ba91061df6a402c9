"""Reference SQL (DuckDB dialect) for the app log jobs.

Each statement restates a job's result plainly, row by row, with window
functions over whole devices.  The tables are expected as views named after
them (``app_log``).  The tests run these statements in DuckDB and compare
their rows with the Spark jobs.
"""

# Valid logs with typed fields; ``is_new`` repaired at millisecond (ms) and day grain.
PARSED_LOGS_CTE = r"""
raw AS (
  SELECT seq, value, CASE WHEN json_valid(value) THEN value END AS j FROM app_log
),
tagged AS (
  SELECT seq, value, j,
    COALESCE(json_type(j) = 'OBJECT'
      AND json_type(j, '$.common.mid') = 'VARCHAR'
      AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
      AND (json_type(j, '$.page') = 'OBJECT' OR json_type(j, '$.start') = 'OBJECT'), FALSE) AS valid
  FROM raw
),
logs AS (
  SELECT seq, j,
    json_extract_string(j, '$.common.ar') AS ar, json_extract_string(j, '$.common.ba') AS ba,
    json_extract_string(j, '$.common.ch') AS ch, json_extract_string(j, '$.common.is_new') AS is_new_claimed,
    json_extract_string(j, '$.common.md') AS md, json_extract_string(j, '$.common.mid') AS mid,
    json_extract_string(j, '$.common.os') AS os, json_extract_string(j, '$.common.uid') AS uid,
    json_extract_string(j, '$.common.vc') AS vc,
    COALESCE(json_type(j, '$.start') = 'OBJECT', FALSE) AS has_start,
    COALESCE(json_type(j, '$.page') = 'OBJECT', FALSE) AS has_page,
    CAST(json_extract(j, '$.ts') AS BIGINT) AS ts
  FROM tagged WHERE valid
),
anchored AS (
  SELECT *,
    first_value(seq) OVER w AS first_seq,
    CASE WHEN first_value(is_new_claimed) OVER w = '1' THEN first_value(ts) OVER w
         ELSE first_value(ts) OVER w - 86400000 END AS anchor
  FROM logs WINDOW w AS (PARTITION BY mid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
repaired AS (
  SELECT *,
    CASE WHEN is_new_claimed = '1' AND seq <> first_seq AND ts <> anchor THEN '0' ELSE is_new_claimed END AS is_new,
    CASE WHEN is_new_claimed = '1' AND seq <> first_seq
          AND CAST(floor((ts + 28800000) / 86400000) AS BIGINT) <> CAST(floor((anchor + 28800000) / 86400000) AS BIGINT)
         THEN '0' ELSE is_new_claimed END AS is_new_day
  FROM anchored
),
pages AS (
  SELECT seq, mid, uid, vc, ch, ar, ba, md, os, is_new, is_new_day,
    json_extract_string(j, '$.page.page_id') AS page_id,
    json_extract_string(j, '$.page.last_page_id') AS last_page_id,
    json_extract_string(j, '$.page.item') AS item,
    json_extract_string(j, '$.page.item_type') AS item_type,
    CASE WHEN json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.page.during_time') AS BIGINT) END AS during_time,
    ts
  FROM repaired WHERE NOT has_start
)
"""


def _with(body: str) -> str:
    return "WITH " + PARSED_LOGS_CTE.strip() + "\n" + body.strip() + "\n"


def _int_field(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(j, '{path}') AS BIGINT) END")


LOCAL_DAY = "(DATE '1970-01-01' + CAST(floor(({ms} + 28800000) / 86400000) AS INTEGER))"


def local_day(ms: str) -> str:
    return LOCAL_DAY.format(ms=ms)


def local_label(ms: str) -> str:
    return f"strftime(make_timestamp(({ms} + 28800000) * 1000), '%Y-%m-%d %H:%M:%S')"


LOG_PARSE_SQL = _with(f"""
SELECT seq,
  {{'ar': ar, 'ba': ba, 'ch': ch, 'is_new': is_new_claimed, 'md': md, 'mid': mid, 'os': os, 'uid': uid, 'vc': vc}}
    AS common,
  CASE WHEN has_start THEN {{'entry': json_extract_string(j, '$.start.entry'),
    'loading_time': {_int_field('$.start.loading_time')}, 'open_ad_id': {_int_field('$.start.open_ad_id')},
    'open_ad_ms': {_int_field('$.start.open_ad_ms')}, 'open_ad_skip_ms': {_int_field('$.start.open_ad_skip_ms')}}} END
    AS start,
  CASE WHEN has_page THEN {{'during_time': {_int_field('$.page.during_time')},
    'item': json_extract_string(j, '$.page.item'), 'item_type': json_extract_string(j, '$.page.item_type'),
    'last_page_id': json_extract_string(j, '$.page.last_page_id'),
    'page_id': json_extract_string(j, '$.page.page_id')}} END AS page,
  CASE WHEN json_type(j, '$.displays') = 'ARRAY'
       THEN CAST(json_extract(j, '$.displays') AS MAP(VARCHAR, VARCHAR)[]) END AS displays,
  CASE WHEN json_type(j, '$.actions') = 'ARRAY'
       THEN CAST(json_extract(j, '$.actions') AS MAP(VARCHAR, VARCHAR)[]) END AS actions,
  CASE WHEN json_type(j, '$.error') = 'OBJECT'
       THEN CAST(json_extract(j, '$.error') AS MAP(VARCHAR, VARCHAR)) END AS error,
  ts
FROM logs
""")

LOG_DIRTY_LINES_SQL = _with("SELECT seq, value FROM tagged WHERE NOT valid")

LOG_COLLECT_FILTER_SQL = "SELECT seq, value FROM app_log WHERE value IS NOT NULL AND json_valid(value)\n"

IS_NEW_REPAIR_SQL = _with("SELECT seq, mid, ts, is_new_claimed, is_new FROM repaired")

IS_NEW_REPAIR_DAY_SQL = _with("SELECT seq, mid, ts, is_new_claimed, is_new_day AS is_new FROM repaired")

PAGE_LOGS_SQL = _with("""
SELECT seq, mid, uid, vc, ch, ar, ba, md, os, is_new, page_id, last_page_id, item, item_type, during_time, ts
FROM pages
""")

SESSION_ENTRIES_SQL = _with(
    "SELECT seq, mid, vc, ch, ar, is_new, page_id, ts FROM pages WHERE last_page_id IS NULL")

ERROR_LOGS_SQL = _with("""
SELECT seq, json_extract_string(j, '$.error.error_code') AS error_code, json_extract_string(j, '$.error.msg') AS msg
FROM logs WHERE json_type(j, '$.error') = 'OBJECT'
""")

ERROR_LOGS_WITH_CONTEXT_SQL = _with("""
SELECT seq, mid, vc, is_new, json_extract_string(j, '$.error.error_code') AS error_code,
  json_extract_string(j, '$.error.msg') AS msg, ts
FROM repaired WHERE json_type(j, '$.error') = 'OBJECT'
""")

START_LOGS_SQL = _with(f"""
SELECT seq, json_extract_string(j, '$.start.entry') AS entry,
  {_int_field('$.start.loading_time')} AS loading_time, {_int_field('$.start.open_ad_id')} AS open_ad_id,
  {_int_field('$.start.open_ad_ms')} AS open_ad_ms, {_int_field('$.start.open_ad_skip_ms')} AS open_ad_skip_ms
FROM logs WHERE has_start
""")

START_LOGS_WITH_CONTEXT_SQL = _with(f"""
SELECT seq, mid, vc, ch, ar, ba, md, is_new, json_extract_string(j, '$.start.entry') AS entry,
  {_int_field('$.start.loading_time')} AS loading_time, {_int_field('$.start.open_ad_id')} AS open_ad_id,
  {_int_field('$.start.open_ad_ms')} AS open_ad_ms, {_int_field('$.start.open_ad_skip_ms')} AS open_ad_skip_ms, ts
FROM repaired WHERE has_start
""")


def _unnest_sql(field: str, name: str) -> str:
    return _with(f"""
, items AS (
  SELECT seq, mid, is_new, json_extract_string(j, '$.page.page_id') AS page_id, ts,
    CAST(json_extract(j, '$.{field}') AS MAP(VARCHAR, VARCHAR)[]) AS arr
  FROM repaired WHERE NOT has_start AND json_type(j, '$.{field}') = 'ARRAY'
)
SELECT seq, CAST(i - 1 AS INTEGER) AS idx, arr[i] AS {name}, mid, is_new, page_id, ts
FROM items, range(1, len(arr) + 1) AS r(i)
""")


DISPLAY_LOGS_SQL = _unnest_sql("displays", "display")
ACTION_LOGS_SQL = _unnest_sql("actions", "action")

UNIQUE_VISIT_JOB_SQL = _with("""
, entries AS (SELECT * FROM pages WHERE last_page_id IS NULL),
prev AS (SELECT *, lag(ts) OVER (PARTITION BY mid ORDER BY seq) AS prev_ts FROM entries)
SELECT seq, mid, vc, ch, ar, is_new, ts FROM prev WHERE prev_ts IS NULL OR prev_ts <> ts
""")

UNIQUE_VISITS_DAY_SQL = _with(f"""
, entries AS (SELECT *, {local_day('ts')} AS day FROM pages WHERE last_page_id IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY seq) AS rn FROM entries)
SELECT seq, mid, vc, ch, ar, is_new, ts, day FROM ranked WHERE rn = 1
""")


def _bounce_cte(within_ms: int, flag: str = "is_new") -> str:
    return f"""
, nexts AS (
  SELECT *, lead(seq) OVER w AS next_seq, lead(ts) OVER w AS next_ts, lead(last_page_id) OVER w AS next_last
  FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)
),
bounced AS (
  SELECT seq, mid, vc, ch, ar, {flag} AS is_new, ts FROM nexts
  WHERE last_page_id IS NULL AND (next_seq IS NULL OR next_ts - ts >= {within_ms} OR next_last IS NULL)
)
"""


BOUNCE_JOB_SQL = _with(_bounce_cte(10000) + "SELECT * FROM bounced")

FIRST_PAGE_VIEWS_SQL = _with(f"""
, views AS (
  SELECT seq, mid, page_id, ts, {local_day('ts')} AS day FROM pages WHERE page_id IN ('home', 'good_detail')
),
prev AS (SELECT *, lag(day) OVER (PARTITION BY mid, page_id ORDER BY seq) AS prev_day FROM views)
SELECT seq, mid, page_id, ts, day FROM prev WHERE prev_day IS NULL OR prev_day <> day
""")

LATE_PAGE_ROWS_SQL = _with("""
, seen AS (
  SELECT seq, mid, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM pages
)
SELECT seq, mid, ts, max_seen, max_seen - ts AS lag_ms FROM seen
WHERE max_seen - 2000 >= (CAST(floor(ts / 10000) AS BIGINT) + 1) * 10000
""")

INACTIVITY_SESSIONS_SQL = _with("""
, gaps AS (
  SELECT mid, ts, seq, during_time,
    CASE WHEN lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) IS NULL
           OR ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) > 1800000 THEN 1 ELSE 0 END AS is_start
  FROM pages
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY mid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM gaps
)
SELECT mid, min(ts) AS session_start, max(ts) + 1800000 AS session_end, count(*) AS pages,
  CAST(sum(COALESCE(during_time, 0)) AS BIGINT) AS dur_sum
FROM numbered GROUP BY mid, sid
""")


def _measures_cte(visits_from: str, flag: str) -> str:
    return f"""
, measures AS (
  SELECT 'page' AS source, seq, vc, ch, ar, {flag} AS is_new, 0 AS uv,
    CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END AS sv, 1 AS pv, COALESCE(during_time, 0) AS dur, 0 AS uj, ts
  FROM pages
  UNION ALL SELECT 'visit', seq, vc, ch, ar, is_new, 1, 0, 0, 0, 0, ts FROM {visits_from}
  UNION ALL SELECT 'bounce', seq, vc, ch, ar, is_new, 0, 0, 0, 0, 1, ts FROM bounced
)
"""


_VISITS_MS = """
, entries AS (SELECT * FROM pages WHERE last_page_id IS NULL),
prevv AS (SELECT *, lag(ts) OVER (PARTITION BY mid ORDER BY seq) AS prev_ts FROM entries),
visits AS (SELECT seq, mid, vc, ch, ar, is_new, ts FROM prevv WHERE prev_ts IS NULL OR prev_ts <> ts)
"""

_VISITS_DAY = f"""
, entries AS (SELECT *, {local_day('ts')} AS day FROM pages WHERE last_page_id IS NULL),
rankedv AS (SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY seq) AS rn FROM entries),
visits AS (SELECT seq, mid, vc, ch, ar, is_new_day AS is_new, ts FROM rankedv WHERE rn = 1)
"""

TRAFFIC_MEASURES_SQL = _with(_VISITS_MS + _bounce_cte(10000) + _measures_cte("visits", "is_new") + """
SELECT source, seq, vc, ch, ar, is_new, CAST(uv AS BIGINT) AS uv, CAST(sv AS BIGINT) AS sv, CAST(pv AS BIGINT) AS pv,
  CAST(dur AS BIGINT) AS dur, CAST(uj AS BIGINT) AS uj, ts
FROM measures
""")


def _summary(size_ms: int) -> str:
    start = f"(CAST(floor(ts / {size_ms}) AS BIGINT) * {size_ms})"
    return f"""
SELECT {local_label('w')} AS stt, {local_label(f'w + {size_ms}')} AS edt, vc, ch, ar, is_new,
  CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(sv) AS BIGINT) AS sv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct,
  CAST(sum(dur) AS BIGINT) AS dur_sum, CAST(sum(uj) AS BIGINT) AS uj_ct, min(ts) AS ts
FROM (SELECT *, {start} AS w FROM measures) GROUP BY w, vc, ch, ar, is_new
"""


TRAFFIC_WINDOW_JOB_SQL = _with(_VISITS_MS + _bounce_cte(10000) + _measures_cte("visits", "is_new")
                               + _summary(10000))

TRAFFIC_SUMMARY_DAY_GRAIN_SQL = _with(_VISITS_DAY + _bounce_cte(1800000, "is_new_day")
                                      + _measures_cte("visits", "is_new_day") + _summary(3600000))

PAGE_VIEW_WINDOW_JOB_SQL = _with(f"""
, views AS (
  SELECT seq, mid, page_id, ts, {local_day('ts')} AS day FROM pages WHERE page_id IN ('home', 'good_detail')
),
prev AS (SELECT *, lag(day) OVER (PARTITION BY mid, page_id ORDER BY seq) AS prev_day FROM views),
firsts AS (SELECT *, CAST(floor(ts / 10000) AS BIGINT) * 10000 AS w FROM prev
           WHERE prev_day IS NULL OR prev_day <> day)
SELECT {local_label('w')} AS stt, {local_label('w + 10000')} AS edt,
  CAST(count(*) FILTER (WHERE page_id = 'home') AS BIGINT) AS home_uv_ct,
  CAST(count(*) FILTER (WHERE page_id = 'good_detail') AS BIGINT) AS good_detail_uv_ct,
  CAST(epoch_ms(now()) AS BIGINT) AS ts
FROM firsts GROUP BY w
""")

SEARCH_QUERIES_SQL = _with("""
SELECT seq, item AS full_word, make_timestamptz(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS row_time
FROM pages WHERE item IS NOT NULL AND last_page_id = 'search' AND item_type = 'keyword'
""")

# Han runs, or runs of letters/digits that are not Han (RE2 syntax for DuckDB).
WORD_PATTERN_RE2 = r"\p{Han}+|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"

_SEARCH_WORDS = rf"""
, queries AS (
  SELECT seq, item AS full_word, make_timestamptz(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS row_time
  FROM pages WHERE item IS NOT NULL AND last_page_id = 'search' AND item_type = 'keyword'
),
split AS (
  SELECT seq, row_time, list_transform(regexp_extract_all(full_word, '{WORD_PATTERN_RE2}'), lambda w: lower(w)) AS ws
  FROM queries
),
words AS (
  SELECT seq, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS idx, unnest(ws) AS word, row_time FROM split
)
"""

SEARCH_KEYWORDS_SQL = _with(_SEARCH_WORDS + "SELECT seq, idx, word, row_time FROM words")

KEYWORD_WINDOW_JOB_SQL = _with(_SEARCH_WORDS + f"""
, w AS (SELECT *, CAST(floor(epoch_ms(row_time) / 10000) AS BIGINT) * 10000 AS ws FROM words)
SELECT {local_label('ws')} AS stt, {local_label('ws + 10000')} AS edt, 'search' AS source, word AS keyword,
  count(*) AS keyword_count, CAST(epoch_ms(now()) AS BIGINT) AS ts
FROM w GROUP BY ws, word
""")
