"""Reference SQL (DuckDB dialect) for the daily log reports (view ``app_log``)."""

from clickledger.plans.logs_sql import _SEARCH_WORDS, _bounce_cte, _with, local_day
from clickledger.plans.trade_sql import _CART, _HEADERS, _with as _with_changes, PARSED_CHANGES_CTE, _wide_cte, utc_text_day

DAILY_ACTIVE_DEVICES_SQL = _with(f"""
SELECT {local_day('ts')} AS day, vc, ch, ar, count(DISTINCT mid) AS devices, count(*) AS events
FROM repaired GROUP BY ALL
""")

BOUNCE_RATE_DAILY_SQL = _with(_bounce_cte(10000) + f"""
, s AS (SELECT {local_day('ts')} AS day, ch, count(*) AS sessions FROM pages WHERE last_page_id IS NULL GROUP BY ALL),
b AS (SELECT {local_day('ts')} AS day, ch, count(*) AS bounces FROM bounced GROUP BY ALL)
SELECT s.day, s.ch, s.sessions, COALESCE(b.bounces, 0) AS bounces, COALESCE(b.bounces, 0) / s.sessions AS bounce_rate
FROM s LEFT JOIN b ON s.day = b.day AND s.ch IS NOT DISTINCT FROM b.ch
""")

NEW_VISITORS_DAILY_SQL = _with(f"""
SELECT {local_day('ts')} AS day, ch,
  count(DISTINCT mid) FILTER (WHERE is_new_claimed = '1') AS claimed,
  count(DISTINCT mid) FILTER (WHERE is_new = '1') AS repaired_ms,
  count(DISTINCT mid) FILTER (WHERE is_new_day = '1') AS repaired_day
FROM repaired GROUP BY ALL
""")

SESSION_STATS_DAILY_SQL = _with(f"""
, numbered AS (
  SELECT *, sum(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END)
    OVER (PARTITION BY mid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid
  FROM pages
),
sessions AS (
  SELECT mid, sid, arg_min(ts, struct_pack(t := ts, s := seq)) AS entry_ts,
    arg_min(vc, struct_pack(t := ts, s := seq)) AS entry_vc, count(*) AS pages,
    sum(COALESCE(during_time, 0)) AS dur
  FROM numbered WHERE sid > 0 GROUP BY mid, sid
)
SELECT {local_day('entry_ts')} AS day, entry_vc AS vc, count(*) AS sessions, CAST(sum(pages) AS BIGINT) AS page_views,
  CAST(sum(dur) AS BIGINT) AS dur_sum, sum(pages) / count(*) AS avg_pages
FROM sessions GROUP BY ALL
""")

PAGE_TRANSITIONS_SQL = _with(f"""
SELECT {local_day('ts')} AS day, last_page_id, page_id, count(*) AS moves, count(DISTINCT mid) AS devices
FROM pages GROUP BY ALL
""")

PURCHASE_FUNNEL_DAILY_SQL = _with(f"""
SELECT {local_day('ts')} AS day,
  count(DISTINCT mid) FILTER (WHERE page_id = 'home') AS home,
  count(DISTINCT mid) FILTER (WHERE page_id = 'good_detail') AS good_detail,
  count(DISTINCT mid) FILTER (WHERE page_id = 'cart') AS cart,
  count(DISTINCT mid) FILTER (WHERE page_id = 'trade') AS trade,
  count(DISTINCT mid) FILTER (WHERE page_id = 'payment') AS payment
FROM pages GROUP BY ALL
""")

ERROR_COUNTS_BY_VERSION_SQL = _with(f"""
SELECT {local_day('ts')} AS day, vc, json_extract_string(j, '$.error.error_code') AS error_code,
  count(*) AS errors, count(DISTINCT mid) AS devices
FROM repaired WHERE json_type(j, '$.error') = 'OBJECT' GROUP BY ALL
""")

DISPLAY_EXPOSURE_DAILY_SQL = _with(f"""
, items AS (
  SELECT seq, mid, ts, CAST(json_extract(j, '$.displays') AS MAP(VARCHAR, VARCHAR)[]) AS arr
  FROM repaired WHERE NOT has_start AND json_type(j, '$.displays') = 'ARRAY'
),
shown AS (SELECT mid, ts, unnest(arr) AS d FROM items)
SELECT {local_day('ts')} AS day, d['display_type'] AS display_type, d['item'] AS item,
  count(*) AS exposures, count(DISTINCT mid) AS devices
FROM shown GROUP BY ALL
""")

ACTION_COUNTS_DAILY_SQL = _with(f"""
, items AS (
  SELECT seq, mid, ts, json_extract_string(j, '$.page.page_id') AS page_id,
    CAST(json_extract(j, '$.actions') AS MAP(VARCHAR, VARCHAR)[]) AS arr
  FROM repaired WHERE NOT has_start AND json_type(j, '$.actions') = 'ARRAY'
),
acts AS (SELECT mid, ts, page_id, unnest(arr) AS a FROM items)
SELECT {local_day('ts')} AS day, a['action_id'] AS action_id, page_id, count(*) AS actions,
  count(DISTINCT mid) AS devices
FROM acts GROUP BY ALL
""")

TOP_KEYWORDS_DAILY_SQL = _with(_SEARCH_WORDS + f"""
, counts AS (
  SELECT {local_day('epoch_ms(row_time)')} AS day, word, count(*) AS occurrences FROM words GROUP BY ALL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY occurrences DESC, word) AS INTEGER) AS rank
           FROM counts)
SELECT day, rank, word, occurrences FROM ranked WHERE rank <= 10
""")

DEVICE_RETENTION_DAILY_SQL = _with(f"""
, active AS (
  SELECT DISTINCT mid, {local_day('ts')} AS day FROM logs
  WHERE {local_day('ts')} BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
),
firsts AS (SELECT mid, min(day) AS first_day FROM active GROUP BY mid),
cohorts AS (SELECT first_day, count(*) AS cohort_size FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_since, cohort_size, count(*) AS devices,
  count(*) / cohort_size AS retention
FROM active JOIN firsts USING (mid) JOIN cohorts USING (first_day) GROUP BY first_day, day, cohort_size
""")

SKU_PERFORMANCE_DAILY_SQL = _with(",\n" + PARSED_CHANGES_CTE.strip().replace("raw AS", "raw_changes AS").replace("FROM raw\n", "FROM raw_changes\n")
                                  .replace("tagged AS", "tagged_changes AS").replace("FROM tagged ", "FROM tagged_changes ")
                                  + _CART + _wide_cte("order_id") + f"""
, shown AS (
  SELECT ts, unnest(CAST(json_extract(j, '$.displays') AS MAP(VARCHAR, VARCHAR)[])) AS d FROM logs
  WHERE NOT has_start AND json_type(j, '$.displays') = 'ARRAY'
),
placed AS (SELECT DISTINCT ON (id) * FROM facts WHERE type = 'insert' ORDER BY id, create_time, province_id),
every AS (
  SELECT {local_day('ts')} AS day, d['item'] AS sku_id, 1 AS e, 0 AS v, 0 AS c, 0 AS l, 0 AS a FROM shown
  WHERE d['item_type'] = 'sku_id'
  UNION ALL
  SELECT {local_day('ts')}, item, 0, 1, 0, 0, 0 FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id'
  UNION ALL
  SELECT {local_day('(CAST(ts AS BIGINT) * 1000)')}, sku_id, 0, 0,
    CASE WHEN regexp_full_match(sku_num, '[+-]?[0-9]+') THEN TRY_CAST(sku_num AS BIGINT) END, 0, 0 FROM cart_adds
  UNION ALL
  SELECT {utc_text_day('create_time')}, sku_id, 0, 0, 0, 1, TRY_CAST(split_total_amount AS DECIMAL(16, 2)) FROM placed
)
SELECT day, sku_id, CAST(sum(e) AS BIGINT) AS exposures, CAST(sum(v) AS BIGINT) AS detail_views,
  CAST(COALESCE(sum(c), 0) AS BIGINT) AS cart_units, CAST(sum(l) AS BIGINT) AS order_lines,
  CAST(COALESCE(sum(a), 0) AS DECIMAL(20, 2)) AS amount
FROM every WHERE sku_id IS NOT NULL AND day BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' GROUP BY day, sku_id
""")

ORDER_ATTRIBUTION_JOB_SQL = _with(f"""
, headers AS ({_with_changes(_HEADERS + "SELECT * FROM headers")}),
orders AS (
  SELECT id AS order_id, user_id, create_time, total_amount FROM headers WHERE type = 'insert' AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT order_id, user_id, create_time, total_amount, p.ts AS visit_ts, p.mid, p.ch, p.vc, p.page_id AS entry_page
FROM orders o LEFT JOIN pages p ON p.last_page_id IS NULL AND p.uid = o.user_id AND p.ts <= epoch_ms(o.create_time)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY p.ts DESC NULLS LAST, p.seq) = 1
""")
