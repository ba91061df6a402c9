"""Reference SQL (DuckDB dialect) for the change-feed and trade jobs.

The tables are expected as views named ``db_changes`` and ``base_dic``.
Statements restate each job directly with joins and window functions; the
tests compare them with the Spark jobs.  Numbers inside ``data`` maps may be
rendered differently by the two engines (``69.00`` and ``69``), so they are
compared by numeric value.
"""

from clickledger.plans.logs_sql import local_day

PARSED_CHANGES_CTE = r"""
raw AS (
  SELECT seq, value, CASE WHEN json_valid(value) THEN value END AS j FROM db_changes
),
tagged AS (
  SELECT seq, value, j,
    COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR'
             AND json_type(j, '$.type') = 'VARCHAR', FALSE) AS valid
  FROM raw
),
changes AS (
  SELECT seq, value,
    json_extract_string(j, '$.database') AS database, json_extract_string(j, '$.table') AS table_name,
    json_extract_string(j, '$.type') AS type,
    CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN CAST(json_extract(j, '$.data') AS MAP(VARCHAR, VARCHAR)) END
      AS data,
    CASE WHEN json_type(j, '$.old') = 'OBJECT' THEN CAST(json_extract(j, '$.old') AS MAP(VARCHAR, VARCHAR)) END
      AS old,
    json_extract_string(j, '$.ts') AS ts, json_extract_string(j, '$.xid') AS xid
  FROM tagged WHERE valid
),
dic AS (SELECT dic_code, dic_name FROM base_dic)
"""


def _with(body: str) -> str:
    return "WITH " + PARSED_CHANGES_CTE.strip() + "\n" + body.strip() + "\n"


def utc_text_day(expr: str) -> str:
    """UTC+8 date of 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return f"CAST(TRY_CAST({expr} AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE)"


def utc_text_ts(expr: str) -> str:
    return f"(TRY_CAST({expr} AS TIMESTAMP) AT TIME ZONE 'UTC')"


CHANGE_PARSE_SQL = _with("SELECT seq, database, table_name, type, data, old, ts FROM changes")

CHANGE_DIRTY_LINES_SQL = _with("SELECT seq, value FROM tagged WHERE NOT valid")

CHANGE_UPSERTS_SQL = _with("""
SELECT seq, database, table_name, type, data, old, ts FROM changes
WHERE type IN ('insert', 'update', 'bootstrap-insert')
""")

CHANGE_DUPLICATES_SQL = _with("""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY seq) AS rn, count(*) OVER (PARTITION BY value) AS copies
  FROM changes
)
SELECT seq AS first_seq, copies, table_name, type, xid FROM ranked WHERE rn = 1 AND copies > 1
""")

_HEADERS = f"""
, headers AS (
  SELECT seq, type, ts, data['id'] AS id, data['order_status'] AS order_status, data['user_id'] AS user_id,
    data['province_id'] AS province_id, TRY_CAST(data['total_amount'] AS DECIMAL(16, 2)) AS total_amount,
    {utc_text_ts("data['create_time']")} AS create_time, {utc_text_ts("data['operate_time']")} AS operate_time,
    old['order_status'] AS old_order_status
  FROM changes WHERE database = 'shop' AND table_name = 'order_info' AND type IN ('insert', 'update')
),
status_changes AS (
  SELECT seq, id AS order_id, old_order_status AS from_status, order_status AS to_status,
    TRY_CAST(ts AS BIGINT) AS ts
  FROM headers WHERE type = 'update' AND old_order_status IS NOT NULL
)
"""

ORDER_HEADER_VERSIONS_SQL = _with(_HEADERS + "SELECT * FROM headers")

ORDER_STATUS_CHANGES_SQL = _with(_HEADERS + "SELECT * FROM status_changes")

DICTIONARY_LOOKUP_MISSES_SQL = _with("""
, coded AS (
  SELECT table_name, 'source_type' AS code_column, data['source_type'] AS code FROM changes
    WHERE table_name IN ('cart_info', 'order_detail') AND type IN ('insert', 'update')
  UNION ALL SELECT table_name, 'order_status', data['order_status'] FROM changes
    WHERE table_name = 'order_info' AND type IN ('insert', 'update')
  UNION ALL SELECT table_name, 'refund_type', data['refund_type'] FROM changes
    WHERE table_name = 'order_refund_info' AND type = 'insert'
)
SELECT table_name, code_column, code, count(*) AS misses FROM coded
WHERE code IS NULL OR code NOT IN (SELECT dic_code FROM dic WHERE dic_code IS NOT NULL)
GROUP BY ALL
""")

_CART = """
, cart AS (
  SELECT data['id'] AS id, data['user_id'] AS user_id, data['sku_id'] AS sku_id, data['source_id'] AS source_id,
    data['source_type'] AS source_type_code,
    CASE WHEN type = 'insert' THEN data['sku_num']
         ELSE CAST(TRY_CAST(data['sku_num'] AS BIGINT) - TRY_CAST(old['sku_num'] AS BIGINT) AS VARCHAR) END
      AS sku_num, ts
  FROM changes
  WHERE table_name = 'cart_info' AND (type = 'insert' OR (type = 'update' AND old['sku_num'] IS NOT NULL
    AND regexp_full_match(data['sku_num'], '[+-]?[0-9]+') AND regexp_full_match(old['sku_num'], '[+-]?[0-9]+')
    AND TRY_CAST(data['sku_num'] AS BIGINT) > TRY_CAST(old['sku_num'] AS BIGINT)))
),
cart_adds AS (
  SELECT id, user_id, sku_id, source_id, source_type_code, dic.dic_name AS source_type_name, sku_num, ts
  FROM cart JOIN dic ON cart.source_type_code = dic.dic_code
)
"""

CART_ADD_JOB_SQL = _with(_CART + "SELECT * FROM cart_adds")

_DETAIL_KEYS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num", "create_time",
                "source_type", "source_id", "split_total_amount", "split_activity_amount", "split_coupon_amount"]
_HEADER_KEYS = ["consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
                "delivery_address", "order_comment", "out_trade_no", "trade_body", "operate_time", "expire_time",
                "process_status", "tracking_no", "parent_order_id", "province_id", "activity_reduce_amount",
                "coupon_reduce_amount", "original_total_amount", "feight_fee", "feight_fee_reduce",
                "refundable_time"]


def _wide_cte(promo_key: str) -> str:
    lines = ", ".join(f"data['{k}'] AS {k}" for k in _DETAIL_KEYS)
    heads = ", ".join(f"data['{k}'] AS {k}" for k in _HEADER_KEYS)
    return f"""
, lines AS (
  SELECT {lines}, TRY_CAST(ts AS BIGINT) AS lts FROM changes
  WHERE database = 'shop' AND table_name = 'order_detail' AND type = 'insert'
),
hdrs AS (
  SELECT data['id'] AS hid, {heads}, type, old, TRY_CAST(ts AS BIGINT) AS hts, seq AS hseq FROM changes
  WHERE database = 'shop' AND table_name = 'order_info' AND type IN ('insert', 'update')
),
acts AS (
  SELECT data['id'] AS order_detail_activity_id, data['order_detail_id'] AS akey, data['activity_id'] AS activity_id,
    data['activity_rule_id'] AS activity_rule_id, TRY_CAST(ts AS BIGINT) AS ats, seq AS aseq FROM changes
  WHERE database = 'shop' AND table_name = 'order_detail_activity' AND type = 'insert'
),
cpns AS (
  SELECT data['id'] AS order_detail_coupon_id, data['order_detail_id'] AS ckey, data['coupon_id'] AS coupon_id,
    data['coupon_use_id'] AS coupon_use_id, TRY_CAST(ts AS BIGINT) AS cts, seq AS cseq FROM changes
  WHERE database = 'shop' AND table_name = 'order_detail_coupon' AND type = 'insert'
),
wide AS (
  SELECT {", ".join("l." + k for k in _DETAIL_KEYS)}, {", ".join("h." + k for k in _HEADER_KEYS)},
    a.order_detail_activity_id, a.activity_id, a.activity_rule_id,
    c.order_detail_coupon_id, c.coupon_id, c.coupon_use_id, h.type, h.old,
    d1.dic_name AS source_type_name, d2.dic_name AS order_status_name, h.hseq, a.aseq, c.cseq
  FROM lines l
  JOIN hdrs h ON l.order_id = h.hid AND abs(l.lts - h.hts) <= 1800
  JOIN dic d1 ON l.source_type = d1.dic_code
  JOIN dic d2 ON h.order_status = d2.dic_code
  LEFT JOIN acts a ON a.akey = l.{promo_key} AND abs(l.lts - a.ats) <= 1800
  LEFT JOIN cpns c ON c.ckey = l.{promo_key} AND abs(l.lts - c.cts) <= 1800
),
facts AS (
  SELECT id, order_id, user_id, sku_id, sku_name, sku_num, order_price, province_id, activity_id, activity_rule_id,
    coupon_id, create_time, source_id, source_type AS source_type_id, source_type_name, split_activity_amount,
    split_coupon_amount, split_total_amount, type, old, order_status
  FROM wide
)
"""


_FACT_COLS = ("id, order_id, user_id, sku_id, sku_name, sku_num, order_price, province_id, activity_id, "
              "activity_rule_id, coupon_id, create_time, source_id, source_type_id, source_type_name, "
              "split_activity_amount, split_coupon_amount, split_total_amount")

ORDER_PREPROCESS_JOB_SQL = _with(_wide_cte("order_id") + "SELECT * EXCLUDE (hseq, aseq, cseq) FROM wide")

UPSERT_TOPIC_SNAPSHOT_SQL = _with(_wide_cte("order_id") + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY hseq DESC, aseq DESC NULLS LAST, cseq DESC NULLS LAST) AS rn
  FROM wide
)
SELECT id, order_id, order_status, type, activity_id, coupon_id, split_total_amount, order_status_name
FROM ranked WHERE rn = 1
""")

ORDER_DETAIL_JOB_SQL = _with(_wide_cte("order_id") + f"SELECT {_FACT_COLS} FROM facts WHERE type = 'insert'")

ORDER_CANCEL_JOB_SQL = _with(_wide_cte("order_id") + f"""
SELECT {_FACT_COLS} FROM facts WHERE type = 'update' AND order_status = '1003'
""")

ORDER_CANCEL_ON_TRANSITION_SQL = _with(_wide_cte("order_id") + f"""
SELECT {_FACT_COLS} FROM facts WHERE type = 'update' AND order_status = '1003' AND old['order_status'] IS NOT NULL
""")

ORDER_LINES_BY_LINE_ID_SQL = _with(_wide_cte("id") + f"SELECT {_FACT_COLS} FROM facts WHERE type = 'insert'")

_REFUNDS = """
, refunds AS (
  SELECT data['id'] AS id, data['user_id'] AS user_id, data['order_id'] AS order_id, data['sku_id'] AS sku_id,
    data['refund_type'] AS refund_type, data['refund_num'] AS refund_num, data['refund_amount'] AS refund_amount,
    data['refund_reason_type'] AS refund_reason_type, data['refund_reason_txt'] AS refund_reason_txt,
    data['refund_status'] AS refund_status, data['create_time'] AS create_time, TRY_CAST(ts AS BIGINT) AS rts
  FROM changes WHERE table_name = 'order_refund_info' AND type = 'insert'
),
moves AS (
  SELECT data['id'] AS hid, data['province_id'] AS province_id, TRY_CAST(ts AS BIGINT) AS hts FROM changes
  WHERE table_name = 'order_info' AND type = 'update' AND data['order_status'] = '1005'
    AND old['order_status'] IS NOT NULL
),
refund_rows AS (
  SELECT r.id, r.user_id, r.order_id, r.sku_id, r.refund_type, r.refund_num, r.refund_amount, r.refund_reason_type,
    r.refund_reason_txt, r.refund_status, r.create_time, m.province_id, d.dic_code AS order_status,
    d.dic_name AS refund_type_name
  FROM refunds r JOIN moves m ON r.order_id = m.hid AND abs(r.rts - m.hts) <= 30
  JOIN dic d ON r.refund_type = d.dic_code
)
"""

ORDER_REFUND_JOB_SQL = _with(_REFUNDS + "SELECT * EXCLUDE (refund_type_name) FROM refund_rows")

ORDER_REFUND_WITH_NAME_SQL = _with(_REFUNDS + "SELECT * FROM refund_rows")

ORDER_CURRENT_STATUS_SQL = _with(_HEADERS + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn,
    count(*) FILTER (WHERE type = 'update') OVER (PARTITION BY id) AS updates
  FROM headers
)
SELECT id AS order_id, order_status, create_time AS created, operate_time, seq AS last_seq, updates
FROM ranked WHERE rn = 1
""")

ORDER_PAYMENT_LATENCY_SQL = _with(_HEADERS + """
, paid AS (
  SELECT order_id, ts AS paid_ts, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn
  FROM status_changes WHERE to_status = '1002'
),
created AS (
  SELECT id, TRY_CAST(ts AS BIGINT) AS cts, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM headers WHERE type = 'insert'
)
SELECT p.order_id, p.paid_ts, p.paid_ts - c.cts AS latency_s
FROM paid p JOIN created c ON p.order_id = c.id AND c.rn = 1 WHERE p.rn = 1
""")

_DAILY_PLACED = f"""
, placed AS (SELECT DISTINCT ON (id) * FROM facts WHERE type = 'insert' ORDER BY id, create_time, province_id)
"""

ORDER_AMOUNT_BY_PROVINCE_DAILY_SQL = _with(_wide_cte("order_id") + _DAILY_PLACED + f"""
SELECT {utc_text_day('create_time')} AS day, province_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
  CAST(sum(TRY_CAST(split_total_amount AS DECIMAL(16, 2))) AS DECIMAL(20, 2)) AS amount
FROM placed GROUP BY ALL
""")

TOP_SKU_SALES_DAILY_SQL = _with(_wide_cte("order_id") + _DAILY_PLACED + f"""
, sums AS (
  SELECT {utc_text_day('create_time')} AS day, sku_id,
    CAST(sum(TRY_CAST(split_total_amount AS DECIMAL(16, 2))) AS DECIMAL(20, 2)) AS amount
  FROM placed GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY amount DESC,
    TRY_CAST(sku_id AS DECIMAL(38, 0)) ASC, sku_id ASC) AS INTEGER) AS rank FROM sums
)
SELECT day, rank, sku_id, amount FROM ranked WHERE rank <= 10
""")

PROMOTION_REDUCTIONS_DAILY_SQL = _with(_wide_cte("id") + f"""
, placed AS (
  SELECT DISTINCT ON (id, activity_id, coupon_id) * FROM facts WHERE type = 'insert'
  ORDER BY id, activity_id, coupon_id, create_time
)
SELECT {utc_text_day('create_time')} AS day, activity_id, coupon_id, count(*) AS lines,
  CAST(sum(COALESCE(TRY_CAST(split_activity_amount AS DECIMAL(16, 2)), 0)) AS DECIMAL(20, 2)) AS activity_amount,
  CAST(sum(COALESCE(TRY_CAST(split_coupon_amount AS DECIMAL(16, 2)), 0)) AS DECIMAL(20, 2)) AS coupon_amount
FROM placed GROUP BY ALL
""")

CANCEL_RATE_DAILY_SQL = _with(_HEADERS + f"""
, created AS (
  SELECT id, create_time, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM headers WHERE type = 'insert'
),
orders AS (
  SELECT c.id, CAST(c.create_time + INTERVAL 8 HOUR AS DATE) AS day,
    EXISTS (SELECT 1 FROM status_changes s WHERE s.order_id = c.id AND s.to_status = '1003') AS cancelled
  FROM created c WHERE rn = 1
)
SELECT day, count(*) AS orders, count(*) FILTER (WHERE cancelled) AS cancelled,
  count(*) FILTER (WHERE cancelled) / count(*) AS cancel_rate
FROM orders GROUP BY day
""")

REFUND_AMOUNT_DAILY_SQL = _with(_REFUNDS + f"""
, once AS (SELECT DISTINCT ON (id) * FROM refund_rows ORDER BY id, create_time)
SELECT {utc_text_day('create_time')} AS day, refund_type, refund_type_name, count(*) AS refunds,
  CAST(sum(TRY_CAST(refund_amount AS DECIMAL(16, 2))) AS DECIMAL(20, 2)) AS amount
FROM once GROUP BY ALL
""")

TOP_CART_SKUS_DAILY_SQL = _with(_CART + f"""
, sums AS (
  SELECT {local_day('TRY_CAST(ts AS BIGINT) * 1000')} AS day, sku_id, sum(CAST(sku_num AS BIGINT)) AS units
  FROM cart_adds WHERE regexp_full_match(sku_num, '[+-]?[0-9]+') GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY units DESC,
    TRY_CAST(sku_id AS DECIMAL(38, 0)) ASC, sku_id ASC) AS INTEGER) AS rank FROM sums
)
SELECT day, rank, sku_id, CAST(units AS BIGINT) AS units FROM ranked WHERE rank <= 20
""")

FIRST_ORDERS_DAILY_SQL = _with(_HEADERS + """
, buyer_days AS (
  SELECT DISTINCT user_id, CAST(create_time + INTERVAL 8 HOUR AS DATE) AS day FROM headers
  WHERE type = 'insert' AND user_id IS NOT NULL AND create_time IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS first_day FROM buyer_days GROUP BY user_id)
SELECT b.day, count(*) AS buyers, count(*) FILTER (WHERE b.day = f.first_day) AS new_buyers
FROM buyer_days b JOIN firsts f USING (user_id) GROUP BY b.day
""")

CART_TO_ORDER_CONVERSION_SQL = _with(_CART + _HEADERS + f"""
, carts AS (
  SELECT DISTINCT user_id, {local_day('TRY_CAST(ts AS BIGINT) * 1000')} AS day FROM cart_adds WHERE user_id IS NOT NULL
),
buyers AS (
  SELECT DISTINCT user_id, CAST(create_time + INTERVAL 8 HOUR AS DATE) AS day FROM headers
  WHERE type = 'insert' AND user_id IS NOT NULL
)
SELECT c.day, count(*) AS cart_users, count(b.user_id) AS converted, count(b.user_id) / count(*) AS rate
FROM carts c LEFT JOIN buyers b ON c.user_id = b.user_id AND c.day = b.day GROUP BY c.day
""")

ORDER_PAYMENT_JOB_SQL = _with(_wide_cte("order_id") + f"""
, payments AS (
  SELECT data['id'] AS payment_id, data['payment_type'] AS payment_type_code, dic.dic_name AS payment_type_name,
    data['total_amount'] AS payment_amount, ts AS payment_ts, data['order_id'] AS paid_order
  FROM changes JOIN dic ON data['payment_type'] = dic.dic_code
  WHERE database = 'shop' AND table_name = 'payment_info' AND type = 'insert'
)
SELECT payment_id, payment_type_code, payment_type_name, payment_amount, payment_ts, {_FACT_COLS}
FROM payments JOIN facts ON paid_order = order_id AND type = 'insert'
""")

ORDER_RECONCILIATION_JOB_SQL = _with("""
, firsts AS (
  SELECT table_name, data['id'] AS id, arg_min(data, seq) AS data FROM changes
  WHERE database = 'shop' AND type = 'insert' AND table_name IN ('order_info', 'order_detail') AND data['id'] IS NOT NULL
  GROUP BY ALL
),
headers AS (SELECT id AS order_id, TRY_CAST(data['total_amount'] AS DECIMAL(20,2)) AS amount FROM firsts WHERE table_name = 'order_info'),
lines AS (
  SELECT data['order_id'] AS order_id, count(*) AS lines,
    coalesce(sum(TRY_CAST(data['split_total_amount'] AS DECIMAL(20,2))), 0)::DECIMAL(20,2) AS amount
  FROM firsts WHERE table_name = 'order_detail' AND data['order_id'] IS NOT NULL GROUP BY ALL
)
SELECT order_id, coalesce(l.lines, 0) AS lines, h.amount AS header_amount, coalesce(l.amount, 0)::DECIMAL(20,2) AS line_amount,
  CASE WHEN h.order_id IS NULL THEN 'no_header' WHEN l.order_id IS NULL THEN 'no_lines'
       WHEN h.amount IS NULL OR h.amount <> l.amount THEN 'differs' ELSE 'ok' END AS verdict
FROM headers h FULL JOIN lines l USING (order_id)
""")

PRODUCT_AFFINITY_JOB_SQL = _with(_wide_cte("order_id") + """
, baskets AS (SELECT DISTINCT order_id, sku_id FROM facts WHERE type = 'insert' AND order_id IS NOT NULL AND sku_id IS NOT NULL),
held AS (SELECT sku_id, count(*) AS orders FROM baskets GROUP BY ALL)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_both, any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
JOIN held x ON x.sku_id = a.sku_id JOIN held y ON y.sku_id = b.sku_id GROUP BY ALL
""")
