"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete statement over the tables registered as views
under their own names.  The dump reading rule is restated here in SQL with a
different regular-expression engine, so agreement with the Spark jobs checks
the parser as well as the aggregations.  Report days and parameters match the
defaults of the ``run_*`` functions.
"""

from __future__ import annotations

_INT = "(v IS NOT NULL AND regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS {t}) IS NOT NULL)"
_TS = ("(v IS NULL OR (regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
       " AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL))")


def _check(kind: str, col: str) -> str:
    if kind == "long":
        return _INT.format(t="BIGINT").replace("v", col)
    if kind == "int":
        return _INT.format(t="INTEGER").replace("v", col)
    if kind == "long_or_null":
        return f"({col} IS NULL OR " + _INT.format(t="BIGINT").replace("v", col) + ")"
    if kind == "datetime":
        return _TS.format().replace("(v ", f"({col} ").replace("(v,", f"({col},")
    return "TRUE"


def _typed(kind: str, col: str) -> str:
    if kind in ("long", "long_or_null"):
        return f"CAST({col} AS BIGINT)"
    if kind == "int":
        return f"CAST({col} AS INTEGER)"
    if kind == "datetime":
        return f"strptime({col}, '%Y-%m-%d %H:%M:%S')"
    return col


def parse_cte(table: str, min_fields: int, fields: list[tuple[str, int, str]], name: str | None = None) -> str:
    """CTEs ``<name>_all`` (every line with ``reason``) and ``<name>`` (well-formed typed rows)."""
    name = name or table
    values = ",\n    ".join(
        f"CASE WHEN raw[{pos + 1}] = '\\N' THEN NULL ELSE regexp_replace(raw[{pos + 1}], '(?s)\\\\(.)', '\\1', 'g') END"
        f" AS v_{fname}" for fname, pos, _ in fields)
    checks = " AND ".join(_check(kind, f"v_{fname}") for fname, _, kind in fields)
    typed = ", ".join(f"{_typed(kind, 'v_' + fname)} AS {fname}" for fname, _, kind in fields)
    return f"""{name}_raw AS (
  SELECT line_no, line, regexp_extract_all(
    CASE WHEN regexp_matches(line, '(^|[^\\\\])(\\\\\\\\)*\\\\$') THEN line || chr(10) || ',' ELSE line || ',' END,
    '(?s)((?:[^,\\\\]|\\\\.)*),', 1) AS raw
  FROM {table}),
{name}_val AS (
  SELECT line_no, line, len(raw) AS n,
    {values}
  FROM {name}_raw),
{name}_all AS (
  SELECT *, CASE WHEN n < {min_fields} THEN 'short' WHEN NOT ({checks}) THEN 'bad_value' END AS reason
  FROM {name}_val),
{name} AS (
  SELECT line_no, line, {typed} FROM {name}_all WHERE reason IS NULL)"""


# Field lists (name, zero-based position, kind) as the jobs read them.
SALES = [("order_id", 1, "long"), ("fee", 7, "long"), ("quantity", 15, "int"), ("status", 17, "int"),
         ("created_at", 21, "datetime")]
SELLER_SALES = [("order_id", 1, "long"), ("seller_id", 3, "long"), ("fee", 7, "long"), ("quantity", 15, "int"),
                ("status", 17, "int"), ("created_at", 21, "datetime")]
ITEM_TABLE = [("id", 0, "long"), ("order_id", 1, "long"), ("buyer_id", 2, "long"), ("seller_id", 3, "long"),
              ("item_id", 4, "long"), ("item_name", 6, "text"), ("fee", 7, "long"), ("quantity", 15, "int"),
              ("status", 17, "int"), ("created_at", 21, "datetime")]
USER_TABLE = [("id", 0, "long"), ("login", 1, "text"), ("email", 2, "text"), ("type", 5, "int"),
              ("status", 6, "int"), ("created_at", 7, "datetime")]
PROFILE_TABLE = [("id", 0, "long"), ("user_id", 1, "long"), ("channel", 14, "int"), ("address", 8, "text"),
                 ("created_at", 15, "datetime")]
REFERRAL_TABLE = [("id", 0, "long"), ("referrer_id", 1, "long"), ("invitee_id", 4, "long_or_null"),
                  ("status", 9, "int"), ("type", 10, "int"), ("created_at", 13, "datetime")]
REFERRAL_SUMMARY = [("status", 9, "int"), ("type", 10, "int"), ("created_at", 13, "datetime")]
GROWTH_USERS = [("id", 0, "long"), ("status", 6, "int"), ("created_at", 7, "datetime")]
GROWTH_PROFILES = [("user_id", 1, "long"), ("channel", 14, "int")]
GROWTH_PROFILES_BY_ID = [("id", 0, "long"), ("channel", 14, "int")]

_PAID = "status NOT IN (0, -6, -7)"

DAILY_SALES_SUMMARY = f"""WITH {parse_cte('item_lines', 22, SALES, 'items')},
d AS (SELECT * FROM items WHERE CAST(created_at AS DATE) = DATE '2015-03-08'),
m AS (
  SELECT CAST(coalesce(sum(fee), 0) AS BIGINT) AS gmv, CAST(count(DISTINCT order_id) AS BIGINT) AS gross_order,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS gross_item,
         CAST(coalesce(sum(fee) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS deal,
         CAST(count(DISTINCT order_id) FILTER (WHERE {_PAID}) AS BIGINT) AS deal_order,
         CAST(coalesce(sum(quantity) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS deal_item
  FROM d)
SELECT 201503 AS year_month, 8 AS day, gmv, gross_order, gross_item, deal,
       CASE WHEN deal_order = 0 THEN NULL ELSE CAST(trunc(deal / deal_order) AS BIGINT) END AS per_order,
       deal_order, deal_item
FROM m"""

DAILY_REFERRAL_SUMMARY = f"""WITH {parse_cte('referral_lines', 14, REFERRAL_SUMMARY, 'refs')}
SELECT 201503 AS year_month, 8 AS day, type, count(*) AS total,
       count(*) FILTER (WHERE status = 1) AS registered, count(*) FILTER (WHERE status = 2) AS activated
FROM refs WHERE CAST(created_at AS DATE) = DATE '2015-03-08' GROUP BY type"""


def _user_growth(profiles: list[tuple[str, int, str]], key: str) -> str:
    return f"""WITH {parse_cte('user_lines', 8, GROWTH_USERS, 'users')},
{parse_cte('profile_lines', 15, profiles, 'profiles')},
pairs AS (
  SELECT u.created_at, CASE WHEN p.channel IN (1, 2) THEN 0 WHEN p.channel IN (3, 4) THEN 1 END AS channel
  FROM users u JOIN profiles p ON u.id = p.{key} WHERE u.status = 1)
SELECT 201503 AS year_month, 8 AS day, channel,
       count(*) FILTER (WHERE CAST(created_at AS DATE) <= DATE '2015-03-08') AS total,
       count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2015-03-08') AS net_increase
FROM pairs GROUP BY channel"""


DAILY_USER_GROWTH = _user_growth(GROWTH_PROFILES, "user_id")
DAILY_USER_GROWTH_PROFILE_ID_JOIN = _user_growth(GROWTH_PROFILES_BY_ID, "id")


def _typed_table(table: str, min_fields: int, fields: list[tuple[str, int, str]], columns: str) -> str:
    return f"WITH {parse_cte(table, min_fields, fields, 't')}\nSELECT {columns} FROM t"


PARSE_ITEM_DUMP = _typed_table("item_lines", 22, ITEM_TABLE,
                               "line_no, id, order_id, buyer_id, seller_id, item_id, item_name, fee, quantity, "
                               "status, created_at")
PARSE_USER_DUMP = _typed_table("user_lines", 8, USER_TABLE, "line_no, id, login, email, type, status, created_at")
PARSE_PROFILE_DUMP = _typed_table("profile_lines", 15, PROFILE_TABLE,
                                  "line_no, id, user_id, channel, address, created_at")
PARSE_REFERRAL_DUMP = _typed_table("referral_lines", 14, REFERRAL_TABLE,
                                   "line_no, id, referrer_id, invitee_id, status, type, created_at")

DUMP_QUARANTINE_REPORT = f"""WITH {parse_cte('item_lines', 22, [("id", 0, "long")] + SALES, 'i')},
{parse_cte('user_lines', 8, GROWTH_USERS, 'u')},
{parse_cte('profile_lines', 15, [("id", 0, "long"), ("user_id", 1, "long"), ("channel", 14, "int")], 'p')},
{parse_cte('referral_lines', 14, REFERRAL_SUMMARY, 'r')}
SELECT 'item_lines' AS dump, reason, count(*) AS lines, min(line_no) AS first_line_no FROM i_all
  WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'user_lines', reason, count(*), min(line_no) FROM u_all WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'profile_lines', reason, count(*), min(line_no) FROM p_all WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'referral_lines', reason, count(*), min(line_no) FROM r_all WHERE reason IS NOT NULL GROUP BY reason"""

DUMP_REPEATED_LINES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dump, line, count(*) AS copies, min(line_no) AS first_line_no, max(line_no) AS last_line_no "
    f"FROM {t} GROUP BY line HAVING count(*) >= 2"
    for t in ("item_lines", "user_lines", "profile_lines", "referral_lines"))

ITEM_LATEST_RECORDS = f"""WITH {parse_cte('item_lines', 22, ITEM_TABLE, 'items')}
SELECT id, arg_max(line_no, line_no) AS line_no, arg_max(order_id, line_no) AS order_id,
       arg_max(buyer_id, line_no) AS buyer_id, arg_max(seller_id, line_no) AS seller_id,
       arg_max(item_id, line_no) AS item_id, arg_max(fee, line_no) AS fee, arg_max(quantity, line_no) AS quantity,
       arg_max(status, line_no) AS status, arg_max(created_at, line_no) AS created_at,
       count(DISTINCT line) AS versions, count(*) AS copies
FROM items GROUP BY id"""

USER_LATEST_RECORDS = f"""WITH {parse_cte('user_lines', 8, USER_TABLE, 'users')}
SELECT id, max(line_no) AS line_no, arg_max(login, line_no) AS login, arg_max(email, line_no) AS email,
       arg_max(type, line_no) AS type, arg_max(status, line_no) AS status,
       arg_max(created_at, line_no) AS created_at, count(*) AS copies
FROM users GROUP BY id"""

_ITEMS = parse_cte("item_lines", 22, ITEM_TABLE, "items")

ORDER_ROLLUP = f"""WITH {_ITEMS}
SELECT order_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(fee) AS BIGINT) AS gmv,
       CAST(coalesce(sum(fee) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS deal, bool_or({_PAID}) AS paid,
       min(created_at) AS first_created_at
FROM items GROUP BY order_id"""

SELLER_DAILY_SALES = f"""WITH {parse_cte('item_lines', 22, SELLER_SALES, 'items')}
SELECT CAST(created_at AS DATE) AS day, seller_id, CAST(sum(fee) AS BIGINT) AS gmv,
       count(DISTINCT order_id) AS gross_order, CAST(sum(quantity) AS BIGINT) AS gross_item,
       CAST(coalesce(sum(fee) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS deal,
       count(DISTINCT order_id) FILTER (WHERE {_PAID}) AS deal_order,
       CAST(coalesce(sum(quantity) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS deal_item
FROM items WHERE created_at IS NOT NULL GROUP BY 1, 2"""

TOP_SELLERS_DAILY = f"""WITH {_ITEMS},
s AS (SELECT CAST(created_at AS DATE) AS day, seller_id, CAST(sum(fee) AS BIGINT) AS deal,
             count(DISTINCT order_id) AS deal_order
      FROM items WHERE created_at IS NOT NULL AND {_PAID} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY deal DESC, seller_id) AS INTEGER) AS rank FROM s)
SELECT day, rank, seller_id, deal, deal_order FROM r WHERE rank <= 10"""

TOP_ITEMS_DAILY = f"""WITH {_ITEMS},
s AS (SELECT CAST(created_at AS DATE) AS day, item_id, CAST(sum(quantity) AS BIGINT) AS units,
             CAST(sum(fee) AS BIGINT) AS deal
      FROM items WHERE created_at IS NOT NULL AND {_PAID} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY units DESC, item_id) AS INTEGER) AS rank FROM s)
SELECT day, rank, item_id, units, deal FROM r WHERE rank <= 10"""

HOURLY_SALES_CURVE = f"""WITH {_ITEMS}
SELECT date_trunc('hour', created_at) AS hour_start, CAST(sum(fee) AS BIGINT) AS gmv,
       CAST(coalesce(sum(fee) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS deal,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE {_PAID}) AS paid_orders
FROM items WHERE created_at IS NOT NULL GROUP BY 1"""

ORDER_ITEM_STATUS_CHANGES = f"""WITH {_ITEMS},
p AS (SELECT id, status AS from_status, lead(status) OVER (PARTITION BY id ORDER BY line_no) AS to_status FROM items)
SELECT from_status, to_status, count(*) AS changes, count(DISTINCT id) AS items
FROM p WHERE to_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2"""

LATE_ITEM_DAYS = f"""WITH {parse_cte('item_lines', 22, SALES, 'items')},
s AS (SELECT line_no, fee, CAST(created_at AS DATE) AS day,
             max(CAST(created_at AS DATE)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest
      FROM items WHERE created_at IS NOT NULL)
SELECT day, count(*) AS late_lines, CAST(sum(fee) AS BIGINT) AS late_fee,
       CAST(max(latest - day) AS INTEGER) AS max_delay_days
FROM s WHERE latest - day > 1 GROUP BY day"""

DUPLICATE_USER_EMAILS = f"""WITH {parse_cte('user_lines', 8, USER_TABLE, 'users')},
latest AS (SELECT id, arg_max(email, line_no) AS email FROM users GROUP BY id),
k AS (SELECT lower(regexp_replace(email, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS email, id
      FROM latest WHERE email IS NOT NULL)
SELECT email, count(DISTINCT id) AS accounts, list_sort(list(DISTINCT id)) AS ids
FROM k GROUP BY email HAVING count(DISTINCT id) >= 2"""

PAYMENT_CHANNEL_DAILY = """WITH ok AS (
  SELECT arg_min(paid_at, id) AS paid_at, arg_min(channel, id) AS channel, arg_min(amount, id) AS amount
  FROM order_pays WHERE status = 1 AND paid_at IS NOT NULL GROUP BY pay_no)
SELECT CAST(paid_at AS DATE) AS day, lower(trim(channel)) AS channel, count(*) AS payments,
       CAST(sum(amount) AS BIGINT) AS amount
FROM ok GROUP BY 1, 2"""

DUPLICATE_PAYMENT_CALLBACKS = """SELECT pay_no, min(order_id) AS order_id, count(*) AS copies, list_sort(list(id)) AS ids,
       CAST(sum(amount) - arg_min(amount, id) AS BIGINT) AS extra_amount
FROM order_pays WHERE status = 1 GROUP BY pay_no HAVING count(*) >= 2"""

PAYMENT_RECONCILIATION = """WITH o AS (SELECT DISTINCT id AS order_id, status, pay_type FROM shop_orders),
p AS (SELECT order_id, count(DISTINCT pay_no) AS payments FROM order_pays WHERE status = 1 GROUP BY order_id),
j AS (SELECT o.*, CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
             o.status IN (1, 2, 3, -1, -2, -3) AS paid
      FROM o LEFT JOIN p USING (order_id))
SELECT order_id, status, pay_type, payments,
       CASE WHEN paid THEN 'paid_without_payment' ELSE 'payment_without_paid' END AS kind
FROM j WHERE paid <> (payments > 0)"""

ORDER_FEE_RECONCILIATION = f"""WITH {_ITEMS},
latest AS (SELECT id, arg_max(order_id, line_no) AS order_id, arg_max(fee, line_no) AS fee FROM items GROUP BY id),
i AS (SELECT order_id, CAST(sum(fee) AS BIGINT) AS item_fee FROM latest GROUP BY order_id),
o AS (SELECT DISTINCT id AS order_id, fee AS order_fee, delivery_fee FROM shop_orders),
j AS (SELECT coalesce(o.order_id, i.order_id) AS order_id, o.order_fee, i.item_fee, o.delivery_fee,
             i.order_id IS NOT NULL AS has_items, o.order_id IS NOT NULL AS has_order
      FROM o FULL OUTER JOIN i ON o.order_id = i.order_id),
k AS (SELECT *, CASE WHEN NOT has_items THEN 'no_items' WHEN NOT has_order THEN 'no_order'
                     WHEN order_fee IS NULL THEN 'fee_missing'
                     WHEN order_fee IS DISTINCT FROM item_fee + delivery_fee THEN 'fee_differs' END AS kind FROM j)
SELECT order_id, order_fee, item_fee, delivery_fee, kind FROM k WHERE kind IS NOT NULL"""

SALES_BY_BUYER_CHANNEL = f"""WITH {_ITEMS},
{parse_cte('profile_lines', 15, PROFILE_TABLE, 'profiles')},
ch AS (SELECT user_id AS buyer_id, arg_max(channel, line_no) AS channel FROM profiles GROUP BY user_id),
p AS (SELECT CAST(i.created_at AS DATE) AS day,
             CASE WHEN ch.channel IN (1, 2) THEN 0 WHEN ch.channel IN (3, 4) THEN 1 END AS channel_group,
             i.fee, i.order_id, i.buyer_id
      FROM items i LEFT JOIN ch USING (buyer_id) WHERE i.created_at IS NOT NULL AND i.{_PAID})
SELECT day, channel_group, CAST(sum(fee) AS BIGINT) AS deal, count(DISTINCT order_id) AS deal_order,
       count(DISTINCT buyer_id) AS buyers
FROM p GROUP BY 1, 2"""

BUYER_FIRST_PURCHASE = f"""WITH {_ITEMS},
{parse_cte('user_lines', 8, USER_TABLE, 'users')},
u AS (SELECT id AS buyer_id, arg_max(created_at, line_no) AS signup_at FROM users GROUP BY id),
b AS (SELECT buyer_id, min(created_at) AS first_paid_at, count(DISTINCT order_id) AS paid_orders
      FROM items WHERE created_at IS NOT NULL AND {_PAID} GROUP BY buyer_id)
SELECT b.buyer_id, first_paid_at, paid_orders, signup_at,
       CAST(CAST(first_paid_at AS DATE) - CAST(signup_at AS DATE) AS INTEGER) AS days_to_first
FROM b LEFT JOIN u USING (buyer_id)"""

MONTHLY_COHORT_RETENTION = f"""WITH {_ITEMS},
a AS (SELECT DISTINCT buyer_id, date_trunc('month', created_at) AS month FROM items
      WHERE created_at IS NOT NULL AND {_PAID}),
c AS (SELECT buyer_id, min(month) AS cohort FROM a GROUP BY buyer_id),
sizes AS (SELECT cohort, count(*) AS cohort_buyers FROM c GROUP BY cohort),
last AS (SELECT max(month) AS last FROM a),
grid AS (SELECT cohort, cohort_buyers, o AS month_offset FROM sizes, range(0, 6) t(o), last
         WHERE cohort + to_months(CAST(o AS INTEGER)) <= last),
act AS (SELECT c.cohort, CAST(datediff('month', c.cohort, a.month) AS INTEGER) AS month_offset,
               count(*) AS active_buyers
        FROM a JOIN c USING (buyer_id) GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_buyers,
       CAST(coalesce(act.active_buyers, 0) AS BIGINT) AS active_buyers,
       coalesce(act.active_buyers, 0) / g.cohort_buyers AS share
FROM grid g LEFT JOIN act ON g.cohort = act.cohort AND g.month_offset = act.month_offset"""

REPEAT_BUYER_SHARE = f"""WITH {_ITEMS},
b AS (SELECT strftime(created_at, '%Y-%m') AS month, buyer_id, count(DISTINCT order_id) AS orders FROM items
      WHERE created_at IS NOT NULL AND {_PAID} GROUP BY 1, 2)
SELECT month, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE orders >= 2)) / count(*) AS share
FROM b GROUP BY month"""

REFERRAL_LEADERBOARD = f"""WITH {parse_cte('referral_lines', 14, REFERRAL_TABLE, 'refs')},
s AS (SELECT referrer_id, count(*) AS invitations, count(*) FILTER (WHERE status = 1) AS registered,
             count(*) FILTER (WHERE status = 2) AS activated FROM refs GROUP BY referrer_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY activated DESC, registered DESC, referrer_id) AS INTEGER) AS rank
      FROM s)
SELECT rank, referrer_id, invitations, registered, activated FROM r WHERE rank <= 20"""

SQL_STATUS_ROLLUP = """SELECT strftime(created_at, '%Y-%m') AS month, status, count(*) AS orders,
       CAST(sum(fee) AS BIGINT) AS fee
FROM shop_orders GROUP BY ROLLUP (strftime(created_at, '%Y-%m'), status)"""

SQL_TOP_ORDER_PER_BUYER = """WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT buyer_id, id, fee, row_number() OVER (PARTITION BY buyer_id ORDER BY fee DESC NULLS LAST, id) AS rn
      FROM o)
SELECT buyer_id, id, fee FROM r WHERE rn = 1"""

SQL_RUNNING_MONTHLY_FEE = """WITH m AS (SELECT strftime(created_at, '%Y-%m') AS month, CAST(coalesce(sum(fee), 0) AS BIGINT) AS fee
           FROM shop_orders WHERE status IN (1, 2, 3) GROUP BY 1)
SELECT month, fee, CAST(sum(fee) OVER (ORDER BY month) AS BIGINT) AS running_fee FROM m"""

STORED_RESULTS_ALIVE = """SELECT * FROM stored_results
WHERE TIMESTAMP '2015-07-01 00:00:00' < written_at + to_seconds(ttl)"""

STORED_RESULTS_PURGE = STORED_RESULTS_ALIVE

STORED_RESULTS_LATEST_PER_JOB = f"""WITH a AS ({STORED_RESULTS_ALIVE}),
l AS (SELECT job_id, max(datetime) AS datetime FROM a GROUP BY job_id)
SELECT a.* FROM a JOIN l USING (job_id, datetime)"""


def _sales_days(items_cte: str, lo: str, hi: str, extra_where: str = "") -> str:
    """Sales summary rows for every calendar day between two SQL date expressions."""
    return f"""WITH {items_cte},
r AS (SELECT {lo} AS lo, {hi} AS hi FROM items WHERE created_at IS NOT NULL),
cal AS (SELECT DISTINCT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY))
                             AS DATE) AS d FROM r),
m AS (
  SELECT CAST(created_at AS DATE) AS d, CAST(sum(fee) AS BIGINT) AS gmv, count(DISTINCT order_id) AS gross_order,
         CAST(sum(quantity) AS BIGINT) AS gross_item,
         CAST(coalesce(sum(fee) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS deal,
         count(DISTINCT order_id) FILTER (WHERE {_PAID}) AS deal_order,
         CAST(coalesce(sum(quantity) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS deal_item
  FROM items WHERE created_at IS NOT NULL GROUP BY 1)
SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS year_month, CAST(day(d) AS INTEGER) AS day,
       coalesce(gmv, 0) AS gmv, coalesce(gross_order, 0) AS gross_order, coalesce(gross_item, 0) AS gross_item,
       coalesce(deal, 0) AS deal,
       CASE WHEN coalesce(deal_order, 0) = 0 THEN NULL ELSE CAST(trunc(deal / deal_order) AS BIGINT) END AS per_order,
       coalesce(deal_order, 0) AS deal_order, coalesce(deal_item, 0) AS deal_item
FROM cal LEFT JOIN m USING (d) {extra_where}"""


SALES_SUMMARY_BACKFILL = _sales_days(parse_cte("item_lines", 22, SALES, "items"),
                                     "min(CAST(created_at AS DATE))", "max(CAST(created_at AS DATE))")

SUMMARY_MONTH_READ = _sales_days(parse_cte("item_lines", 22, SALES, "items"), "DATE '2015-01-01'",
                                 "DATE '2015-06-30'", "WHERE year(d) = 2015 AND month(d) = 3 ORDER BY d DESC")

REFERRAL_SUMMARY_BACKFILL = f"""WITH {parse_cte('referral_lines', 14, REFERRAL_SUMMARY, 'refs')}
SELECT CAST(year(created_at) * 100 + month(created_at) AS INTEGER) AS year_month,
       CAST(day(created_at) AS INTEGER) AS day, type, count(*) AS total,
       count(*) FILTER (WHERE status = 1) AS registered, count(*) FILTER (WHERE status = 2) AS activated
FROM refs WHERE created_at IS NOT NULL GROUP BY 1, 2, 3"""

USER_GROWTH_BACKFILL = f"""WITH {parse_cte('user_lines', 8, GROWTH_USERS, 'users')},
{parse_cte('profile_lines', 15, GROWTH_PROFILES, 'profiles')},
pairs AS (
  SELECT CAST(u.created_at AS DATE) AS d,
         CASE WHEN p.channel IN (1, 2) THEN 0 WHEN p.channel IN (3, 4) THEN 1 END AS channel
  FROM users u JOIN profiles p ON u.id = p.user_id WHERE u.status = 1),
g AS (SELECT DISTINCT channel FROM pairs),
cal AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2015-06-30', INTERVAL 1 DAY)) AS DATE)
        AS d)
SELECT CAST(year(cal.d) * 100 + month(cal.d) AS INTEGER) AS year_month, CAST(day(cal.d) AS INTEGER) AS day,
       g.channel,
       (SELECT count(*) FROM pairs p WHERE p.channel = g.channel AND p.d <= cal.d) AS total,
       (SELECT count(*) FROM pairs p WHERE p.channel = g.channel AND p.d = cal.d) AS net_increase
FROM g, cal"""


def _dump_field(col: str, kind: str) -> str:
    text = f"strftime({col}, '%Y-%m-%d %H:%M:%S')" if kind == "ts" else f"CAST({col} AS VARCHAR)"
    return f"coalesce(regexp_replace({text}, '([\\\\\\\\,\\n])', '\\\\\\1', 'g'), '\\N')"


_ORDER_COLUMNS = [("id", ""), ("buyer_id", ""), ("seller_id", ""), ("fee", ""), ("delivery_fee", ""),
                  ("status", ""), ("pay_type", ""), ("channel", ""), ("buyer_note", ""), ("created_at", "ts"),
                  ("paid_at", "ts"), ("updated_at", "ts")]
_PAY_COLUMNS = [("id", ""), ("order_id", ""), ("pay_no", ""), ("channel", ""), ("amount", ""), ("status", ""),
                ("paid_at", "ts"), ("created_at", "ts")]

TABLE_SNAPSHOT_DUMP = (
    "SELECT 'shop_orders' AS \"table\", concat_ws(',', "
    + ", ".join(_dump_field(c, k) for c, k in _ORDER_COLUMNS) + ") AS line FROM shop_orders\nUNION ALL\n"
    "SELECT 'order_pays', concat_ws(',', " + ", ".join(_dump_field(c, k) for c, k in _PAY_COLUMNS)
    + ") FROM order_pays")

DUMP_ESCAPE_ROUNDTRIP = "SELECT * FROM shop_orders"


REFUND_RATE_DAILY = f"""WITH {_ITEMS},
p AS (SELECT CAST(created_at AS DATE) AS day, fee, status IN (-1, -2, -3) AS refunded FROM items
      WHERE created_at IS NOT NULL AND {_PAID})
SELECT day, CAST(sum(fee) AS BIGINT) AS deal, CAST(coalesce(sum(fee) FILTER (WHERE refunded), 0) AS BIGINT) AS refunded,
       count(*) AS paid_lines, count(*) FILTER (WHERE refunded) AS refunded_lines,
       CASE WHEN sum(fee) <> 0 THEN coalesce(sum(fee) FILTER (WHERE refunded), 0) / sum(fee) END AS refund_share
FROM p GROUP BY day"""

_PARENTS = f"""{parse_cte('referral_lines', 14, REFERRAL_TABLE, 'refs')},
ranked AS (SELECT invitee_id AS user_id, referrer_id AS parent_id, status AS parent_status,
                  row_number() OVER (PARTITION BY invitee_id ORDER BY created_at NULLS LAST, line_no) AS rn
           FROM refs WHERE status IN (1, 2) AND invitee_id IS NOT NULL),
parents AS (SELECT user_id, parent_id, parent_status FROM ranked WHERE rn = 1),
walk AS (
  SELECT user_id, parent_id AS cur, 1 AS depth, [user_id] AS seen FROM parents
  UNION ALL
  SELECT w.user_id, p.parent_id, w.depth + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN parents p ON p.user_id = w.cur
  WHERE NOT list_contains(w.seen, w.cur)),
resolved AS (SELECT user_id, cur AS root_id, depth FROM walk
             WHERE cur NOT IN (SELECT user_id FROM parents)),
roots AS (SELECT p.user_id, p.parent_id, p.parent_status, r.root_id, CAST(r.depth AS INTEGER) AS depth
          FROM parents p LEFT JOIN resolved r USING (user_id))"""

REFERRAL_CHAIN_ROOTS = f"""WITH RECURSIVE {_PARENTS}
SELECT user_id, parent_id, root_id, depth FROM roots"""

REFERRAL_TREE_SIZES = f"""WITH RECURSIVE {_PARENTS}
SELECT root_id, count(*) AS descendants, CAST(max(depth) AS INTEGER) AS max_depth,
       count(*) FILTER (WHERE depth = 1) AS direct, count(*) FILTER (WHERE parent_status = 2) AS activated
FROM roots WHERE root_id IS NOT NULL GROUP BY root_id"""

JOB_STATUS_LATEST = """SELECT job_id, max(finished_at) AS finished_at, arg_max(time_cost, finished_at) AS time_cost,
       arg_max(exec_stat, finished_at) AS exec_stat
FROM job_runs GROUP BY job_id"""
