"""Reference SQL (DuckDB dialect) for the jobs about buyers, sellers and invitations."""

from __future__ import annotations

from daybook.plans.reference_sql import ITEM_TABLE, PROFILE_TABLE, REFERRAL_TABLE, USER_TABLE, parse_cte

_PAID = "status NOT IN (0, -6, -7)"
_ITEMS = parse_cte("item_lines", 22, ITEM_TABLE, "items")
_USERS = parse_cte("user_lines", 8, USER_TABLE, "users")
_PROFILES = parse_cte("profile_lines", 15, PROFILE_TABLE, "profiles")
_REFERRALS = parse_cte("referral_lines", 14, [*REFERRAL_TABLE, ("reward", 8, "text")], "refs")
_ORDERS = "orders AS (SELECT DISTINCT * REPLACE (coalesce(fee, 0) AS fee) FROM shop_orders)"
_INVITES = """invites AS (
  SELECT * REPLACE (coalesce(CASE WHEN regexp_full_match(reward, '-?[0-9]+') THEN TRY_CAST(reward AS BIGINT) END, 0) AS reward)
  FROM refs QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1)"""

ITEMS_BOUGHT_TOGETHER = f"""WITH {_ITEMS},
held AS (SELECT DISTINCT order_id, item_id FROM items WHERE {_PAID}),
n AS (SELECT item_id, count(*) AS n FROM held GROUP BY item_id),
pairs AS (SELECT a.item_id, b.item_id AS with_item_id, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY ALL),
ranked AS (
  SELECT p.*, x.n AS own, y.n AS other, row_number() OVER (
    PARTITION BY p.item_id ORDER BY orders_together DESC, y.n, with_item_id) AS rank
  FROM pairs p JOIN n x ON p.item_id = x.item_id JOIN n y ON with_item_id = y.item_id)
SELECT item_id, CAST(rank AS INTEGER) AS rank, with_item_id, orders_together, orders_together / own AS confidence,
       orders_together / own / (other / (SELECT count(DISTINCT order_id) FROM held)) AS lift
FROM ranked WHERE rank <= 5"""

BUYER_VALUE_SCORES = f"""WITH {_ORDERS},
paid AS (SELECT * FROM orders WHERE {_PAID}),
buyers AS (
  SELECT buyer_id, date_diff('day', CAST(max(created_at) AS DATE), (SELECT CAST(max(created_at) AS DATE) FROM paid))
           AS days_since, count(*) AS orders, CAST(sum(fee) AS BIGINT) AS money
  FROM paid GROUP BY buyer_id),
worse AS (
  SELECT *, rank() OVER (ORDER BY days_since DESC) - 1 AS r, rank() OVER (ORDER BY orders) - 1 AS f,
         rank() OVER (ORDER BY money) - 1 AS m, count(*) OVER () AS n
  FROM buyers)
SELECT buyer_id, CAST(days_since AS INTEGER) AS days_since, orders, money, CAST(1 + 5 * r // n AS INTEGER),
       CAST(1 + 5 * f // n AS INTEGER), CAST(1 + 5 * m // n AS INTEGER)
FROM worse"""

_TIMED_ITEMS = parse_cte("item_lines", 22, [*ITEM_TABLE, ("paid_at", 19, "text"), ("delivered_at", 20, "text")], "items")
_DATE_TIME = "CASE WHEN regexp_full_match({0}, '[0-9-]{{10}} [0-9:]{{8}}') THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END AS {0}"

SELLER_DELIVERY_TIMES = f"""WITH {_TIMED_ITEMS},
latest AS (SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
paid AS (SELECT seller_id, {_DATE_TIME.format('paid_at')}, {_DATE_TIME.format('delivered_at')}
         FROM latest WHERE status IN (1, 2, 3)),
timed AS (SELECT seller_id, strftime(paid_at, '%Y-%m') AS month, date_diff('second', paid_at, delivered_at) AS s
          FROM paid WHERE paid_at IS NOT NULL)
SELECT seller_id, month, count(*) AS items, count(s) AS delivered, count(*) - count(s) AS waiting,
       quantile_disc(s, 0.5) AS median_seconds, quantile_disc(s, 0.9) AS p90_seconds
FROM timed GROUP BY seller_id, month"""

INVITATION_RETURNS = f"""WITH {_REFERRALS},
{_INVITES},
{_ORDERS},
sent AS (SELECT *, strftime(created_at, '%Y-%m') AS month FROM invites WHERE created_at IS NOT NULL),
credited AS (SELECT * FROM sent WHERE invitee_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY invitee_id ORDER BY created_at, id) = 1),
spent AS (SELECT c.id, count(*) AS orders, sum(fee) AS money FROM credited c JOIN orders o ON o.buyer_id = c.invitee_id
          WHERE o.{_PAID} AND o.created_at >= c.created_at GROUP BY c.id)
SELECT month, type, count(*) AS invitations, count(c.id) AS invitees, count(p.id) AS buyers,
       CAST(coalesce(sum(p.orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(p.money), 0) AS BIGINT) AS money,
       CAST(sum(s.reward) AS BIGINT) AS reward
FROM sent s LEFT JOIN (SELECT id FROM credited) c ON s.id = c.id LEFT JOIN spent p ON s.id = p.id GROUP BY month, type"""

_REFERENCES = [("item_lines", "items", "buyer_id", "users"), ("item_lines", "items", "seller_id", "users"),
               ("item_lines", "items", "order_id", "orders"), ("profile_lines", "profiles", "user_id", "users"),
               ("referral_lines", "refs", "referrer_id", "users"), ("referral_lines", "refs", "invitee_id", "users"),
               ("shop_orders", "orders", "buyer_id", "users"), ("order_pays", "order_pays", "order_id", "orders")]

DANGLING_REFERENCES = f"""WITH {_ITEMS}, {_USERS}, {_PROFILES}, {parse_cte('referral_lines', 14, REFERRAL_TABLE, 'refs')},
{_ORDERS}
""" + "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS rows, "
    f"count({column}) FILTER (WHERE {column} NOT IN (SELECT id FROM {known})) AS dangling_rows, "
    f"count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT id FROM {known})) AS missing_ids FROM {rows}"
    for table, rows, column, known in _REFERENCES)

ACCOUNT_OVERVIEW = f"""WITH {_USERS}, {_PROFILES}, {_REFERRALS},
{_INVITES},
{_ORDERS},
accounts AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
bought AS (SELECT buyer_id AS id, count(*) AS orders, count(*) FILTER (WHERE {_PAID}) AS paid_orders,
                  CAST(coalesce(sum(fee) FILTER (WHERE {_PAID}), 0) AS BIGINT) AS paid_money, max(created_at) AS last_order_at
           FROM orders GROUP BY buyer_id)
SELECT a.id AS user_id, a.status, a.type, a.created_at,
       (SELECT arg_max(channel, line_no) FROM profiles WHERE user_id = a.id) AS channel,
       coalesce(b.orders, 0), coalesce(b.paid_orders, 0), coalesce(b.paid_money, 0), b.last_order_at,
       (SELECT CAST(coalesce(sum(fee), 0) AS BIGINT) FROM orders WHERE seller_id = a.id AND {_PAID}) AS sold_money,
       (SELECT count(*) FROM invites WHERE referrer_id = a.id) AS invited,
       (SELECT count(*) FROM invites WHERE referrer_id = a.id AND invites.status = 2) AS activated,
       (SELECT referrer_id FROM invites WHERE invitee_id = a.id ORDER BY created_at NULLS LAST, id LIMIT 1) AS invited_by
FROM accounts a LEFT JOIN bought b ON a.id = b.id"""
