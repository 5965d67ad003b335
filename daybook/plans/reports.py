"""Ad-hoc SQL reports over the catalog tables, written as Spark SQL.

They run through the same catalog views an ad-hoc request sees and are
planned by Catalyst like any request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.tables import register_views

# Orders and money by month and status, with month subtotals and a grand total.
STATUS_ROLLUP_SQL = """
SELECT date_format(created_at, 'yyyy-MM') AS month, status, count(*) AS orders, sum(fee) AS fee
FROM shop_orders
GROUP BY ROLLUP (date_format(created_at, 'yyyy-MM'), status)
"""

# Each buyer's most expensive order (NULL fee lowest, ties to the smaller id).
# Copies of an order share id and fee, so they cannot change the answer; an
# aggregate (rather than a per-buyer window) combines rows map-side, so a
# buyer holding a large share of orders never lands whole in one task.
TOP_ORDER_PER_BUYER_SQL = """
SELECT buyer_id, best.id AS id, best.fee AS fee
FROM (
  SELECT buyer_id,
         max_by(named_struct('id', id, 'fee', fee),
                named_struct('has_fee', fee IS NOT NULL, 'fee', fee, 'neg_id', -id)) AS best
  FROM shop_orders
  GROUP BY buyer_id)
"""

# Paid-order money per month with a running total; the window runs over one
# row per month.
RUNNING_MONTHLY_FEE_SQL = """
SELECT month, fee, sum(fee) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_fee
FROM (
  SELECT date_format(created_at, 'yyyy-MM') AS month, coalesce(sum(fee), 0) AS fee
  FROM shop_orders
  WHERE status IN (1, 2, 3)
  GROUP BY date_format(created_at, 'yyyy-MM'))
"""


def _run(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    register_views(spark, tables_dir, ["shop_orders"])
    return spark.sql(sql)


def run_sql_status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and money by month and status with subtotals and a grand total."""
    return _run(spark, tables_dir, STATUS_ROLLUP_SQL)


def run_sql_top_order_per_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buyer's most expensive order."""
    return _run(spark, tables_dir, TOP_ORDER_PER_BUYER_SQL)


def run_sql_running_monthly_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid-order money per month with a running total."""
    return _run(spark, tables_dir, RUNNING_MONTHLY_FEE_SQL)
