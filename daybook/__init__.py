"""daybook: daily e-commerce reporting on Spark.

The package turns raw relational table dumps and catalog tables into daily
sales, referral and user-growth summaries, runs ad-hoc Spark SQL with
relative-date functions, and keeps a result store with expiry.  All heavy work
is expressed with DataFrame / Spark SQL operators so it scales with the
cluster.

Layout:
    functions/  column expressions (dump reading rule, dates, JSON, statuses)
    sources/    readers: catalog tables, text dumps, JDBC snapshots
    operators/  DataFrame -> DataFrame calculations
    sinks/      writers: summary tables, result store, text dumps, quarantine
    plans/      end-to-end jobs over a folder of tables (read, compute, write)
    streaming/  Structured Streaming versions of the daily jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
