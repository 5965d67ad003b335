"""Command line: run one daybook job over a folder of tables.

    python -m daybook daily_sales_summary /data/tables --day 2015-03-08
    python -m daybook sales_summary_backfill /data/tables --start 2015-01-01 --end 2015-06-30
    python -m daybook sql /data/tables --sql "SELECT count(*) FROM shop_orders" --size 10
    python -m daybook sql /data/tables --async true --job-id orders --ttl 86400 --store /data/store --sql "..."
    python -m daybook snapshot --url jdbc:mysql://host/shop --tables orders,users --store /data/dumps --user reader
    python -m daybook list

The job's result is shown (``--show N`` rows) or written as Parquet to
``--output``.  Jobs that keep tables write them below ``--store`` or, when it
is not given, below the session's ``spark.checkpoint.dir``.

``sql`` runs one statement over the tables: it prints the first rows as JSON, or with
``--async true`` keeps the whole result under a job id. ``snapshot`` copies relational
tables into text dumps, the password being read from DAYBOOK_JDBC_PASSWORD. Both end with
status 1 if they fail.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from daybook.plans import adhoc, analytics, backfill, customers, daily, dumps, models, reports, snapshots

MODULES = (daily, dumps, analytics, customers, backfill, adhoc, reports, snapshots, models)


def jobs() -> dict:
    """Every ``run_<name>`` function of the plan modules, by ``<name>``."""
    found = {}
    for module in MODULES:
        for attr, fn in vars(module).items():
            if attr.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                found[attr[len("run_"):]] = fn
    return found


def _sql(args: argparse.Namespace) -> int:
    """Run one statement and print its answer."""
    from daybook.session import build_session, work_dir
    from daybook.sinks.result_store import ResultStore, RunLog
    from daybook.sources.tables import register_views

    spark = build_session(args.master, "daybook-sql")
    register_views(spark, args.tables_dir, adhoc.CATALOG_TABLES)
    store = args.store or work_dir(spark, "sql")
    reply = adhoc.sql_command(spark, ResultStore(spark, f"{store}/results"), RunLog(spark, f"{store}/runs"), args.sql,
                              args.size, args.asynchronous, args.job_id, args.ttl)
    print(reply.text, file=sys.stdout if reply.ok else sys.stderr)
    return 0 if reply.ok else 1


def _snapshot(args: argparse.Namespace) -> int:
    """Copy relational tables into text dumps."""
    from daybook.session import build_session

    login = {"user": args.user, "password": os.environ.get("DAYBOOK_JDBC_PASSWORD"), "driver": args.driver}
    try:
        snapshots.snapshot_database(build_session(args.master, "daybook-snapshot"), args.url, args.tables.split(","),
                                    args.store, {k: v for k, v in login.items() if v}, args.slices)
    except snapshots.SnapshotError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m daybook", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet table per name")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--day", help="report day, yyyy-MM-dd")
    parser.add_argument("--start", help="first day of a range")
    parser.add_argument("--end", help="last day of a range")
    parser.add_argument("--k", type=int, help="ranking size")
    parser.add_argument("--store", help="folder for the job's tables")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    sql = parser.add_argument_group("sql")
    sql.add_argument("--sql", help="one Spark SQL statement")
    sql.add_argument("--size", help="rows of a preview (200)")
    sql.add_argument("--async", dest="asynchronous", default="false", help="anything but 'false' stores the result")
    sql.add_argument("--job-id", help="name of a stored result")
    sql.add_argument("--ttl", help="seconds that stored rows live (2592000)")
    copy = parser.add_argument_group("snapshot")
    copy.add_argument("--url", help="JDBC address of the database")
    copy.add_argument("--tables", help="tables to copy, separated by commas; name:column splits a table by that column")
    copy.add_argument("--user", help="database user")
    copy.add_argument("--driver", help="class of the JDBC driver")
    copy.add_argument("--slices", type=int, default=64, help="parallel reads for each table")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.job == "sql" and args.tables_dir:
        return _sql(args)
    if args.job == "snapshot" and args.url and args.tables and args.store:
        return _snapshot(args)
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    options = {name: getattr(args, name) for name in ("day", "start", "end", "k", "store")
               if getattr(args, name) is not None and name in accepted}

    from daybook.session import build_session

    spark = build_session(args.master, f"daybook-{args.job}")
    result = fn(spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
