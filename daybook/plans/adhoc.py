"""Ad-hoc Spark SQL: previews as JSON, stored results with expiry, run status.

Requests are rows of a request table (``request_id, job_id, sql, async,
size, ttl, submitted_at``).  Each statement is its own Spark SQL query; the
catalog tables are visible by name and ``rel_date(d)`` / ``rel_month(m)``
are SQL functions fixed to the request's run day, inlined into the plan.
A preview brings at most ``size`` rows to the caller; a stored result is
written by the executors straight into the result store.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sinks.result_store import (
    DEFAULT_TTL, ERROR_ROWID, ResultStore, RunLog, alive, latest_runs, latest_status)
from daybook.session import work_dir
from daybook.sources.tables import read_table, register_views

# Tables that ad-hoc statements may name.
CATALOG_TABLES = ["shop_orders", "order_pays"]
DEFAULT_SIZE = 200
# The instant readers look at the result store in the sample runs.
SAMPLE_NOW = dt.datetime(2015, 7, 1)
# JSON text of a result row: column-name keys in column order, NULL fields
# left out, timestamps as yyyy-MM-dd HH:mm:ss.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
                "dateFormat": "yyyy-MM-dd", "ignoreNullFields": "true"}
PREVIEW_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("preview", T.StringType()),
    T.StructField("rows", T.IntegerType()), T.StructField("error", T.StringType())])
_INTEGER = re.compile(r"-?[0-9]+")

LOG = logging.getLogger(__name__)


def register_relative_dates(spark: SparkSession, as_of: dt.date) -> None:
    """``rel_date(d)``: as_of plus d days (yyyy-MM-dd); ``rel_month(m)``: plus m months (yyyy-MM)."""
    day = as_of.isoformat()
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION rel_date(d INT) RETURNS STRING "
              f"RETURN date_format(date_add(DATE'{day}', d), 'yyyy-MM-dd')")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION rel_month(m INT) RETURNS STRING "
              f"RETURN date_format(add_months(DATE'{day}', m), 'yyyy-MM')")


def legacy_sql_session(spark: SparkSession, as_of: dt.date) -> SparkSession:
    """A new session where old statements' ``date(d)`` and ``month(m)`` mean relative dates.

    Spark has built-in ``date`` and ``month`` functions; session-scoped
    Python functions registered under those names take precedence in the new
    session only, so the parent session keeps the built-ins.  The functions
    return constants for the session's run day; catalog tables and temporary
    views of the parent must be registered again in the new session.
    """
    legacy = spark.newSession()
    day = as_of

    def relative_day(d: int) -> str:
        return (day + dt.timedelta(days=int(d))).isoformat()

    def relative_month(m: int) -> str:
        months = day.year * 12 + (day.month - 1) + int(m)
        return f"{months // 12:04d}-{months % 12 + 1:02d}"

    legacy.udf.register("date", relative_day, "string")
    legacy.udf.register("month", relative_month, "string")
    register_relative_dates(legacy, as_of)
    return legacy


def json_rows(result: DataFrame) -> DataFrame:
    """One JSON object text per result row (column ``result``).

    Columns are taken by position, so a statement returning two columns of
    the same name (``SELECT o.id, p.id ...``) still converts, with both keys.
    """
    names = result.columns
    positional = result.toDF(*[f"_c{i}" for i in range(len(names))])
    fields = [F.col(f"_c{i}").alias(name) for i, name in enumerate(names)]
    return positional.select(F.to_json(F.struct(*fields), JSON_OPTIONS).alias("result"))


def preview(spark: SparkSession, sql: str, size: int = DEFAULT_SIZE, order: str = "query") -> list[str]:
    """At most ``size`` JSON rows of a statement.

    ``order='query'`` keeps the statement's own order; ``'json_desc'`` takes
    the ``size`` greatest JSON texts, greatest first (binary comparison), as
    the legacy preview did.  Only those rows reach the driver.
    """
    rows = json_rows(spark.sql(sql))
    if order == "json_desc":
        rows = rows.orderBy(F.desc("result"))
    elif order != "query":
        raise ValueError(f"unknown preview order {order!r}")
    return [r.result for r in rows.limit(size).collect()]


def _error_text(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


def _size(text) -> int:
    if text is None:
        return DEFAULT_SIZE
    if not _INTEGER.fullmatch(text) or int(text) < 0:
        raise ValueError(f"size is not a non-negative integer: {text!r}")
    return int(text)


def _ttl(text) -> int:
    """Seconds that stored rows live; the store keeps them as a 32-bit number."""
    if text is None:
        return DEFAULT_TTL
    if not _INTEGER.fullmatch(text) or not -2**31 <= int(text) < 2**31:
        raise ValueError(f"ttl is not an integer number of seconds: {text!r}")
    return int(text)


def _requests(requests: DataFrame, previews: bool) -> list:
    """The request rows of one kind, in submission order (a small control table)."""
    cond = F.col("async").isNull() | (F.col("async") == "false")
    chosen = requests.where(cond if previews else ~cond)
    return chosen.orderBy("submitted_at", "request_id").collect()


def preview_requests(spark: SparkSession, requests: DataFrame, order: str = "query") -> DataFrame:
    """Preview every preview request; a failing request affects no other."""
    out = []
    for req in _requests(requests, previews=True):
        try:
            if req.sql is None:
                raise ValueError("no sql statement given")
            size = _size(req.size)
            register_relative_dates(spark, req.submitted_at.date())
            texts = preview(spark, req.sql, size, order)
            out.append((req.request_id, "[" + ",".join(texts) + "]", len(texts), None))
        except Exception as exc:  # the error is the request's answer
            out.append((req.request_id, None, None, _error_text(exc)))
    return spark.createDataFrame(out, PREVIEW_SCHEMA)


class StoredQueryError(RuntimeError):
    """A stored statement failed; its error row is already in the store."""


def store_result(spark: SparkSession, store: ResultStore, job_id: str, sql: str, submitted_at: dt.datetime,
                 ttl: int = DEFAULT_TTL) -> None:
    """Run ``sql`` and replace ``job_id``'s rows for the run day with its result.

    Each result row gets a random UUID ``rowid`` so identical rows all
    survive.  On failure one error row (rowid '1') replaces the day's rows and
    :class:`StoredQueryError` is raised.
    """
    day = submitted_at.date().isoformat()
    written = F.lit(submitted_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    try:
        register_relative_dates(spark, submitted_at.date())
        rows = json_rows(spark.sql(sql)).select(
            F.expr("uuid()").alias("rowid"), "result", written.alias("written_at"), F.lit(ttl).alias("ttl"))
        store.replace(job_id, day, rows)
    except Exception as exc:
        message = _error_text(exc)
        error = spark.createDataFrame([(ERROR_ROWID, json.dumps({"error": message}, ensure_ascii=False), ttl)],
                                      "rowid string, result string, ttl int")
        store.replace(job_id, day, error.select("rowid", "result", written.alias("written_at"), "ttl"))
        raise StoredQueryError(message) from exc


def run_and_log(spark: SparkSession, store: ResultStore, log: RunLog, job_id: str, sql: str,
                submitted_at: dt.datetime, ttl: int = DEFAULT_TTL) -> None:
    """:func:`store_result`, followed at once by the run's line in the log, also if the statement fails."""
    started, stat = time.monotonic(), -1
    try:
        store_result(spark, store, job_id, sql, submitted_at, ttl)
        stat = 1
    finally:
        # Runs that finish in the same second are told apart by their exact time.
        log.append([(job_id, dt.datetime.now().replace(microsecond=0), time.time_ns(),
                     int(time.monotonic() - started), stat)])


def process_stored_requests(spark: SparkSession, requests: DataFrame, store: ResultStore, log: RunLog) -> list[str]:
    """Process stored requests in submission order; returns the failures' messages.

    Requests without job_id or sql, or whose ttl is no 32-bit integer, are skipped.
    Every processed request appends one run (1 success, -1 failure, whole
    seconds taken) to the run log as soon as it ends.
    """
    failures = []
    for req in _requests(requests, previews=False):
        try:
            ttl = _ttl(req.ttl)
        except ValueError:
            continue
        if req.job_id is None or req.sql is None:
            continue
        try:
            run_and_log(spark, store, log, req.job_id, req.sql, req.submitted_at, ttl)
        except StoredQueryError as exc:
            failures.append(f"{req.job_id}: {exc}")
    return failures


def _stored_batch(spark: SparkSession, tables_dir: str, root: str) -> tuple[ResultStore, RunLog]:
    register_views(spark, tables_dir, CATALOG_TABLES)
    store = ResultStore(spark, f"{root}/results")
    store.load(read_table(spark, tables_dir, "stored_results"))
    log = RunLog(spark, f"{root}/runs")
    for failure in process_stored_requests(spark, read_table(spark, tables_dir, "sql_requests"), store, log):
        LOG.error("stored request failed: %s", failure)
    return store, log


@dataclass(frozen=True)
class Reply:
    """What one SQL command answers; ``rows`` is None unless it is ``ok``."""

    mode: str
    ok: bool
    rows: int | None
    text: str


def sql_command(spark: SparkSession, store: ResultStore, log: RunLog, sql: str | None = None, size: str | None = None,
                asynchronous: str = "false", job_id: str | None = None, ttl: str | None = None,
                submitted_at: dt.datetime | None = None) -> Reply:
    """Run one SQL statement and show its first rows, or store its whole result.

    ``asynchronous`` means a preview if it is ``false`` and a stored run otherwise; the other
    parameters are taken as text, as a command line gives them. A preview answers with a JSON
    array of at most ``size`` rows. A stored run replaces the rows of ``job_id`` for the day,
    answers ``FINISH`` and leaves a line in the run log. An error becomes the answer.
    """
    mode = "preview" if asynchronous == "false" else "store"
    submitted_at = submitted_at or dt.datetime.now().replace(microsecond=0)
    try:
        if sql is None:
            raise ValueError("no sql statement given")
        if mode == "preview":
            limit = _size(size)
            register_relative_dates(spark, submitted_at.date())
            texts = preview(spark, sql, limit)
            return Reply(mode, True, len(texts), "[" + ",".join(texts) + "]")
        seconds = _ttl(ttl)
        if job_id is None:
            raise ValueError("a stored run needs a job_id")
        run_and_log(spark, store, log, job_id, sql, submitted_at, seconds)
        stored = store.read().where((F.col("job_id") == job_id) & (F.col("datetime") == submitted_at.date().isoformat()))
        return Reply(mode, True, stored.count(), "FINISH")
    except Exception as exc:  # the error is the command's answer
        return Reply(mode, False, None, _error_text(exc))


def run_sql_command_runs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """One command for every logged request, in order of submission; returns their answers."""
    root = store or work_dir(spark, "sql_command_runs")
    register_views(spark, tables_dir, CATALOG_TABLES)
    results, log = ResultStore(spark, f"{root}/results"), RunLog(spark, f"{root}/runs")
    answers = []
    for req in read_table(spark, tables_dir, "sql_requests").orderBy("submitted_at", "request_id").collect():
        given = {"sql": req.sql, "size": req.size, "asynchronous": req["async"], "job_id": req.job_id, "ttl": req.ttl}
        reply = sql_command(spark, results, log, submitted_at=req.submitted_at,
                            **{name: value for name, value in given.items() if value is not None})
        answers.append((req.request_id, reply.mode, reply.ok, reply.rows, reply.text))
    return spark.createDataFrame(answers, "request_id long, mode string, ok boolean, rows long, reply string")


def run_sql_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview every preview request over the catalog tables, in the statements' own order."""
    register_views(spark, tables_dir, CATALOG_TABLES)
    return preview_requests(spark, read_table(spark, tables_dir, "sql_requests"))


def run_sql_preview_json_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview every preview request in the legacy order (greatest JSON text first)."""
    register_views(spark, tables_dir, CATALOG_TABLES)
    return preview_requests(spark, read_table(spark, tables_dir, "sql_requests"), order="json_desc")


def run_sql_stored_results(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Run the stored requests against a copy of the result store; returns the whole store."""
    result_store, _ = _stored_batch(spark, tables_dir, store or work_dir(spark, "sql_stored_results"))
    return result_store.read()


def run_sql_job_status(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Latest status per job after the stored requests ran, combining the prior run log."""
    _, log = _stored_batch(spark, tables_dir, store or work_dir(spark, "sql_job_status"))
    prior = read_table(spark, tables_dir, "job_runs").select(
        "job_id", "finished_at", F.lit(0).cast("bigint").alias("seq"), "time_cost", "exec_stat")
    return latest_status(prior.unionByName(log.read()))


def run_job_status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run per job from the run log."""
    return latest_runs(read_table(spark, tables_dir, "job_runs"))


def run_stored_results_alive(spark: SparkSession, tables_dir: str, now: dt.datetime = SAMPLE_NOW) -> DataFrame:
    """Stored rows visible at ``now``."""
    return alive(read_table(spark, tables_dir, "stored_results"), now)


def latest_alive_per_job(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Each job's alive rows of its most recent alive run day."""
    live = alive(rows, now)
    latest = live.groupBy("job_id").agg(F.max("datetime").alias("datetime"))
    return live.join(latest, ["job_id", "datetime"], "left_semi")


def run_stored_results_latest_per_job(spark: SparkSession, tables_dir: str,
                                      now: dt.datetime = SAMPLE_NOW) -> DataFrame:
    """What a reader of the result store fetches per job."""
    return latest_alive_per_job(read_table(spark, tables_dir, "stored_results"), now)


def run_stored_results_purge(spark: SparkSession, tables_dir: str, now: dt.datetime = SAMPLE_NOW,
                             store: str | None = None) -> DataFrame:
    """Load the store, purge rows expired at ``now`` and return what storage holds afterwards."""
    root = store or work_dir(spark, "stored_results_purge")
    result_store = ResultStore(spark, f"{root}/results")
    result_store.load(read_table(spark, tables_dir, "stored_results"))
    result_store.purge(now)
    return result_store.read()
