"""Ad-hoc SQL: relative dates, previews and the result store's replace, expiry and errors."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from daybook.plans import adhoc
from daybook.sinks.result_store import ResultStore, RunLog, alive, latest_status


def test_relative_date_functions(spark):
    adhoc.register_relative_dates(spark, dt.date(2015, 3, 31))
    got = spark.sql("SELECT rel_date(-1), rel_month(-1), rel_month(10)").first()
    assert tuple(got) == ("2015-03-30", "2015-02", "2016-01")


def test_relative_dates_are_folded_into_the_plan(spark):
    adhoc.register_relative_dates(spark, dt.date(2015, 3, 31))
    plan = spark.sql("SELECT rel_date(-1) AS d")._jdf.queryExecution().optimizedPlan().toString()
    assert "2015-03-30" in plan


def test_preview_orders(spark):
    spark.range(12).createOrReplaceTempView("ids")
    assert adhoc.preview(spark, "SELECT id FROM ids", 4, "json_desc") == [
        '{"id":9}', '{"id":8}', '{"id":7}', '{"id":6}']
    assert adhoc.preview(spark, "SELECT id FROM ids ORDER BY id DESC", 3) == ['{"id":11}', '{"id":10}', '{"id":9}']
    assert adhoc.preview(spark, "SELECT id FROM ids WHERE id < 0", 3) == []


def test_preview_requests_report_errors_per_request(spark):
    spark.range(3).createOrReplaceTempView("ids")
    when = dt.datetime(2015, 6, 25, 8, 0)
    requests = spark.createDataFrame([
        (1, None, "SELECT id FROM ids ORDER BY id", None, "2", None, when),
        (2, None, "SELECT * FROM no_such_table", "false", None, None, when),
        (3, None, None, "false", None, None, when),
        (4, None, "SELECT 1 AS one", "false", "ten", None, when),
        (5, "job", "SELECT 1 AS one", "False", None, None, when),
    ], "request_id long, job_id string, sql string, async string, size string, ttl string, "
       "submitted_at timestamp_ntz")
    got = {r.request_id: r for r in adhoc.preview_requests(spark, requests).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].preview, got[1].rows, got[1].error) == ('[{"id":0},{"id":1}]', 2, None)
    for rid in (2, 3, 4):
        assert got[rid].preview is None and got[rid].rows is None and got[rid].error


def _rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def test_store_replace_clears_a_day_and_keeps_others(spark, scratch):
    store = ResultStore(spark, f"{scratch}/results")
    _rows(spark, [1, 2, 3]).createOrReplaceTempView("three")
    _rows(spark, []).createOrReplaceTempView("none")
    day1, day2 = dt.datetime(2015, 6, 27, 10), dt.datetime(2015, 6, 28, 10)
    adhoc.store_result(spark, store, "job", "SELECT v FROM three", day1)
    adhoc.store_result(spark, store, "job", "SELECT v FROM three", day2)
    adhoc.store_result(spark, store, "other", "SELECT v FROM three", day1)
    adhoc.store_result(spark, store, "job", "SELECT v FROM none", day1)
    counts = {(r.job_id, r.datetime): r["count"] for r in store.read().groupBy("job_id", "datetime").count().collect()}
    assert counts == {("job", "2015-06-28"): 3, ("other", "2015-06-27"): 3}


def test_store_keeps_identical_rows_and_case_sensitive_jobs(spark, scratch):
    store = ResultStore(spark, f"{scratch}/results")
    spark.createDataFrame([(5,), (5,)], "v long").createOrReplaceTempView("twins")
    when = dt.datetime(2015, 6, 28, 18, 48, 8)
    adhoc.store_result(spark, store, "dup_rows", "SELECT v FROM twins", when)
    adhoc.store_result(spark, store, "Dup_Rows", "SELECT v FROM twins", when)
    got = store.read().where(F.col("job_id") == "dup_rows").collect()
    assert [r.result for r in got] == ['{"v":5}', '{"v":5}']
    assert len({r.rowid for r in got}) == 2 and "1" not in {r.rowid for r in got}
    assert store.read().where(F.col("job_id") == "Dup_Rows").count() == 2


def test_store_error_row_and_expiry(spark, scratch):
    store = ResultStore(spark, f"{scratch}/results")
    when = dt.datetime(2015, 6, 27, 13, 43, 36)
    with pytest.raises(adhoc.StoredQueryError):
        adhoc.store_result(spark, store, "broken", "SELECT * FROM no_such_table", when, ttl=120)
    (row,) = store.read().collect()
    assert row.rowid == "1" and set(json.loads(row.result)) == {"error"} and row.ttl == 120
    assert alive(store.read(), when + dt.timedelta(seconds=119)).count() == 1
    assert alive(store.read(), when + dt.timedelta(seconds=120)).count() == 0
    store.purge(when + dt.timedelta(seconds=120))
    assert store.read().count() == 0
    store.purge(when + dt.timedelta(seconds=120))
    assert store.read().count() == 0


def test_stored_requests_log_one_run_each_and_skip_bad_ones(spark, scratch):
    spark.range(2).createOrReplaceTempView("ids")
    store, log = ResultStore(spark, f"{scratch}/results"), RunLog(spark, f"{scratch}/runs")
    when = dt.datetime(2015, 6, 28, 9)
    requests = spark.createDataFrame([
        (1, "a", "SELECT id FROM ids", "true", None, None, when),
        (2, "a", "SELECT nope FROM ids", "yes", None, None, when + dt.timedelta(hours=1)),
        (3, "b", "SELECT 1 AS one", "true", None, "thirty days", when),
        (4, None, "SELECT 1 AS one", "true", None, None, when),
        (5, "c", None, "true", None, None, when),
        (6, "d", "SELECT id FROM ids", "false", None, None, when),
    ], "request_id long, job_id string, sql string, async string, size string, ttl string, "
       "submitted_at timestamp_ntz")
    failures = adhoc.process_stored_requests(spark, requests, store, log)
    assert len(failures) == 1
    status = {r.job_id: r.last_exec_stat for r in latest_status(log.read()).collect()}
    assert status == {"a": -1}
    assert [r.rowid for r in store.read().collect()] == ["1"]


def test_legacy_session_shadows_date_and_month_only_there(spark):
    legacy = adhoc.legacy_sql_session(spark, dt.date(2015, 3, 31))
    assert tuple(legacy.sql("SELECT date(-1), month(-1), month(10)").first()) == ("2015-03-30", "2015-02", "2016-01")
    assert spark.sql("SELECT month(DATE'2015-03-31')").first()[0] == 3


# Statements of every SQL category an ad-hoc request may use; Spark plans them unchanged.
PASS_THROUGH = {
    "outer join": ("SELECT a.k, b.v FROM a LEFT JOIN b ON a.k = b.k ORDER BY a.k", 4),
    "semi join": ("SELECT a.k FROM a LEFT SEMI JOIN b ON a.k = b.k", 2),
    "anti join": ("SELECT k FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.k = a.k)", 1),
    "theta join": ("SELECT a.k, b.k FROM a JOIN b ON a.k < b.k", 1),
    "having distinct": ("SELECT k, count(DISTINCT v) AS n FROM b GROUP BY k HAVING count(*) > 1", 1),
    "rollup": ("SELECT k, sum(v) FROM b GROUP BY ROLLUP (k)", 3),
    "cube": ("SELECT k, v, count(*) FROM b GROUP BY CUBE (k, v)", 9),
    "grouping sets": ("SELECT k, v, count(*) FROM b GROUP BY GROUPING SETS ((k), (v))", 5),
    "set operations": ("SELECT k FROM a UNION SELECT k FROM b INTERSECT SELECT k FROM a", 3),
    "except": ("SELECT k FROM a EXCEPT SELECT k FROM b", 1),
    "window": ("SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY v) AS r FROM b", 3),
    "lateral view": ("SELECT k, x FROM a LATERAL VIEW explode(array(1, 2)) t AS x", 6),
    "functions": ("SELECT upper('x'), date_add(DATE'2015-01-31', 1), size(array(1)), to_json(map('a', 1))", 1),
    "limit": ("SELECT k FROM a ORDER BY k DESC LIMIT 2", 2),
}


@pytest.mark.parametrize("name", sorted(PASS_THROUGH))
def test_sql_categories_pass_through(spark, name):
    spark.createDataFrame([(1,), (2,), (3,)], "k int").createOrReplaceTempView("a")
    spark.createDataFrame([(1, 10), (1, 20), (2, 30)], "k int, v int").createOrReplaceTempView("b")
    sql, expected_rows = PASS_THROUGH[name]
    assert len(adhoc.preview(spark, sql, 200)) == expected_rows


def test_create_table_as_select_and_insert_pass_through(spark, scratch):
    spark.sql(f"CREATE TABLE adhoc_ctas USING parquet LOCATION '{scratch}/ctas' AS SELECT 1 AS one")
    spark.sql("INSERT INTO adhoc_ctas SELECT 2")
    assert adhoc.preview(spark, "SELECT one FROM adhoc_ctas ORDER BY one", 10) == ['{"one":1}', '{"one":2}']
    spark.sql("DROP TABLE adhoc_ctas")


def test_stored_request_batch_over_the_sample(spark, data_root):
    import re

    sample = f"{data_root}/sf0.01"
    requests = spark.read.parquet(f"{sample}/sql_requests.parquet").orderBy("submitted_at", "request_id").collect()
    prior = spark.read.parquet(f"{sample}/stored_results.parquet")
    processed = [
        r for r in requests
        if r["async"] is not None and r["async"] != "false" and r.job_id is not None and r.sql is not None
        and (r.ttl is None or re.fullmatch(r"-?[0-9]+", r.ttl))]
    last = {(r.job_id, r.submitted_at.date().isoformat()): r for r in processed}
    out = adhoc.run_sql_stored_results(spark, sample)
    touched = spark.createDataFrame(list(last), "job_id string, datetime string")
    untouched_out = out.join(touched, ["job_id", "datetime"], "left_anti")
    untouched_prior = prior.join(touched, ["job_id", "datetime"], "left_anti")
    assert untouched_out.exceptAll(untouched_prior).count() == 0 and untouched_prior.exceptAll(untouched_out).count() == 0
    from daybook.sources.tables import register_views

    register_views(spark, sample, adhoc.CATALOG_TABLES)
    for (job, day), req in last.items():
        got = out.where((out.job_id == job) & (out.datetime == day)).collect()
        ttl = 2592000 if req.ttl is None else int(req.ttl)
        assert all(r.ttl == ttl and r.written_at == req.submitted_at for r in got)
        adhoc.register_relative_dates(spark, req.submitted_at.date())
        try:
            expected = spark.sql(req.sql).count()
        except Exception:
            assert [r.rowid for r in got] == ["1"] and '"error"' in got[0].result
            continue
        assert len(got) == expected and "1" not in {r.rowid for r in got}

    status = {r.job_id: r.last_exec_stat for r in adhoc.run_sql_job_status(spark, sample).collect()}
    runs = spark.read.parquet(f"{sample}/job_runs.parquet")
    assert set(status) == {r.job_id for r in runs.select("job_id").distinct().collect()} | {r.job_id for r in processed}
    final = {}
    for r in processed:
        register_views(spark, sample, adhoc.CATALOG_TABLES)
        adhoc.register_relative_dates(spark, r.submitted_at.date())
        try:
            spark.sql(r.sql).count()
            final[r.job_id] = 1
        except Exception:
            final[r.job_id] = -1
    assert all(status[j] == s for j, s in final.items())


@pytest.mark.parametrize("order", ["query", "json_desc"])
def test_previews_over_the_sample(spark, data_root, order):
    from daybook.sources.tables import register_views

    sample = f"{data_root}/sf0.01"
    register_views(spark, sample, adhoc.CATALOG_TABLES)
    requests = {r.request_id: r for r in spark.read.parquet(f"{sample}/sql_requests.parquet").collect()}
    run = adhoc.run_sql_preview if order == "query" else adhoc.run_sql_preview_json_order
    got = {r.request_id: r for r in run(spark, sample).collect()}
    assert set(got) == {i for i, r in requests.items() if r["async"] is None or r["async"] == "false"}
    for rid, row in got.items():
        req = requests[rid]
        if row.error is not None:
            assert row.preview is None and row.rows is None
            continue
        objects = json.loads(row.preview)
        size = 200 if req.size is None else int(req.size)
        assert row.rows == len(objects) <= size
        adhoc.register_relative_dates(spark, req.submitted_at.date())
        columns = spark.sql(req.sql).columns
        for obj in objects:
            keys = list(obj)
            assert keys == [c for c in columns if c in obj]
        if order == "json_desc":
            texts = [json.dumps(o, separators=(",", ":"), ensure_ascii=False) for o in objects]
            assert texts == sorted(texts, reverse=True)
    assert got[10].error and got[12].error
