"""One SQL statement for each command: previews, stored runs, errors and exit codes."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from daybook.__main__ import main
from daybook.plans import adhoc
from daybook.sinks.result_store import ResultStore, RunLog, latest_status

WHEN = dt.datetime(2015, 6, 27, 12)


@pytest.fixture()
def command(spark, scratch):
    spark.createDataFrame([(i,) for i in range(250)], "v long").createOrReplaceTempView("numbers")
    store, log = ResultStore(spark, f"{scratch}/results"), RunLog(spark, f"{scratch}/runs")
    return store, log, lambda **given: adhoc.sql_command(spark, store, log, submitted_at=WHEN, **given)


def test_previews(command):
    _, log, run = command
    reply = run(sql="SELECT v FROM numbers ORDER BY v")
    assert (reply.mode, reply.ok, reply.rows) == ("preview", True, 200)
    assert json.loads(reply.text)[:2] == [{"v": 0}, {"v": 1}]
    assert run(sql="SELECT rel_date(-1) AS d", size="1").text == '[{"d":"2015-06-26"}]'
    for wrong in ({"sql": "SELECT v FROM numbers", "size": "many"}, {"sql": "SELECT nope FROM numbers"}, {}):
        reply = run(**wrong)
        assert not reply.ok and reply.rows is None and reply.text
    assert log.read().count() == 0


def test_stored_runs_are_logged_once_they_reach_their_statement(command):
    store, log, run = command
    reply = run(sql="SELECT v FROM numbers", asynchronous="true", job_id="all", ttl="60")
    assert reply == adhoc.Reply("store", True, 250, "FINISH")
    assert {r.ttl for r in store.read().collect()} == {60}
    assert not run(sql="SELECT nope FROM numbers", asynchronous="False", job_id="bad").ok
    for wrong in ({"job_id": "x", "ttl": "soon"}, {"job_id": "x", "ttl": "3000000000"}, {}):
        assert not run(sql="SELECT 1 AS one", asynchronous="true", **wrong).ok
    assert {r.job_id: r.last_exec_stat for r in latest_status(log.read()).collect()} == {"all": 1, "bad": -1}


def test_ttl_beyond_the_store_does_not_stop_later_requests(spark, scratch):
    requests = spark.createDataFrame([
        (1, "a", "SELECT 1 AS one", "true", None, "3000000000", WHEN),
        (2, "b", "SELECT 1 AS one", "true", None, None, WHEN)],
        "request_id long, job_id string, sql string, async string, size string, ttl string, submitted_at timestamp_ntz")
    store, log = ResultStore(spark, f"{scratch}/results"), RunLog(spark, f"{scratch}/runs")
    assert adhoc.process_stored_requests(spark, requests, store, log) == []
    assert [r.job_id for r in store.read().collect()] == ["b"] == [r.job_id for r in log.read().collect()]


def test_exit_codes(spark, data_root, scratch, capsys):
    folder = f"{data_root}/sf0.001"
    assert main(["sql", folder, "--sql", "SELECT count(*) > 0 AS some FROM shop_orders"]) == 0
    assert capsys.readouterr().out.strip() == '[{"some":true}]'
    assert main(["sql", folder, "--sql", "SELECT nope FROM shop_orders"]) == 1
    stored = ["sql", folder, "--async", "true", "--store", scratch, "--sql", "SELECT id FROM order_pays"]
    assert main([*stored, "--job-id", "pays"]) == 0
    assert main(stored) == 1


def test_one_answer_for_every_request_of_the_sample(spark, data_root):
    got = {r.request_id: r for r in adhoc.run_sql_command_runs(spark, f"{data_root}/sf0.001").collect()}
    previews = {r.request_id: r for r in adhoc.run_sql_preview(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) == 28
    assert {i for i, r in got.items() if r.mode == "preview"} == set(previews)
    assert all((got[i].rows, got[i].ok) == (r.rows, r.error is None) for i, r in previews.items())
    assert all(r.reply == "FINISH" for r in got.values() if r.mode == "store" and r.ok)
