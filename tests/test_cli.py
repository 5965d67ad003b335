"""The command line lists jobs and runs one over a folder of tables."""

from __future__ import annotations

from daybook.__main__ import jobs, main


def test_list_names_every_folder_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(jobs())
    assert {"daily_sales_summary", "sql_preview", "sales_summary_backfill"} <= set(names)


def test_run_one_job_to_parquet(spark, data_root, scratch):
    out = f"{scratch}/out"
    assert main(["daily_sales_summary", f"{data_root}/sf0.01", "--day", "2015-03-08", "--store",
                 f"{scratch}/store", "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert (row.year_month, row.day) == (201503, 8)
