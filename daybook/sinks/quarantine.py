"""Quarantine of malformed dump lines, one partition per job and dump."""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook.sources.dumps import quarantined


def write_quarantine(parsed: DataFrame, path: str, dump: str, job: str) -> None:
    """Replace what ``job`` set aside of a dump with its malformed lines (line_no, line, reason), if any.

    Jobs read different fields, so a line can be malformed for one and not for another.
    """
    quarantined(parsed).write.mode("overwrite").parquet(f"{path}/job={job}/dump={dump}")
