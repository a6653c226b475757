"""Every report against its reference SQL, run by DuckDB over the same files."""

from __future__ import annotations

import os

import duckdb
import pytest

from fleetflow.plans import reference_sql, reports
from fleetflow.streaming import reports as stream_reports
from tests.helpers import pandas_rows, spark_rows

FEEDS = ["vehicle_events", "telemetry", "published_metrics", "published_totals", "providers"]

BATCH = sorted(n for n in reference_sql.by_report() if hasattr(reports, n))
STREAMS = sorted(n for n in reference_sql.by_report() if not hasattr(reports, n))


def _folders(data_root: str) -> list[str]:
    return [p for p in (os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")) if os.path.isdir(p)]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        for feed in FEEDS:
            con.execute(
                f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')"
            )
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


def _check(spark, duck, name, report):
    sql = reference_sql.by_report()[name]
    assert duck, "no data folders found"
    for folder, con in duck.items():
        got = report(spark, folder)
        expected = con.execute(sql).df()
        assert list(expected.columns) == got.columns
        assert spark_rows(got) == pandas_rows(expected, got.columns), (name, folder)


@pytest.mark.parametrize("name", BATCH)
def test_batch_report_matches_reference_sql(spark, duck, name):
    _check(spark, duck, name, getattr(reports, name))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_report_matches_reference_sql(spark, duck, name):
    _check(spark, duck, name, getattr(stream_reports, name))
