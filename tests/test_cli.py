"""The command line: the report catalogue, and a run written to a new folder."""

from __future__ import annotations

import os

from fleetflow import cli
from fleetflow.plans import reports
from fleetflow.streaming import reports as stream_reports


def test_catalogue_lists_batch_and_streaming_reports():
    names = cli.catalog()
    assert names["avg_vehicles_1h"] is reports.avg_vehicles_1h
    assert names["event_counts_stream_15m"] is stream_reports.event_counts_stream_15m
    assert "state_table_location" not in names


def test_run_writes_the_report(spark, data_root, scratch, capsys):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "daily")
    code = cli.main(["run", "event_counts_1d", folder, "--output", out, "--shuffle-partitions", "4"])
    assert code == 0
    written = spark.read.parquet(out)
    expected = reports.event_counts_1d(spark, folder)
    assert written.count() > 0
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    assert cli.main(["run", "no_such_report", folder]) == 2
    assert "unknown report" in capsys.readouterr().err
