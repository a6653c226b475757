"""Command line: list the fleet reports, or run one over a data folder.

    python -m fleetflow.cli list
    python -m fleetflow.cli run avg_vehicles_1h /data/fleet --show 20
    python -m fleetflow.cli run snapshot_rollup /data/fleet --output /warehouse/rollup

A report's result is shown, or written as Parquet to a new folder when
``--output`` is given (an existing folder is never overwritten).  Spark settings come from the usual
``spark-submit`` / ``spark-defaults.conf`` configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetflow.plans import reports
from fleetflow.session import get_session
from fleetflow.streaming import reports as stream_reports


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report by name: the batch reports and their streaming forms."""
    found = {}
    for module in (reports, stream_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                signature = inspect.signature(fn)
                first, options = list(signature.parameters)[:2], list(signature.parameters.values())[2:]
                optional = all(o.default is not o.empty for o in options)
                if first == ["spark", "data_dir"] and optional and signature.return_annotation == "DataFrame":
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("data_dir", help="folder holding vehicle_events, telemetry, ... as Parquet")
    run.add_argument("--start", help="first day of the reporting period, for reports that take one")
    run.add_argument("--end", help="end of the reporting period, not included")
    run.add_argument("--output", help="write the result here as Parquet; must not exist yet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[*]; default from the environment")
    run.add_argument(
        "--shuffle-partitions",
        type=int,
        help="initial shuffle partitions (adaptive execution merges small ones); "
        "default from the environment",
    )
    args = parser.parse_args(argv)

    reports_by_name = catalog()
    if args.command == "list":
        for name, fn in reports_by_name.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report not in reports_by_name:
        print(f"unknown report {args.report!r}; see 'list'", file=sys.stderr)
        return 2
    period = {name: value for name in ("start", "end") if (value := getattr(args, name))}
    if not period.keys() <= inspect.signature(reports_by_name[args.report]).parameters.keys():
        print(f"{args.report} takes no reporting period", file=sys.stderr)
        return 2
    spark = get_session(
        args.master, app_name=f"fleetflow-{args.report}", shuffle_partitions=args.shuffle_partitions
    )
    result = reports_by_name[args.report](spark, args.data_dir, **period)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
