"""Command line: run one job over a folder of season tables and write its result.

    python -m pitchside player_season_stats /data/season /data/out/stats
    python -m pitchside team_totals /data/season /data/out/teams --format csv

Jobs that manage their own output (the dashboard run, snapshots, streams)
keep it under ``spark.checkpoint.dir``; their status table is written to the
output folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pitchside import runs
from pitchside.sources.sink import FORMATS, write_report


def jobs() -> dict[str, object]:
    """Job name -> function of (spark, folder), as defined in ``pitchside.runs``."""
    out = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if fn.__module__ != runs.__name__ or name.startswith("_") or name == "shared_folder":
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="pitchside", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding <table>.parquet for each season table")
    parser.add_argument("out", help="folder to write the result to (replaced)")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pitchside-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    write_report(result, args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
