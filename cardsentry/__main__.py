"""Command line: run the production job from raw export files to a saved, evaluated model.

    python -m cardsentry <data_dir> [--exports PATH | --table NAME] [--grid-id N | --selection-record PATH]

Prints the holdout metrics as JSON and exits with status 0; exits with status
1 naming the stage when a stage fails (later stages do not run).
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from cardsentry.plans.training import PRODUCTION_GRID_ID, StageError, run_end_to_end


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardsentry", description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--exports", help="CSV export files, or their folder, instead of the stored transactions")
    source.add_argument("--table", help="path or catalog name of the table of raw transactions")
    settings = parser.add_mutually_exclusive_group()
    settings.add_argument("--grid-id", type=int, default=PRODUCTION_GRID_ID)
    settings.add_argument("--selection-record")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cardsentry").getOrCreate()
    try:
        row = run_end_to_end(spark, args.data_dir, args.grid_id, args.selection_record, args.exports, args.table).first()
    except StageError as err:
        print(f"cardsentry: {err}", file=sys.stderr)
        return 1
    print(json.dumps(row.asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
