"""Run one job and write its result as Parquet.

    python -m eventflow plans.traffic.top_pages <tables_dir> <output_dir> [--master local[8]]

The job is named by its module path under ``eventflow`` and function name;
it must take ``(spark, tables_dir)`` and return a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from eventflow.session import build_session
from eventflow.sinks.tables import replace_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.traffic.top_pages")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", help="folder to write the result to (replaced)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module_path, _, function = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"eventflow.{module_path}"), function)
    spark = build_session(args.master)
    replace_table(job(spark, args.tables_dir), args.output_dir)


if __name__ == "__main__":
    main()
