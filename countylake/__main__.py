"""Run one job from the command line.

    python -m countylake plans.cases.daily_new_cases /data/landing --show 20
    python -m countylake plans.enrich.county_deaths_with_facilities /data/landing --output /data/out/derived

The job is named by its module path below ``countylake`` and function name;
it receives the session and the source folder.  The result is shown, or
written as Parquet to a new folder with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib

from countylake.config import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="countylake")
    parser.add_argument("job", help="module path and function, e.g. plans.cases.daily_new_cases")
    parser.add_argument("source_dir", help="folder holding the landing tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    args = parser.parse_args(argv)

    module_path, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"countylake.{module_path}"), func_name)
    spark = build_session(master=args.master)
    result = job(spark, args.source_dir)
    if args.output:
        # an existing output folder is an error: nothing given on the command line is replaced
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
