"""Command line: run one job over a folder of raw tables.

    python -m matchlake QUERY BASE_DIR [--output PATH] [--show N]

With ``--output`` the result is written as Parquet (replacing PATH); otherwise the
first N rows are printed.  ``python -m matchlake --list`` names the jobs."""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="matchlake", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(available()))
        return
    if args.query not in available() or not args.base_dir:
        parser.error("give a job name from --list and the folder of raw tables")
    spark = SparkSession.builder.appName(f"matchlake-{args.query}").getOrCreate()
    df = getattr(jobs, args.query)(spark, args.base_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
