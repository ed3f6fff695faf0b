"""Run one job from the command line and store its result.

    python -m tradestar JOB BASE_DIR OUTPUT_DIR [--format parquet|csv] [--master URL]
    python -m tradestar --list

``BASE_DIR`` holds the stored tables (``raw_records.parquet``, ``countries.parquet``,
``customs_regimes.parquet``, ``extract_lines.parquet``); the result is written to
``OUTPUT_DIR``, replacing it.
"""

from __future__ import annotations

import argparse
import sys

from tradestar.plans import jobs
from tradestar.session import build_session


def available_jobs() -> dict[str, object]:
    return {name[: -len("_job")]: fn for name, fn in vars(jobs).items()
            if name.endswith("_job") and not name.startswith("_") and callable(fn)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradestar", description="Run a tradestar job and store its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return 0
    if args.job not in names or not (args.base_dir and args.output_dir):
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(names))}")
    spark = build_session(args.master)
    result = names[args.job](spark, args.base_dir)
    writer = result.write.mode("overwrite")
    (writer.option("header", "true").csv(args.output_dir) if args.format == "csv" else writer.parquet(args.output_dir))
    return 0


if __name__ == "__main__":
    sys.exit(main())
