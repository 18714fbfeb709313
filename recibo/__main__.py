"""Run one catalog job from the command line.

    python -m recibo JOB DATASET_FOLDER [--output PATH] [--format parquet] [--show N]

The job's result is written to ``--output`` (overwriting it) or, without
one, its first rows are printed.  ``python -m recibo --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from recibo import catalog, session


def jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(catalog).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == catalog.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m recibo", description="Run one receipt analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing dataset folder")

    spark = session.build_session(f"recibo-{args.job}")
    session.ensure_checkpoint_dir(spark)
    result = available[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
