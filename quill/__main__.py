"""Run one batch job: ``python -m quill <job> <root> [--output DIR] [--show N]``.

``root`` is the folder holding the input tables as ``<table>.parquet``.  With
``--output``, jobs that write tables or summary records write them below that folder.
``python -m quill --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from quill.jobs import accepts_output, batch_jobs
from quill.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quill")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None,
                        help="Spark master; omit under spark-submit (e.g. local[8] for a local run)")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; use --list")
    spark = build_session(args.master, shuffle_partitions=8 if (args.master or "").startswith("local") else None)
    fn = jobs[args.job]
    kwargs = {"output": args.output} if args.output and accepts_output(fn) else {}
    result = fn(spark, args.root, **kwargs)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
