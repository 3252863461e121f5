"""Run one job from the command line.

    python -m revlens JOB DATA_DIR [--out PATH] [--show N] [--cores N] [--model PATH]

``JOB`` is a function name in :mod:`revlens.jobs` (for example
``drivers_and_pains``); ``DATA_DIR`` holds the ``<table>.parquet`` inputs. The
result is written as Parquet to ``--out`` (replacing it) or shown. Start it with
``spark-submit --master ... -m`` or a small script to run on a cluster. ``--model``
names a saved or exported sentiment model for the jobs that classify text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from revlens import jobs
from revlens.session import local_session


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revlens", description="Run one revlens job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster master is configured")
    parser.add_argument("--model", help="path of a saved star classifier or an ONNX file, for jobs that classify text")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {"scorer": args.model} if args.model else {}
    if options and "scorer" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no model")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("revlens").setLevel(logging.INFO)
    spark = local_session(cores=args.cores)
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
