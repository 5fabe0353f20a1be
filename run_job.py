"""Jobs for ``spark-submit``. Scheduled jobs update lasting tables for one run time, stream jobs keep them up to date.

    spark-submit --py-files roadflow.zip run_job.py compact --run-time 2024-03-07T08:31:24 --landed DIR --passages DIR
    spark-submit --py-files roadflow.zip run_job.py top-roads --run-time 2024-03-07T08:31:24 --passages DIR --top-roads DIR
    spark-submit --py-files roadflow.zip run_job.py train --run-time 2024-03-07T06:00:00 --data DIR --registry DIR --models DIR
    spark-submit --py-files roadflow.zip run_job.py predict --run-time 2024-03-07T06:00:00 --data DIR --registry DIR --models DIR --predictions DIR
    spark-submit --py-files roadflow.zip run_job.py land --feed DIR --tables DIR --checkpoints DIR --every "10 seconds"
    spark-submit --py-files roadflow.zip run_job.py watch-list --feed DIR --tables DIR --checkpoints DIR --watch-list FILE

The stream jobs are land, road-state, watch-list and camera-series. Without ``--every`` they end once they have read
the feed's present files; started again with the same folders, they go on where they left off.

The first two scheduled jobs work on the minute before the run time, whose offset is ignored. Run times of
the others are UTC unless they carry an offset.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from roadflow.plans import forecast, history, landing, live
from roadflow.session import build_session
from roadflow.streaming import run_to_completion

PATHS = {
    "compact": ("landed", "passages"),
    "top-roads": ("passages", "top-roads"),
    "train": ("data", "registry", "models"),
    "predict": ("data", "registry", "models", "predictions"),
}


def utc(text: str) -> dt.datetime:
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream job until it ends or one of its queries fails."""
    trigger = {"processingTime": args.every} if args.every else None
    queries = live.start_stream(
        spark, args.job, args.feed, args.tables, args.checkpoints, trigger, args.max_files, getattr(args, "watch_list", None)
    )
    if trigger:
        # Ends when the first query does, which raises its failure.
        spark.streams.awaitAnyTermination()
    for query in queries:
        run_to_completion(query)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Update lasting tables.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for job, paths in PATHS.items():
        options = jobs.add_parser(job)
        for name in ("run-time", *paths):
            options.add_argument(f"--{name}", required=True)
    for job in live.STREAM_JOBS:
        options = jobs.add_parser(job)
        for name in ("feed", "tables", "checkpoints", *(["watch-list"] if job == "watch-list" else [])):
            options.add_argument(f"--{name}", required=True)
        options.add_argument("--every", help='time between micro-batches, such as "10 seconds"')
        options.add_argument("--max-files", type=int, default=1000, help="most feed files in a micro-batch")
    args = parser.parse_args(arguments)
    spark = build_session(f"roadflow {args.job}")
    if args.job in live.STREAM_JOBS:
        run_stream(spark, args)
    elif args.job == "compact":
        landing.update_passages(spark, args.landed, args.passages, args.run_time)
    elif args.job == "top-roads":
        history.update_top_roads(spark, args.passages, args.top_roads, args.run_time)
    elif args.job == "train":
        forecast.train_speed_models(spark, args.data, utc(args.run_time), args.registry, args.models)
    else:
        forecast.predict_speed_class(spark, args.data, utc(args.run_time), args.registry, args.predictions, args.models)


if __name__ == "__main__":
    main()
