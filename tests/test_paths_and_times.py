"""Feeds are read from any path, and job times don't follow the host's time zone."""

import os
import subprocess
import sys

import pytest

from roadflow.sources import read_feed_stream


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_a_feed_folder_by_uri(spark, data_root, scratch, files):
    feed = spark.read.parquet(f"{data_root}/sf0.001/passage_feed.parquet")
    feed.repartition(files).write.parquet(f"{scratch}/feed.parquet")
    name = f"feed_by_uri_{files}"
    stream = read_feed_stream(spark, f"file://{scratch}/feed.parquet")
    stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
    assert spark.table(name).count() == feed.count()


def test_jobs_run_without_presets_in_another_zone(data_root, scratch):
    """A new process with no Spark defaults writes a table, and trains on the hours before 06:00 UTC."""
    code = f"""
from roadflow.plans import forecast
from roadflow.session import build_session, materialize
spark = build_session(master="local[2]", shuffle_partitions=2)
rows = materialize(forecast.training_set(spark, "{data_root}/sf0.001"))
print("first", rows.selectExpr("cast(min(minute) as string)").first()[0])
"""
    env = os.environ | {"TZ": "Asia/Shanghai", "SPARK_CONF_DIR": scratch}
    run = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "first 2024-03-07 00:05:00" in run.stdout, run.stderr[-2000:]
