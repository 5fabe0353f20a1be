"""Repairs after gaps in the schedule: against reference SQL, and a second repair that has nothing to do."""

import datetime as dt
import glob
import os

import pytest

from roadflow.plans import feed_sql, schedule
from roadflow.plans.history import read_top_roads
from roadflow.session import run_folder
from roadflow.sinks.tables import replace_partitions
from roadflow.sources import PASSAGE_TABLE_SCHEMA, read_feed_stream, read_job_runs, table_path
from roadflow.streaming import land_stream, run_to_completion
from tests.compare import assert_same_rows, duck, rows_of_spark


def _files(table):
    return {(path, os.stat(path).st_mtime_ns) for path in glob.glob(f"{table}/*/*.parquet")}


@pytest.mark.parametrize("folder", ["odd"])
def test_repair_matches_reference_sql_and_is_done_once(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    run = run_folder(spark, "repair")
    landed, passages, top = schedule._scheduled_tables(spark, data_dir, run)
    runs = read_job_runs(spark, table_path(data_dir, "job_runs"))
    stored, ranked = _files(passages), rows_of_spark(read_top_roads(spark, top))

    report = schedule.repair_minute_jobs(spark, runs, landed, passages, top, f"{run}/repairs")
    assert_same_rows(report, duck(data_dir), feed_sql.REPAIR_MISSED_MINUTES_SQL)
    compacted = {f"time={r.minute:%Y%m%d%H%M}" for r in report.where("compacted").collect()}
    written = {path.split("/")[-2] for path, _ in _files(passages) - stored}
    assert written == compacted
    assert all(len(glob.glob(f"{passages}/{minute}/*.parquet")) <= 6 for minute in compacted)
    now = rows_of_spark(read_top_roads(spark, top))
    changed = report.agg({"roads_added": "sum", "roads_removed": "sum"}).first().asDict()
    assert changed == {"sum(roads_added)": sum((now - ranked).values()), "sum(roads_removed)": sum((ranked - now).values())}

    stored, before = _files(passages), _files(top)
    assert schedule.repair_minute_jobs(spark, runs, landed, passages, top, f"{run}/repairs").isEmpty()
    assert (_files(passages), _files(top)) == (stored, before)


def test_repair_reads_passages_once_and_lines_of_missed_minutes_only(spark, scratch, monkeypatch):
    # All lines, passages and runs are made up for the test.
    day, landed, passages, top = "2024-01-01", f"{scratch}/landed", f"{scratch}/passages", f"{scratch}/top"
    feed = [(i, 0, f"{day}\t0003\t00417\tA1\t{day} 10:00:05\t61\t{i}\t2", dt.datetime(2024, 1, 1, 10, minute)) for i, minute in enumerate((1, 2, 2))]
    spark.createDataFrame(feed, "feed_offset long, feed_partition int, line string, arrival_ts timestamp").write.parquet(f"{scratch}/feed")
    run_to_completion(land_stream(read_feed_stream(spark, f"{scratch}/feed"), landed, f"{scratch}/checkpoint"))
    with open(f"{landed}/time=202401011001/batch_id=0/part-broken.json.gz", "w") as broken:
        broken.write("no archive: reading it fails")
    places = [("7", "2"), ("7", "02"), ("8", "2"), ("8", "2"), ("8", "2"), (None, "2"), ("9", None), ("", "2")]
    rows = [(day, "0003", "00417", "A1", f"{day} 10:00:00", 61, road, area, "202401011001") for road, area in places]
    replace_partitions(spark.createDataFrame(rows, PASSAGE_TABLE_SCHEMA), passages, ["time"])
    runs = spark.createDataFrame([("compact", "2024-01-01T10:02:05"), ("top_roads", "2024-01-01T10:03:05")], "job_name string, run_time string")

    read, read_passages = spark.sparkContext.accumulator(0), schedule.read_passage_table

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(schedule, "read_passage_table", lambda *where: (table := read_passages(*where)).mapInArrow(counted, table.schema))
    report = schedule.repair_minute_jobs(spark, runs, landed, passages, top, f"{scratch}/repairs")
    assert sorted((r.minute.minute, *r[1:]) for r in report.collect()) == [(1, False, 8, 2, 0), (2, True, 2, 2, 0)]
    assert read.value == 10
    ranked = sorted((r.bucket.minute, r.area_id, r.road_id, r.flow) for r in read_top_roads(spark, top).collect())
    assert ranked == [(1, "02", "7", 2), (1, "02", "8", 3), (2, "02", "1", 1), (2, "02", "2", 1)]
