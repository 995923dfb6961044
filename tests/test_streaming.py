"""Streaming jobs: final results equal the batch jobs, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from compare import spark_rows
from pyspark.sql import functions as F

from pluvia.operators import series
from pluvia.sources import exports, uploads
from pluvia.sources.tables import CSV_UPLOADS, OBSERVATIONS, RAW_READINGS
from pluvia.streaming import exports as export_stream
from pluvia.streaming import rollup, sinks
from pluvia.streaming import uploads as upload_stream


def _run_dir():
    return tempfile.mkdtemp(prefix="pluvia-stream-test-")


def test_rollup_stream_with_late_rows_and_restart(spark):
    run = _run_dir()
    t = dt.datetime(2026, 3, 1, 6)
    early = [(1, "A", t, 20.0, 1.0, 2.0, None, None, 9000.0, 10.0), (2, "B", t, 25.0, float("nan"), None, None, None, None, 5.0)]
    late = [(3, "A", t - dt.timedelta(days=2), 22.0, 0.5, 1.0, None, None, 8000.0, 20.0),
            (4, "A", t + dt.timedelta(hours=3), 30.0, 2.0, 4.0, None, None, 7000.0, 30.0)]
    spark.createDataFrame(early, OBSERVATIONS).write.mode("append").parquet(f"{run}/in")
    rollup.run_rollup_stream(spark, f"{run}/in", f"{run}/store", f"{run}/ck")
    spark.createDataFrame(late, OBSERVATIONS).write.mode("append").parquet(f"{run}/in")
    rollup.run_rollup_stream(spark, f"{run}/in", f"{run}/store", f"{run}/ck")
    rollup.run_rollup_stream(spark, f"{run}/in", f"{run}/store", f"{run}/ck")
    batch = series.daily_rollup(spark.createDataFrame(early + late, OBSERVATIONS))
    assert spark_rows(rollup.current_daily(spark, f"{run}/store")) == spark_rows(batch)


def _states(spark, *rows):
    names = ", ".join(f"sum_{m} decimal(38,12), n_{m} bigint" for m in rollup.MEAN_MEASURES)
    day = lambda d: dt.date(2026, 3, d)
    return spark.createDataFrame([(c, day(d), Decimal(s), n, None, 0, None, 0, None, 0, Decimal(1)) for c, d, s, n in rows],
                                 f"city_name string, date date, {names}, rainfall decimal(38,12)")


def test_merges_keep_the_newest_state_and_drop_old_folders(spark, monkeypatch):
    monkeypatch.setattr(rollup, "BATCHES_PER_MERGE", 2)
    run, written = _run_dir(), []
    for batch in range(7):
        for _ in range(2):  # the second call replays the batch
            rollup.store_batch(_states(spark, ("A", 1, 20 * (batch + 1), batch + 1), ("A", 2 + batch, 7, 1)), batch, run, written)
            got = {r.date.day: r.temperature for r in rollup.current_daily(spark, run).collect()}
            assert got == {1: 20.0} | {2 + b: 7.0 for b in range(batch + 1)}
    folders = {x: sorted(os.listdir(f"{run}/{x}")) for x in ("updates", "daily")}
    assert folders == {"updates": ["batch_id=4", "batch_id=5", "batch_id=6"], "daily": ["batch_id=3", "batch_id=5"]}


def test_upload_stream_processes_each_upload_once(spark):
    run = _run_dir()
    body = "city_name,datetime,main.temp\nA,2026-03-01 06:00:00,25\nB,bad,26\n"
    first = [(1, "a.csv", dt.datetime(2026, 3, 1), body), (2, "a.csv", dt.datetime(2026, 3, 2), body)]
    second = [(3, "b.csv", dt.datetime(2026, 3, 3), "city_name,datetime,main.temp\n,2026-03-01 06:00:00,1\n")]
    spark.createDataFrame(first, CSV_UPLOADS).write.mode("append").parquet(f"{run}/in")
    upload_stream.run_upload_stream(spark, f"{run}/in", f"{run}/store", f"{run}/ck")
    spark.createDataFrame(second, CSV_UPLOADS).write.mode("append").parquet(f"{run}/in")
    upload_stream.run_upload_stream(spark, f"{run}/in", f"{run}/store", f"{run}/ck")
    got = upload_stream.streamed_lines(spark, f"{run}/store")
    want = uploads.validate_uploads(spark.createDataFrame(first + second, CSV_UPLOADS)).select(*uploads.VALIDATED_COLUMNS)
    assert spark_rows(got) == spark_rows(want)
    obs = spark.read.parquet(f"{run}/store/observations")
    assert obs.count() == 2 and obs.select("id").distinct().count() == 2
    assert spark.read.parquet(f"{run}/store/quarantine").count() == 3


def test_replayed_batch_replaces_its_own_output(spark):
    run = _run_dir()
    body = "city_name,datetime,main.temp\nA,2026-03-01 06:00:00,25\n"
    batch = spark.createDataFrame([(7, "c.csv", dt.datetime(2026, 3, 1), body)], CSV_UPLOADS)
    upload_stream.process_upload_batch(batch, 0, f"{run}/store")
    upload_stream.process_upload_batch(batch, 0, f"{run}/store")
    assert upload_stream.streamed_lines(spark, f"{run}/store").count() == 1
    upload_stream.process_upload_batch(batch, 1, f"{run}/store")
    assert upload_stream.streamed_lines(spark, f"{run}/store").count() == 1


def test_export_stream_types_each_file_once(spark):
    run = _run_dir()
    cols = RAW_READINGS.fieldNames()
    # invented export rows for the test, with a quoted comma and an exact repeat
    rows = [
        ("Alpha", "2026-03-05T06:00:00+08:00", "28.5C", "70", "1008", None, "2", None, "9000", "10", None, None,
         'rain, then "clearing"', "exports/a.csv"),
        ("Alpha", "2026-03-05T06:00:00+08:00", "28.5C", "70", "1008", None, "2", None, "9000", "10", None, None,
         'rain, then "clearing"', "exports/a.csv"),
        ('"Beta"', "03/05/2026 07:00", "hot", None, None, "1.5", None, None, None, None, None, None, None, "exports/b.csv"),
        ("  Gamma ", "03/06/2026 07:00", "25", None, None, "n/a", None, "4", None, None, None, None, None, "exports/b.csv"),
    ]
    raw = spark.createDataFrame(rows, RAW_READINGS)
    for part in ("exports/a.csv", "exports/b.csv"):
        (raw.where(F.col("source_file") == part).write.mode("append").partitionBy("source_file")
         .options(**export_stream.CSV_OPTIONS).csv(f"{run}/landing"))
        export_stream.run_export_stream(spark, f"{run}/landing", f"{run}/store", f"{run}/ck")
    got = export_stream.streamed_readings(spark, f"{run}/store")
    assert spark_rows(got) == spark_rows(exports.type_exports(raw))
    assert got.count() == 4
    assert got.where("temperature is null").select("city_name", "rainfall").collect() == [("Beta", 1.5)]
    assert cols[-1] == "source_file"


def test_waiting_export_files_share_a_batch(spark):
    run = _run_dir()
    raw = spark.range(12).selectExpr("concat('City ', id) as city_name", "'2026-03-05 06:00:00' as datetime", "'25' as main_temp",
                                     *(f"cast(null as string) as {c}" for c in RAW_READINGS.fieldNames()[3:-1]), "concat(id, '.csv') as source_file")
    raw.repartition("source_file").write.partitionBy("source_file").options(**export_stream.CSV_OPTIONS).csv(f"{run}/landing")
    for _ in range(2):  # the second run finds nothing new
        export_stream.run_export_stream(spark, f"{run}/landing", f"{run}/store", f"{run}/ck")
    assert spark_rows(export_stream.streamed_readings(spark, f"{run}/store")) == spark_rows(exports.type_exports(raw))
    assert [x for x in os.listdir(f"{run}/store/readings") if x.startswith("batch_id=")] == ["batch_id=0"]


def test_large_upload_ids_get_observation_ids(spark):
    run = _run_dir()
    body = "city_name,datetime,main.temp\nA,2026-03-01 06:00:00,25\nB,2026-03-01 06:00:00,26\n"
    for batch, upload in enumerate((1, 10**12, 2**63 - 1)):
        files = spark.createDataFrame([(upload, "a.csv", dt.datetime(2026, 3, 1), body)], CSV_UPLOADS)
        upload_stream.process_upload_batch(files, batch, f"{run}/store")
    ids = [r.id for r in spark.read.parquet(f"{run}/store/observations").select("id").collect()]
    assert len(set(ids)) == 6 and min(ids) >= 2**62


def test_read_batches_before_first_batch(spark):
    assert sinks.read_batches(spark, _run_dir() + "/nothing") is None


def test_continuous_mode_returns_a_running_query(spark):
    run = _run_dir()
    t = dt.datetime(2026, 3, 1, 6)
    spark.createDataFrame([(1, "A", t, 20.0, 1.0, None, None, None, None, None)], OBSERVATIONS) \
        .write.parquet(f"{run}/in")
    query = rollup.run_rollup_stream(spark, f"{run}/in", f"{run}/store", f"{run}/ck",
                                     continuous=True, interval="1 second")
    try:
        query.processAllAvailable()
        assert rollup.current_daily(spark, f"{run}/store").count() == 1
    finally:
        query.stop()
