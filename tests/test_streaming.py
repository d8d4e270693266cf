"""Streaming jobs over small made-up files arriving in a folder, with restarts."""

import pytest
from pyspark.sql import functions as F

from pitwall.sources.tables import SPECS
from pitwall.streaming import pit_totals, results_ingest, running_order
from pitwall.streaming.sources import (earlier_batches, latest_per_key, newest_snapshot, parquet_stream,
                                       read_store, write_changelog)

LAP_SCHEMA = "race_id long, driver_id long, lap int, position int, time string, milliseconds long"
PIT_SCHEMA = "race_id long, driver_id long, stop int, lap int, time string, duration string, milliseconds long"


def arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def result_row(rid, race, driver, status=1, text="1"):
    return (rid, race, driver, 1, None, 1, 1, text, 1, None, 50, None, None, None, None, None,
            None, status)


def test_results_ingest_is_idempotent_across_restarts(spark, tmp_path):
    src, store, ck = (str(tmp_path / p) for p in ("src", "store", "ck"))
    schema = SPECS["results"].schema
    arrive(spark, src, [result_row(1, 1, 1), result_row(2, 1, 2), result_row(1, 1, 1, 2, "D")], schema)
    results_ingest.ingest(parquet_stream(spark, src, schema, 1), store, ck).awaitTermination()
    arrive(spark, src, [result_row(2, 1, 2, 2, "D"), result_row(3, 1, 3)], schema)
    # A second start over the same checkpoint only sees the new file.
    results_ingest.ingest(parquet_stream(spark, src, schema, 1), store, ck).awaitTermination()
    results_ingest.ingest(parquet_stream(spark, src, schema, 1), store, ck).awaitTermination()
    got = {r.result_id: (r.status_id, r.position_text)
           for r in results_ingest.stored(spark, store).collect()}
    assert got == {1: (1, "1"), 2: (1, "1"), 3: (1, "1")}
    assert results_ingest.stored(spark, store).count() == 3


def test_running_order_ignores_arrival_order(spark, tmp_path):
    src, store, ck = (str(tmp_path / p) for p in ("src", "store", "ck"))
    first = [(1, 7, 1, 3, "x", 90000), (1, 7, 2, 2, "x", 91000), (1, 8, 1, 1, "x", None),
             (1, 7, None, 1, "x", 1)]
    late = [(1, 7, 3, 1, "x", 89000), (1, 7, 2, 4, "x", 90500), (1, 8, 1, 2, "x", 95000),
            (1, 8, 2, 5, "x", None)]
    for rows in (first, late):
        arrive(spark, src, rows, LAP_SCHEMA)
        stream = parquet_stream(spark, src, spark.createDataFrame([], LAP_SCHEMA).schema, 1)
        write_changelog(running_order.running_order(stream), store, ck).awaitTermination()
    got = {(r.race_id, r.driver_id): tuple(r)[2:]
           for r in latest_per_key(spark, store, running_order.KEYS).collect()}
    assert got == {(1, 7): (3, 1, 3, 90000 + 90500 + 89000), (1, 8): (2, 5, 2, None)}


def test_pit_totals_count_each_stop_once(spark, tmp_path):
    src, store, ck = (str(tmp_path / p) for p in ("src", "store", "ck"))
    schema = spark.createDataFrame([], PIT_SCHEMA).schema
    batches = [[(1, 7, 1, 10, "12:00:00", "20.1", 20100), (1, 7, 2, 30, "12:30:00", None, None)],
               [(1, 7, 1, 10, "12:00:00", "20.1", 20100), (1, 8, 1, 12, "12:02:00", None, None)]]
    for rows in batches:
        arrive(spark, src, rows, PIT_SCHEMA)
        write_changelog(pit_totals.pit_totals(parquet_stream(spark, src, schema, 1)), store,
                        ck).awaitTermination()
    got = {(r.race_id, r.driver_id): (r.pit_stop_count, r.total_pit_stop_ms, r.avg_pit_stop_ms,
                                      r.last_stop_lap)
           for r in latest_per_key(spark, store, ["race_id", "driver_id"]).collect()}
    assert got == {(1, 7): (2, 20100, 20100.0, 30), (1, 8): (1, None, None, 12)}


@pytest.mark.parametrize("cut_short", ["0", "f"])
def test_attempts_that_a_crash_cut_short_are_never_read(spark, tmp_path, cut_short):
    """A half-written attempt lies beside the complete one, before or after it by name."""
    src, store, ck = (str(tmp_path / p) for p in ("src", "store", "ck"))
    schema = spark.createDataFrame([], PIT_SCHEMA).schema
    arrive(spark, src, [(1, d, 1, 10, "12:00:00", "20.1", 20100) for d in (7, 8, 9)], PIT_SCHEMA)
    write_changelog(pit_totals.pit_totals(parquet_stream(spark, src, schema, 1)), store, ck).awaitTermination()
    batch = next((tmp_path / "store").glob("micro_batch=*"))
    half = batch / f"attempt={cut_short * 32}"
    latest_per_key(spark, store, ["race_id", "driver_id"]).limit(1).write.parquet(str(half))
    (half / "_SUCCESS").rename(half / "_not_done")
    assert latest_per_key(spark, store, ["race_id", "driver_id"]).count() == 3
    assert earlier_batches(spark, store, 10**6).count() == 3
    assert earlier_batches(spark, str(tmp_path / "none"), 1) is None


def test_current_state_is_read_from_the_newest_snapshot_on(spark, tmp_path):
    src, store, ck = (str(tmp_path / p) for p in ("src", "store", "ck"))
    keys = ["race_id", "driver_id"]
    schema = spark.createDataFrame([], PIT_SCHEMA).schema

    def run(stops):
        for n in stops:
            arrive(spark, src, [(1, 7, n, n, "x", "x", 100), (1, 10 + n, 1, n, "x", "x", n)], PIT_SCHEMA)
            totals = pit_totals.pit_totals(parquet_stream(spark, src, schema, 1))
            write_changelog(totals, store, ck, keys=keys, snapshot_every=2).awaitTermination()

    def state():
        return {r.driver_id: (r.pit_stop_count, r.total_pit_stop_ms)
                for r in latest_per_key(spark, store, keys).collect()}

    run([1])
    assert newest_snapshot(spark, store) is None
    run([2, 3, 4, 5])
    newest = newest_snapshot(spark, store)
    assert newest == 3
    assert state() == {7: (5, 500)} | {10 + n: (1, n) for n in range(1, 6)}
    files = latest_per_key(spark, store, keys).inputFiles()
    assert not [f for f in files for old in range(newest) if f"/micro_batch={old}/" in f]
    assert {r.micro_batch for r in read_store(spark, store).collect()} == {0, 1, 2, 3, 4}
    # A snapshot that a crash cut short is passed over for the one before it.
    done = next((tmp_path / "store" / "_snapshots" / "micro_batch=3").glob("attempt=*/_SUCCESS"))
    done.rename(done.with_name("_not_done"))
    assert newest_snapshot(spark, store) == 1
    assert state() == {7: (5, 500)} | {10 + n: (1, n) for n in range(1, 6)}


def test_ingest_finds_stored_keys_in_a_batch_of_older_ids(spark, tmp_path):
    src, store, ck = (str(tmp_path / p) for p in ("src", "store", "ck"))
    schema = SPECS["results"].schema
    for ids in ([5, 9], [1, 5, 7], [9, 9, 2]):
        arrive(spark, src, [result_row(i, 1, i, len(ids)) for i in ids], schema)
        results_ingest.ingest(parquet_stream(spark, src, schema, 1), store, ck).awaitTermination()
    got = sorted((r.result_id, r.status_id) for r in results_ingest.stored(spark, store).collect())
    assert got == [(1, 3), (2, 3), (5, 2), (7, 3), (9, 2)]
