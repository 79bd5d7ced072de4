"""Ingest and layout laws: exact round trips, repeatable backfills, appends, file counts, pruning."""

from __future__ import annotations

import pytest

from fareline import schemas
from fareline.sources import files, layout
from fareline.sources.tables import read_table


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_compaction_writes_exactly_n_files(spark, small_dir, tmp_out):
    y = read_table(spark, small_dir, "yellow_trips")
    for n in (1, 7):
        files.rewrite_files(y, f"{tmp_out}/c{n}", n)
        back = spark.read.parquet(f"{tmp_out}/c{n}")
        assert len(back.inputFiles()) == n and _same_rows(back, y)


def test_csv_declared_schema_round_trip_and_header_check(spark, small_dir, tmp_out):
    y = read_table(spark, small_dir, "yellow_trips")
    files.write_csv(y, f"{tmp_out}/csv")
    assert _same_rows(files.read_csv(spark, f"{tmp_out}/csv", schemas.YELLOW), y)
    swapped = y.select("tpep_pickup_datetime", "VendorID", *y.columns[2:])
    files.write_csv(swapped, f"{tmp_out}/swapped")
    with pytest.raises(Exception):
        files.read_csv(spark, f"{tmp_out}/swapped", schemas.YELLOW).collect()
    assert files.read_csv_inferred(spark, f"{tmp_out}/csv", 0.5).count() == y.count()


def test_parquet_column_order_is_checked(spark, small_dir, tmp_out):
    y = read_table(spark, small_dir, "yellow_trips")
    y.select(*reversed(y.columns)).write.parquet(f"{tmp_out}/rev")
    with pytest.raises(files.SchemaMismatch):
        files.read_parquet_checked(spark, f"{tmp_out}/rev", schemas.YELLOW)


def test_partition_sizes_and_table_creation(spark, small_dir, tmp_out):
    fhv = read_table(spark, small_dir, "fhv_trips")
    layout.write_date_partitioned(fhv, f"{tmp_out}/p", "dropoff_datetime", "dropoff_date")
    sizes = layout.partition_sizes(spark, f"{tmp_out}/p", "dropoff_date").collect()
    assert sum(r["rows"] for r in sizes) == fhv.count()
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in sizes)
    table = layout.create_table_as(spark, "fhv_copy_for_test", fhv.limit(10), f"{tmp_out}/t")
    assert table.count() == 10
    again = layout.create_table_as(spark, "fhv_copy_for_test", fhv.limit(3), f"{tmp_out}/t")
    assert again.count() == 3


def test_topic_options():
    from fareline.sources import kafka
    opts = kafka.reader_options("broker:9092", "rides_json", "earliest", 1000)
    assert opts["subscribe"] == "rides_json" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert kafka.writer_options("broker:9092", "out")["topic"] == "out"
    with pytest.raises(ValueError):
        kafka.reader_options("broker:9092", "t", "middle")


def test_seed_and_text_files(spark, tmp_out):
    zones = spark.createDataFrame([(1, "N/A", None), (2, "Harbour, North", "EWR")], "id int, zone string, code string")
    files.write_csv(zones.coalesce(1), f"{tmp_out}/seed", compression=None)
    seed = files.load_seed(spark, f"{tmp_out}/seed", zones.schema)
    assert seed.dtypes == zones.dtypes and _same_rows(seed, zones)
    lines = sorted(r.value for r in files.read_text(spark, f"{tmp_out}/seed").collect())
    assert lines == ["1,N/A,", '2,"Harbour, North",EWR', "id,zone,code"]
