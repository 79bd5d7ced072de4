"""Fare summaries, layouts by several keys, lookup history and idle positions, by their laws."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fareline import schemas
from fareline.jobs import fleet, streams
from fareline.ml.patterns import frequent_sets
from fareline.plans import history
from fareline.sources import cells
from fareline.sources.tables import read_table
from fareline.streaming.sources import file_stream
from tests.conftest import duck_over

FARES = """SELECT CAST({0} AS DATE) AS day, fare_amount AS fare FROM {1}"""


def test_percentiles_are_within_one_point_of_their_rank(spark, sf_dir):
    days = [(dt.date(2019, 6, d), dt.date(2019, 6, d)) for d in range(1, 8)] + [
        (dt.date(1990, 1, 1), dt.date(1990, 1, 2))]
    con = duck_over(sf_dir)
    con.execute("CREATE TABLE fares AS " + " UNION ALL ".join(
        FARES.format(*p) for p in (("tpep_pickup_datetime", "yellow_trips"), ("lpep_pickup_datetime", "green_trips"))))
    rows = fleet.fare_percentiles_by_range(spark, sf_dir).collect()
    assert len(rows) == 40
    for row in rows + fleet.fare_percentiles_by_range(spark, sf_dir, days).collect():
        fares = [f for f, in con.execute("SELECT fare FROM fares WHERE day BETWEEN ? AND ?",
                                         [row.first_day, row.last_day]).fetchall()]
        assert row.trips == len(fares)
        found = [row.p10, row.p50, row.p90, row.p99]
        if not fares:
            assert found == [None] * 4
            continue
        assert found == sorted(found)
        for p, value in zip((10, 50, 90, 99), found):
            assert sum(f <= value for f in fares) >= (p - 1) / 100 * len(fares)
            assert sum(f < value for f in fares) <= (p + 1) / 100 * len(fares)


def test_a_filter_on_any_key_skips_most_files(spark, sf_dir, tmp_out):
    trips = read_table(spark, sf_dir, "yellow_trips")
    cells.write_in_cells(spark, trips, f"{tmp_out}/cells", fleet.LAYOUT_KEYS)
    stored = cells.read_cells(spark, f"{tmp_out}/cells")
    assert stored.exceptAll(trips).isEmpty() and stored.count() == trips.count()
    for row, f in zip(cells.files_needed(spark, f"{tmp_out}/cells", fleet.LAYOUT_FILTERS).sort(
            F.expr("array_position(array('location', 'day', 'amount'), filter_name)")).collect(), fleet.LAYOUT_FILTERS):
        low, high = f.bounds(trips)
        assert row.trips == trips.where(F.col(f.column).between(low, high)).count()
        assert row.files >= 64 and row.files_needed <= row.files / 2


@pytest.mark.parametrize("rows, files", [(5, 5), (64, 64), (300, 64)])
def test_equal_and_missing_keys_still_fill_the_files(spark, tmp_out, rows, files):
    df = spark.range(rows).select(F.lit(7).alias("a"), F.lit(None).cast("double").alias("b"), "id")
    cells.write_in_cells(spark, df, f"{tmp_out}/cells", ["a", "b"])
    found = cells.files_needed(spark, f"{tmp_out}/cells", [cells.RangeFilter("seven", "a", 7, 7),
                                                           cells.RangeFilter("none", "b", 0, 9)])
    assert {r.filter_name: (r.trips, r.files >= files, r.files_needed > 0) for r in found.collect()} == {
        "seven": (rows, True, True), "none": (0, True, False)}


def periods(spark, path):
    return sorted(((r.id, r.name, r.valid_from.month, r.valid_to and r.valid_to.month)
                   for r in history.read_history(spark, path).collect()), key=repr)


def test_history_follows_changes_and_ignores_repeats(spark, tmp_out):
    path = f"{tmp_out}/history"
    lookup = lambda *rows: spark.createDataFrame(rows, "id bigint, name string")
    day = lambda month: dt.date(2024, month, 1)
    files = {1: lookup((1, "a"), (2, None), (3, "c")), 2: lookup((1, "b"), (2, None)),
             3: lookup((1, "a"), (2, None), (3, "c"))}
    for month, file in files.items():
        history.load_delivery(spark, path, file, day(month))
        once = periods(spark, path)
        history.load_delivery(spark, path, file, day(month))
        assert periods(spark, path) == once
    assert once == sorted([(1, "a", 1, 2), (1, "b", 2, 3), (1, "a", 3, None), (2, None, 1, None),
                           (3, "c", 1, 2), (3, "c", 3, None)], key=repr)
    history.load_delivery(spark, path, files[1], day(1))
    assert periods(spark, path) == once
    with pytest.raises(ValueError):
        history.load_delivery(spark, path, files[2], day(1))
    assert periods(spark, path) == once


def test_idle_traders_are_reported_once_and_without_their_next_order(spark, tmp_out):
    # Made-up orders: trader 1 idles from 1 to 9 March, trader 2 closes, trader 3 keeps trading.
    first = [("3/1/2024 9:00:00", 1, 5, "buy"), ("3/1/2024 9:00:00", 2, 5, "buy"), ("3/1/2024 9:30:00", 2, 5, "sell"),
             *[(f"3/{d}/2024 8:00:00", 3, 1, "buy") for d in range(1, 6)]]
    second = [("3/6/2024 8:00:00", 3, 1, "buy"), ("3/9/2024 9:00:00", 1, 5, "sell"), ("3/9/2024 9:10:00", 3, 1, "buy")]
    reported = []
    for part, rows in enumerate((first, second)):
        orders = spark.createDataFrame([(t, i, c, q, 1.0, b) for i, (t, c, q, b) in enumerate(rows)], schemas.TRADE_ORDERS
                                       .simpleString()[7:-1].replace(":", " "))
        orders.coalesce(1).write.parquet(f"{tmp_out}/orders/part-{part}")
        arrived = f"{tmp_out}/orders/part-*/*.parquet"
        found = streams.watch_open_positions(
            spark, file_stream(spark, arrived, schemas.TRADE_ORDERS), spark.read.parquet(arrived),
            f"{tmp_out}/out", f"{tmp_out}/checkpoint")
        reported.append(sorted((r.cId, r.idle_since.day, r.net) for r in found.collect()))
        # Trader 1's spell has left the state before the trader comes back.
        assert spark.read.parquet(f"{tmp_out}/out").where("cId = 1").count() == 1
    assert reported == [[(1, 1, 5)], [(1, 1, 5), (3, 6, 6)]]


def test_item_sets_equal_brute_force(spark):
    rng = random.Random(3)
    baskets = [rng.choices("abcdefg", k=rng.randint(0, 4)) for _ in range(400)] + [None]
    filled = [set(b) for b in baskets if b]
    found = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "b array<string>"), F.col("b"), 20)
    count = lambda items: sum(set(items) <= b for b in filled)
    expected = {items: count(items) for size in range(2, 5) for items in combinations("abcdefg", size)
                if count(items) * 20 >= len(filled)}
    rows = found.collect()
    assert {tuple(r["items"]): r.baskets for r in rows} == expected and expected
    for r in rows:
        chance = math.prod(count([item]) / len(filled) for item in r["items"])
        assert r.lift == pytest.approx(r.baskets / len(filled) / chance)
    assert frequent_sets(spark.createDataFrame([], "b array<string>"), F.col("b"), 20).isEmpty()


def test_version_changes_mirror_each_other(spark, odd_dir):
    trips = read_table(spark, odd_dir, "yellow_trips")
    months, rows = fleet.compare_trip_versions(spark, trips, trips.repartition(3))
    assert months.isEmpty() and rows.isEmpty()
    new = trips.where("payment_type <> 4").unionAll(trips.where("VendorID = 6")).withColumn(
        "extra", F.expr("if(extra = 0, -0D, extra)"))
    months, rows = fleet.compare_trip_versions(spark, trips, new)
    assert rows.agg(F.sum(F.col("new_copies") - F.col("old_copies"))).first()[0] == new.count() - trips.count()
    assert months.agg(F.sum(F.col("new_rows") - F.col("old_rows"))).first()[0] == new.count() - trips.count()
    back = fleet.compare_trip_versions(spark, new, trips)[1]
    swapped = back.toDF(*trips.columns, "new_copies", "old_copies").select(*rows.columns)
    assert rows.exceptAll(swapped).isEmpty() and swapped.exceptAll(rows).isEmpty()
