"""Stream semantics: per-record counts, interval-join bounds, state eviction, restarts, replays."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fareline import schemas
from fareline.jobs.streams import running_vendor_counts
from fareline.plans.orders import signed_quantity
from fareline.streaming import joins, rides, sinks, state
from fareline.streaming.sources import file_stream, message_stream

T0 = dt.datetime(2024, 3, 4, 12, 0, 0)


def ride_json(vendor="1", pickup=T0, dropoff=T0 + dt.timedelta(minutes=17), pu=11, do=204):
    """A ride message made up for the test, with the fields that the jobs read."""
    return json.dumps({"VendorID": vendor, "PULocationID": pu, "DOLocationID": do,
                       "tpep_pickup_datetime": pickup.isoformat(), "tpep_dropoff_datetime": dropoff.isoformat(),
                       "total_amount": 61.25})


def messages(spark, rows):
    """rows: (topic, partition, offset, timestamp, key, value text)."""
    return spark.createDataFrame(
        [(t, p, o, ts, k.encode() if k is not None else None, v.encode()) for t, p, o, ts, k, v in rows],
        schemas.RIDE_MESSAGES)


def land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def _changelog_batch(spark, keys):
    rows = [("rides_json", 0, i, T0, k, ride_json()) for i, k in enumerate(keys)]
    keyed = rides.keyed_json_messages(messages(spark, rows))
    return [(r["key"], r["count"]) for r in state.count_changelog_batch(keyed, bucket_size=2).orderBy("offset").collect()]


def test_count_changelog_known_answers(spark):
    assert _changelog_batch(spark, ["204"]) == [("204", 1)]
    assert _changelog_batch(spark, ["100", "200"]) == [("100", 1), ("200", 1)]
    assert _changelog_batch(spark, ["100", "100"]) == [("100", 1), ("100", 2)]
    # Buckets smaller than a key's run still number across bucket borders.
    assert [c for _, c in _changelog_batch(spark, ["9"] * 5)] == [1, 2, 3, 4, 5]


def test_count_changelog_stream_continues_across_batches(spark, tmp_out):
    first = messages(spark, [("rides_json", 0, 0, T0, "100", ride_json()),
                             ("rides_json", 0, 1, T0, "200", ride_json())])
    second = messages(spark, [("rides_json", 0, 2, T0, "100", ride_json())])
    land(first, f"{tmp_out}/in", "a")
    land(second, f"{tmp_out}/in", "b")
    stream = rides.keyed_json_messages(message_stream(spark, f"{tmp_out}/in/*/*.parquet", 1))
    sinks.run_append(state.count_changelog_stream(stream), f"{tmp_out}/out", f"{tmp_out}/ck")
    got = sorted((r["offset"], r["key"], r["count"]) for r in spark.read.parquet(f"{tmp_out}/out").collect())
    assert got == [(0, "100", 1), (1, "200", 1), (2, "100", 2)]


def _join_inputs(spark, gap_minutes):
    ride = ("rides_json", 0, 0, T0 + dt.timedelta(minutes=17), "204", ride_json())
    pickup_time = T0 + dt.timedelta(minutes=17) + dt.timedelta(seconds=gap_minutes * 60)
    pickup = ("pickup_locations", 0, 0, pickup_time, "204",
              json.dumps({"PULocationID": 204, "tpep_pickup_datetime": pickup_time.strftime("%Y-%m-%dT%H:%M:%S")}))
    msgs = messages(spark, [ride, pickup])
    return rides.valid_json_rides(msgs), rides.pickups(msgs)


def test_match_dropoff_pickup(spark):
    r, p = _join_inputs(spark, 0)
    got = joins.match_batch(r, p).collect()
    assert len(got) == 1 and got[0]["VendorID"] == "1" and got[0]["PULocationID"] == 204
    kept, _ = _join_inputs(spark, 10 + 59 / 60)
    assert joins.match_batch(kept, _).count() == 1
    dropped, p2 = _join_inputs(spark, 11)
    assert joins.match_batch(dropped, p2).count() == 0


def test_match_stream_equals_batch(spark, tmp_out):
    rows = []
    for i in range(6):
        t = T0 + dt.timedelta(minutes=7 * i)
        rows.append(("rides_json", 0, i, t, "204", ride_json(dropoff=t)))
        rows.append(("pickup_locations", 1, i, t + dt.timedelta(minutes=3), "204",
                     json.dumps({"PULocationID": 204, "tpep_pickup_datetime": (t + dt.timedelta(minutes=3)).strftime("%Y-%m-%dT%H:%M:%S")})))
    msgs = messages(spark, rows)
    land(msgs, f"{tmp_out}/in", "a")
    stream = message_stream(spark, f"{tmp_out}/in/*/*.parquet")
    matched = joins.match_stream(rides.valid_json_rides(stream), rides.pickups(stream))
    sinks.run_append(matched, f"{tmp_out}/out", f"{tmp_out}/ck")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_out}/out").collect())
    want = sorted(tuple(r) for r in joins.match_batch(rides.valid_json_rides(msgs), rides.pickups(msgs)).collect())
    assert got == want and len(got) > 0


def test_net_positions_evict_at_zero(spark, tmp_out):
    orders = schemas.TRADE_ORDERS
    first = spark.createDataFrame([("t", 1, 1, 5, 1.0, "buy"), ("t", 2, 2, 3, 1.0, "buy"),
                                   ("t", 3, 3, 4, 1.0, "Buy")], orders)
    second = spark.createDataFrame([("t", 4, 1, 5, 1.0, "sell"), ("t", 5, 2, 1, 1.0, "sell")], orders)
    land(first, f"{tmp_out}/in", "a")
    land(second, f"{tmp_out}/in", "b")
    stream = signed_quantity(file_stream(spark, f"{tmp_out}/in/*/*.parquet", orders, max_files_per_trigger=1))
    sinks.run_changelog(state.net_positions(stream), f"{tmp_out}/out", f"{tmp_out}/ck")
    live = state.live_positions(sinks.latest(spark, f"{tmp_out}/out", ["cId"]))
    assert sorted(tuple(r) for r in live.collect()) == [(2, 2)]
    both = signed_quantity(first.unionByName(second))
    assert sorted(tuple(r) for r in state.net_positions_batch(both).collect()) == [(2, 2)]
    assert spark.read.format("statestore").load(f"{tmp_out}/ck").count() == 1


def test_net_positions_with_one_busy_customer(spark, tmp_out):
    orders = spark.range(30_000).selectExpr(
        "'t' AS timestamp_text", "id AS oId", "IF(id % 10 = 0, id % 70, 7) AS cId", "id % 9 AS qty",
        "1.0D AS price", "IF(id % 3 = 0, 'sell', 'buy') AS side")
    typed = orders.select(*[F.col(c).cast(f.dataType).alias(f.name)
                            for c, f in zip(orders.columns, schemas.TRADE_ORDERS)])
    land(typed, f"{tmp_out}/in", "a")
    stream = signed_quantity(file_stream(spark, f"{tmp_out}/in/*/*.parquet", schemas.TRADE_ORDERS))
    sinks.run_changelog(state.net_positions(stream), f"{tmp_out}/out", f"{tmp_out}/ck")
    live = state.live_positions(sinks.latest(spark, f"{tmp_out}/out", ["cId"])).select("cId", "net")
    want = state.net_positions_batch(signed_quantity(typed)).select("cId", "net")
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, want.collect()))


def test_running_counts_survive_restart(spark, tmp_out):
    def msgs(offsets, vendor):
        return messages(spark, [("rides_json", 0, o, T0, "1", ride_json(vendor=vendor)) for o in offsets])
    land(msgs([0, 1], "1"), f"{tmp_out}/in", "a")
    pattern = f"{tmp_out}/in/*/*.parquet"
    running_vendor_counts(spark, pattern, f"{tmp_out}/out", f"{tmp_out}/ck")
    land(msgs([2, 3, 4], "2"), f"{tmp_out}/in", "b")
    land(msgs([5], "1"), f"{tmp_out}/in", "c")
    after = running_vendor_counts(spark, pattern, f"{tmp_out}/out", f"{tmp_out}/ck")
    assert sorted(tuple(r) for r in after.collect()) == [("1", 3), ("2", 3)]
    again = running_vendor_counts(spark, pattern, f"{tmp_out}/out", f"{tmp_out}/ck")
    assert sorted(tuple(r) for r in again.collect()) == [("1", 3), ("2", 3)]


def test_changelog_sink_replay_is_idempotent(spark, tmp_out):
    sink = sinks.ChangelogSink(f"{tmp_out}/log")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([(1, "c")], "id int, v string"), 1)
    assert sinks.all_batches(spark, f"{tmp_out}/log").count() == 3
    assert sorted(tuple(r) for r in sinks.latest(spark, f"{tmp_out}/log", ["id"]).collect()) == [(1, "c"), (2, "b")]


def test_final_windows_complete_append_output(spark, tmp_out):
    from fareline.streaming.windows import flatten_window
    rows = spark.createDataFrame([(T0 + dt.timedelta(seconds=s), "w") for s in (0, 10, 40, 95)],
                                 "ts timestamp, word string")
    land(rows, f"{tmp_out}/in", "a")
    stream = file_stream(spark, f"{tmp_out}/in/*/*.parquet", rows.schema)
    counts = (stream.withWatermark("ts", "5 seconds")
                    .groupBy(F.window("ts", "50 seconds", "30 seconds").alias("window"), "word")
                    .agg(F.count(F.lit(1)).alias("count")))
    sinks.run_append(flatten_window(counts), f"{tmp_out}/out", f"{tmp_out}/ck")
    got = sorted(tuple(r) for r in sinks.final_windows(spark, f"{tmp_out}/out", f"{tmp_out}/ck",
                                                        ["word"], "count").collect())
    batch = flatten_window(rows.groupBy(F.window("ts", "50 seconds", "30 seconds").alias("window"), "word")
                               .agg(F.count(F.lit(1)).alias("count")))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_approx_active_users_within_five_percent(spark, sf_dir):
    from fareline.jobs.streams import approx_active_users_per_hour
    from fareline.sources.tables import read_table
    approx = {(r["window_start"], r["window_end"]): r["active_users"]
              for r in approx_active_users_per_hour(spark, sf_dir).collect()}
    inter = read_table(spark, sf_dir, "interactions")
    exact = {(r["w"]["start"], r["w"]["end"]): r["n"] for r in
             inter.groupBy(F.window("timestamp", "1 hour").alias("w"))
                  .agg(F.count_distinct("userA").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_good_trader_filter_on_a_stream(spark, small_dir, tmp_out):
    from fareline.plans.orders import orders_of_good_traders
    from fareline.sources.tables import read_table
    orders = read_table(spark, small_dir, "trade_orders")
    flags = read_table(spark, small_dir, "trader_flags")
    orders.write.parquet(f"{tmp_out}/in/a")
    stream = file_stream(spark, f"{tmp_out}/in/*/*.parquet", schemas.TRADE_ORDERS)
    sinks.run_append(orders_of_good_traders(stream, flags), f"{tmp_out}/out", f"{tmp_out}/ck")
    got = spark.read.parquet(f"{tmp_out}/out")
    want = orders_of_good_traders(orders, flags)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watch_list_counts_on_a_stream(spark, small_dir, tmp_out):
    from fareline.jobs.events import watch_list_counts, watched_interactions
    from fareline.sources.tables import read_table
    from fareline.streaming.windows import windowed_count
    inter = read_table(spark, small_dir, "interactions")
    watch = read_table(spark, small_dir, "watch_list")
    inter.write.parquet(f"{tmp_out}/in/a")
    stream = file_stream(spark, f"{tmp_out}/in/*/*.parquet", schemas.INTERACTIONS)
    kept = watched_interactions(stream, watch).withWatermark("timestamp", "10 minutes")
    counts = windowed_count(kept, "timestamp", "60 seconds", "10 seconds", keys=("userA",))
    sinks.run_append(counts, f"{tmp_out}/out", f"{tmp_out}/ck")
    got = sinks.final_windows(spark, f"{tmp_out}/out", f"{tmp_out}/ck", ["userA"], "count")
    want = watch_list_counts(spark, small_dir)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_trending_tags_stream_equals_batch(spark, sf_dir):
    from fareline.jobs.events import trending_tags
    from fareline.jobs.streams import trending_tags_stream
    got = trending_tags_stream(spark, sf_dir)
    want = trending_tags(spark, sf_dir)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
