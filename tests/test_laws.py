"""Queries without a SQL statement, checked by brute force, round trips and behaviour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareline import schemas
from fareline.functions import codecs
from fareline.jobs import reports as report_jobs, streams as stream_jobs
from fareline.sources.tables import read_table
from fareline.streaming import rides
from fareline.streaming.batches import MessageSummaries, RefreshedLookupJoin, UnionStatic
from fareline.streaming.sources import file_stream


def test_expand_hours_matches_brute_force(spark, small_dir):
    y = read_table(spark, small_dir, "yellow_trips")
    got = report_jobs.trip_expand_hours(spark, small_dir)
    # Brute force: walk each sane trip hour by hour in Python.
    want = 0
    per_hour = {}
    for r in y.select("tpep_pickup_datetime", "tpep_dropoff_datetime").collect():
        p, d = r[0], r[1]
        if d < p or d - p > dt.timedelta(hours=24):
            continue
        h = p.replace(minute=0, second=0, microsecond=0)
        while h <= d:
            per_hour[h] = per_hour.get(h, 0) + 1
            want += 1
            h += dt.timedelta(hours=1)
    assert got.count() == want
    counts = {r["hour"]: r["count"] for r in got.groupBy("hour").count().collect()}
    assert counts == per_hour
    runs = got.groupBy("trip_row").agg(F.count(F.lit(1)).alias("n"),
                                       ((F.unix_seconds(F.max("hour")) - F.unix_seconds(F.min("hour"))) / 3600 + 1).alias("span"))
    assert runs.where(F.col("n") != F.col("span")).count() == 0


def _as_messages(df, topic):
    return df.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                     F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"),
                     F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def test_csv_publish_decodes_back(spark, small_dir):
    y = read_table(spark, small_dir, "yellow_trips")
    published = stream_jobs.publish_rides_csv(spark, small_dir)
    assert published.count() == y.count()
    back = codecs.decode_ride_csv(_as_messages(published, "rides_csv")).drop("topic", "partition", "offset")
    want = y.select(F.col("VendorID").cast("int"), "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    F.col("passenger_count").cast("int"), "trip_distance",
                    F.col("payment_type").cast("int"), "total_amount")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_json_publish_decodes_back(spark, small_dir):
    y = read_table(spark, small_dir, "yellow_trips")
    published = stream_jobs.publish_rides_json(spark, small_dir)
    valid, quarantine = codecs.split_valid_rides(_as_messages(published, "rides_json"))
    assert quarantine.count() == 0
    back = valid.select(*codecs.RIDE_JSON_COLUMNS)
    want = y.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in codecs.RIDE_JSON_SCHEMA])
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    keys = published.select("key").exceptAll(y.select(F.col("DOLocationID").cast("string").alias("key")))
    assert keys.count() == 0


def test_refreshed_lookup_is_reread_between_batches(spark, tmp_out):
    orders = schemas.TRADE_ORDERS
    flags_path = f"{tmp_out}/flags"
    spark.createDataFrame([(1, True)], schemas.TRADER_FLAGS).write.parquet(f"{flags_path}/v1")
    handler = RefreshedLookupJoin(f"{flags_path}/*", schemas.TRADER_FLAGS, f"{tmp_out}/out")
    spark.createDataFrame([("t", 1, 1, 5, 1.0, "buy")], orders).write.parquet(f"{tmp_out}/in/a")
    stream = file_stream(spark, f"{tmp_out}/in/*/*.parquet", orders)
    stream_jobs._run_batches(stream, handler, f"{tmp_out}/ck")
    # The lookup file changes before the next batch arrives.
    spark.createDataFrame([(2, False)], schemas.TRADER_FLAGS).write.parquet(f"{flags_path}/v2")
    spark.createDataFrame([("t", 2, 2, 5, 1.0, "buy")], orders).write.parquet(f"{tmp_out}/in/b")
    stream = file_stream(spark, f"{tmp_out}/in/*/*.parquet", orders)
    stream_jobs._run_batches(stream, handler, f"{tmp_out}/ck")
    got = sorted((r["batch_id"], r["cId"], r["good"]) for r in spark.read.parquet(f"{tmp_out}/out").collect())
    assert got == [(0, 1, True), (1, 2, False)]


def test_static_rows_join_every_batch(spark, tmp_out):
    cols = "userA long, userB long, timestamp timestamp, interaction string"
    static = spark.createDataFrame([(7, None, None, "WATCH")], cols)
    for name in ("a", "b", "c"):
        spark.createDataFrame([(1, 2, dt.datetime(2024, 3, 4), "MT")], cols).write.parquet(f"{tmp_out}/in/{name}")
    stream = file_stream(spark, f"{tmp_out}/in/*/*.parquet", static.schema, max_files_per_trigger=1)
    stream_jobs._run_batches(stream, UnionStatic(static, f"{tmp_out}/out"), f"{tmp_out}/ck")
    out = spark.read.parquet(f"{tmp_out}/out")
    per_batch = {r["batch_id"]: r["n"] for r in out.where("interaction = 'WATCH'").groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("n")).collect()}
    batches = {r["batch_id"] for r in out.select("batch_id").distinct().collect()}
    assert set(per_batch) == batches and set(per_batch.values()) == {1}
    assert out.where("interaction = 'MT'").count() == 3


def test_message_summaries_account_for_every_message(spark, small_dir, tmp_out):
    msgs = read_table(spark, small_dir, "ride_messages")
    MessageSummaries(f"{tmp_out}/out")(msgs, 0)
    out = spark.read.parquet(f"{tmp_out}/out")
    assert out.agg(F.sum("messages")).first()[0] == msgs.count()
    top = {r["topic"]: r["top_keys"] for r in out.collect()}
    busiest = (rides.topic(msgs, "rides_json").groupBy(F.col("key").cast("string").alias("k")).count()
               .orderBy(F.desc("count"), F.asc_nulls_last("k")).first()["k"])
    assert top["rides_json"][0] == busiest and all(len(v) <= 5 for v in top.values())
