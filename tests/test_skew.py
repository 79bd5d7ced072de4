"""Operators built to split a hot key give the same rows as their naive forms."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from fareline import schemas
from fareline.streaming import joins, rides, state

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def _ride(dropoff):
    # A made-up ride whose drop-off time is given, for the test.
    return json.dumps({"VendorID": "1", "tpep_pickup_datetime": (dropoff - dt.timedelta(minutes=9)).strftime("%Y-%m-%dT%H:%M:%S"),
                       "tpep_dropoff_datetime": dropoff.strftime("%Y-%m-%dT%H:%M:%S"),
                       "PULocationID": 1, "DOLocationID": 236, "total_amount": 10.0})


def test_prefix_count_with_a_hot_key(spark):
    rows = [("rides_json", 0, i, T0, "236" if i % 4 else str(i % 7), _ride(T0)) for i in range(600)]
    msgs = spark.createDataFrame([(t, p, o, ts, k.encode(), v.encode()) for t, p, o, ts, k, v in rows],
                                 schemas.RIDE_MESSAGES)
    keyed = rides.keyed_json_messages(msgs)
    got = state.count_changelog_batch(keyed, bucket_size=37)
    w = Window.partitionBy("key").orderBy("partition", "offset")
    want = keyed.select("topic", "partition", "offset", "key", F.row_number().over(w).cast("bigint").alias("count"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_bucketed_interval_join_with_a_hot_location(spark):
    rows = []
    for i in range(120):
        t = T0 + dt.timedelta(minutes=3 * i)
        rows.append(("rides_json", 0, i, t, "236", _ride(t)))
        p_time = t + dt.timedelta(minutes=(i % 13) - 6)
        rows.append(("pickup_locations", 1, i, p_time + dt.timedelta(minutes=i % 25), "236",
                     json.dumps({"PULocationID": 236, "tpep_pickup_datetime": p_time.strftime("%Y-%m-%dT%H:%M:%S")})))
    msgs = spark.createDataFrame([(t, p, o, ts, k.encode(), v.encode()) for t, p, o, ts, k, v in rows],
                                 schemas.RIDE_MESSAGES)
    r, p = rides.valid_json_rides(msgs), rides.pickups(msgs)
    got = joins.match_batch(r, p)
    rr = joins._ride_side(r)
    naive = (rr.join(p, (F.col("ride_key") == F.col("PULocationID").cast("string"))
                     & joins._message_close() & joins._payload_close())
               .select(*joins.MATCH_COLUMNS))
    assert naive.count() > 100
    assert got.exceptAll(naive).count() == 0 and naive.exceptAll(got).count() == 0
