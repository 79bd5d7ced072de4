"""Column functions and small operators on rows built by the tests (odd rows included)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fareline.functions import codecs
from fareline.functions.logs import parse_access_logs
from fareline.functions.text import hashtags, integer_tokens, keywords, normalized_words
from fareline.functions.trips import base_id, payment_description, route_label, surrogate_key
from fareline.operators.joins import cogroup_lists, has_at_most
from fareline.operators.ranking import rows_at_max, top_k
from fareline.plans.reports import vector_sum
from fareline.plans.text import remainder_counts
from fareline.streaming.rides import route_by_amount

from tests.helpers import plan_of


def test_base_id_codes(spark):
    df = spark.createDataFrame([("B0288",), ("B00021",), ("B00001",), ("b00003 ",), ("Bxyz",), (None,)],
                               "b string")
    got = [r[0] for r in df.select(base_id(F.col("b"))).collect()]
    assert got == ["a/120", "s/015", "e/001", "a/003", None, None]


def test_payment_description(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7, 0, None]], "p int")
    got = [r[0] for r in df.select(payment_description(F.col("p"))).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip",
                   None, None, None]


def test_route_label_uses_unknown(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("NA", None)], "p string, d string")
    got = [r[0] for r in df.select(route_label(F.col("p"), F.col("d"))).collect()]
    assert got == ["A / B", "Unknown / B", "NA / Unknown"]


def test_surrogate_key_depends_on_both_parts(spark):
    ts = dt.datetime(2020, 1, 1, 10, 0, 0)
    df = spark.createDataFrame([(1, ts), (1, ts), (2, ts), (None, ts)], "v int, t timestamp")
    keys = [r[0] for r in df.select(surrogate_key(F.col("v"), F.col("t"))).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 3
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_largest_record(spark):
    """The second field decides between equal first ones; nulls come last."""
    df = spark.createDataFrame([(9, "k"), (9, "m"), (-4, "z"), (None, "zz"), (9, None)], "n int, s string")
    assert tuple(df.agg(F.max(F.struct("n", "s"))).first()[0]) == (9, "m")


def test_remainder_counts(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "post_id")
    got = sorted(tuple(r) for r in remainder_counts(df, "post_id", 10).collect())
    assert got == [(r, 100) for r in range(10)]


def test_remainder_is_non_negative(spark):
    df = spark.createDataFrame([(-3,), (7,)], "post_id long")
    assert [tuple(r) for r in remainder_counts(df, "post_id", 10).collect()] == [(7, 2)]


def test_vector_sum(spark):
    df = spark.createDataFrame([([0.5, -8.0],), ([0.25, 8.0],), ([100.0, 0.25],)], "v array<double>")
    assert vector_sum(df, "v", 2).first()[0] == [100.75, 0.25]


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 1.0), (4, None)], "id int, d double")
    assert sorted(r[0] for r in rows_at_max(df, "d").collect()) == [1, 2]


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "k string, n int")
    got = [(r["rank"], r["k"]) for r in top_k(df, [F.desc("n"), F.asc("k")], 2).collect()]
    assert got == [(1, "a"), (2, "b")]


def test_cogroup_keeps_null_values_and_empty_sides(spark):
    a = spark.createDataFrame([(1, 10), (1, 5), (1, 5), (2, 7)], "cId long, oId long")
    b = spark.createDataFrame([(1, True), (3, None)], "cId long, good boolean")
    got = {r["cId"]: (r["order_ids"], r["flags"])
           for r in cogroup_lists(a, b, "cId", F.col("oId"), F.col("good"), "order_ids", "flags").collect()}
    assert got == {1: ([5, 5, 10], [True]), 2: ([7], []), 3: ([], [None])}


def test_size_check(spark):
    assert has_at_most(spark.range(10), 10)
    assert not has_at_most(spark.range(11), 10)
    assert not has_at_most(spark.range(10).selectExpr("repeat('x', 1000) AS wide"), 10, max_bytes=5000)


def test_tokenizers(spark):
    # Made-up post text for the test.
    df = spark.createDataFrame([("  Hello, World.  well-known\tTEXT ",)], "t string")
    assert df.select(normalized_words(F.col("t"))).first()[0] == ["hello", "world", "well", "known", "text"]
    df = spark.createDataFrame([("\"Quoted!\" ...wow... #Tag, abc 2024 ok",)], "t string")
    assert df.select(keywords(F.col("t"))).first()[0] == ["quoted", "2024"]
    assert df.select(hashtags(F.col("t"))).first()[0] == ["#tag,"]
    df = spark.createDataFrame([("3 -4 +5 4x 1.5 007",)], "t string")
    assert [int(x) for x in df.select(integer_tokens(F.col("t"))).first()[0]] == [3, -4, 5, 7]


def test_access_log_parsing_drops_bad_lines(spark):
    # Made-up log lines for the test, including broken ones.
    lines = [
        (1, '10.0.0.1 - - [04/Mar/2024:00:04:09 +0000] "GET /a HTTP/1.1" 304 -'),
        (2, '::1 - bob [04/Mar/2024:10:00:00 +0100] "POST /b?x=1 HTTP/1.0" 200 512   '),
        (3, '10.0.0.1 - - [04/Mar/2024:00:04:09 +0000] "GET /a" 200 5'),
        (4, '10.0.0.1 - - 04/Mar/2024:00:04:09 +0000 "GET /a HTTP/1.1" 200 5'),
        (5, ''),
        (6, '10.0.0.1 - - [04/Mar/2024:00:04:09 +0000] "GET /a HTTP/1.1" 200'),
    ]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r["line_id"]: r for r in parse_access_logs(df).collect()}
    assert sorted(got) == [1, 2]
    assert got[1]["content_size"] is None and got[1]["response_code"] == 304
    assert got[2]["ip"] == "::1" and got[2]["user_id"] == "bob" and got[2]["content_size"] == 512
    assert got[2]["date_time"] == dt.datetime(2024, 3, 4, 9, 0, 0)


def _messages(spark, rows, topic):
    return spark.createDataFrame(
        [(topic, 0, i, dt.datetime(2024, 3, 4), None, v.encode() if v is not None else None)
         for i, v in enumerate(rows)],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")


def test_csv_codec_round_trip_and_bad_fields(spark):
    start, end = dt.datetime(2023, 11, 9, 23, 50, 7), dt.datetime(2023, 11, 10, 0, 4, 59)
    y = spark.createDataFrame([(6, start, end, 4.0, 12.75, 3, 51.4), (None, start, None, None, 0.0, None, -3.5)],
                              "v long, p timestamp, d timestamp, n double, dist double, pay long, tot double")
    values = [r[0] for r in y.select(codecs.ride_csv_value(*[F.col(c) for c in y.columns])).collect()]
    assert values == ["6, 2023-11-09 23:50:07, 2023-11-10 00:04:59, 4, 12.75, 3, 51.4",
                      ", 2023-11-09 23:50:07, , , 0.0, , -3.5"]
    decoded = codecs.decode_ride_csv(_messages(spark, values + ["x, y", "", None], "rides_csv")).collect()
    assert tuple(decoded[0])[3:] == (6, start, end, 4, 12.75, 3, 51.4)
    assert tuple(decoded[1])[3:] == (None, start, None, None, 0.0, None, -3.5)
    assert all(v is None for v in tuple(decoded[2])[3:])
    assert len(decoded) == 5


RIDE = {"tpep_pickup_datetime": "2023-11-09T23:50:07", "tpep_dropoff_datetime": "2023-11-10T00:04:59",
        "PULocationID": 7, "DOLocationID": 9}  # made up for the test


def test_only_one_json_object_is_a_ride(spark):
    ride = json.dumps(RIDE)
    bad = [f"{ride} tail", f"{ride}{ride}", f"{ride}, {ride}", f"{ride}] [1", ride.replace('"', "'"), f"[{ride}]",
           ride[:-3], "null", "", "{}", None, ride.replace("7,", "NaN,"),
           json.dumps(RIDE | {"tpep_pickup_datetime": 1699573807}), json.dumps(RIDE | {"DOLocationID": "9"})]
    valid, quarantine = codecs.split_valid_rides(_messages(spark, [f"  {ride}\n", *bad], "rides_json"))
    assert [r["offset"] for r in valid.collect()] == [0]
    assert sorted(r["raw_value"] or "" for r in quarantine.collect()) == sorted(b or "" for b in bad)


def test_mistyped_json_fields_are_null(spark):
    typed = {"VendorID": "6", "total_amount": 51.4, "extra": 2, "passenger_count": 4, "payment_type": "3"}
    wrong = {"VendorID": 6, "total_amount": "51.4", "extra": [2], "passenger_count": 4.5, "payment_type": {"a": 1}}
    rows = [json.dumps(RIDE | fields) for fields in (typed, wrong)]
    first, second = codecs.split_valid_rides(_messages(spark, rows, "rides_json"))[0].orderBy("offset").collect()
    assert [str(first[name]) for name in typed] == ["6", "51.40", "2.00", "4", "3"]
    assert [second[name] for name in typed] == [None] * 5


def test_json_is_parsed_once(spark):
    valid, _ = codecs.split_valid_rides(_messages(spark, [json.dumps(RIDE)], "rides_json"))
    lines = [line for line in plan_of(valid).splitlines() if "parseJson" in line]
    assert lines and all(line.count("parseJson") == 1 and "explode(" in line for line in lines)


def test_json_publish_round_trip(spark):
    from fareline.schemas import YELLOW
    row = [6, dt.datetime(2023, 11, 9, 23, 50), dt.datetime(2023, 11, 10, 0, 4), None, 12.75, 99.0, "Y",
           7, 9, 3, 40.5, 1.0, 0.25, 6.4, 3.25, 0.0, 51.4, None]
    y = spark.createDataFrame([row], YELLOW)
    msg = y.select(F.lit("rides_json").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                   F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
                   codecs.ride_json_value(y).cast("binary").alias("value"))
    back = codecs.split_valid_rides(msg)[0].first()
    assert back["VendorID"] == "6" and back["passenger_count"] is None and back["RatecodeID"] == 99
    assert back["tpep_pickup_datetime"] == row[1]
    assert float(back["total_amount"]) == 51.4 and back["payment_type"] == "3"


def test_route_boundary(spark):
    from decimal import Decimal
    df = spark.createDataFrame([("t", 0, 1, Decimal("39.99")), ("t", 0, 2, Decimal("40.00")), ("t", 0, 3, None)],
                               "topic string, partition int, offset long, total_amount decimal(18,2)")
    got = {r["offset"]: r["route"] for r in route_by_amount(df).collect()}
    assert got == {1: "low", 2: "high"}


def test_python_helpers_match_builtins(spark):
    from fareline.functions.trips import duration
    from fareline.functions.udf import apply_row, apply_scalar

    def code(b):
        # Plain-Python twin of base_id, for the test.
        try:
            n = int(b[1:].strip())
        except ValueError:
            return None
        prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
        return prefix + "%03x" % n

    df = spark.createDataFrame([("B0288",), ("B00021",), ("B00001",), ("Bxyz",), (None,)], "b string")
    got = df.select(apply_scalar(F.col("b"), code, "string").alias("u"), base_id(F.col("b")).alias("v"))
    assert all(r["u"] == r["v"] for r in got.collect())

    t = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 1, 30))], "a timestamp, b timestamp")
    hours = apply_row([F.col("a"), F.col("b")], lambda r: (r[1] - r[0]).total_seconds() / 3600, "double")
    row = t.select(hours.alias("u"), duration(F.col("a"), F.col("b"), "hours").alias("v")).first()
    assert row["u"] == row["v"] == 1.5


def test_blocked_words_law(spark, small_dir):
    from fareline.plans.text import drop_blocked_words, word_count
    from fareline.sources.tables import read_table
    posts = read_table(spark, small_dir, "posts")
    counts, seen = drop_blocked_words(posts, ["the", "and", "late"])
    kept = counts.agg(F.sum("count")).first()[0]
    total = word_count(posts).agg(F.sum("count")).first()[0]
    assert seen.get["removed"] + kept == total
    assert counts.where(F.col("word").isin("the", "and", "late")).count() == 0


def test_day_range_is_whole_days(spark):
    from fareline.functions.trips import day_range
    rows = [(dt.datetime(2019, 6, 1, 0, 0, 0),), (dt.datetime(2019, 6, 30, 23, 59, 59),),
            (dt.datetime(2019, 7, 1, 0, 0, 0),), (dt.datetime(2019, 5, 31, 23, 59, 59),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.where(day_range(F.col("t"), "2019-06-01", "2019-06-30")).collect()]
    assert got == [dt.datetime(2019, 6, 1, 0, 0, 0), dt.datetime(2019, 6, 30, 23, 59, 59)]


def test_uneven_sliding_windows(spark):
    from fareline.streaming.windows import sliding_rows
    base = dt.datetime(2024, 3, 4, 0, 0, 0)
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in (0, 1, 2, 3, 5)], "ts timestamp")
    per_row = {r["ts"]: r["n"] for r in sliding_rows(df, "ts", "6 seconds", "4 seconds")
               .groupBy("ts").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Windows start every 4 s and last 6 s: [-4, 2) and [0, 6) overlap for seconds 0 and 1.
    assert [per_row[base + dt.timedelta(seconds=s)] for s in (0, 1, 2, 3, 5)] == [2, 2, 1, 1, 2]


def test_only_orders_of_good_customers_stay(spark):
    """Customers flagged bad, flagged null or without a flag lose their orders."""
    from fareline import schemas
    from fareline.plans.orders import orders_of_good_traders
    orders = spark.createDataFrame([("t", 501, 40, 1, 1.0, "buy"), ("t", 502, 41, 1, 1.0, "buy"), ("t", 503, 42, 2, 1.0, "sell"),
                                    ("t", 504, 43, 1, 1.0, "buy"), ("t", 505, 40, 3, 1.0, "sell")], schemas.TRADE_ORDERS)
    flags = spark.createDataFrame([(40, True), (41, False), (42, None), (99, True)], schemas.TRADER_FLAGS)
    assert sorted(r["oId"] for r in orders_of_good_traders(orders, flags).collect()) == [501, 505]


def test_avro_schemas_describe_the_ride_fields():
    from fareline.sources import avro
    key = json.loads(avro.RIDE_KEY_SCHEMA)
    value = json.loads(avro.RIDE_VALUE_SCHEMA)
    assert key["type"] == value["type"] == "record"
    assert [f["name"] for f in key["fields"]] == ["vendor_id"]
    assert [f["name"] for f in value["fields"]] == ["vendor_id", "passenger_count", "trip_distance",
                                                    "payment_type", "total_amount"]


def test_windowed_count_join_variants(spark):
    from fareline.streaming.windows import windowed_counts_joined
    base = dt.datetime(2024, 3, 4, 0, 0, 0)
    # Made-up retweets at 1 s and mentions at 1 s and 15 s for user 1; a lone mention for user 2.
    a = spark.createDataFrame([(1, base + dt.timedelta(seconds=1))], "userA long, timestamp timestamp")
    b = spark.createDataFrame([(1, base + dt.timedelta(seconds=1)), (1, base + dt.timedelta(seconds=15)),
                               (2, base + dt.timedelta(seconds=2))], "userA long, timestamp timestamp")

    def run(how):
        out = windowed_counts_joined(a, b, "timestamp", "userA", "4 seconds", "20 seconds", "4 seconds",
                                     "rt_count", "mt_count", how)
        return sorted((int((r["window_end"] - base).total_seconds()), r["userA"], r["rt_count"], r["mt_count"])
                      for r in out.collect())

    inner = run("inner")
    assert inner == [(4, 1, 1, 1)]
    assert set(inner) <= set(run("left")) and set(inner) <= set(run("right"))
    assert all(r[2] is not None for r in run("left")) and all(r[3] is not None for r in run("right"))
    full = run("full")
    assert set(run("left")) | set(run("right")) == set(full)
    assert (4, 2, None, 1) in full and (20, 1, None, 2) in full


def test_global_windowed_reduction(spark):
    from fareline.streaming.windows import windowed_agg
    base = dt.datetime(2024, 3, 4, 0, 0, 0)
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s), v) for s, v in [(0, 1), (5, 2), (12, 4)]],
                               "ts timestamp, v long")
    out = windowed_agg(df, "ts", "30 seconds", "10 seconds", (), F.sum("v").alias("total"))
    got = sorted((int((r["window_start"] - base).total_seconds()), r["total"]) for r in out.collect())
    assert got == [(-20, 3), (-10, 7), (0, 7), (10, 4)]
