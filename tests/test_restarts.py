"""Stream jobs that stop and start again count every input once."""

from __future__ import annotations

import datetime as dt
import json

from fareline import schemas
from fareline.jobs import streams
from fareline.plans.logs import visitor_sessions

T0 = dt.datetime(2024, 5, 6, 8, 0)


def _message(offset, minute, origin, target):
    # A made-up ride of ten minutes.
    start = T0 + dt.timedelta(minutes=minute)
    end = start + dt.timedelta(minutes=10)
    ride = {"tpep_pickup_datetime": start.isoformat(), "tpep_dropoff_datetime": end.isoformat(),
            "PULocationID": origin, "DOLocationID": target}
    return ("rides_json", 0, offset, end, None, json.dumps(ride).encode())


def test_redelivered_rides_count_once_across_a_restart(spark, tmp_out):
    landings = [[_message(0, 0, 1, 2), _message(1, 0, 1, 2), _message(2, 6, 2, 1)],
                [_message(3, 0, 1, 2), _message(4, 14, 1, 1)]]
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, schemas.RIDE_MESSAGES).write.parquet(f"{tmp_out}/in/part-{i}")
        msgs = spark.readStream.schema(schemas.RIDE_MESSAGES).parquet(f"{tmp_out}/in/part-*/*.parquet")
        flows = streams.flow_balance(spark, msgs, f"{tmp_out}/out", f"{tmp_out}/checkpoint")
    got = sorted((r.window_start, r.locationid, r.departures, r.arrivals, r.net) for r in flows.collect())
    later = T0 + dt.timedelta(minutes=15)
    assert got == [(T0, 1, 2, 0, -2), (T0, 2, 1, 1, 0), (later, 1, 0, 2, 2)]


def test_log_monitor_stores_traffic_beside_the_counts(spark, tmp_out):
    # Made-up access-log lines.
    line = '10.0.0.{} - - [06/May/2024:08:00:0{} +0000] "GET /a HTTP/1.1" {} {}'
    landings = [[line.format(1, 0, 200, 5), "not a log line"], [line.format(1, 1, 200, "-"), line.format(2, 1, 404, 7)]]
    for i, rows in enumerate(landings):
        spark.createDataFrame([(r,) for r in rows], "value string").write.text(f"{tmp_out}/in/part-{i}")
        counts = streams.monitor_access_logs(spark, f"{tmp_out}/in/part-*/*.txt", f"{tmp_out}/out", f"{tmp_out}/checkpoint")
    assert sorted(map(tuple, counts.collect())) == [(200, 2), (404, 1)]
    traffic = spark.read.parquet(f"{tmp_out}/out/addresses").groupBy("ip").sum("requests", "bytes")
    assert sorted(map(tuple, traffic.collect())) == [("10.0.0.1", 2, 5), ("10.0.0.2", 1, 7)]
    windows = spark.read.json(f"{tmp_out}/out/windows").groupBy("ip", "window_start").sum("requests")
    assert sum(r[2] for r in windows.where("ip = '10.0.0.1'").collect()) >= 2


def test_a_visit_ends_after_exactly_the_gap(spark):
    at = [T0 + dt.timedelta(seconds=s) for s in (0, 1799, 1799, 3598, 5398)]
    rows = [("a", t, "/x" if i % 2 else "/y", None if i == 4 else i) for i, t in enumerate(at)] + [("a", None, "/z", 1)]
    parsed = spark.createDataFrame(rows, "ip string, date_time timestamp, endpoint string, content_size long")
    got = sorted((r.session_start, r.session_end, r.requests, r.pages, r.bytes) for r in visitor_sessions(parsed).collect())
    assert got == [(at[0], at[3], 4, 2, 6), (at[4], at[4], 1, 1, 0)]
