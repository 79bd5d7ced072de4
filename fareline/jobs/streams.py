"""Message and stream jobs: codecs, publishing, running counts, windows, joins, state.

Jobs named as streaming jobs read their input table as a file stream and
run it to the end of the available input (``availableNow``) with a
checkpoint, into sinks under a fresh work folder; the same code runs
unchanged on an endless source with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import codecs
from fareline.functions.text import hashtags, normalized_words
from fareline.functions.logs import parse_access_logs as parse_logs
from fareline.jobs.events import (SLIDING_BYTES_BY_IP_SQL, SLIDING_LOG_COUNT_SQL, TRENDING_TAGS_SQL,
                                  WATCH_LIST_COUNTS_SQL, watched_interactions)
from fareline.jobs.sql_text import (RIDE_CSV_SQL, RIDE_JSON_PARSED_SQL, VALID_RIDES_SQL,
                                    normalized_words_sql, window_sql)
from fareline import schemas
from fareline.operators.ranking import top_k_per_group
from fareline.operators.sql import sql_over
from fareline.plans.orders import signed_quantity
from fareline.session import run_dir
from fareline.sources.tables import read_table, read_table_stream, stream_path, table_path
from fareline.streaming import idle, joins, rides, sinks, state
from fareline.streaming.batches import (AddressTraffic, LocationFlows, LogSummaries, MessageSummaries,
                                        RefreshedLookupJoin, UnionStatic)
from fareline.streaming.sources import file_stream, message_stream
from fareline.streaming.windows import flatten_window


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


# --- codecs --------------------------------------------------------------------

def decode_ride_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-space ride messages decoded into typed rows."""
    return rides.csv_rides(_t(spark, data_dir, "ride_messages"))


DECODE_RIDE_CSV_SQL = f"SELECT * FROM {RIDE_CSV_SQL}"


def decode_ride_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON ride messages as typed rows; the rest is written to a quarantine.

    Messages are parsed once: every decoded message is written in one pass,
    split into ``is_valid`` folders (the raw value kept only for the
    quarantine), and the valid folder is read back.
    """
    msgs = rides.topic(_t(spark, data_dir, "ride_messages"), rides.RIDES_JSON)
    decoded = codecs.decode_ride_json(msgs, keep_raw=True)
    out = run_dir(spark, "decoded_ride_json")
    (decoded.withColumn("raw_value", F.when(~F.col("is_valid"), F.col("raw_value")))
            .write.partitionBy("is_valid").parquet(out))
    valid = spark.read.parquet(f"{out}/is_valid=true")
    return valid.select(*codecs.MESSAGE_ID, *codecs.RIDE_JSON_COLUMNS)


DECODE_RIDE_JSON_SQL = f"""SELECT topic, "partition", "offset", VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
  fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM {VALID_RIDES_SQL}"""


def publish_rides_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips as comma-space messages keyed by vendor, written as message files."""
    y = _t(spark, data_dir, "yellow_trips")
    msgs = y.select(F.col("VendorID").cast("string").alias("key"),
                    codecs.ride_csv_value(F.col("VendorID"), F.col("tpep_pickup_datetime"),
                                          F.col("tpep_dropoff_datetime"), F.col("passenger_count"),
                                          F.col("trip_distance"), F.col("payment_type"),
                                          F.col("total_amount")).alias("value"))
    out = run_dir(spark, "rides_csv_messages")
    msgs.write.parquet(out)
    return spark.read.parquet(out)


def publish_rides_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips as JSON messages keyed by drop-off location, written as message files."""
    y = _t(spark, data_dir, "yellow_trips")
    msgs = y.select(F.col("DOLocationID").cast("string").alias("key"),
                    codecs.ride_json_value(y).alias("value"))
    out = run_dir(spark, "rides_json_messages")
    msgs.write.parquet(out)
    return spark.read.parquet(out)


def route_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rides routed to a high or low output by total amount (two folders)."""
    routed = rides.route_by_amount(rides.valid_json_rides(_t(spark, data_dir, "ride_messages")))
    out = run_dir(spark, "routed_rides")
    routed.write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select(*codecs.MESSAGE_ID, "total_amount", "route")


ROUTE_BY_AMOUNT_SQL = f"""SELECT topic, "partition", "offset", total_amount,
  CASE WHEN total_amount >= 40 THEN 'high' ELSE 'low' END AS route
FROM {VALID_RIDES_SQL} WHERE total_amount IS NOT NULL"""


# --- running counts ----------------------------------------------------------------

def rides_per_dropoff_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming all-time count of ride messages per key, published as running totals."""
    out, ck = _dirs(spark, "rides_per_dropoff_location")
    counts = rides.count_by_key(read_table_stream(spark, data_dir, "ride_messages"))
    published = counts.select("key", F.col("count").cast("string").alias("value"), "count")
    sinks.run_changelog(published, out, ck)
    return sinks.latest(spark, out, ["key"]).select("key", "count")


RIDES_PER_DROPOFF_LOCATION_SQL = f"""SELECT key, count(*) AS count FROM {RIDE_JSON_PARSED_SQL}
WHERE key IS NOT NULL AND is_obj GROUP BY 1"""


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ride message, the number of messages of its key seen so far."""
    keyed = rides.keyed_json_messages(_t(spark, data_dir, "ride_messages"))
    return state.count_changelog_batch(keyed)


COUNT_CHANGELOG_SQL = f"""SELECT topic, "partition", "offset", key,
  count(*) OVER (PARTITION BY key ORDER BY "partition", "offset" ROWS UNBOUNDED PRECEDING) AS count
FROM {RIDE_JSON_PARSED_SQL} WHERE key IS NOT NULL AND is_obj"""


def vendor_trip_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming all-time count of valid JSON rides per vendor."""
    out, ck = _dirs(spark, "vendor_trip_running_counts")
    counts = rides.trips_by_vendor(rides.valid_json_rides(read_table_stream(spark, data_dir, "ride_messages")))
    sinks.run_changelog(counts, out, ck)
    return sinks.latest(spark, out, ["VendorID"])


VENDOR_TRIP_RUNNING_COUNTS_SQL = f"SELECT VendorID, count(*) AS trips FROM {VALID_RIDES_SQL} GROUP BY 1"


def tumbling_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming rides per vendor per one-minute window, state kept one hour."""
    out, ck = _dirs(spark, "tumbling_vendor_counts")
    valid = rides.valid_json_rides(read_table_stream(spark, data_dir, "ride_messages"))
    sinks.run_append(rides.tumbling_vendor_counts(valid), out, ck)
    return sinks.final_windows(spark, out, ck, ["VendorID"], "count")


TUMBLING_VENDOR_COUNTS_SQL = f"""SELECT window_start, window_end, VendorID, count(*) AS count
FROM {window_sql(VALID_RIDES_SQL, '"timestamp"', 60, 60)} GROUP BY 1, 2, 3"""


def ride_csv_stream_counts(spark: SparkSession, data_dir: str, lateness: str | None = None) -> DataFrame:
    """Streaming comma-space rides per vendor per 10-minute window sliding by 5.

    One source feeds two queries: windowed counts, published as keyed
    messages carrying their window bounds, and all-time counts per vendor.
    ``lateness`` bounds the window state (rides later than that are dropped);
    by default every ride counts.
    """
    base = run_dir(spark, "ride_csv_stream_counts")
    decoded = rides.csv_rides(read_table_stream(spark, data_dir, "ride_messages"))
    windowed = rides.sliding_vendor_counts(decoded, watermark=lateness)
    published = rides.with_count_message(windowed, "vendor_id")
    # Two sinks fed by one source run side by side, each with its own
    # checkpoint, output mode and progress.
    windowed_query = sinks.run_changelog(published, f"{base}/windowed", f"{base}/windowed_checkpoint",
                                         wait=False)
    totals_query = sinks.run_changelog(rides.vendor_totals(decoded), f"{base}/totals",
                                       f"{base}/totals_checkpoint", wait=False)
    sinks.await_all([windowed_query, totals_query])
    result = sinks.latest(spark, f"{base}/windowed", ["window_start", "window_end", "vendor_id"])
    return result.select("window_start", "window_end", "vendor_id", "count")


RIDE_CSV_STREAM_COUNTS_SQL = f"""SELECT window_start, window_end, vendor_id, count(*) AS count
FROM {window_sql(f"(SELECT * FROM {RIDE_CSV_SQL} WHERE tpep_pickup_datetime IS NOT NULL)",
                 'tpep_pickup_datetime', 600, 300)}
GROUP BY 1, 2, 3"""


def arrived_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving decoded rides to a table, then count distinct vendors in it with SQL.

    Exact distinct counts are not available on a stream, so the stream only
    appends; the count is an ordinary batch query over what has arrived.
    """
    out, ck = _dirs(spark, "arrived_rides")
    sinks.run_append(rides.csv_rides(read_table_stream(spark, data_dir, "ride_messages")), out, ck)
    return sql_over(spark, {"arrived_rides": spark.read.parquet(out)},
                    "SELECT count(DISTINCT vendor_id) AS vendors FROM arrived_rides")


ARRIVED_DISTINCT_VENDORS_SQL = f"SELECT count(DISTINCT vendor_id) AS vendors FROM {RIDE_CSV_SQL}"


# --- joins and delivery ----------------------------------------------------------------

def match_dropoff_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups paired with rides that ended at their location shortly before or after."""
    msgs = _t(spark, data_dir, "ride_messages")
    matches = joins.match_batch(rides.valid_json_rides(msgs), rides.pickups(msgs))
    out = run_dir(spark, "dropoff_pickup_matches")
    (matches.select(F.col("PULocationID").cast("string").alias("key"),
                    F.to_json(F.struct(*joins.MATCH_COLUMNS),
                              {"timestampFormat": codecs.JSON_TIMESTAMP_FORMAT}).alias("value"),
                    *joins.MATCH_COLUMNS)
            .write.parquet(out))
    return spark.read.parquet(out).select(*joins.MATCH_COLUMNS)


MATCH_DROPOFF_PICKUP_SQL = f"""WITH r AS {VALID_RIDES_SQL},
p AS (SELECT "partition", "offset", "timestamp",
             CASE WHEN json_type(v, '$.PULocationID') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(v, '$.PULocationID') AS BIGINT) END AS PULocationID,
             CASE WHEN json_type(v, '$.tpep_pickup_datetime') = 'VARCHAR'
                  THEN CAST(try_strptime(json_extract_string(v, '$.tpep_pickup_datetime'), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMPTZ) END AS pickupTime
      FROM (SELECT *, CASE WHEN json_valid(try(decode(value)))
                           THEN CASE WHEN json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END
                      END AS v
            FROM ride_messages WHERE topic = 'pickup_locations'))
SELECT r."partition" AS ride_partition, r."offset" AS ride_offset, p."partition" AS pickup_partition,
       p."offset" AS pickup_offset, r.VendorID, p.PULocationID, p.pickupTime,
       r.tpep_dropoff_datetime AS lastDropoffTime
FROM r JOIN p ON r.key = CAST(p.PULocationID AS VARCHAR)
 AND p."timestamp" BETWEEN r."timestamp" - INTERVAL 20 MINUTE AND r."timestamp" + INTERVAL 20 MINUTE
 AND abs(epoch_us(p.pickupTime) - epoch_us(r.tpep_dropoff_datetime)) < 660000000
WHERE p.PULocationID IS NOT NULL AND p.pickupTime IS NOT NULL"""


def deliver_rides_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each micro-batch of valid rides to a sink, idempotently per batch id."""
    out, ck = _dirs(spark, "delivered_rides")
    valid = rides.delivery_rows(rides.valid_json_rides(read_table_stream(spark, data_dir, "ride_messages")))
    sinks.run_changelog(valid, out, ck, mode="append")
    return sinks.all_batches(spark, out).drop("batch_id")


DELIVER_RIDES_IDEMPOTENT_SQL = f"""SELECT topic, "partition", "offset", VendorID, tpep_pickup_datetime,
  tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount FROM {VALID_RIDES_SQL}"""


# --- custom state ------------------------------------------------------------------

def trader_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming running net quantity per customer, state dropped at zero; live positions."""
    out, ck = _dirs(spark, "trader_net_positions")
    signed = signed_quantity(read_table_stream(spark, data_dir, "trade_orders"))
    sinks.run_changelog(state.net_positions(signed), out, ck)
    return state.live_positions(sinks.latest(spark, out, ["cId"]))


TRADER_NET_POSITIONS_SQL = """SELECT cId, sum(CASE buy WHEN 'buy' THEN qty ELSE -qty END) AS net
FROM trade_orders WHERE buy IN ('buy', 'sell') GROUP BY 1 HAVING net <> 0"""


def watch_open_positions(spark: SparkSession, stream: DataFrame, rows: DataFrame, out: str, checkpoint: str,
                         idle_hours: int = 24) -> DataFrame:
    """Report idle open positions of the order stream so far; ``rows`` is what has arrived."""
    sinks.run_append(idle.idle_positions(idle.orders(stream), idle_hours), out, checkpoint)
    latest = idle.orders(rows).agg(F.coalesce(F.max(F.unix_millis("at")), F.lit(0))).first()[0]
    return idle.with_latest_spells(spark, out, checkpoint, latest, idle_hours)


def idle_open_positions(spark: SparkSession, data_dir: str, idle_hours: int = 24) -> DataFrame:
    """Traders who left a position open and didn't trade for longer than the idle time."""
    return watch_open_positions(spark, read_table_stream(spark, data_dir, "trade_orders"),
                                read_table(spark, data_dir, "trade_orders"),
                                *_dirs(spark, "idle_open_positions"), idle_hours)


IDLE_OPEN_POSITIONS_SQL = """WITH o AS (
  SELECT cId, try_strptime(time, '%-m/%-d/%Y %-H:%M:%S') AS moment,
         sum(coalesce(CASE buy WHEN 'buy' THEN qty ELSE -qty END, 0)) AS quantity
  FROM trade_orders WHERE buy IN ('buy', 'sell') AND cId IS NOT NULL GROUP BY 1, 2),
p AS (SELECT cId, moment, sum(quantity) OVER (PARTITION BY cId ORDER BY moment) AS net,
             lead(moment) OVER (PARTITION BY cId ORDER BY moment) AS following, max(moment) OVER () AS latest
      FROM o WHERE moment IS NOT NULL)
SELECT cId, moment AS idle_since, CAST(net AS BIGINT) AS net FROM p
WHERE net <> 0 AND coalesce(following, latest) - moment > INTERVAL 24 HOUR"""


# --- posts and interactions ------------------------------------------------------------

def watermarked_word_count(spark: SparkSession, data_dir: str, size: str = "50 seconds",
                           slide: str = "30 seconds", lateness: str = "5 seconds") -> DataFrame:
    """Streaming word counts per sliding window, each window emitted once it closes."""
    out, ck = _dirs(spark, "watermarked_word_count")
    posts = read_table_stream(spark, data_dir, "posts").where(F.col("text").isNotNull())
    words = posts.select("posted_at", F.explode(normalized_words(F.col("text"))).alias("word"))
    counts = (words.withWatermark("posted_at", lateness)
                   .groupBy(F.window("posted_at", size, slide).alias("window"), "word")
                   .agg(F.count(F.lit(1)).alias("count")))
    sinks.run_append(flatten_window(counts), out, ck)
    return sinks.final_windows(spark, out, ck, ["word"], "count")


WATERMARKED_WORD_COUNT_SQL = f"""WITH w AS (
  SELECT posted_at, unnest({normalized_words_sql('text')}) AS word FROM posts WHERE text IS NOT NULL)
SELECT window_start, window_end, word, count(*) AS count
FROM {window_sql('w', 'posted_at', 50, 30)} GROUP BY 1, 2, 3"""


def approx_active_users_per_hour(spark: SparkSession, data_dir: str, log_registers: int = 14,
                                 lateness: str | None = None) -> DataFrame:
    """Streaming approximate distinct active users per hour (HyperLogLog sketch).

    2^14 registers keep busy hours within about 1% of the exact count.  A
    sketch starts as a short list of hashes, so quiet hours take little state.  With ``lateness`` (for example ``"2 hours"``) the
    state of hours older than that behind the newest event is dropped;
    without it every hour stays updatable and every row counts.
    """
    out, ck = _dirs(spark, "approx_active_users_per_hour")
    inter = read_table_stream(spark, data_dir, "interactions")
    if lateness:
        inter = inter.withWatermark("timestamp", lateness)
    counts = inter.groupBy(F.window("timestamp", "1 hour").alias("window")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userA", log_registers)).alias("active_users"))
    sinks.run_changelog(flatten_window(counts), out, ck)
    return sinks.latest(spark, out, ["window_start", "window_end"])


# --- per-batch jobs and landing folders -----------------------------------------------

def _run_batches(stream: DataFrame, handler, checkpoint: str):
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def join_current_flags(spark: SparkSession, orders: str, flags: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders from files landing in ``orders``, each batch joined to the flag file as it then is."""
    stream = file_stream(spark, orders, schemas.TRADE_ORDERS, max_files_per_trigger=max_files_per_trigger)
    _run_batches(stream, RefreshedLookupJoin(flags, schemas.TRADER_FLAGS, out), checkpoint)
    return spark.read.parquet(out)


def stream_join_refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed orders joined, batch by batch, to the current trader-flag file."""
    return join_current_flags(spark, stream_path(data_dir, "trade_orders"), table_path(data_dir, "trader_flags"),
                              *_dirs(spark, "orders_with_flags"))


def stream_union_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch of interactions plus the watch-list users as static rows."""
    out, ck = _dirs(spark, "interactions_with_watch_list")
    cols = ["userA", "userB", "timestamp", "interaction"]
    static = (_t(spark, data_dir, "watch_list").distinct()
              .select(F.col("userA").try_cast("bigint").alias("userA"),
                      F.lit(None).cast("bigint").alias("userB"),
                      F.lit(None).cast("timestamp").alias("timestamp"),
                      F.lit("WATCH").alias("interaction"))
              .where(F.col("userA").isNotNull()))
    inter = read_table_stream(spark, data_dir, "interactions").select(*cols)
    _run_batches(inter, UnionStatic(static, out), ck)
    return spark.read.parquet(out)


def summarize_batches(spark: SparkSession, messages: str, lines: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Summaries of every micro-batch of ride messages and of access-log lines.

    ``summary`` says which of the two a row is about; the columns of the other are null.
    """
    feeds = {"messages": (messages, schemas.RIDE_MESSAGES, MessageSummaries),
             "log_lines": (lines, schemas.LOG_LINES, LogSummaries)}
    stored = []
    for name, (source, schema, handler) in feeds.items():
        stream = file_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
        _run_batches(stream, handler(f"{out}/{name}"), f"{out}/{name}_checkpoint")
        stored.append(spark.read.parquet(f"{out}/{name}").withColumn("summary", F.lit(name)))
    return stored[0].unionByName(stored[1], allowMissingColumns=True)


def per_batch_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch message counts, newest times and top keys, and log traffic per address."""
    return summarize_batches(spark, stream_path(data_dir, "ride_messages"), stream_path(data_dir, "log_lines"),
                             run_dir(spark, "per_batch_summaries"))


def running_vendor_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1) -> DataFrame:
    """Running valid-ride counts per vendor over message files landing in ``source``.

    Each call processes the files that arrived since the last one and stops;
    state and offsets live in ``checkpoint``, so a stop and restart neither
    loses nor double-counts a message.
    """
    msgs = message_stream(spark, source, max_files_per_trigger)
    sinks.run_changelog(rides.trips_by_vendor(rides.valid_json_rides(msgs)), out, checkpoint)
    return sinks.latest(spark, out, ["VendorID"])


def archive_rides(spark: SparkSession, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode comma-space rides from newly landed message files into date partitions.

    Files are read with a declared schema; output is appended as Parquet
    partitioned by pickup date (a null date gets its own partition).  The
    file sink's log and the checkpoint make each file count exactly once,
    also across restarts.
    """
    decoded = rides.csv_rides(message_stream(spark, source, max_files_per_trigger))
    dated = decoded.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
    sinks.run_append(dated, out, checkpoint, partition_by=["pickup_date"])
    return spark.read.parquet(out)


def flow_balance(spark: SparkSession, msgs: DataFrame, out: str, checkpoint: str,
                 size: str = "15 minutes") -> DataFrame:
    """Vehicles gained or lost per location and window over a stream of ride messages.

    Only the digests of recent rides are kept as state, to count redelivered
    rides once.  Each batch stores its own counts, which are summed here; a
    batch run again after a failure replaces them.
    """
    _run_batches(rides.unique_rides(msgs), LocationFlows(out, size), checkpoint)
    totals = spark.read.parquet(out).groupBy("window_start", "window_end", "locationid").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    return totals.withColumn("net", F.col("arrivals") - F.col("departures"))


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming vehicles each location gains or loses per quarter hour."""
    out, ck = _dirs(spark, "zone_flow_balance")
    return flow_balance(spark, read_table_stream(spark, data_dir, "ride_messages"), out, ck)


ZONE_FLOW_BALANCE_SQL = f"""WITH r AS (
  SELECT DISTINCT m.key, m.value, v.PULocationID, v.DOLocationID, v.tpep_pickup_datetime, v.tpep_dropoff_datetime
  FROM {VALID_RIDES_SQL} v JOIN (SELECT DISTINCT topic, "partition", "offset", key, value FROM ride_messages) m
    ON m.topic = v.topic AND m."partition" = v."partition" AND m."offset" = v."offset"),
e AS (SELECT PULocationID AS locationid, tpep_pickup_datetime AS moment, 1 AS d, 0 AS a FROM r
      UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 0, 1 FROM r)
SELECT time_bucket(INTERVAL 15 MINUTE, moment, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
  time_bucket(INTERVAL 15 MINUTE, moment, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 15 MINUTE AS window_end,
  locationid, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
  CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM e GROUP BY 1, 2, 3"""


def monitor_access_logs(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Running count per response code over log files landing in ``source``.

    Each call reads the files that arrived since the last one.  Beside the
    counts it stores each batch's traffic per address (``addresses``) and
    requests per address and window (``windows``), whose rows add up.
    """
    lines = parse_logs(spark.readStream.text(source), keep=())
    by_code = lines.groupBy("response_code").agg(F.count(F.lit(1)).alias("requests"))
    sinks.run_changelog(by_code, f"{out}/codes", f"{checkpoint}/codes")
    _run_batches(lines, AddressTraffic(out), f"{checkpoint}/traffic")
    return sinks.latest(spark, f"{out}/codes", ["response_code"])


# The streamed ranking equals the batch one.
TRENDING_TAGS_STREAM_SQL = TRENDING_TAGS_SQL


def trending_tags_stream(spark: SparkSession, data_dir: str, size: str = "20 seconds",
                         slide: str = "10 seconds", k: int = 10,
                         lateness: str = "5 seconds") -> DataFrame:
    """Streaming hashtag counts per sliding window, ranked per window over the sink.

    A stream cannot rank, so the stream only counts tags per window (append
    mode behind a watermark); the top ``k`` per window is a batch query over
    the windows written so far, plus those still open at end of input.
    """
    out, ck = _dirs(spark, "trending_tags_stream")
    posts = read_table_stream(spark, data_dir, "posts").where(F.col("text").isNotNull())
    tags = posts.select("posted_at", F.explode(hashtags(F.col("text"))).alias("tag"))
    counts = (tags.withWatermark("posted_at", lateness)
                  .groupBy(F.window("posted_at", size, slide).alias("window"), "tag")
                  .agg(F.count(F.lit(1)).alias("count")))
    sinks.run_append(flatten_window(counts), out, ck)
    windows = sinks.final_windows(spark, out, ck, ["tag"], "count")
    ranked = top_k_per_group(windows, ["window_start", "window_end"], [F.desc("count"), F.asc("tag")], k)
    return ranked.select("window_start", "window_end", "rank", "tag", "count")


def sliding_bytes_by_ip_stream(spark: SparkSession, data_dir: str, size: str = "6 seconds",
                               slide: str = "4 seconds", lateness: str = "10 seconds") -> DataFrame:
    """Streaming requests and bytes per client address per sliding window of receipt time.

    Lines are parsed as they arrive; each window is written once the
    watermark passes it, and windows still open at end of input are added
    from the state store.
    """
    lines = read_table_stream(spark, data_dir, "log_lines").withWatermark("received_at", lateness)
    parsed = parse_logs(lines, keep=("received_at",))
    counts = (parsed.groupBy(F.window("received_at", size, slide).alias("window"), "ip")
                    .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes")))
    out, ck = _dirs(spark, "sliding_bytes_by_ip_stream")
    sinks.run_append(flatten_window(counts), out, ck)
    windows = sinks.final_windows(spark, out, ck, ["ip"], ["requests", "bytes"],
                                  state_fields={"requests": "count", "bytes": "sum"})
    return windows.withColumn("bytes", F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint"))


# The streamed windows equal the batch ones.
SLIDING_BYTES_BY_IP_STREAM_SQL = SLIDING_BYTES_BY_IP_SQL


def sliding_log_count_stream(spark: SparkSession, data_dir: str, size: str = "6 seconds",
                             slide: str = "4 seconds", lateness: str = "10 seconds") -> DataFrame:
    """Streaming access-log lines per sliding window of receipt time (countByWindow)."""
    lines = read_table_stream(spark, data_dir, "log_lines").withWatermark("received_at", lateness)
    counts = lines.groupBy(F.window("received_at", size, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("count"))
    out, ck = _dirs(spark, "sliding_log_count_stream")
    sinks.run_append(flatten_window(counts), out, ck)
    return sinks.final_windows(spark, out, ck, [], "count")


# The streamed windows equal the batch ones.
SLIDING_LOG_COUNT_STREAM_SQL = SLIDING_LOG_COUNT_SQL


def watch_list_counts_stream(spark: SparkSession, data_dir: str, size: str = "60 seconds",
                             slide: str = "10 seconds", lateness: str = "15 minutes") -> DataFrame:
    """Streaming interactions of watched users per user and sliding window.

    A stream-static semi-join against the watch list, then a watermarked
    sliding count; windows still open at end of input come from the state.
    """
    inter = read_table_stream(spark, data_dir, "interactions")
    kept = watched_interactions(inter, _t(spark, data_dir, "watch_list")).withWatermark("timestamp", lateness)
    counts = kept.groupBy(F.window("timestamp", size, slide).alias("window"), "userA").agg(
        F.count(F.lit(1)).alias("count"))
    out, ck = _dirs(spark, "watch_list_counts_stream")
    sinks.run_append(flatten_window(counts), out, ck)
    return sinks.final_windows(spark, out, ck, ["userA"], "count")


# The streamed windows equal the batch ones.
WATCH_LIST_COUNTS_STREAM_SQL = WATCH_LIST_COUNTS_SQL
