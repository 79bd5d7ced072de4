"""Jobs over posts, access logs, interactions and trading orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.logs import parse_access_logs as parse_logs
from fareline.functions.text import hashtags
from fareline.jobs.sql_text import (ACCESS_LOG_SQL, normalized_words_sql, split_words_sql,
                                    window_sql)
from fareline.ml.patterns import frequent_sets
from fareline.operators import graph
from fareline.operators.graph import link_rank
from fareline.operators.joins import maybe_broadcast
from fareline.operators.ranking import top_k_per_group
from fareline.plans import logs, orders, text
from fareline.session import run_dir
from fareline.sources.tables import read_table
from fareline.streaming import windows


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# --- posts -------------------------------------------------------------------

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each normalised word across all posts."""
    return text.word_count(_t(spark, data_dir, "posts"))


WORD_COUNT_SQL = f"""SELECT word, count(*) AS count FROM (
  SELECT unnest({normalized_words_sql('text')}) AS word FROM posts WHERE text IS NOT NULL)
GROUP BY 1"""


def top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent keywords longer than three characters."""
    return text.top_keywords(_t(spark, data_dir, "posts"), k)


TOP_KEYWORDS_SQL = rf"""WITH kw AS (
  SELECT regexp_replace(t, '^\p{{P}}+|\p{{P}}+$', '', 'g') AS keyword
  FROM (SELECT unnest({split_words_sql('lower(text)')}) AS t FROM posts WHERE text IS NOT NULL)),
c AS (SELECT keyword, count(*) AS count FROM kw WHERE length(keyword) > 3 GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword) AS INTEGER) AS rank,
                      keyword, count FROM c) WHERE rank <= 10"""


def sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact sum of squares of the integers found in post texts."""
    return text.sum_of_squares(_t(spark, data_dir, "posts"))


SUM_OF_SQUARES_SQL = f"""SELECT count(*) AS numbers,
  CAST(coalesce(sum(CAST(t AS HUGEINT) * CAST(t AS HUGEINT)), 0) AS BIGINT) AS sum_of_squares
FROM (SELECT unnest({split_words_sql('text')}) AS t FROM posts WHERE text IS NOT NULL)
WHERE regexp_full_match(t, '[+-]?[0-9]+')"""


def remainder_counts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Posts per remainder of the post id modulo ``n``."""
    return text.remainder_counts(_t(spark, data_dir, "posts"), "post_id", n)


REMAINDER_COUNTS_SQL = """SELECT CAST(((post_id % 10) + 10) % 10 AS INTEGER) AS remainder, count(*) AS count
FROM posts GROUP BY 1"""


def drop_blocked_words(spark: SparkSession, data_dir: str,
                       blocklist: list[str] = text.DEFAULT_BLOCKLIST) -> DataFrame:
    """Word counts of posts without blocked words; the removed-token count is stored too.

    Writing the counts fills the observed removed count in the same pass over
    the words; it is stored as a one-row ``removed`` table next to them.
    """
    counts, seen = text.drop_blocked_words(_t(spark, data_dir, "posts"), blocklist)
    out = run_dir(spark, "words_without_blocked")
    counts.write.parquet(f"{out}/counts")
    removed = seen.get.get("removed", 0)
    spark.createDataFrame([(removed,)], "removed bigint").write.parquet(f"{out}/removed")
    return spark.read.parquet(f"{out}/counts")


DROP_BLOCKED_WORDS_SQL = f"""SELECT word, count(*) AS count FROM (
  SELECT unnest({normalized_words_sql('text')}) AS word FROM posts WHERE text IS NOT NULL)
WHERE word NOT IN ('the', 'and', 'late') GROUP BY 1"""


def trending_tags(spark: SparkSession, data_dir: str, size: str = "20 seconds",
                  slide: str = "10 seconds", k: int = 10) -> DataFrame:
    """Top hashtags per sliding window of post time."""
    posts = _t(spark, data_dir, "posts").where(F.col("text").isNotNull())
    tags = posts.select("posted_at", F.explode(hashtags(F.col("text"))).alias("tag"))
    counts = windows.windowed_count(tags, "posted_at", size, slide, keys=("tag",))
    ranked = top_k_per_group(counts, ["window_start", "window_end"],
                             [F.desc("count"), F.asc("tag")], k)
    return ranked.select("window_start", "window_end", "rank", "tag", "count")


TRENDING_TAGS_SQL = f"""WITH tags AS (
  SELECT posted_at, t AS tag FROM (SELECT posted_at, unnest(list_transform({split_words_sql('text')}, lambda x: lower(x))) AS t
                                   FROM posts WHERE text IS NOT NULL) WHERE starts_with(t, '#')),
c AS (SELECT window_start, window_end, tag, count(*) AS count
      FROM {window_sql('tags', 'posted_at', 20, 10)} GROUP BY 1, 2, 3)
SELECT * FROM (SELECT window_start, window_end,
                      CAST(row_number() OVER (PARTITION BY window_start, window_end ORDER BY count DESC, tag) AS INTEGER) AS rank,
                      tag, count FROM c) WHERE rank <= 10"""


# --- access logs -------------------------------------------------------------

def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine typed fields per parseable access-log line."""
    return parse_logs(_t(spark, data_dir, "log_lines"))


PARSE_ACCESS_LOGS_SQL = f"""SELECT * EXCLUDE (received_at) FROM {ACCESS_LOG_SQL}"""


def traffic_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per client address."""
    return logs.traffic_by_ip(parse_logs(_t(spark, data_dir, "log_lines")))


TRAFFIC_BY_IP_SQL = f"""SELECT ip, count(*) AS requests, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes
FROM {ACCESS_LOG_SQL} GROUP BY 1"""


def visitor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each client address's requests grouped into visits."""
    return logs.visitor_sessions(parse_logs(_t(spark, data_dir, "log_lines")), gap_minutes)


VISITOR_SESSIONS_SQL = f"""WITH l AS (
  SELECT *, coalesce(epoch(date_time) - epoch(lag(date_time) OVER w) >= 1800, true) AS starts
  FROM {ACCESS_LOG_SQL} WHERE date_time IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY date_time, line_id)),
v AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY date_time, line_id ROWS UNBOUNDED PRECEDING) AS visit FROM l)
SELECT ip, min(date_time) AS session_start, max(date_time) AS session_end, count(*) AS requests,
  count(DISTINCT endpoint) AS pages, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes
FROM v GROUP BY ip, visit"""


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every user, from who retweets, mentions and answers whom."""
    ranks = link_rank(spark, _t(spark, data_dir, "interactions"), "userA", "userB")
    return ranks.withColumnRenamed("node", "user_id")


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each user's contacts are also in contact with each other."""
    return graph.contact_triangles(_t(spark, data_dir, "interactions"), "userA", "userB").withColumnRenamed(
        "node", "user_id")


CONTACT_TRIANGLES_SQL = """WITH e AS (SELECT DISTINCT least(userA, userB) AS a, greatest(userA, userB) AS b
                                      FROM interactions WHERE userA <> userB),
d AS (SELECT a AS u, b AS v FROM e UNION ALL SELECT b, a FROM e),
t AS (SELECT x.a, x.b, y.b AS c FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
n AS (SELECT u, count(*) AS triangles FROM (SELECT a AS u FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t)
      GROUP BY u),
k AS (SELECT u, count(*) AS contacts FROM d GROUP BY u)
SELECT u AS user_id, contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS cohesion
FROM k LEFT JOIN n USING (u)"""


def tags_used_together(spark: SparkSession, data_dir: str, one_in: int = 500) -> DataFrame:
    """Sets of hashtags found together in at least one tagged post in ``one_in``."""
    found = frequent_sets(_t(spark, data_dir, "posts").where("text is not null"), hashtags(F.col("text")), one_in)
    return found.select(F.array_join("items", " ").alias("tags"), F.size("items").alias("size"),
                        F.col("baskets").alias("posts"), "lift")


def sliding_log_count(spark: SparkSession, data_dir: str, size: str = "6 seconds",
                      slide: str = "4 seconds") -> DataFrame:
    """Access-log lines per sliding window of receipt time."""
    return windows.windowed_count(_t(spark, data_dir, "log_lines"), "received_at", size, slide)


SLIDING_LOG_COUNT_SQL = f"""SELECT window_start, window_end, count(*) AS count
FROM {window_sql('log_lines', 'received_at', 6, 4)} GROUP BY 1, 2"""


def sliding_bytes_by_ip(spark: SparkSession, data_dir: str, size: str = "6 seconds",
                        slide: str = "4 seconds") -> DataFrame:
    """Requests and bytes per client address per sliding window of receipt time."""
    parsed = parse_logs(_t(spark, data_dir, "log_lines"), keep=("received_at",))
    return windows.windowed_agg(
        parsed, "received_at", size, slide, ("ip",), F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("content_size"), F.lit(0)).cast("bigint").alias("bytes"))


SLIDING_BYTES_BY_IP_SQL = f"""SELECT window_start, window_end, ip, count(*) AS requests,
  CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes
FROM {window_sql(ACCESS_LOG_SQL, 'received_at', 6, 4)} GROUP BY 1, 2, 3"""


# --- interactions ------------------------------------------------------------

def largest_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicographically largest interaction record (nulls smallest)."""
    cols = ["userA", "userB", "timestamp", "interaction"]
    inter = _t(spark, data_dir, "interactions")
    return inter.agg(F.max(F.struct(*cols)).alias("m")).select(*[F.col(f"m.{c}").alias(c) for c in cols])


LARGEST_INTERACTION_SQL = """SELECT userA, userB, "timestamp", interaction FROM interactions
ORDER BY userA DESC NULLS LAST, userB DESC NULLS LAST, "timestamp" DESC NULLS LAST,
         interaction DESC NULLS LAST LIMIT 1"""


def mention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who mentioned whom: interactions of type exactly ``MT``."""
    inter = _t(spark, data_dir, "interactions")
    return inter.where(F.col("interaction") == "MT").select("userA", "userB", "timestamp")


MENTION_TARGETS_SQL = """SELECT userA, userB, "timestamp" FROM interactions WHERE interaction = 'MT'"""


def sliding_window_rows(spark: SparkSession, data_dir: str, size: str = "6 seconds",
                        slide: str = "4 seconds") -> DataFrame:
    """Each interaction once per sliding window containing it."""
    return windows.sliding_rows(_t(spark, data_dir, "interactions"), "timestamp", size, slide)


SLIDING_WINDOW_ROWS_SQL = f"""SELECT window_start, window_end, userA, userB, "timestamp", interaction
FROM {window_sql('interactions', '"timestamp"', 6, 4)}"""


def watched_interactions(inter: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Interactions whose user id, as decimal text, is on the watch list exactly."""
    watched = maybe_broadcast(watch_list.select(F.col("userA").alias("_w")).distinct())
    return inter.join(watched, F.col("userA").cast("string") == F.col("_w"), "left_semi")


def watch_list_counts(spark: SparkSession, data_dir: str, size: str = "60 seconds",
                      slide: str = "10 seconds") -> DataFrame:
    """Interactions of watched users per user and sliding window."""
    kept = watched_interactions(_t(spark, data_dir, "interactions"), _t(spark, data_dir, "watch_list"))
    return windows.windowed_count(kept, "timestamp", size, slide, keys=("userA",))


WATCH_LIST_COUNTS_SQL = f"""WITH w AS (
  SELECT * FROM interactions WHERE CAST(userA AS VARCHAR) IN (SELECT userA FROM watch_list))
SELECT window_start, window_end, userA, count(*) AS count
FROM {window_sql('w', '"timestamp"', 60, 10)} GROUP BY 1, 2, 3"""


def join_windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets in the last 4 s joined to mentions in the last 20 s, per user."""
    inter = _t(spark, data_dir, "interactions")
    rt = inter.where(F.col("interaction") == "RT")
    mt = inter.where(F.col("interaction") == "MT")
    return windows.windowed_counts_joined(rt, mt, "timestamp", "userA", "4 seconds",
                                          "20 seconds", "4 seconds", "rt_count", "mt_count")


_WINDOWED_COUNTS_CTE = f"""WITH a AS (
  SELECT window_end, userA, count(*) AS rt_count
  FROM {window_sql("(SELECT * FROM interactions WHERE interaction = 'RT')", '"timestamp"', 4, 4)}
  GROUP BY 1, 2),
b AS (
  SELECT window_end, userA, count(*) AS mt_count
  FROM {window_sql("(SELECT * FROM interactions WHERE interaction = 'MT')", '"timestamp"', 20, 4)}
  GROUP BY 1, 2)
"""

JOIN_WINDOWED_COUNTS_SQL = _WINDOWED_COUNTS_CTE + """SELECT a.window_end, a.userA, rt_count, mt_count FROM a JOIN b USING (window_end, userA)"""


# --- orders ------------------------------------------------------------------

def orders_of_good_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer is flagged good."""
    return orders.orders_of_good_traders(_t(spark, data_dir, "trade_orders"),
                                         _t(spark, data_dir, "trader_flags"))


ORDERS_OF_GOOD_TRADERS_SQL = """SELECT * FROM trade_orders
WHERE cId IN (SELECT cId FROM trader_flags WHERE good)"""


def trader_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, its sorted order ids and its flag values."""
    return orders.trader_cogroup(_t(spark, data_dir, "trade_orders"), _t(spark, data_dir, "trader_flags"))


TRADER_COGROUP_SQL = """WITH o AS (SELECT cId, list_sort(list(oId)) AS order_ids FROM trade_orders GROUP BY 1),
f AS (SELECT cId, list(good) AS flags FROM trader_flags GROUP BY 1)
SELECT coalesce(o.cId, f.cId) AS cId, coalesce(o.order_ids, []::BIGINT[]) AS order_ids,
       coalesce(f.flags, []::BOOLEAN[]) AS flags
FROM o FULL OUTER JOIN f ON o.cId = f.cId"""


def join_windowed_counts_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets in the last 4 s against mentions in the last 20 s, full outer (null where absent)."""
    inter = _t(spark, data_dir, "interactions")
    rt = inter.where(F.col("interaction") == "RT")
    mt = inter.where(F.col("interaction") == "MT")
    return windows.windowed_counts_joined(rt, mt, "timestamp", "userA", "4 seconds",
                                          "20 seconds", "4 seconds", "rt_count", "mt_count", "full")


JOIN_WINDOWED_COUNTS_FULL_SQL = _WINDOWED_COUNTS_CTE + """SELECT window_end, userA, rt_count, mt_count
FROM a FULL OUTER JOIN b USING (window_end, userA)"""
