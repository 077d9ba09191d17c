"""Graph queries over the delivered follow records.

Each function takes a session and the folder holding the stored tables and
returns a DataFrame. The two-hop queries first run a job that finds the hubs of
the join, a table of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoptally.functions import utc_day, utc_month

from hoptally.operators import edges as E
from hoptally.operators import graph as G
from hoptally.operators import records as R
from hoptally.operators.relational import top_k, top_k_per_group
from hoptally.sources import fresh_dir, read_table, write_parquet


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follow_edges").select("user_id", "follower_id")


def top_reach(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users of largest exact two-hop reach, emitted smallest reach first (rank k first)."""
    return G.top_reach(_edges(spark, tables_dir), k).orderBy(F.col("rank").desc())


def two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's exact two-hop reach set, sorted."""
    return G.two_hop_reach(_edges(spark, tables_dir))


def reach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's exact two-hop reach size, counted without building sets."""
    return G.reach_counts(_edges(spark, tables_dir))


def reach_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach sets in row form with each member's distance (1 or 2)."""
    return G.reach_pairs(_edges(spark, tables_dir))


def reach_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct followers versus members reached only at the second hop, per user."""
    return G.reach_breakdown(_edges(spark, tables_dir))


def reach_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of users per reach size."""
    return G.reach_histogram(_edges(spark, tables_dir))


def two_hop_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct two-step follower paths."""
    return G.two_hop_join(_edges(spark, tables_dir))


def hub_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop path counts through each intermediate user."""
    return G.hub_fanout(_edges(spark, tables_dir))


def edge_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge record listed under both endpoints."""
    return E.edge_endpoints(_edges(spark, tables_dir))


def neighbor_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node: its followers and the recipients of its follower set."""
    return G.neighbor_cogroup(_edges(spark, tables_dir))


def propagate_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial reach sets: each node's followers handed to its recipients."""
    return G.propagate_followers(_edges(spark, tables_dir))


def follower_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's distinct direct followers, sorted."""
    return G.follower_sets(_edges(spark, tables_dir))


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct direct followers per user."""
    return G.follower_counts(_edges(spark, tables_dir))


def following_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct followed users per account."""
    return G.following_counts(_edges(spark, tables_dir))


def top_followed(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most distinct followers."""
    return top_k(G.follower_counts(_edges(spark, tables_dir)), "user_id", "followers", k)


def user_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user with follower and following counts, zeros included."""
    return G.user_degrees(_edges(spark, tables_dir))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different users following each other."""
    return G.mutual_follows(_edges(spark, tables_dir))


def self_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users recorded as following themselves, with the record count."""
    return G.self_follows(_edges(spark, tables_dir))


def follow_back_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, followers followed back and not."""
    return G.follow_back_counts(_edges(spark, tables_dir))


def reach_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop reach sizes from the edges of each source file alone, to compare deliveries."""
    records = read_table(spark, tables_dir, "follow_edges").select("source_file", "user_id", "follower_id")
    return G.reach_counts_within(records, "source_file")


def top_reach_per_source_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users of largest two-hop reach within each source file's own edges."""
    return top_k_per_group(
        reach_per_source_file(spark, tables_dir), ["source_file"], "user_id", "reach", k
    ).select("source_file", "rank", "user_id", "reach")


def reach_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC load day, the reach members first gained that day and the reach after it."""
    records = read_table(spark, tables_dir, "follow_edges").select(
        "user_id", "follower_id", utc_day("loaded_at").alias("day")
    )
    return G.reach_growth(records, "day")


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated edges with first load time and copy count, stored as a table and read back."""
    out = fresh_dir(spark, "distinct-edges")
    write_parquet(R.distinct_edges(read_table(spark, tables_dir, "follow_edges")), out)
    return spark.read.parquet(out)


def duplicate_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges delivered more than once, with copy and file counts."""
    return R.duplicate_edges(read_table(spark, tables_dir, "follow_edges"))


def null_endpoint_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file, records without an endpoint."""
    return R.null_endpoint_edges(read_table(spark, tables_dir, "follow_edges"))


def follow_record_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, counts of repeated, incomplete, late and future-dated records."""
    return R.follow_record_quality(read_table(spark, tables_dir, "follow_edges"))


def follow_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to k accounts per user, followed by the accounts the user follows."""
    return G.follow_suggestions(_edges(spark, tables_dir), k)


def reach_seed_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users who together reach the most people, in the order in which they were picked."""
    return G.reach_seed_users(_edges(spark, tables_dir), k)


def top_reach_overlap(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Pairwise audience overlap of the k users of largest reach."""
    return G.top_reach_overlap(_edges(spark, tables_dir), k)


def top_reach_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users of largest reach as of the end of each month of loading.

    Each member is dated by the month in which it is first reached, so one pass
    gives every month: per user, new members per month are summed
    into a running reach, carried forward over months without change, and
    ranked per month with a group limit that keeps at most k rows per month
    in every map task. Reach never falls, so carrying forward is exact.
    """
    records = read_table(spark, tables_dir, "follow_edges").select(
        "user_id", "follower_id", utc_month("loaded_at").alias("month")
    )
    last_month = (
        records.where(F.col("user_id").isNotNull() & F.col("follower_id").isNotNull())
        .agg(F.max("month"))
        .first()[0]
    )
    per_user = Window.partitionBy("user_id").orderBy("month")
    running = (
        G.reach_gained(records, "month")
        .withColumn("reach", F.sum("gained").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_month", F.lead("month").over(per_user))
    )
    until = F.coalesce(F.add_months("next_month", -1), F.lit(last_month))
    monthly = running.select(
        "user_id",
        F.col("reach").cast("bigint").alias("reach"),
        F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return top_k_per_group(monthly, ["month"], "user_id", "reach", k).select(
        "month", "rank", "user_id", "reach"
    )


# Reference SQL (DuckDB) over the stored tables registered as views, stating each result exactly.

_EDGES_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, follower_id FROM follow_edges
  WHERE user_id IS NOT NULL AND follower_id IS NOT NULL
)"""

_PAIRS_SQL = _EDGES_SQL + """,
p AS (
  SELECT user_id, follower_id AS member FROM e
  UNION
  SELECT a.user_id, b.follower_id FROM e a JOIN e b ON a.follower_id = b.user_id
),
c AS (SELECT user_id, count(*) AS reach FROM p GROUP BY user_id)"""

REACH_COUNTS_SQL = _PAIRS_SQL + "\nSELECT user_id, reach FROM c"

TOP_REACH_SQL = _PAIRS_SQL + """
SELECT * FROM (
  SELECT user_id, reach, CAST(row_number() OVER (ORDER BY reach DESC, user_id) AS INTEGER) AS rank
  FROM c
) WHERE rank <= 10 ORDER BY rank DESC"""

TWO_HOP_REACH_SQL = _PAIRS_SQL + """
SELECT user_id, list_sort(list(member)) AS reach_set FROM p GROUP BY user_id"""

REACH_PAIRS_SQL = _EDGES_SQL + """
SELECT user_id, member, CAST(min(hops) AS INTEGER) AS hops FROM (
  SELECT user_id, follower_id AS member, 1 AS hops FROM e
  UNION ALL
  SELECT a.user_id, b.follower_id, 2 FROM e a JOIN e b ON a.follower_id = b.user_id
) GROUP BY user_id, member"""

REACH_BREAKDOWN_SQL = """
SELECT user_id, count(*) FILTER (WHERE hops = 1) AS direct, count(*) AS reach,
       count(*) - count(*) FILTER (WHERE hops = 1) AS second_hop_only
FROM (""" + REACH_PAIRS_SQL + """
) GROUP BY user_id"""

REACH_HISTOGRAM_SQL = _PAIRS_SQL + "\nSELECT reach, count(*) AS users FROM c GROUP BY reach"

TWO_HOP_PATHS_SQL = _EDGES_SQL + """
SELECT a.user_id, a.follower_id AS via_id, b.follower_id
FROM e a JOIN e b ON a.follower_id = b.user_id"""

HUB_FANOUT_SQL = _EDGES_SQL + """
SELECT f.node, f.followers, g.following, f.followers * g.following AS paths
FROM (SELECT user_id AS node, count(*) AS followers FROM e GROUP BY 1) f
JOIN (SELECT follower_id AS node, count(*) AS following FROM e GROUP BY 1) g USING (node)"""

EDGE_ENDPOINTS_SQL = """
SELECT user_id AS node, user_id, follower_id FROM follow_edges
WHERE user_id IS NOT NULL AND follower_id IS NOT NULL
UNION ALL
SELECT follower_id, user_id, NULL FROM follow_edges
WHERE user_id IS NOT NULL AND follower_id IS NOT NULL"""

NEIGHBOR_COGROUP_SQL = _EDGES_SQL + """,
ends AS (
  SELECT user_id AS node, user_id AS recipient, follower_id AS follower FROM e
  UNION ALL
  SELECT follower_id, user_id, NULL FROM e
)
SELECT node, list_sort(list(DISTINCT recipient)) AS recipients,
       coalesce(list_sort(list(DISTINCT follower) FILTER (WHERE follower IS NOT NULL)), []) AS followers
FROM ends GROUP BY node"""

PROPAGATED_FOLLOWERS_SQL = _EDGES_SQL + """,
s AS (SELECT user_id AS via_id, list_sort(list(follower_id)) AS followers FROM e GROUP BY 1),
r AS (SELECT user_id, follower_id AS via_id FROM e UNION SELECT user_id, user_id FROM e)
SELECT r.user_id, r.via_id, s.followers FROM r JOIN s USING (via_id)"""

FOLLOWER_SETS_SQL = _EDGES_SQL + """
SELECT user_id, list_sort(list(follower_id)) AS followers FROM e GROUP BY user_id"""

FOLLOWER_COUNTS_SQL = _EDGES_SQL + "\nSELECT user_id, count(*) AS followers FROM e GROUP BY user_id"

FOLLOWING_COUNTS_SQL = _EDGES_SQL + "\nSELECT follower_id, count(*) AS following FROM e GROUP BY follower_id"

TOP_FOLLOWED_SQL = _EDGES_SQL + """
SELECT * FROM (
  SELECT user_id, followers,
         CAST(row_number() OVER (ORDER BY followers DESC, user_id) AS INTEGER) AS rank
  FROM (SELECT user_id, count(*) AS followers FROM e GROUP BY user_id)
) WHERE rank <= 10"""

USER_DEGREES_SQL = _EDGES_SQL + """
SELECT user_id, sum(fo) AS followers, sum(fi) AS following FROM (
  SELECT user_id, 1 AS fo, 0 AS fi FROM e
  UNION ALL
  SELECT follower_id, 0, 1 FROM e
) GROUP BY user_id"""

MUTUAL_FOLLOWS_SQL = _EDGES_SQL + """
SELECT a.user_id AS user_a, a.follower_id AS user_b
FROM e a JOIN e b ON a.user_id = b.follower_id AND a.follower_id = b.user_id
WHERE a.user_id < a.follower_id"""

SELF_FOLLOWS_SQL = """
SELECT user_id, count(*) AS copies FROM follow_edges
WHERE user_id IS NOT NULL AND user_id = follower_id GROUP BY user_id"""

FOLLOW_BACK_COUNTS_SQL = _EDGES_SQL + """,
d AS (SELECT * FROM e WHERE user_id <> follower_id)
SELECT a.user_id, count(*) AS followers, count(b.user_id) AS followed_back,
       count(*) - count(b.user_id) AS not_followed_back
FROM d a LEFT JOIN d b ON a.follower_id = b.user_id AND a.user_id = b.follower_id
GROUP BY a.user_id"""

FOLLOW_SUGGESTIONS_SQL = _EDGES_SQL + """,
g AS (SELECT follower_id AS x, user_id AS y FROM e),
cand AS (
  SELECT g1.x, g2.y AS c, count(*) AS paths
  FROM g g1 JOIN g g2 ON g1.y = g2.x
  WHERE g2.y <> g1.x AND NOT EXISTS (SELECT 1 FROM g g3 WHERE g3.x = g1.x AND g3.y = g2.y)
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT x AS user_id,
         CAST(row_number() OVER (PARTITION BY x ORDER BY paths DESC, c) AS INTEGER) AS rank,
         c AS suggested_id, paths
  FROM cand
) WHERE rank <= 5"""

TOP_REACH_OVERLAP_SQL = _PAIRS_SQL + """,
t AS (SELECT user_id, reach FROM c ORDER BY reach DESC, user_id LIMIT 10),
tp AS (SELECT p.* FROM p JOIN t USING (user_id)),
sh AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared
  FROM tp a JOIN tp b ON a.member = b.member AND a.user_id < b.user_id GROUP BY 1, 2
)
SELECT ta.user_id AS user_a, tb.user_id AS user_b, coalesce(shared, 0) AS shared,
       ta.reach + tb.reach - coalesce(shared, 0) AS union_size,
       coalesce(shared, 0) / (ta.reach + tb.reach - coalesce(shared, 0)) AS jaccard
FROM t ta JOIN t tb ON ta.user_id < tb.user_id
LEFT JOIN sh ON sh.user_a = ta.user_id AND sh.user_b = tb.user_id"""

TOP_REACH_MONTHLY_SQL = """
WITH r AS (
  SELECT user_id, follower_id, date_trunc('month', CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS m
  FROM follow_edges WHERE user_id IS NOT NULL AND follower_id IS NOT NULL
),
months AS (SELECT DISTINCT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
e AS (SELECT user_id, follower_id, min(m) AS m FROM r GROUP BY 1, 2),
p AS (
  SELECT user_id, member, min(m) AS m FROM (
    SELECT user_id, follower_id AS member, m FROM e
    UNION ALL
    SELECT a.user_id, b.follower_id, greatest(a.m, b.m) FROM e a JOIN e b ON a.follower_id = b.user_id
  ) GROUP BY 1, 2
),
c AS (
  SELECT months.month, p.user_id, count(*) AS reach
  FROM months JOIN p ON p.m <= months.month GROUP BY 1, 2
)
SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY reach DESC, user_id) AS INTEGER) AS rank,
         user_id, reach
  FROM c
) WHERE rank <= 10"""

REACH_PER_SOURCE_FILE_SQL = """
WITH e AS (
  SELECT DISTINCT source_file, user_id, follower_id FROM follow_edges
  WHERE user_id IS NOT NULL AND follower_id IS NOT NULL AND source_file IS NOT NULL
),
p AS (
  SELECT source_file, user_id, follower_id AS member FROM e
  UNION
  SELECT a.source_file, a.user_id, b.follower_id
  FROM e a JOIN e b ON a.source_file = b.source_file AND a.follower_id = b.user_id
)
SELECT source_file, user_id, count(*) AS reach FROM p GROUP BY 1, 2"""

REACH_GROWTH_DAILY_SQL = """
WITH e AS (
  SELECT user_id, follower_id, min(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS d
  FROM follow_edges WHERE user_id IS NOT NULL AND follower_id IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT user_id, member, min(d) AS d FROM (
    SELECT user_id, follower_id AS member, d FROM e
    UNION ALL
    SELECT a.user_id, b.follower_id, greatest(a.d, b.d) FROM e a JOIN e b ON a.follower_id = b.user_id
  ) GROUP BY 1, 2
),
g AS (SELECT user_id, d AS day, count(*) AS gained FROM p GROUP BY 1, 2)
SELECT user_id, day, gained,
       CAST(sum(gained) OVER (PARTITION BY user_id ORDER BY day
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS reach
FROM g"""

DISTINCT_EDGES_SQL = """
SELECT user_id, follower_id, min(loaded_at) AS first_loaded_at, count(*) AS copies
FROM follow_edges WHERE user_id IS NOT NULL AND follower_id IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_EDGES_SQL = """
SELECT user_id, follower_id, count(*) AS copies, count(DISTINCT source_file) AS files
FROM follow_edges WHERE user_id IS NOT NULL AND follower_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""

NULL_ENDPOINT_EDGES_SQL = """
SELECT source_file, count(*) FILTER (WHERE user_id IS NULL OR follower_id IS NULL) AS rows_dropped,
       count(*) AS rows_total
FROM follow_edges GROUP BY source_file
HAVING count(*) FILTER (WHERE user_id IS NULL OR follower_id IS NULL) > 0"""

FOLLOW_RECORD_QUALITY_SQL = """
WITH r AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day FROM follow_edges)
SELECT day, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, follower_id, followed_at, loaded_at, source_file
                              FROM r r2 WHERE r2.day = r.day)) AS distinct_rows,
       count(*) FILTER (WHERE user_id IS NULL OR follower_id IS NULL) AS null_endpoint,
       count(*) FILTER (WHERE followed_at IS NULL) AS null_followed_at,
       count(*) FILTER (WHERE followed_at < loaded_at - INTERVAL 7 DAY) AS late,
       count(*) FILTER (WHERE followed_at > loaded_at) AS future
FROM r GROUP BY day"""

TOP_REACH_PER_SOURCE_FILE_SQL = f"""
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY reach DESC, user_id) AS INTEGER) AS rank,
  user_id, reach
FROM ({REACH_PER_SOURCE_FILE_SQL}) QUALIFY rank <= 10"""
