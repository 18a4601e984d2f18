"""Social-analytics API responses landed as JSON text.

Metric and follower responses carry a profile x day matrix with its axes in a
``header`` array whose elements differ in shape (profiles are objects, days
and metric names are strings).  The body is parsed with a declared schema that
reads every header row as text; profile rows are parsed again as objects.  The
matrix is unpivoted with two ``posexplode`` calls - no driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscope.functions.text import strip_emoji
from subscope.operators.relational import latest_per_key
from subscope.operators.sinks import append_new, merge_into_partitions
from subscope.sources.tables import Tables

MATRIX_BODY = T.StructType(
    [
        T.StructField(
            "header",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("rows", T.ArrayType(T.StringType())),
                    ]
                )
            ),
        ),
        T.StructField("data", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)
PROFILE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("platform", T.StringType())]
)

_POST_FIELDS = [
    ("id", T.StringType()),
    ("created_time", T.StringType()),
    ("url", T.StringType()),
    (
        "author",
        T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())]),
    ),
    ("content", T.StringType()),
    ("description", T.StringType()),
    ("interactions", T.LongType()),
    ("insights_impressions", T.LongType()),
    ("insights_post_clicks", T.LongType()),
    ("insights_reach", T.LongType()),
    ("insights_video_views", T.LongType()),
    ("video_views", T.LongType()),
]
POSTS_BODY = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "posts",
                        T.ArrayType(T.StructType([T.StructField(n, t) for n, t in _POST_FIELDS])),
                    )
                ]
            ),
        )
    ]
)

# Daily metrics reported as columns of the wide table, in this order.
DAILY_METRICS = [
    "interactions",
    "insights_impressions",
    "insights_post_clicks",
    "insights_reach_per_content",
    "page_posts",
]


def parse_matrix(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into (parsed, quarantined) by whether the body parses
    into a header with profile, day and metric axes and readable days."""
    parsed = responses.withColumn("_b", F.from_json("body", MATRIX_BODY))
    days = F.get("_b.header", F.lit(1))["rows"]
    ok = F.coalesce(
        (F.size("_b.header") >= 3)
        & F.col("_b.data").isNotNull()
        & F.forall(days, lambda day: day.isNull() | day.try_cast("date").isNotNull()),
        F.lit(False),
    )
    good = parsed.where(ok)
    bad = parsed.where(~ok).drop("_b").withColumn(
        "reason", F.lit("body does not parse as a metric matrix")
    )
    return good, bad


def matrix_long(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per (response, profile index, day index) with the cell value, and
    the response's columns named in ``keep``."""
    good, _ = parse_matrix(responses)
    prof = good.select(
        "response_id",
        *keep,
        "requested_at",
        F.get(F.get("_b.header", F.lit(2))["rows"], F.lit(0)).alias("metric"),
        F.get("_b.header", F.lit(1))["rows"].alias("_days"),
        F.col("_b.data").alias("_data"),
        F.posexplode(F.get("_b.header", F.lit(0))["rows"]).alias("_i", "_p"),
    )
    cells = prof.select(
        "response_id",
        *keep,
        "requested_at",
        "metric",
        "_i",
        F.from_json("_p", PROFILE).alias("_prof"),
        "_data",
        F.posexplode("_days").alias("_j", "_day"),
    )
    return cells.select(
        "response_id",
        *keep,
        "requested_at",
        F.col("_prof.id").alias("profile_id"),
        F.col("_prof.platform").alias("profile_platform"),
        "metric",
        F.col("_day").try_cast("date").alias("date"),
        F.get(F.get(F.col("_data"), F.col("_i")), F.col("_j")).alias("value"),
    )


def social_metrics_long(spark: SparkSession, base: str) -> DataFrame:
    """Aggregated-metric responses unpivoted to (profile, day, metric) rows."""
    r = Tables(spark, base).social_responses.where(F.col("endpoint") == "aggregated-metrics")
    return matrix_long(r).select(
        "response_id", "profile_id", "profile_platform", "metric", "date", "value"
    )


def social_label_metrics_daily(
    spark: SparkSession, base: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Daily metrics per profile for the posts of each campaign label.

    A response covers the posts that carry its label; a later response restates a
    figure, so the latest one counts, even where its cell is empty.  ``labels``
    picks labels; by default all are reported.  Labels are never summed, as a post
    may carry several."""
    r = Tables(spark, base).social_responses.where(
        (F.col("endpoint") == "aggregated-metrics") & F.col("label_id").isNotNull()
    )
    if labels is not None:
        r = r.where(F.col("label_id").isin(list(labels)))
    cells = matrix_long(r, "label_id").where(F.col("metric").isin(DAILY_METRICS))
    latest = F.struct("requested_at", "response_id")
    return cells.groupBy("label_id", "profile_id", "profile_platform", "date").agg(
        *[
            F.max_by("value", F.when(F.col("metric") == metric, latest)).alias(metric)
            for metric in DAILY_METRICS
        ]
    )


def metrics_wide(long: DataFrame) -> DataFrame:
    """One row per profile and day with the daily metrics as columns."""
    return (
        long.groupBy("profile_id", "profile_platform", "date")
        .pivot("metric", DAILY_METRICS)
        .agg(F.sum("value"))
        .select("profile_id", "profile_platform", "date", *DAILY_METRICS)
    )


def social_metrics_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily social metrics per profile as one wide row."""
    return metrics_wide(social_metrics_long(spark, base))


def write_social_metrics_daily(spark: SparkSession, base: str, table_path: str) -> None:
    """Merge the wide daily rows into the reporting table, partitioned by date.
    Each profile and day keeps the row loaded last (``loaded_at``)."""
    rows = social_metrics_daily(spark, base).withColumn("loaded_at", F.current_timestamp())
    key = ["profile_id", "profile_platform", "date"]
    merge_into_partitions(
        spark, table_path, rows, "date", lambda held: latest_per_key(held, key, ["loaded_at"])
    )


def write_social_metrics_quarantine(spark: SparkSession, base: str, path: str) -> None:
    """Keep metric responses whose body cannot be read; a rerun adds nothing."""
    r = Tables(spark, base).social_responses.where(F.col("endpoint") == "aggregated-metrics")
    _, bad = parse_matrix(r)
    append_new(bad, path, ["response_id"])


def social_followers(spark: SparkSession, base: str) -> DataFrame:
    """Followers per profile and day from the latest fans response."""
    r = Tables(spark, base).social_responses.where(F.col("endpoint") == "fans")
    long = matrix_long(r).select(
        "profile_id",
        F.col("profile_platform").alias("platform"),
        "date",
        F.col("value").alias("followers"),
        "requested_at",
        "response_id",
    )
    latest = latest_per_key(long, ["profile_id", "platform", "date"], ["requested_at", "response_id"])
    return latest.select("profile_id", "platform", "date", "followers")


def social_profile_list(spark: SparkSession, base: str) -> DataFrame:
    """Distinct profiles of metric and fans responses with how many responses list them."""
    r = Tables(spark, base).social_responses.where(
        F.col("endpoint").isin("aggregated-metrics", "fans")
    )
    good, _ = parse_matrix(r)
    prof = good.select(
        "response_id", F.explode(F.col("_b.header")[0]["rows"]).alias("_p")
    ).select("response_id", F.from_json("_p", PROFILE).alias("_prof"))
    return prof.groupBy(
        F.col("_prof.id").alias("profile_id"), F.col("_prof.platform").alias("profile_platform")
    ).agg(F.countDistinct("response_id").alias("responses"))


def social_post_metrics(spark: SparkSession, base: str) -> DataFrame:
    """One row per post with cleaned text and optional metrics as nulls."""
    r = Tables(spark, base).social_responses.where(F.col("endpoint") == "posts")
    posts = r.select(
        "platform",
        "requested_at",
        "response_id",
        F.explode(F.from_json("body", POSTS_BODY)["data"]["posts"]).alias("p"),
    )
    yt = F.col("platform") == "yt"
    rows = posts.select(
        "platform",
        F.col("p.id").alias("post_id"),
        F.to_timestamp("p.created_time").alias("post_ts"),
        strip_emoji(F.when(yt, F.col("p.description")).otherwise(F.col("p.content"))).alias(
            "content"
        ),
        F.col("p.url").alias("post_url"),
        F.col("p.author.name").alias("author"),
        F.col("p.author.url").alias("author_url"),
        F.col("p.interactions").alias("interactions"),
        F.col("p.insights_impressions").alias("impressions"),
        F.when(F.col("platform") == "fb", F.col("p.insights_post_clicks")).alias("post_clicks"),
        F.col("p.insights_reach").alias("reach"),
        F.when(yt, F.col("p.video_views")).otherwise(F.col("p.insights_video_views")).alias(
            "video_views"
        ),
        F.col("requested_at").alias("loaded_at"),
        "response_id",
    )
    latest = latest_per_key(rows, ["post_id"], ["loaded_at", "response_id"])
    return latest.drop("response_id")


def label_list(responses: DataFrame) -> DataFrame:
    """What each campaign label covers: responses, profiles and days of its metric and
    fans responses, and posts.  A body that does not parse counts as a response only."""
    matrices, _ = parse_matrix(responses.where(F.col("endpoint").isin("aggregated-metrics", "fans")))
    days = F.transform(F.get("_b.header", F.lit(1))["rows"], lambda day: day.try_cast("date"))
    axes = matrices.select(
        "label_id",
        F.transform(F.get("_b.header", F.lit(0))["rows"], lambda p: F.from_json(p, PROFILE)).alias("profiles"),
        F.array_min(days).alias("first"),
        F.array_max(days).alias("last"),
    )
    spans = axes.groupBy("label_id").agg(F.min("first").alias("first_day"), F.max("last").alias("last_day"))
    profiles = axes.select("label_id", F.explode("profiles").alias("item"))
    body = F.from_json("body", POSTS_BODY)
    posts = responses.where("endpoint = 'posts'").select("label_id", F.explode(body["data"]["posts"]["id"]).alias("item"))

    def distinct_items(rows: DataFrame, name: str) -> DataFrame:
        known = rows.where("item is not null").distinct()
        return known.groupBy("label_id").agg(F.count("*").alias(name))

    return (
        responses.groupBy("label_id")
        .agg(F.count("*").alias("responses"))
        .join(distinct_items(profiles, "profiles"), "label_id", "left")
        .join(distinct_items(posts, "posts"), "label_id", "left")
        .join(spans, "label_id", "left")
        .fillna(0, ["profiles", "posts"])
        .select("label_id", "responses", "profiles", "posts", "first_day", "last_day")
    )


def social_label_list(spark: SparkSession, base: str) -> DataFrame:
    """Campaign labels in the landed responses with what each covers."""
    return label_list(Tables(spark, base).social_responses)
