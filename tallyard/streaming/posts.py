"""Streaming ingestion and verdict prediction for feed posts.

These jobs use no watermark: a `top` feed can return posts of any age, so late data is never dropped.
Deduplication relies on the stored table rather than on streaming state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    left,
    length,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from tallyard.plans.posts.loading import POST_COLUMNS, clean_posts, post_versions
from tallyard.plans.posts.models import VerdictScorer
from tallyard.sources.feeds import LISTINGS, select_feed
from tallyard.sources.merging import MergedTable, append_new
from tallyard.sources.stored import StoredTable
from tallyard.streaming.batches import drain


def load_post_versions(feed_df: DataFrame, output: str) -> DataFrame:
    """Append each new version of a post to `<output>/posts` exactly once, and return the table."""
    table = StoredTable(feed_df.sparkSession, f"{output}/posts")

    def load_batch(batch_df: DataFrame) -> None:
        # Compute the day in UTC so that it is stable across runs with different session time zones.
        versions_df = post_versions(batch_df).withColumn(
            "created_day", expr("unix_seconds(created_at) div 86400")
        )
        append_new(table, versions_df, ["version_id"], cluster_by="created_day")

    drain(feed_df, load_batch, f"{output}/posts_progress")
    return table.read().select(*POST_COLUMNS)


def _get_latest_observations(sightings: DataFrame) -> DataFrame:
    """Return the most recently fetched record per post, breaking ties by lowest channel, listing and rank."""
    negated_fetch_time = expr("timestamp_ntz'1970-01-01' - last_fetched_at")
    record_cols = [name for name in sightings.columns if name != "first_fetched_at"]
    latest_record = min_by(
        struct(*record_cols),
        struct(negated_fetch_time, "channel", "listing", "feed_rank"),
    )
    return (
        sightings.groupBy("post_id")
        .agg(
            latest_record.alias("latest"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select("latest.*", "first_fetched_at")
    )


def upsert_latest_posts(feed_df: DataFrame, output: str) -> DataFrame:
    """Upsert each post's latest text and flair into `<output>/latest_posts`, and return the table.

    A late-arriving older row never overwrites a newer one, but it can move `first_fetched_at` earlier.
    """
    table = MergedTable(
        StoredTable(feed_df.sparkSession, f"{output}/latest_posts"),
        _get_latest_observations,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        posts_df = clean_posts(
            select_feed(batch_df, LISTINGS), keep=["listing", "feed_rank", "fetched_at"]
        )
        timestamp_cols = {
            name: col("fetched_at") for name in ("first_fetched_at", "last_fetched_at")
        }
        table.upsert(posts_df.withColumns(timestamp_cols).drop("fetched_at"))

    drain(feed_df, upsert_batch, f"{output}/latest_posts_progress")
    return table.read().select(*POST_COLUMNS, "first_fetched_at", "last_fetched_at")


def score_posts(feed_df: DataFrame, output: str) -> DataFrame:
    """Predict the verdict of each incoming post with the scorer saved under `output`.

    Each distinct title and body of a post is appended to `<output>/verdicts` once, whether or not it is labelled.
    """
    scorer = VerdictScorer.load(feed_df.sparkSession, output)
    table = StoredTable(feed_df.sparkSession, f"{output}/verdicts")

    def score_batch(batch_df: DataFrame) -> None:
        texts_df = (
            clean_posts(select_feed(batch_df, LISTINGS))
            .select("post_id", "title", "body")
            .dropna()
            .distinct()
        )
        key_cols = {
            "text_id": unhex(sha2(to_json(struct(*texts_df.columns)), 256)),
            # When IDs are assigned sequentially, a batch of mostly new posts spans few ID prefixes.
            "id_range": left("post_id", length("post_id") - 3),
        }
        append_new(
            table,
            texts_df.withColumns(key_cols),
            ["text_id"],
            cluster_by="id_range",
            complete=scorer.score,
        )

    drain(feed_df, score_batch, f"{output}/verdicts_progress")
    return table.read().drop("text_id", "id_range")
