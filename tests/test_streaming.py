"""Test streaming jobs with out-of-order micro-batches and a failure between a write and its commit."""

import random

import pyarrow.parquet as pq
import pytest
from tallyard.plans.posts import sql
from tallyard.sources.stored import StoredTable
from tallyard.sources.tables import LISTING_COLUMNS, read_table, stream_table
from tallyard.streaming import batches, listings, posts
from tests import page_trees
from tests.support import assert_same_rows, records, run_sql, table


@pytest.fixture
def arriving(spark, rough_dir, tmp_path):
    def create_stream(name):
        rows = pq.read_table(f"{rough_dir}/{name}.parquet")
        input_dir = tmp_path / name
        shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
        input_dir.mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
            )
        return stream_table(spark, str(input_dir), name, files_per_batch=1)

    return create_stream


@pytest.fixture
def with_a_stop(monkeypatch):
    """Return a runner that fails a job just after it writes its second micro-batch, then restarts it."""

    def run_with_restart(module, job):
        batch_results = []

        def drain_with_failure(stream, handle_batch, progress):
            def handle_and_inject_failure(batch):
                batch_results.append(handle_batch(batch))
                assert len(batch_results) != 2, "stopped on purpose"

            batches.drain(stream, handle_and_inject_failure, progress)

        monkeypatch.setattr(module, "drain", drain_with_failure)
        with pytest.raises(Exception, match="stopped on purpose"):
            job()
        result = job()
        assert len(batch_results) == 4
        return result

    return run_with_restart


def test_each_post_version_is_stored_exactly_once(
    arriving, with_a_stop, rough_dir, tmp_path
):
    feed = arriving("feed_posts")
    result = with_a_stop(
        posts, lambda: posts.load_post_versions(feed, f"{tmp_path}/out")
    )
    assert_same_rows(result, run_sql(rough_dir, sql.POST_REFRESH))


def test_empty_stream_produces_empty_table(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    feed = stream_table(spark, f"{tmp_path}/feed", "feed_posts")
    assert posts.upsert_latest_posts(feed, f"{tmp_path}/out").isEmpty()


def test_late_arriving_rows_do_not_overwrite_newer_rows(
    arriving, with_a_stop, rough_dir, tmp_path
):
    feed = arriving("feed_posts")
    result = with_a_stop(
        posts, lambda: posts.upsert_latest_posts(feed, f"{tmp_path}/out")
    )
    assert_same_rows(result, run_sql(rough_dir, sql.LATEST_POSTS))


def test_keeps_latest_record_per_listing(
    spark, arriving, with_a_stop, rough_dir, tmp_path
):
    crawl = arriving("crawl_pages")
    initial_df = read_table(spark, rough_dir, "listings")
    result = with_a_stop(
        listings,
        lambda: listings.ingest_listing_pages(crawl, initial_df, f"{tmp_path}/out"),
    )

    pages = [
        page
        for page in records(rough_dir, "crawl_pages")
        if page["page_kind"] == "listing"
    ]
    pages.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
    valid_rows = [
        row for row in map(page_trees.listing, pages) if row and row["mls_num"]
    ]
    oldest_first = sorted(
        records(rough_dir, "listings") + valid_rows, key=lambda row: row["date_scraped"]
    )
    latest = {
        row["mls_num"]: {c: row.get(c) for c in (*LISTING_COLUMNS, "page_id")}
        for row in oldest_first
    }
    assert_same_rows(result, latest.values())
    quarantined_ids = {page["page_id"] for page in pages} - {
        row["page_id"] for row in valid_rows
    }
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/out/set_aside").read().select("page_id"),
        zip(quarantined_ids),
    )
