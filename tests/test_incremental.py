"""Resumable merging of the order feed into the published orders, day by day."""

import pytest
from pyspark.sql import functions as F

from storelens.operators.cleaning import clean_orders
from storelens.plans import incremental
from storelens.plans.incremental import IncrementalOrderLoad
from storelens.sources.published import ORDERS, CommitConflictError, TableStore, publish_orders, read_published_orders
from storelens.sources.raw import read_order_feed
from tests.conftest import rows


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, f"{scratch}/published")


def test_batches_add_up_to_clean_orders(store, odd_dir):
    feed = read_order_feed(store.spark, f"{odd_dir}/order_feed.parquet")
    loader = IncrementalOrderLoad(store)
    days = loader.pending_days(feed)
    middle = days[len(days) // 2]
    assert loader.apply(feed, through=middle) > 0
    partial = read_published_orders(store).count()
    # A second loader on the same tables resumes where the first stopped.
    resumed = IncrementalOrderLoad(TableStore(store.spark, store.root))
    assert resumed.apply(feed, through=middle) == 0
    resumed.apply(feed)
    assert resumed.apply(feed) == 0
    final = read_published_orders(store)
    assert partial < final.count()
    assert rows(final) == rows(clean_orders(feed))


def test_uncommitted_work_is_ignored_and_redone(store, sf_small):
    feed = read_order_feed(store.spark, f"{sf_small}/order_feed.parquet")
    loader = IncrementalOrderLoad(store)
    days = loader.pending_days(feed)
    loader.apply(feed, through=days[10])
    # Simulate a stop after a merge wrote its rows but before its commit.
    feed.limit(5).write.parquet(f"{store.root}/{ORDERS}/part=left-behind/order_month=2024-01")
    assert read_published_orders(store).count() == clean_orders(feed.filter(feed.ingested_at < str(days[11]))).count()
    loader.apply(feed)
    assert rows(read_published_orders(store)) == rows(clean_orders(feed))


def test_a_stop_keeps_the_days_before_it(store, sf_small, monkeypatch):
    feed = read_order_feed(store.spark, f"{sf_small}/order_feed.parquet")
    loader = IncrementalOrderLoad(store)
    days = loader.pending_days(feed)
    commit = TableStore.commit

    def stop_at_second(self, name, parts, after, **more):
        if len(parts) == 2:
            raise KeyboardInterrupt
        return commit(self, name, parts, after, **more)

    monkeypatch.setattr(TableStore, "commit", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        loader.apply(feed, days_at_once=10)
    monkeypatch.undo()
    assert loader.applied_days() == days[:10]
    assert rows(read_published_orders(store)) == rows(clean_orders(feed.filter(feed.ingested_at < str(days[10]))))
    assert loader.apply(feed) == len(days) - 10
    assert rows(read_published_orders(store)) == rows(clean_orders(feed))


def test_many_days_are_put_together_and_a_late_rest_is_merged(store, sf_small, monkeypatch):
    monkeypatch.setattr(incremental, "SMALL_PARTS", 3)
    feed = read_order_feed(store.spark, f"{sf_small}/order_feed.parquet")
    loader = IncrementalOrderLoad(store)
    day = loader.pending_days(feed)[4]
    early = feed.where((F.to_date("ingested_at") < str(day)) | (F.hour("ingested_at") < 12))
    assert loader.apply(early, through=day, days_at_once=1) == 5
    assert len(store.head(ORDERS)["parts"]) == 3  # three days as one, and two more
    assert loader.apply(feed, through=day) == 1  # the afternoon of the last day
    assert rows(read_published_orders(store)) == rows(clean_orders(feed.where(F.to_date("ingested_at") <= str(day))))


def test_a_full_load_is_replaced_in_one_step(store, sf_small):
    feed = read_order_feed(store.spark, f"{sf_small}/order_feed.parquet")
    publish_orders(store, clean_orders(feed))
    IncrementalOrderLoad(store).apply(feed, days_at_once=100)
    assert store.head(ORDERS)["seq"] == 2
    assert rows(read_published_orders(store)) == rows(clean_orders(feed))


def test_two_writers_cannot_commit_the_same_step(store):
    part = store.write_part("t", store.spark.range(2))
    store.commit("t", [part], None)
    with pytest.raises(CommitConflictError):
        store.commit("t", [part], None)
