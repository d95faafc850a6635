"""Streaming cleaning and aggregation across micro-batches and restarts."""

from pyspark.sql import functions as F

from storelens.operators import kpis as K
from storelens.operators import timeseries as TS
from storelens.operators.cleaning import clean_orders
from storelens.sources.raw import read_order_feed
from storelens.streaming import orders as S
from tests.conftest import rows


def _deliver(feed, folder, months):
    """Append the feed's records of the given ingestion months as new files, in order."""
    for month in months:
        feed.filter(F.date_format("ingested_at", "yyyy-MM") == month).coalesce(1).write.mode("append").parquet(folder)


def test_stream_survives_restart_and_matches_batch(spark, scratch, sf_small):
    feed = read_order_feed(spark, f"{sf_small}/order_feed.parquet")
    months = [r[0] for r in feed.select(F.date_format("ingested_at", "yyyy-MM")).distinct().orderBy(1).collect()]
    source, sink = f"{scratch}/feed", f"{scratch}/clean"
    _deliver(feed, source, months[:10])
    S.start_clean_orders(S.read_feed_stream(spark, source, files_per_batch=3), sink, f"{scratch}/ck").awaitTermination()
    first = S.read_clean_sink(spark, sink).count()
    _deliver(feed, source, months[10:])
    S.start_clean_orders(S.read_feed_stream(spark, source, files_per_batch=4), sink, f"{scratch}/ck").awaitTermination()
    S.start_clean_orders(S.read_feed_stream(spark, source), sink, f"{scratch}/ck").awaitTermination()
    got = S.read_clean_sink(spark, sink)
    expected = clean_orders(feed)
    assert 0 < first < got.count()
    assert rows(got) == rows(expected)

    S.start_daily_revenue(S.read_clean_stream(spark, sink), f"{scratch}/daily", f"{scratch}/ck_daily").awaitTermination()
    daily = S.read_daily_revenue(spark, f"{scratch}/daily").select("date", "revenue")
    assert rows(daily) == rows(TS.daily_revenue(expected))

    for query in S.start_monthly_kpis(S.read_clean_stream(spark, sink), f"{scratch}/monthly", f"{scratch}/ck_monthly"):
        query.awaitTermination()
    assert rows(S.read_monthly_kpis(spark, f"{scratch}/monthly")) == rows(K.monthly_kpis(expected))


def test_a_stop_before_the_commit_shows_no_order_twice(spark, scratch, sf_small, monkeypatch):
    import pytest

    from storelens.sources.published import TableStore

    source, sink = f"{sf_small}/order_feed.parquet", f"{scratch}/clean"
    expected = clean_orders(read_order_feed(spark, source))

    def stop(*args, **more):
        raise RuntimeError("stopped")

    monkeypatch.setattr(TableStore, "commit", stop)
    with pytest.raises(Exception, match="stopped"):
        S.start_clean_orders(S.read_feed_stream(spark, source), sink, f"{scratch}/ck").awaitTermination()
    monkeypatch.undo()

    def follow():  # a stream that already follows the folder when the first one stops
        S.start_daily_revenue(S.read_clean_stream(spark, sink), f"{scratch}/daily", f"{scratch}/ck_d").awaitTermination()

    follow()
    S.start_clean_orders(S.read_feed_stream(spark, source), sink, f"{scratch}/ck").awaitTermination()
    follow()
    assert rows(S.read_clean_sink(spark, sink)) == rows(expected)
    assert rows(S.read_daily_revenue(spark, f"{scratch}/daily").select("date", "revenue")) == rows(TS.daily_revenue(expected))
