"""Published tables, CSV export round trips and lookups."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.sources.published import CLEAN_ORDERS_SCHEMA, TableStore, export_csv, read_csv_export
from tests.conftest import rows


def _orders(spark):
    # Made-up orders whose text fields hold separators, quotes, line breaks and blanks.
    texts = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', '  padded  ', '', None]
    data = [
        (i, 10 + i, 500 + i, dt.datetime(2025, 1 + i % 3, 1 + i, 10, 0, i), 1.5 + i, texts[i], 9.99, 0.1 + i / 3, 0.05, 123.45 + i, texts[-1 - i], dt.datetime(2025, 1, 1, 0, 0, 0, 123456 + i), i)
        for i in range(len(texts))
    ]
    return spark.createDataFrame(data, CLEAN_ORDERS_SCHEMA)


def test_csv_round_trip_and_overwrite(spark, scratch):
    df = _orders(spark)
    path = f"{scratch}/export"
    export_csv(df, path)
    export_csv(df, path)
    back = read_csv_export(spark, path)
    assert back.count() == df.count()
    assert rows(back) == rows(df)


def test_publish_replaces_and_never_doubles(spark, scratch):
    store = TableStore(spark, f"{scratch}/published")
    df = spark.range(5).withColumn("m", F.lit("2025-01"))
    store.publish("t", df, partition_by=["m"])
    store.publish("t", df, partition_by=["m"])
    assert store.read("t").count() == 5
    store.publish("t", df.limit(2), partition_by=["m"])
    assert store.read("t").count() == 2
    assert store.current("t")[0] == 3


def test_readers_keep_their_version(spark, scratch):
    store = TableStore(spark, f"{scratch}/published")
    store.publish("t", spark.range(5))
    reader = store.read("t")
    store.publish("t", spark.range(7))
    store.publish("t", spark.range(9))
    assert (reader.count(), store.read("t").count()) == (5, 9)


def test_lookups_on_published_orders(spark, scratch, sf_small):
    from storelens.plans import etl
    from storelens.sources.raw import read_raw_tables

    store = TableStore(spark, f"{scratch}/pub")
    raw = etl.RawTables.from_dict(read_raw_tables(spark, sf_small))
    months = etl.publish_tables(store, raw)
    clean_count = etl.read_published_orders(store).count()
    assert sum(r["row_count"] for r in months.collect()) == clean_count
    some = etl.read_published_orders(store).first()
    history = etl.customer_order_history(store, some["customer_id"]).collect()
    assert history and all(a["order_date"] <= b["order_date"] for a, b in zip(history, history[1:]))
    assert etl.customer_order_history(store, None).count() == 0
    in_range = etl.orders_in_date_range(store, "2025-03-01", "2025-04-01")
    assert in_range.filter((F.col("order_date") < "2025-03-01") | (F.col("order_date") >= "2025-04-01")).count() == 0
    assert etl.orders_in_date_range(store, "2025-04-01", "2025-03-01").count() == 0
    plan = in_range._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan


def test_raw_csv_binds_columns_by_name(spark, scratch, sf_small):
    from storelens.sources.raw import MISSING_WORDS, read_order_feed

    feed = read_order_feed(spark, f"{sf_small}/order_feed.parquet")
    shuffled = feed.select(*reversed(feed.columns)).withColumn("extra_note", F.lit("ignored"))
    path = f"{scratch}/feed.csv"
    export_csv(shuffled, path)
    back = read_order_feed(spark, path)
    assert back.columns == feed.columns
    # Raw CSV reading treats an empty field and the words for a missing value as missing.
    texts = [f.name for f in feed.schema.fields if f.dataType.typeName() == "string"]
    expected = feed.select(*[F.when(~F.col(c).isin(*MISSING_WORDS), F.col(c)).alias(c) if c in texts else c for c in feed.columns])
    assert rows(back.drop("ingested_at")) == rows(expected.drop("ingested_at"))
    assert rows(back.select("ingested_at")) == rows(feed.select("ingested_at"))


def test_command_line_runs_a_job(spark, scratch, sf_small):
    from storelens.__main__ import available_jobs, main

    assert {"clean_orders", "monthly_kpis", "run_etl", "stream_clean_orders"} <= set(available_jobs())
    main(["inventory_risk", sf_small, "--out", f"{scratch}/risk"])
    assert spark.read.parquet(f"{scratch}/risk").count() == spark.read.parquet(f"{sf_small}/stock_snapshot.parquet").count()


def test_lookups_follow_a_changed_feed(spark, sf_small, scratch):
    from storelens.plans import jobs

    feed = spark.read.parquet(f"{sf_small}/order_feed.parquet")
    feed.limit(0).write.parquet(f"{scratch}/order_feed.parquet")
    for name in ("customer_master", "product_catalog", "stock_snapshot"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.orders_in_date_range(spark, scratch).count() == 0
    feed.write.mode("append").parquet(f"{scratch}/order_feed.parquet")
    assert jobs.orders_in_date_range(spark, scratch).count() == jobs.orders_in_date_range(spark, sf_small).count() > 0


def test_missing_words_and_line_breaks_in_csv(spark, scratch):
    from storelens.sources.raw import read_raw

    with open(f"{scratch}/customers.csv", "w", newline="") as file:  # made up for this test
        file.write('region,customer_id,customer_name,segment,signup_date\n')
        file.write('NA,1,"A ""quoted"", name\nin two lines","n/a",\n Na,2, NA,Na,"" \n')
    read = read_raw(spark, f"{scratch}/customers.csv", "customer_master")
    first, second = read.orderBy("customer_id").collect()
    assert tuple(first) == (1, 'A "quoted", name\nin two lines', None, None, None)
    assert tuple(second)[:4] == (2, " NA", " Na", "Na")


def test_csv_files_are_read_by_their_own_header(spark, scratch):
    from storelens.sources.raw import read_raw

    os.mkdir(f"{scratch}/stock here.csv")
    for name, text in {
        "a": "product_id,current_stock,product_name\n1,2,x\n",
        "b": "product_name,current_stock,product_id\r\n\"NA\",20,10\r\n",
        "c": "current_stock,note,product_id\n200,ignored,100",
        "empty": "",
    }.items():
        with open(f"{scratch}/stock here.csv/{name}.csv", "w", newline="") as file:
            file.write(text)
    stock = read_raw(spark, f"{scratch}/stock here.csv", "stock_snapshot")
    assert rows(stock.select("product_id", "current_stock", "product_name")) == [(1, 2, "x"), (10, 20, None), (100, 200, None)]


def test_large_csv_files_are_split_unless_fields_hold_line_breaks(spark, scratch):
    from storelens.sources.raw import read_raw

    os.mkdir(f"{scratch}/c.csv")
    expected = []
    for file, name in enumerate(['plain', 'a "quoted", name', "two\nlines"]):
        with open(f"{scratch}/c.csv/{file} é.csv", "w", newline="") as out:  # made up for this test
            out.write("customer_id,customer_name\n")
            for i in range(2000):
                shown = name if i == 1500 else f"n{i}"
                expected.append((file * 2000 + i, shown))
                out.write(f"{file * 2000 + i}," + (f'"{shown}"' if "\n" in shown else '"' + shown.replace('"', '""') + '"') + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        read = read_raw(spark, f"{scratch}/c.csv", "customer_master").select("customer_id", "customer_name")
        assert rows(read) == sorted(expected, key=repr)
        tasks = read.groupBy(F.spark_partition_id(), F.input_file_name().alias("file")).count().groupBy("file").count()
        assert sorted(row["count"] > 2 for row in tasks.collect()) == [False, True, True]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_orders_are_told_apart_before_they_are_published(spark, scratch, monkeypatch):
    from storelens.operators.cleaning import clean_orders
    from storelens.plans import etl
    from storelens.sources.published import publish_orders, read_published_orders
    from storelens.sources.raw import read_raw_tables

    etl.generate_raw_tables(spark, scratch, customers=20, products=5, orders=300, duplicates=10)
    raw = etl.RawTables.from_dict(read_raw_tables(spark, scratch, fmt="csv"))
    plans = []

    def publish(store, clean):
        plans.append(clean._jdf.queryExecution().optimizedPlan().toString())
        return publish_orders(store, clean)

    monkeypatch.setattr(etl, "publish_orders", publish)
    store = TableStore(spark, f"{scratch}/published")
    etl.publish_tables(store, raw)
    assert "Aggregate" not in plans[0]
    assert rows(read_published_orders(store)) == rows(clean_orders(raw.order_feed))
