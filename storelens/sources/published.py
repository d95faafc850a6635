"""Published analytical tables and CSV exports.

A :class:`TableStore` keeps tables as parts, each written once into a folder of
its own, and a log with one small file per commit. A commit names all parts
that now make up its table, so readers need only the latest one: they never see
a half-written table, keep their files however often the table changes, and
opening a table costs the same after any number of commits. Publishing commits
one new part in place of all others; a load that adds to a table commits its
new part beside them, together with whatever tells it where to go on. Two
writers of one table cannot both commit the same step. Parts that no commit
names any more stay until their owner removes them. Data goes through Spark,
and the log through Spark's file systems, so the same code runs on a cluster
file system or object store.

The published orders are partitioned by order month and range-partitioned on
(month, customer) before writing, so each file holds a contiguous range of
customers within a month: date-range reads prune whole month folders and
customer lookups skip row groups by their min/max statistics.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.session import path_exists

MONTH_COLUMN = "order_month"

CLEAN_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("selling_price", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("region_hint", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("feed_seq", T.LongType()),
    ]
)

class CommitConflictError(RuntimeError):
    """Another writer has committed to the table since this one read it."""


class TableStore:
    """Tables of committed parts under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    # -- the log

    def head(self, name: str) -> dict | None:
        """The latest commit of a table: its number ``seq``, its ``parts`` and what else was committed."""
        log = self._path(name, "_commits")
        files = self._files()
        if not files.exists(log):
            return None
        names = [status.getPath().getName() for status in files.listStatus(log)]
        names = [n for n in names if n.endswith(".json") and not n.startswith((".", "_"))]
        if not names:
            return None
        stream = files.open(self._path(name, "_commits", max(names)))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, name: str, parts: list[str], after: dict | None, **more) -> dict:
        """Make ``parts`` the table's content, next after commit ``after``; ``more`` is kept with them."""
        record = {"seq": 1 if after is None else after["seq"] + 1, "parts": parts, **more}
        files = self._files()
        written = self._path(name, "_commits", f".{uuid.uuid4().hex}")
        out = files.create(written, False)
        out.write(bytearray(json.dumps(record), "utf-8"))
        out.close()
        target = self._path(name, "_commits", f"{record['seq']:012d}.json")
        if files.exists(target) or not files.rename(written, target):
            raise CommitConflictError(f"table {name!r} already has a commit {record['seq']}")
        return record

    def current(self, name: str) -> tuple[int, str] | None:
        """(commit number, newest part) of the table, or None."""
        head = self.head(name)
        return None if head is None else (head["seq"], head["parts"][-1])

    def exists(self, name: str) -> bool:
        return self.head(name) is not None

    # -- the data

    def write_part(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        part: str | None = None,
    ) -> str:
        """Write rows as a new part, which belongs to no table until it is committed.

        A part that is given a name appears at once and whole, and is kept if
        it is already there: then an earlier try wrote it before it stopped.
        """
        folder = part or uuid.uuid4().hex
        target = f"{self.root}/{name}/part={folder}"
        if part and path_exists(self.spark, target):
            return folder
        order = [*partition_by, *[c for c in cluster_by if c not in partition_by]]
        if order:
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if not part:
            writer.parquet(target)
            return folder
        aside = f"_writing-{uuid.uuid4().hex}"
        writer.parquet(f"{self.root}/{name}/{aside}")
        if not self._files().rename(self._path(name, aside), self._path(name, f"part={folder}")):
            raise CommitConflictError(f"part {part!r} of table {name!r} could not be put in place")
        return folder

    def read_parts(self, name: str, parts: list[str], schema: T.StructType | None = None) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[f"{self.root}/{name}/part={part}" for part in parts]).drop("part")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()
    ) -> str:
        """Replace table ``name`` with ``df``; returns the folder now current.

        ``cluster_by`` range-partitions rows on those columns before writing,
        so files cover contiguous key ranges (partition columns first).
        """
        part = self.write_part(name, df, partition_by, cluster_by)
        self.commit(name, [part], self.head(name))
        return f"{self.root}/{name}/part={part}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        head = self.head(name)
        if head is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {self.root}")
        return self.read_parts(name, head["parts"], schema)


# Published table names.
CUSTOMERS, PRODUCTS, ORDERS, INVENTORY = "customers", "products", "orders", "inventory"

PUBLISHED_ORDERS_SCHEMA = T.StructType([*CLEAN_ORDERS_SCHEMA.fields, T.StructField(MONTH_COLUMN, T.StringType())])


ORDERS_LAYOUT = {"partition_by": [MONTH_COLUMN], "cluster_by": ["customer_id"]}


def with_month(clean: DataFrame) -> DataFrame:
    return clean.withColumn(MONTH_COLUMN, F.date_format("order_date", "yyyy-MM"))


def publish_orders(store: TableStore, clean: DataFrame) -> str:
    """Publish clean orders partitioned by order month, clustered by customer."""
    return store.publish(ORDERS, with_month(clean), **ORDERS_LAYOUT)


def read_published_orders(store: TableStore, keep_month: bool = False) -> DataFrame:
    """The published orders with the clean-order column types."""
    df = store.read(ORDERS, PUBLISHED_ORDERS_SCHEMA)
    return df if keep_month else df.drop(MONTH_COLUMN)


# ---------------------------------------------------------------- CSV export

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


_NULL_SENTINEL = "\u0000"


def export_orders(orders: DataFrame, path: str) -> None:
    """Export orders as CSV; the order date, which has no fractions, is written to the second."""
    export_csv(orders.withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd HH:mm:ss")), path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header row, replacing any earlier export.

    Fields with commas, quotes or line breaks are quoted, quotes doubled,
    timestamps carry microseconds, and doubles are written in their exact
    shortest form, so reading back by header gives the same values.
    """
    writer = df.write.mode("overwrite")
    for key, value in _CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = CLEAN_ORDERS_SCHEMA) -> DataFrame:
    """Read an exported CSV folder by header name into the given types."""
    # Writers leave NULL as an unquoted empty field and write an empty string
    # as "". The reader's NULL token is set to a value no field holds, so the
    # unquoted empty field maps to NULL and the quoted one stays "".
    reader = spark.read.option("inferSchema", "false").option("nullValue", _NULL_SENTINEL).option("emptyValue", "")
    for key, value in _CSV_OPTIONS.items():
        if key != "emptyValue":
            reader = reader.option(key, value)
    raw = reader.csv(path)
    cols = []
    for field in schema.fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.col(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
