"""Readers for the four raw input tables.

Columns are always bound by name, never by position, and coerced to the
declared raw types below, so a file with reordered or extra columns reads the
same. Parquet inputs keep their pushdown and pruning: only the declared
columns are selected and casts are plain projections over the scan.
CSV inputs are read as text (no schema inference), each file by its own
header, and cast by name; empty fields and the usual words for a missing value are read as missing, as
spreadsheet and data-frame CSV readers do.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.parsing import as_long, as_number
from storelens.session import path_exists

# Texts that stand for a missing value in CSV files, exactly as written here.
MISSING_WORDS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Declared raw schemas: (column, type) as the upstream systems deliver them.
ORDER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("selling_price", T.DoubleType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("discount_pct", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("region_hint", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("feed_seq", T.LongType()),
    ]
)

CUSTOMER_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("signup_date", T.StringType()),
    ]
)

PRODUCT_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("selling_price", T.DoubleType()),
    ]
)

STOCK_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("current_stock", T.LongType()),
        T.StructField("reorder_point", T.LongType()),
        T.StructField("lead_time_days", T.LongType()),
        T.StructField("product_name", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "order_feed": ORDER_FEED_SCHEMA,
    "customer_master": CUSTOMER_MASTER_SCHEMA,
    "product_catalog": PRODUCT_CATALOG_SCHEMA,
    "stock_snapshot": STOCK_SNAPSHOT_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and coerce each to its declared type.

    A declared column missing from the input becomes NULL of the declared
    type. Values that cannot be read as the declared type become NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        name, target = field.name, field.dataType
        if name not in present:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        source = present[name]
        col = F.col(name)
        if source == target:
            cols.append(col.alias(name))
        elif isinstance(target, T.LongType):
            cols.append(as_long(col, source).alias(name))
        elif isinstance(target, T.DoubleType):
            cols.append(as_number(col, source).alias(name))
        elif isinstance(target, T.StringType):
            cols.append(col.cast("string").alias(name))
        else:
            cols.append(col.try_cast(target).alias(name))
    return df.select(*cols)


# A line of whole CSV fields: unquoted without quotes, or quoted with quotes doubled.
_FIELD = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WHOLE_FIELDS = f"^{_FIELD}(?:,{_FIELD})*+$"


def csv_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and bytes of every CSV file below a path that holds anything."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return [tuple(row) for row in files.where("length > 0").select("path", "length").orderBy("path").collect()]


def header_line(spark: SparkSession, file: str) -> str:
    """The first line of a text file, which may be compressed; no more than that is read."""
    hadoop, java = spark._jvm.org.apache.hadoop, spark._jvm.java
    conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(file)
    codec = hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    reader = java.io.BufferedReader(java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def _files_with_line_breaks(spark: SparkSession, files: list[str]) -> set[str]:
    """Which files hold a line that is not made of whole fields, so that lines are not records."""
    if not files:
        return set()
    lines = spark.read.text(files).where(F.col("value").contains('"') & ~F.col("value").rlike(_WHOLE_FIELDS))
    found = lines.select(F.col("_metadata.file_path")).distinct().collect()
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return {to_path(spark._jvm.java.net.URI(row[0])).toString() for row in found}


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of CSV files as text, whatever the order of columns in each file.

    Files are grouped by their header line, and each group is read by its own
    header; a column that a file lacks is NULL there. Fields may hold line
    breaks, which only a reader of the whole file can tell from ends of
    records. So files that Spark would split are looked through once, and split
    unless a field of theirs goes on in the next line.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    files = csv_files(spark, path)
    large = {file for file, length in files if length > split_bytes}
    large -= _files_with_line_breaks(spark, sorted(large))
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: header_line(spark, file[0]), files))
    groups: dict[tuple[str, bool], list[str]] = {}
    for (file, _), header in zip(files, headers):
        groups.setdefault((header, file not in large), []).append(file)
    parts = []
    for (_, whole_files), members in groups.items():
        reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
        part = reader.option("multiLine", whole_files).csv(members)
        parts.append(part.select(*[F.col(c) if c in part.columns else F.lit(None).cast("string").alias(c) for c in columns]))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def read_raw(spark: SparkSession, path: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table from Parquet or CSV (with header rows) by column name.

    A CSV table may be a folder of files with their columns in different orders.
    """
    schema = RAW_SCHEMAS[table]
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        text = read_csv_text(spark, path, schema.names)
        df = text.select(*[F.when(~F.col(c).isin(*MISSING_WORDS), F.col(c)).alias(c) for c in text.columns])
    else:
        df = spark.read.parquet(path)
    return conform(df, schema)


def read_order_feed(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_raw(spark, path, "order_feed", fmt)


def read_customer_master(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_raw(spark, path, "customer_master", fmt)


def read_product_catalog(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_raw(spark, path, "product_catalog", fmt)


def read_stock_snapshot(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_raw(spark, path, "stock_snapshot", fmt)


def raw_table_paths(base_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Conventional file names of the four raw tables inside one folder."""
    base = base_dir.rstrip("/")
    return {name: f"{base}/{name}.{fmt}" for name in RAW_SCHEMAS}


def raw_table_path(spark: SparkSession, base_dir: str, table: str) -> str:
    """Where a folder holds a raw table: as Parquet or, where there is none, as CSV."""
    parquet, csv = (raw_table_paths(base_dir, fmt)[table] for fmt in ("parquet", "csv"))
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def input_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, bytes and last change of the raw tables' files, which differ once a table has changed."""
    paths = [raw_table_path(spark, base_dir, table) for table in RAW_SCHEMAS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return files.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"), F.max("modificationTime").alias("changed")
    )


def read_raw_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All four raw tables of one folder, keyed by table name."""
    return {name: read_raw(spark, path, name, fmt) for name, path in raw_table_paths(base_dir, fmt).items()}
