"""Find training documents that contain benchmark text, by winnowed fingerprints.

Words are runs of digits, letters a-z (A-Z lower-cased) and non-ASCII
characters. A window is ``WINDOW`` consecutive words of a benchmark item; an
item with fewer words is one window as a whole. Winnowing hashes every run of
k words and keeps, of each window, only the smallest hash. Equal windows keep
equal hashes, so every shared window shows up as a shared fingerprint, while a
document ships only about two hashes for every seven words. Windows whose
fingerprint is known are then compared word by word.

All steps are SQL expressions inside Spark; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.rows import row_key
from storelens.session import stage_table

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.filter(parts, lambda word: word != "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, not at each use."""
    return F.transform(F.array(value), body)[0]


def each_start(words: Column, length: int, body) -> Column:
    """``body(i)`` for each start i, counted from 1, of ``length`` words; NULL if the text is shorter."""
    return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)), body))


def items(values: Column, i: Column, n: int) -> list[Column]:
    """The n items from index i, counted from 1. Spark's ``slice`` would copy the whole array at each call."""
    return [values[i + (j - 1)] for j in range(n)]


def window_texts(words: Column, length: int) -> Column:
    return each_start(words, length, lambda i: F.concat_ws(" ", *items(words, i, length)))


def window_fingerprints(words: Column, length: int) -> Column:
    """For each window of ``length`` words, the smallest hash among its runs of k words."""
    k = (length + 1) // 2
    runs = each_start(words, k, lambda i: F.xxhash64(F.lit(length), *items(words, i, k)))

    def smallest(run: Column) -> Column:
        width = length - k + 1
        return run if width == 1 else each_start(run, width, lambda i: F.least(*items(run, i, width)))

    return F.when(F.size(words) >= length, bind(runs, smallest))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per item and distinct window: item_id, length, window (its words), fingerprint."""
    texts = benchmark.select("item_id", item_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    cut = None
    for length in range(1, window + 1):
        right_size = F.size("words") >= window if length == window else F.size("words") == length
        part = (
            texts.where(right_size)
            .select(
                "item_id",
                F.explode(
                    F.arrays_zip(
                        window_texts(F.col("words"), length).alias("window"),
                        window_fingerprints(F.col("words"), length).alias("fingerprint"),
                    )
                ).alias("w"),
            )
            .select("item_id", F.lit(length).alias("length"), "w.window", "w.fingerprint")
        )
        cut = part if cut is None else cut.unionByName(part)
    return cut.distinct()


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Judge every document against every benchmark item.

    See ``judge_rows``; the result names each row by its doc_id alone.
    """
    judged = judge_rows(documents, benchmark, window)
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def clean_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark window, with all their columns."""
    found = judge_rows(documents, benchmark, window).where("contaminated").select("row").distinct()
    packed = documents.select(row_key(), F.struct("*").alias("document"))
    return packed.join(found, "row", "left_anti").select("document.*")


def judge_rows(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Judge every row of ``documents`` against every benchmark item.

    Returns one row per row of ``documents``: row (see ``row_key``), n_words, n_hit (words
    inside an occurrence of a benchmark window), item_ids (sorted strings of
    the items with windows in the document) and contaminated (n_hit > 0).

    NULL and empty texts have no words. Items without an id make words hit but
    are not listed. Repeated document rows are each judged, repeated items
    count once. Extra columns of either table are ignored.
    """
    windows = stage_table(_benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())  # ``window`` values at most
    documents = documents.select(row_key(), "text")

    if not lengths:
        return documents.select(
            "row",
            F.size(item_words(F.col("text"))).cast("long").alias("n_words"),
            F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("item_ids"),
            F.lit(False).alias("contaminated"),
        )

    marks = bind(
        item_words(F.col("text")),
        lambda words: F.array_distinct(
            F.concat(*[F.coalesce(window_fingerprints(words, n), F.array().cast("array<bigint>")) for n in lengths])
        ),
    )
    known = (
        documents.select("row", F.explode(marks).alias("fingerprint"))
        .join(windows.select("fingerprint").distinct(), "fingerprint", "left_semi")
        .groupBy("row")
        .agg(F.collect_set("fingerprint").alias("known"))
    )

    def candidates(words: Column, length: int) -> Column:
        """Starts and texts of the windows whose fingerprint the benchmark has."""
        return bind(
            window_fingerprints(words, length),
            lambda marks: F.transform(
                F.filter(
                    F.coalesce(each_start(words, length, lambda i: i), F.array().cast("array<int>")),
                    lambda i: F.array_contains(F.col("known"), marks[i - 1]),
                ),
                lambda i: F.struct(
                    i.alias("start"), F.lit(length).alias("length"), F.concat_ws(" ", *items(words, i, length)).alias("window")
                ),
            ),
        )

    judged = stage_table(
        documents.join(known, "row", "left").select(
            "row",
            F.when(F.col("known").isNull(), F.size(item_words(F.col("text")))).alias("clean_words"),
            F.when(
                F.col("known").isNotNull(),
                bind(
                    item_words(F.col("text")),
                    lambda words: F.struct(
                        F.size(words).alias("n_words"), F.concat(*[candidates(words, n) for n in lengths]).alias("windows")
                    ),
                ),
            ).alias("suspect"),
        ),
        "suspect-windows",
    )
    hits = (
        judged.where(F.col("suspect").isNotNull())
        .select("row", F.inline("suspect.windows"))
        .distinct()
        .join(windows.select("window", "length").distinct(), ["window", "length"], "left_semi")
    )
    covered = hits.groupBy("row").agg(
        F.size(
            F.array_distinct(
                F.flatten(
                    F.collect_list(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))
                )
            )
        ).alias("n_hit")
    )
    matched_items = (
        hits.select("row", "window", "length")
        .distinct()
        .join(windows.select("window", "length", F.col("item_id").cast("string").alias("item")).distinct(), ["window", "length"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    )
    return judged.join(covered.join(matched_items, "row", "left"), "row", "left").select(
        "row",
        F.coalesce("clean_words", "suspect.n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
