from pyspark.sql import functions as F

from storelens.llm import rows
from storelens.llm.rows import join_likely, mark_likely_rows


def test_rows_of_the_other_table_are_always_likely(spark, monkeypatch):
    monkeypatch.setattr(rows, "FILTER_BITS", 1 << 17)
    table = spark.range(5000).select(F.struct(F.col("id").alias("doc_id"), F.xxhash64("id").alias("text_hash")).alias("row"))
    other = table.where("row.doc_id % 7 = 0")
    likely = {r["row"]["doc_id"] for r in mark_likely_rows(table, other).where("likely").collect()}
    wanted = set(range(0, 5000, 7))
    assert wanted <= likely and len(likely - wanted) < 100
    assert mark_likely_rows(table, other.limit(0)).where("likely").count() == 0


def test_a_join_moves_hardly_any_row_without_a_match(spark, monkeypatch):
    monkeypatch.setattr(rows, "FILTER_BITS", 1 << 17)
    table = spark.range(5000).selectExpr("id % 2500 as key", "id % 3 as check", "id")
    other = spark.range(0, 2500, 10).selectExpr("id as key", "id % 3 as check", "-id as found")
    joined = join_likely(table, other, "key", "check")
    assert sorted(joined.collect()) == sorted(table.join(other, ["key", "check"]).collect())
    likely = mark_likely_rows(table, other, "key", "check").where("likely").count()
    assert joined.count() <= likely < joined.count() + 100
