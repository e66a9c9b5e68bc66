from collections import Counter

from pyspark.sql import functions as F

from basketlens.llm.fingerprint import with_next_row
from basketlens.llm.samples import labelled_sample


def test_sample_is_the_first_by_hash(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).alias("long"),
                                      F.when(F.col("id") % 1000 == 0, "rare").when(F.col("id") % 3 == 0, "b").otherwise("a").alias("lang"))
    rows = rows.repartition(50).cache()
    found = {(r.doc_id, r.lang) for r in labelled_sample(rows, "lang", 30).collect()}
    assert Counter(lang for _, lang in found) == {"a": 30, "b": 30, "rare": 20}
    every = rows.withColumn("h", F.xxhash64("doc_id")).collect()
    for lang in ("a", "b", "rare"):
        first = sorted((r.long, r.h, r.doc_id) for r in every if r.lang == lang)[:30]
        assert {doc_id for doc_id, found_lang in found if found_lang == lang} == {doc_id for *_, doc_id in first}


def test_next_row_over_many_ranges(spark):
    rows = spark.range(500).select((F.col("id") * 7).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    found = {r.doc_id: r.next_text for r in with_next_row(rows, "doc_id", "text", ["text"], range_bytes=200).collect()}
    assert found == {i * 7: f"text {(i - 1) % 500}" for i in range(500)}
