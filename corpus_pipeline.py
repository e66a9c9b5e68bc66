"""Training sequences from raw documents, in five stages.

Texts in no known language go, one document of each group of near duplicates
stays, passages that occur earlier in the corpus are cut out, documents that
hold benchmark passages go, and the rest is packed into token sequences.
Every stage is written before the next one starts, so a lost executor costs
at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import write_scratch
from basketlens.llm.decontaminate import benchmark_overlap
from basketlens.llm.language import identify_language
from basketlens.llm.numbering import brought_back, set_aside
from basketlens.llm.packing import pack_documents
from basketlens.llm.repeats import as_text, remove_repeats
from basketlens.llm.similar import similar_documents


# The best language's share of a text's words.  Of 2,499 held-out documents in a known language, code-switched ones
# included, none had less than 0.39; a text that fits no language comes near an equal share for each.
KNOWN_SHARE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is missing, has no letter or fits none of the languages in ``lang``.

    If no document is labelled, no language can be learned, and all texts with letters stay.
    """
    texts = set_aside(docs, ("doc_id", "text", "lang"))
    known = identify_language(texts, texts).filter((F.col("score") >= KNOWN_SHARE) | F.col("score").isNull())
    return brought_back(known, docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Shingles have five words and documents are linked from a similarity of 0.8.
    """
    groups = similar_documents(set_aside(docs), size=5, percent=80)
    return brought_back(groups.filter("is_first"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that occur earlier; a document of which nothing is left goes.

    A cut can fall within a character; what is left of that character goes too.  A column n_chars follows the text.
    """
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(as_text(F.col("kept")))
    cut = remove_repeats(set_aside(docs)).filter("n_bytes = 0 or n_removed < n_bytes").withColumn("text", text)
    cut = brought_back(cut, docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth of the words lies in benchmark passages."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    texts = set_aside(docs)
    found = benchmark_overlap(texts, benchmark).filter("contaminated").select(F.col("doc_id").alias("found_id"), "version")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("version"))
    return brought_back(texts.join(found, same, "left_anti"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, none of which crosses documents."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``, writing each result before the next stage."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
