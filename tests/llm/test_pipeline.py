"""The stages from raw documents to training sequences, on texts made up for these tests."""

import random

import pytest

import corpus_pipeline

# Columns that the stages' own results are named like.
SCHEMA = ("doc_id long, text string, lang string, score double, lang_pred string, ranges string, _row int, n_shingles int, "
          "component_id string, is_first string, id int, version int, kept string")
SOUNDS = {"en": ["th", "ing", "ed", "wh", "on"], "fr": ["é", "eux", "oi", "que", "ç"], "de": ["sch", "ung", "ü", "keit", "ö"]}
PASSAGE = " ".join(f"passage{i}" for i in range(20))
ITEM = " ".join(f"question{i}" for i in range(30))


def prose(lang, rng, n=60):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    out = {i: (prose(lang, rng), lang) for i, lang in enumerate(["en", "fr", "de"] * 40)}
    out |= {200: (out[0][0] + " more", "en"), 201: (out[1][0], None)}
    out |= {300 + i: (f"{prose('en', rng)} {PASSAGE} {prose('en', rng)}", "en") for i in range(3)}
    out |= {400: (f"{prose('en', rng, 20)} {ITEM}", "en"), 401: (None, "en"), 402: ("", None), 403: ("123 !!", "en")}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, lang, 0.1, "x", "y", 7, 8, "c", "f", 5, 6, "k") for i, (t, lang) in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def data_dir(spark, docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def ids(df):
    return {r.doc_id for r in df.collect()}


def unchanged(found, docs):
    """Stages keep all columns, in order and with their values."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    given = {r.doc_id: r for r in docs.collect()}
    assert found.columns == docs.columns
    assert all([r[c] for c in others] == [given[r.doc_id][c] for c in others] for r in found.collect())


def test_language_stage(spark, docs, texts, data_dir):
    found = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert ids(found) == texts.keys() - {401, 402, 403}
    unchanged(found, docs)
    unlabelled = docs.withColumn("lang", docs["lang"].substr(9, 1)).replace("", None, "lang")
    assert ids(corpus_pipeline.keep_known_languages(spark, unlabelled, data_dir)) == texts.keys() - {401, 402, 403}


def test_near_duplicates_stage(spark, docs, texts, data_dir):
    found = corpus_pipeline.keep_one_of_similar(spark, docs, data_dir)
    assert ids(found) == texts.keys() - {200, 201}
    unchanged(found, docs)


def test_repeated_passages_stage(spark, docs, texts, data_dir):
    found = corpus_pipeline.cut_repeated_passages(spark, docs, data_dir)
    left = {r.doc_id: r.text for r in found.collect()}
    assert PASSAGE in left[300] and not any(PASSAGE in left[i] for i in (301, 302))
    assert left.keys() == texts.keys() - {201} and left[200].strip() == "more"
    assert all(left[i] == texts[i][0] for i in range(120))
    unchanged(found, docs)


def test_decontamination_stage(spark, docs, texts, data_dir):
    found = corpus_pipeline.drop_contaminated(spark, docs, data_dir)
    assert ids(found) == texts.keys() - {400}
    unchanged(found, docs)


def test_run_packs_what_is_left(spark, texts, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    assert ids(packed) == texts.keys() - {200, 201, 400, 401, 402, 403}
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0
