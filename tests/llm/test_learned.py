"""Held-out accuracy of the trained operators on the sample tables, and their rules on made-up rows."""

from pyspark.sql import functions as F

from basketlens.llm.language import document_languages, identify_language
from basketlens.llm.toxicity import document_toxicity, score_toxicity
from basketlens.llm.urls import RULES, judge_urls, page_verdicts
from corpus_pipeline import keep_known_languages


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).filter("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_language_odd_rows(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in identify_language(odd_docs, odd_docs).collect()}
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0) for i in range(4))
    assert rows[6].lang_pred == "en" and rows[8].row == 8
    assert {r.lang_pred for r in identify_language(odd_docs, no_docs).collect()} == {"und"}
    assert identify_language(no_docs, odd_docs).count() == 0


def test_texts_with_letters_stay_without_labels(spark):
    rows = [(1, "a few words", None), (2, "世界", None), (3, "12 — 34", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_known_languages(spark, docs, "").collect()} == {1, 2}
    labelled = docs.withColumn("lang", F.lit("en"))
    assert {r.doc_id for r in keep_known_languages(spark, labelled, "").collect()} == {1, 2}


def test_code_switched_text(spark):
    # Made-up sentences in two languages.
    english = ["the house of the river and the old mill with many windows", "they were reading a letter that the king had sent"]
    german = ["das haus am fluss und die alte muehle mit vielen fenstern", "sie lasen einen brief den der koenig geschickt hatte"]
    known = spark.createDataFrame([(i, t, x) for i in range(0, 40, 2) for t, x in (
        (english[i // 2 % 2], "en"), (german[i // 2 % 2], "de"))], "doc_id long, text string, lang string")
    mixed = spark.createDataFrame([(1, " ".join([english[0], english[1], german[0]]))], "doc_id long, text string")
    row = identify_language(mixed, known).first()
    assert row.lang_pred == "en" and 0.55 < row.score < 0.8


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").filter("toxic is not null")
    rows = document_toxicity(spark, sf001).filter("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    spared = [1 - r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) >= 0.7 * len(caught) > 0 and sum(spared) >= 0.97 * len(spared)


def test_insults_with_inserted_letters(spark):
    # Made-up sentences and insults.
    words = "garden window letter summer paper yellow mountain kitchen writing silver village morning".split()
    clean = [" ".join(words[(i * k) % 12] for k in range(1, 9)) for i in range(1, 60)]
    texts = clean + [f"{c} {('blockhead', 'numbskull')[i % 2]} {words[i % 12]}" for i, c in enumerate(clean)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") >= len(clean)).cast("int").alias("toxic"))
    new = spark.createDataFrame([(1, "morning b.l.o.c.k.h.e.a.d letter"), (2, "summer numbsxkull paper"),
                                 (3, "yellow paper garden"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in score_toxicity(new, docs, labels).collect()} == {1: 1, 2: 1, 3: 0, 4: 0}


def test_toxicity_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.predicted == 0 for r in score_toxicity(odd_docs, odd_docs, labels).collect())
    assert score_toxicity(no_docs, no_docs, labels).count() == 0


def test_url_rules(spark):
    urls = {"http://A.com/x": ("a.com", "/x", "com/"), "https://m.example.com/en/1?q#f": ("m.example.com", "/en/1", "example.com/en/"),
            "x://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"), "http://shop.net/fr/": ("shop.net", "/fr/", "net/fr/"),
            "http://com": ("com", "", None), "no scheme": ("", "", None), "": ("", "", None), None: ("", "", None),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/"), "a://b.org?x=c://d.net/es/": ("b.org", "", None)}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, blocked boolean")
    found = {r.url: r for r in judge_urls(pages, none, RULES).collect()}
    assert {u: (r.host, r.path, r.rule) for u, r in found.items()} == urls
    assert found["http://shop.net/fr/"].verdict == "block" and found["x://www.example.com/en/"].verdict == "allow"


def test_urls_with_path_or_host_of_one_letter(spark):
    labelled = spark.createDataFrame([("a.org", "/", False), ("b", "/bad/page", True), ("c", "/", False), ("", "", False)],
                                     "host string, path string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://b/bad/page"), (3, "http://c/"), (4, None)],
                                  "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, labelled, []).collect()}
    assert found == {1: "allow", 2: "block", 3: "allow", 4: "allow"}


def test_url_model_agrees_with_rules_it_has_not_seen_applied(spark, sf001):
    rows = [r for r in page_verdicts(spark, sf001).collect() if r.rule]
    agree = sum((r.p_blocked >= 0.5) == (r.verdict == "block") for r in rows)
    assert agree >= 0.95 * len(rows) > 0
