import pytest

# Texts made up for these tests: missing, empty, without words, very long, repeated, and with odd signs.
ODD_TEXTS = [None, "", " \n\t ", "!!!", "one", "a b c", "naïve café  \x00 ΣΑΣ 世界", "tab\tand\nbreak\r\n", "x " * 30_000,
             "The same line here. " * 40, "The same line here. " * 40]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, repeated rows, missing ids and columns whose names clash with results."""
    rows = [(i, t, "en", 0.5, i) for i, t in enumerate(ODD_TEXTS)] + [(3, "!!!", None, None, 1), (None, "no id", "en", 1.0, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, row long").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, score double, row long")
