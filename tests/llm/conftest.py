import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text, source) rows; the other columns are filled in."""
    def make(rows):
        return spark.createDataFrame([(i, text, None, source, None) for i, text, source in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Made-up rows with nulls, blanks, repeats, long texts and unusual characters."""
    return make_docs([
        (1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, "one", "a"), (5, "one", "b"), (6, "The cat and the dog. " * 3000, "c"),
        (7, "日本語 テキスト x y", "é"), (8, "x" * 20000, "a"), (9, "a\r\nb\r\n\r\na", "b"), (10, "<|endoftext|> </s> [INST]", "b"), (10, "<|endoftext|> </s> [INST]", "b"),
    ])
