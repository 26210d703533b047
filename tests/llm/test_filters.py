"""Operators that filter documents return all other columns as they are."""

import pytest
from pyspark.sql import functions as F

from eventlens.llm import line_dedup, mixing, quality, simhash

NAMES = ["_kept", "_first", "_planned", "_times", "_turn", "_doc", "_version", "_removed", "col", "line", "host", "kept", "size", "fp"]


@pytest.mark.parametrize("operator", [quality.keep_good_documents, line_dedup.clean_documents, simhash.one_per_group, mixing.mix_documents])
def test_other_columns_stay(odd_docs, make_docs, operator):
    good = make_docs([(20 + n, " ".join(f"word{n * i}" for i in range(80)), "good") for n in range(1, 30)])
    docs = odd_docs.union(good).select("*", *[F.lit(name).alias(name) for name in NAMES])
    kept = operator(docs)
    rows = kept.collect()
    assert kept.columns == docs.columns and rows
    assert all(row[name] == name for row in rows for name in NAMES)
    assert operator(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_cleaned_apart(make_docs):
    docs = make_docs([(0, "menu", "a"), (1, "menu\nmine", "b"), (1, "menu\nyours", "c"), (2, "menu", "d"), (3, None, "e")])
    cleaned = {(row.doc_id, row.text) for row in line_dedup.clean_documents(docs).collect()}
    assert cleaned == {(0, "menu"), (1, "mine"), (1, "yours"), (3, None)}
