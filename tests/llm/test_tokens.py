"""Token ids and counts against the libraries whose vocabularies are used."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm import bpe, token_count

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXT = st.text(st.one_of(st.sampled_from("aeht  \n'sé1▁<|>"), st.characters(exclude_categories=["Cs"])), max_size=80)


@pytest.fixture(scope="module")
def coder():
    with open(JSON, encoding="utf-8") as file:
        return bpe.Coder(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(JSON)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXT, max_size=4))
def test_ids_equal_the_librarys(coder, library, texts):
    ids = coder.encode_all(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [coder.decode(i) for i in ids] == texts


def test_long_pieces_use_the_same_merges(coder, library):
    for text in ("ab" * 4000, "=" * 3001, " " * 999 + "x", "thething" * 200):
        assert np.frombuffer(coder.encode_all([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXT, max_size=4))
def test_counts_equal_the_librarys(texts):
    with open(MODEL, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert token_count.transducer(model).count(texts).tolist() == [len(pieces.encode(t)) for t in texts]


def test_counts_over_many_chunks():
    with open(MODEL, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["a" * 5000, "the end " * 900, "", "=" * 1025 + "x", "word " + "h" * 255 + "e" * 257, " " * 700]
    assert token_count.transducer(model).count(texts).tolist() == [len(pieces.encode(t)) for t in texts]


def test_tables(spark, odd_docs, library):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    coded = bpe.tokenize_documents(odd_docs.withColumnRenamed("lang", "ids"), JSON).collect()
    assert len(coded) == 11
    for row in coded:
        assert row.n_tokens == len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)
    counted = token_count.count_tokens(odd_docs.withColumnRenamed("lang", "n_tokens"), MODEL, limit=3).collect()
    pieces = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in counted:
        n = len(pieces.encode(texts[row.doc_id]))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 3)
    assert bpe.tokenize_documents(odd_docs.limit(0), JSON).count() == token_count.count_tokens(odd_docs.limit(0), MODEL).count() == 0
