"""The toxicity model on made-up documents: mild insults stand for toxic words."""

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import toxicity

INSULTS = ["dimwit", "nitwits", "numskull"]


@pytest.fixture(scope="module")
def marked(spark, make_docs):
    rng, rows, marks = np.random.default_rng(3), [], []
    for i in range(600):
        sentences = [" ".join(f"w{rng.integers(40):b}".replace("0", "a").replace("1", "b") for _ in range(8)) for _ in range(int(rng.integers(1, 30)))]
        toxic = i % 5 == 0
        if toxic:
            sentences[int(rng.integers(len(sentences)))] += f" {INSULTS[i % 3]}"
        rows.append((i, ". ".join(sentences), "a"))
        marks.append((i, None if i % 50 == 1 else int(toxic if i % 40 else not toxic)))
    rows += [(1000, None, None), (1001, "", "a"), (1002, "x" * 50_000, "a"), (1003, "Quiet words. NITWIT!", "a")]
    return make_docs(rows).withColumnRenamed("lang", "score"), spark.createDataFrame(marks, "doc_id long, toxic int")


def test_unseen_documents_are_told_apart_and_sentences_found(marked):
    docs, labels = marked
    scores = {r.doc_id: r for r in toxicity.score_texts(docs, toxicity.learn(docs, labels, ~toxicity.is_held_out())).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(scores) == 604 and all(0 <= r.score <= 1 for r in scores.values())
    held = {r.doc_id for r in docs.where(toxicity.is_held_out()).collect()} & set(range(600))
    assert len(held) > 80 and all((scores[i].score >= 0.5) == (i % 5 == 0) for i in held)
    for i in range(0, 600, 5):
        (found,) = scores[i].offending
        assert INSULTS[i % 3] in texts[i][found.start : found.end]
    # another form of a word that training has seen
    assert scores[1003].score > max(scores[i].score for i in range(600) if i % 5)
    assert scores[1000].score == scores[1001].score < 0.2 and scores[1002].score < 0.2


def test_little_to_learn_from(marked):
    docs, labels = marked
    for some in (labels.limit(0), labels.where("toxic = 0"), labels.where("toxic = 1")):
        model = toxicity.learn(docs, some, toxicity.F.lit(True))
        assert toxicity.score_texts(docs, model).where("score BETWEEN 0 AND 1").count() == 604
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_gradient():
    batch = pa.RecordBatch.from_pydict(
        {"toxic": [True, False, True, False], "plain": [3, 0, 0, 2], "sentences": [[[0, 1], [2]], [[1]], [], []]},
        pa.schema([("toxic", pa.bool_()), ("plain", pa.int64()), ("sentences", pa.list_(pa.list_(pa.int32())))]))
    weights = np.array([0.5, -0.3, 1.0, -2.0, -1.0])
    _, gradient = toxicity.loss_of_block(batch, weights)
    for i, step in enumerate(np.eye(5) * 1e-6):
        assert gradient[i] == pytest.approx((toxicity.loss_of_block(batch, weights + step)[0] - toxicity.loss_of_block(batch, weights - step)[0]) / 2e-6, rel=1e-5)
