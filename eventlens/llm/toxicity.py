"""Toxicity of documents, learnt from marks on whole documents, and the sentences that cause it.

A document is a bag of sentences, and is toxic if any of them is. Each sentence gets a probability by logistic
regression on its words and their beginnings. A noisy-or combines them: a document is clean only if every sentence
is, and if it isn't marked toxic for no visible reason, which has a small probability of its own. The marks on
documents are all that training needs. It sees the words that set toxic documents apart from clean ones by more than
chance. Their weights are fitted by L-BFGS, whose gradients a Spark job sums over the documents at each step.

At most ``TRAINING_ROWS`` marked documents are used for training, chosen by a hash of their ids; all of their text
counts, and every document is scored.

Defined results: a null text is read as the empty text, whose score is the probability of a mark for no visible
reason; documents without a mark are scored like others; without any marks, or with marks of one kind only, scores
stay near the prior; rows that repeat an id are scored one by one; an empty table gives an empty result. Further
columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import text_of
from eventlens.session import run_dir, ship_package
from eventlens.sources.tables import read_table

SENTENCE = re.compile(r"[^.!?。！？\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Marked documents used for training, and words that have a weight, at most.
TRAINING_ROWS, VOCABULARY = 50_000, 2048
#: Lengths of the beginnings of words that can have a weight like whole words.
BEGINNINGS = (4, 5, 6)
#: Traits of documents that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 500_000
#: Documents that must have a word before it can have a weight.
LEAST_DOCUMENTS = 5
#: Likelihood ratio, as a logarithm, that a word needs for a weight. Chance alone gives it to one in 100,000.
LEAST_RATIO = 10.0
#: Strength of the pull of all weights towards where they start, which is what each trait says by itself.
PULL = 0.1
#: Where training starts: the log odds of a sentence without known words, and of a mark for no visible reason.
START = (-6.0, -3.0)
STEPS, MEMORY = 40, 8
#: Tasks of a training step; its documents are few and small.
TRAINING_TASKS = 12
#: The score from which a sentence or document counts as toxic.
TOXIC = 0.5


def traits(word: str) -> list[str]:
    """What a word can have a weight for: itself, and its beginnings, which it shares with its inflected forms."""
    return [word, *(word[:k] + "-" for k in BEGINNINGS if len(word) >= k)]


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def _count_traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        found = list(clean.keys() | toxic.keys())
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array([clean[t] for t in found], pa.int64()), pa.array([toxic[t] for t in found], pa.int64())],
            ["trait", "clean", "toxic"])

    clean, toxic = Counter(), Counter()
    for batch in batches:
        for text, mark in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            (toxic if mark else clean).update({t for w in set(WORD.findall(text.lower())) for t in traits(w)})
            if len(clean) + len(toxic) > COUNTED_AT_ONCE:
                yield counted()
                clean, toxic = Counter(), Counter()
    yield counted()


def telling_traits(marked: DataFrame) -> dict[str, float]:
    """The words and beginnings of words whose presence tells most about a document's mark, by the likelihood ratio of both counts.

    Each comes with the log of how much more common it is in toxic documents than in clean ones.
    """
    n_toxic, n = marked.agg(F.count_if("toxic"), F.count("*")).first()
    counts = marked.mapInArrow(_count_traits, "trait string, clean long, toxic long").groupBy("trait").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS)
    seen = F.col("clean") + F.col("toxic")

    def part(found: Column, of: int, share: Column) -> Column:
        return F.when(found > 0, found * F.log(found / (share * of))).otherwise(0.0)

    share = seen / float(max(n, 1))
    ratio = sum(part(found, of, s) for found, of, s in (
        (F.col("toxic"), n_toxic, share), (n_toxic - F.col("toxic"), n_toxic, 1 - share),
        (F.col("clean"), n - n_toxic, share), (n - n_toxic - F.col("clean"), n - n_toxic, 1 - share)))
    lift = F.log((F.col("toxic") + 1) / float(n_toxic + 2)) - F.log((F.col("clean") + 1) / float(n - n_toxic + 2))
    top = counts.select("trait", ratio.alias("ratio"), lift.alias("lift")).where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "trait").limit(VOCABULARY)
    return {r.trait: r.lift for r in top.collect()}


class Traits:
    """Finds the known traits in sentences. Most words are ruled out by their first letters alone."""

    def __init__(self, known: Iterable[str]):
        self.known = frozenset(known)
        self.heads = frozenset(t[: BEGINNINGS[0]] for t in known)

    def of(self, sentence: str) -> set[str]:
        words = {w for w in WORD.findall(sentence.lower()) if w[: BEGINNINGS[0]] in self.heads}
        return {t for w in words for t in traits(w) if t in self.known}


def _with_features(marked: DataFrame, places) -> DataFrame:
    """Per document its mark, how many sentences have no known trait, and the known traits of each other sentence."""
    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Traits(places.value)
        for batch in batches:
            found = [[[places.value[t] for t in known.of(s)] for s in SENTENCE.findall(text)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([sum(not s for s in doc) for doc in found], pa.int64()),
                 pa.array([[s for s in doc if s] for doc in found], pa.list_(pa.list_(pa.int32())))], ["toxic", "plain", "sentences"])

    return marked.mapInArrow(of_batch, "toxic boolean, plain long, sentences array<array<int>>")


def loss_of_block(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The loss of a block of documents and its gradient. The last two weights are those of ``START``."""
    toxic, plain = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool), batch.column("plain").to_numpy().astype(float)
    sentences = batch.column("sentences")
    doc = np.repeat(np.arange(len(toxic)), sentences.value_lengths().to_numpy())
    words = sentences.flatten()
    sentence, word = np.repeat(np.arange(len(doc)), words.value_lengths().to_numpy()), words.flatten().to_numpy()
    base, unseen = weights[-2:]
    z = base + np.bincount(sentence, weights[word], len(doc))
    clean = -(np.bincount(doc, softplus(z), len(toxic)) + plain * softplus(base) + softplus(unseen))  # log of the chance to be clean
    clean = np.minimum(clean, -1e-12)
    loss = np.where(toxic, -np.log(-np.expm1(clean)), -clean).sum()
    slope = np.where(toxic, -1 / np.expm1(-clean), 1.0)  # by how much the loss grows with what makes a document toxic
    odds = lambda at: np.exp(-softplus(-at))
    of_sentence = slope[doc] * odds(z)
    gradient = np.bincount(word, of_sentence[sentence], len(weights))
    gradient[-2] = of_sentence.sum() + (slope * plain).sum() * odds(base)
    gradient[-1] = slope.sum() * odds(unseen)
    return loss, gradient


def _loss(features: DataFrame, weights: np.ndarray, expected: np.ndarray) -> tuple[float, np.ndarray]:
    """The loss over all training documents and its gradient, by one Spark job."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient = 0.0, np.zeros(len(weights))
        for batch in batches:
            more, slope = loss_of_block(batch, weights)
            loss, gradient = loss + more, gradient + slope
        yield pa.RecordBatch.from_arrays([pa.array([loss]), pa.array([gradient.tobytes()])], ["loss", "gradient"])

    parts = features.mapInArrow(of_task, "loss double, gradient binary").collect()
    away = weights - expected
    return sum(p.loss for p in parts) + PULL / 2 * (away @ away), sum((np.frombuffer(p.gradient) for p in parts), PULL * away)


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """L-BFGS: step along the gradient bent by the last steps' curvature, halved until the loss falls."""
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, used = -slope, []
        for moved, turned in reversed(past):
            used.append((moved @ way) / (moved @ turned))
            way = way - used[-1] * turned
        way = way * ((past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.linalg.norm(slope), 1.0))
        for (moved, turned), share in zip(past, reversed(used)):
            way = way + (share - (turned @ way) / (moved @ turned)) * moved
        length, fall = 1.0, way @ slope
        while (tried := loss(x + length * way))[0] > value + 1e-4 * length * fall and length > 1e-4:
            length /= 2
        if tried[0] >= value:
            break
        moved, turned, gained = length * way, tried[1] - slope, value - tried[0]
        x, (value, slope) = x + moved, tried
        if moved @ turned > 0:
            past = [*past, (moved, turned)][-MEMORY:]
        if gained < 1e-5 * abs(value):
            break
    return x


def learn(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> tuple[dict[str, float], float, float]:
    """Fit the model to the rows of ``labels`` (an id and ``toxic``) where ``training`` holds.

    Returns the words' weights and the log odds of a sentence without any and of a mark for no visible reason.
    """
    spark = docs.sparkSession
    chosen = labels.where(training & F.col("toxic").isNotNull()).select(F.col(id_col).alias("_id"), (F.col("toxic") > 0).alias("toxic"))
    chosen = chosen.groupBy("_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS)
    # An id and a mark for each row, a few megabytes at most.
    marked = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(text_of(text_col).alias("text"), "toxic")
    lifts = telling_traits(marked)
    path = f"{run_dir(spark, 'toxicity')}/features"
    places = spark.sparkContext.broadcast({t: i for i, t in enumerate(lifts)})
    _with_features(marked, places).coalesce(TRAINING_TASKS).write.parquet(path)
    features = spark.read.parquet(path).coalesce(TRAINING_TASKS)
    expected = np.r_[list(lifts.values()), START]
    weights = minimise(lambda x: _loss(features, x, expected), expected)
    return dict(zip(lifts, weights[:-2].tolist())), float(weights[-2]), float(weights[-1])


class Judge:
    """Scores texts with a fitted model: the traits' weights and the two log odds of ``START``."""

    def __init__(self, weights: dict[str, float], base: float, unseen: float):
        self.weights, self.base, self.traits = weights, base, Traits(weights)
        self.plain, self.unseen = float(softplus(base)), float(softplus(unseen))

    def __call__(self, text: str) -> tuple[float, list[dict]]:
        """The text's score, and the bounds and scores of the sentences that are likely toxic."""
        doubt, offending = self.unseen, []
        for sentence in SENTENCE.finditer(text):
            own = self.plain
            if found := self.traits.of(sentence[0]):
                own = float(softplus(self.base + math.fsum(map(self.weights.__getitem__, found))))
                if (score := -math.expm1(-own)) >= TOXIC:
                    offending.append({"start": sentence.start(), "end": sentence.end(), "score": score})
            doubt += own
        return -math.expm1(-doubt), offending


def score_texts(docs: DataFrame, model: tuple[dict[str, float], float, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``score`` from 0 to 1, and ``offending``: start, end and score of sentences that are likely toxic."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        judge = Judge(*shared.value)
        return pd.DataFrame([judge(t) for t in texts], columns=["score", "offending"])

    return docs.select(F.col(id_col), of_batch(text_of(text_col)).alias("found")).select(id_col, "found.score", "found.offending")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learnt from the labels of four in five of them."""
    docs = read_table(spark, folder, "documents")
    ship_package(spark)
    scores = score_texts(docs, learn(docs, read_table(spark, folder, "labels"), ~is_held_out()))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "offending")
