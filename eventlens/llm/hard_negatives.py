"""Hard negatives: rows of other labels that score nearly as high with an anchor as its positives do.

A score is the exact inner product of two vectors of whole numbers. Several candidates are packed into one wide
number: each component, made non-negative by a bias, has a field of its own bits. One multiplication with an
anchor's component then serves all of them, and the sums come apart again field by field. Wide numbers stay below
2**53, so a floating-point matrix product works them out exactly.

Anchors and candidates are dealt into blocks of bounded size by their ids, and each pair of blocks is one group of
a Spark job. A first job finds the anchors' positives, a second one their negatives; both keep the best of each
block, and a ranking over the blocks keeps the best of all.

Defined results: rows without an id, a label or a vector take no part; rows that repeat an id count as one, that with the
smallest label and vector; the smaller id wins among equal scores; missing components of shorter vectors count as
zero; scores beyond 2**62 count as 2**62; an anchor without positives, and an empty table, give no rows. Further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.vectors import longest, matrix
from eventlens.operators.topn import top_n
from eventlens.session import ship_package

#: Rows in a block, and anchors that are multiplied with a block at a time.
BLOCK_ROWS, ANCHORS_AT_ONCE = 16_384, 256
#: A double holds whole numbers of so many bits exactly.
EXACT_BITS = 53
LARGEST = 1 << 62


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The exact inner product of each anchor with each candidate, one row for each anchor."""
    bias = max(0, -int(candidates.min(initial=0)))
    most = candidates.shape[1] * max(int(anchors.max(initial=0)), -int(anchors.min(initial=0))) * (int(candidates.max(initial=0)) + bias)
    width = (2 * most + 1).bit_length()
    # Numbers too wide for a double are left to Python's own.
    kind, fields = (float, EXACT_BITS // width) if width <= EXACT_BITS else (object, 1)
    packed = np.zeros((-(-len(candidates) // fields), candidates.shape[1]), kind)
    for field in range(fields):
        own = candidates[field::fields].astype(kind) + bias
        packed[: len(own)] += own * (1 << width * field)
    # A field's sum lies between -most and most; raised by most, it borrows nothing from its neighbours.
    raised = sum(most << width * field for field in range(fields))
    wide = anchors.astype(kind) @ packed.T + raised
    wide = wide.astype(np.int64) if kind is float else wide
    biased = (anchors.astype(kind).sum(axis=1) * bias)[:, None]
    out = np.empty((len(anchors), len(candidates)), np.int64)
    for field in range(fields):
        own = wide[:, : len(range(field, len(candidates), fields))]
        out[:, field::fields] = np.clip(((own >> width * field) & ((1 << width) - 1)) - most - biased, -LARGEST, LARGEST)
    return out


def best(scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores, highest first, and equal ones in their order."""
    places = np.arange(len(scores))
    if len(scores) > n:
        places = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return places[np.argsort(-scores[places], kind="stable")][:n]


def block_of(table: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, each once, with their labels, vectors and places in the table."""
    ids, labels, vectors = table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"], dims)
    order = np.argsort(ids, kind="stable")
    if len(order) > 1 and (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return ids[order], labels[order], vectors[order], order


def scored_blocks(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """Per anchor: its id, its place in the table, and the ids, scores and likeness in label of a block's rows."""
    dims = max(longest(t["vector"]) for t in (anchors, rows))
    anchor_ids, anchor_labels, anchor_vectors, places = block_of(anchors, dims)
    ids, labels, vectors, _ = block_of(rows, dims)
    for start in range(0, len(anchor_ids) if len(ids) else 0, ANCHORS_AT_ONCE):
        scores = inner_products(anchor_vectors[start : start + ANCHORS_AT_ONCE], vectors)
        for i, own in enumerate(scores, start):
            yield anchor_ids[i], places[i], ids, own, labels == anchor_labels[i]


def _pairs(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate([np.broadcast_to(np.asarray(f[c], np.int64), len(f[-1])) for f in found] or [np.empty(0, np.int64)]) for c in range(len(names))]
    return pa.table(dict(zip(names, map(pa.array, columns))))


def positives_in(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds, for each anchor, the ``n`` rows of its label in a block that score highest, itself left out."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for anchor, _, ids, scores, same in scored_blocks(anchors, rows):
            others = np.flatnonzero(same & (ids != anchor))
            first = others[best(scores[others], n)]
            found.append((anchor, ids[first], scores[first]))
        return _pairs(found, ["anchor_id", "positive_id", "positive_score"])
    return find


def negatives_in(n: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds, for each anchor and positive, the ``n`` rows of other labels in a block that score highest within the limits."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found, positives = [], anchors["positives"].to_pylist()
        for anchor, place, ids, scores, same in scored_blocks(anchors, rows):
            others = np.flatnonzero(~same)
            for positive in positives[place]:
                score = positive["positive_score"]
                low, high = -(-least * score // 100), most * score // 100
                near = others[(scores[others] >= low) & (scores[others] <= high)]
                first = near[best(scores[near], n)]
                found.append((anchor, positive["positive_id"], score, ids[first], scores[first]))
        return _pairs(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], find, schema: str) -> DataFrame:
    """Apply ``find`` to each pair of a block of anchors and a block of rows."""
    def dealt(side: DataFrame, own: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        all_others = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        names = ("anchor_block", "row_block") if own == 0 else ("row_block", "anchor_block")
        # New columns of the same names, since both sides come from one table.
        return side.toDF(*side.columns).withColumns({names[0]: number, names[1]: all_others}).groupBy("anchor_block", "row_block")

    def of_tables(left: pa.Table, right: pa.Table) -> pa.Table:
        return find(left, right)

    return dealt(anchors, 0).cogroup(dealt(rows, 1)).applyInArrow(of_tables, schema)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, between: tuple[int, int] = (30, 90),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Mine negatives for the rows where ``is_anchor`` holds, from vectors of whole numbers (see ``whole_vectors``).

    An anchor's positives are the other rows of its label with the highest scores. For each of them, the highest
    scoring rows of other labels are returned whose score is ``between`` so many percent of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = rows.dropna(subset=[id_col, label_col, vector_col]).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    anchors = usable.where("is_anchor").drop("is_anchor")
    candidates = usable.drop("is_anchor")
    n_anchors, n_rows = usable.agg(F.count_if("is_anchor"), F.count("*")).first()
    # At least a few blocks for each core, unless they would be tiny.
    spread = min(2 * spark.sparkContext.defaultParallelism, n_rows // 1024)
    blocks = max(1, -(-n_anchors // BLOCK_ROWS)), max(1, -(-n_rows // BLOCK_ROWS), spread)

    near = _in_blocks(anchors, candidates, blocks, positives_in(positives), "anchor_id long, positive_id long, positive_score long")
    own = top_n(near, ["anchor_id"], ["positive_id"], positives, "positive_score").groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = anchors.join(own, anchors["id"] == own["anchor_id"]).drop("anchor_id")
    found = _in_blocks(
        with_positives, candidates, blocks, negatives_in(negatives, *between),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = top_n(found, ["anchor_id", "positive_id"], ["negative_id"], negatives, "negative_score")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
