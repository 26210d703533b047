"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints are split into blocks. Two that differ in ``max_bits`` bits agree on all but ``max_bits`` blocks, so
with two blocks more than that they share a pair of blocks: fingerprints are joined on each pair of blocks and
verified by their Hamming distance. Where very many fingerprints share a pair of blocks, they are linked
through the points halfway between them instead of pair by pair, which finds the same components.

Defined results: a null or wordless text has fingerprint zero and is linked like any other; a text shorter than a
shingle is one shingle; equal texts have equal fingerprints; rows that repeat an id are returned one by one and
stay or go together; an
empty table gives an empty result. Further columns are ignored by ``near_duplicate_groups`` and returned
untouched by ``one_per_group``.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.components import connected_components
from eventlens.llm.texts import text_of
from eventlens.session import ensure_checkpoint_dir, ship_package
from eventlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints sharing a pair of blocks from which on they are linked through the points between them.
CROWD = 64


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is the majority of that bit in its shingles' XXH64 values."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _flips(radius: int) -> list[int]:
    return [_mask(bits) for r in range(radius + 1) for bits in combinations(range(64), r)]


def _crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints of ``crowd`` within ``max_bits`` of each other.

    Two fingerprints at distance d or less have a point within d // 2 of one and (d + 1) // 2 of the other.
    At each point, every fingerprint is linked to the smallest that lies within the shorter reach. No point has
    more fingerprints than there are ways to flip so few bits, however large the crowd.
    """
    short, long = _flips(max_bits // 2), _flips((max_bits + 1) // 2)[len(_flips(max_bits // 2)):]
    flips = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(i < len(short)).alias("near")) for i, m in enumerate(short + long)])
    points = crowd.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip.mask")).alias("point"), "flip.near"
    )
    met = points.groupBy("point").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("least"), F.collect_set("fp").alias("fps"))
    return met.where((F.size("fps") > 1) & F.col("least").isNotNull()).select("least", F.explode("fps").alias("fp")).where("fp != least").distinct()


def fingerprint_links(distinct_fps: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Pairs of fingerprints (column ``fp``) that connect all those within ``max_bits`` bits of each other."""
    width = 64 // (max_bits + 2)
    edges = [*range(0, width * (max_bits + 2), width), 64]
    blocks = [_mask(range(a, b)) for a, b in zip(edges, edges[1:])]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(a | b)).alias("bits")) for i, (a, b) in enumerate(combinations(blocks, 2))])
    blocked = distinct_fps.select("fp", F.explode(keys).alias("block"))
    shared = blocked.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    candidates = blocked.join(shared, "block").checkpoint()
    few = candidates.where(F.col("members") <= crowd)
    pairs = (
        few.select("block", F.col("fp").alias("a")).join(few.select("block", F.col("fp").alias("b")), "block")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    )
    return pairs.union(_crowd_links(candidates.where(F.col("members") > crowd).select("fp").distinct(), max_bits)).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its fingerprint as 16 hexadecimal digits and the smallest id that links lead to."""
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("doc_id"), fingerprints(text_of(text_col), shingle_words).alias("fp")).checkpoint()
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(classes.select("fp"), max_bits))
    rooted = classes.join(roots, classes.fp == roots.node, "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(firsts, "root").select("fp", "component_id")
    return marked.join(components, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents with one, the lowest id, of each group of near-duplicates."""
    id_col = options.get("id_col", "doc_id")
    firsts = near_duplicate_groups(docs, **options).where("doc_id <=> component_id").select(F.col("doc_id").alias("_first"))
    return docs.join(firsts, docs[id_col].eqNullSafe(firsts["_first"]), "left_semi")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints over three-word shingles differ in two bits at most."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
