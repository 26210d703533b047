"""Byte-level BPE encoding and decoding with a segment tree over the ranks of adjacent pairs.

A text is cut at special tokens and into pieces (words with the blank before them, numbers, punctuation, white
space). The pieces' bytes are merged by the vocabulary's merge list: each leaf of a segment tree holds the rank of
one adjacent pair, the root holds the leftmost pair of the lowest rank, and a merge updates three leaves and their
ancestors. A long run of letters or blanks thus costs n log n steps. Token ids travel as little-endian unsigned
32-bit integers in one binary value.

Defined results: a null text is read as the empty text and gives no tokens; equal texts give equal ids; further
columns are ignored. The vocabulary file (a tokenizer description in JSON) is read once by the session and sent to
the tasks.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import text_of
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

#: How texts are cut into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = 1 << 62
#: Pieces whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Bytes up to which pieces are merged many at a time.
SHORT = 64
#: Characters of text that are cut into pieces before their ids are looked up.
AT_ONCE = 2_000_000


class PairTree:
    """A segment tree over the adjacent pairs of a sequence: its root is the leftmost pair of the lowest rank."""

    def __init__(self, ranks: list[int]):
        self.size = size = 1 << max(len(ranks) - 1, 0).bit_length()
        # A value joins rank and place, so the smaller of two values is the lower rank, or the one more to the left.
        leaves = [NO_PAIR if r == NO_PAIR else r << 32 | i for i, r in enumerate(ranks)]
        self.nodes = nodes = [NO_PAIR] * size + leaves + [NO_PAIR] * (size - len(leaves))
        for k in range(size - 1, 0, -1):
            a, b = nodes[2 * k], nodes[2 * k + 1]
            nodes[k] = a if a < b else b

    def put(self, place: int, rank: int) -> None:
        nodes, k = self.nodes, place + self.size
        nodes[k] = rank if rank == NO_PAIR else rank << 32 | place
        while k > 1:
            a, b = nodes[k], nodes[k ^ 1]
            k >>= 1
            least = a if a < b else b
            if nodes[k] == least:
                break
            nodes[k] = least


def merge_short(words: list[bytes], byte_ids: np.ndarray, pairs: PairTable, width: int) -> list[bytes]:
    """Token ids of many words of ``width`` bytes at most: one segment tree for each, all moved on together.

    Row w of ``nodes`` is the tree of word w. Every round makes one merge in each word that still has a pair.
    """
    n, letters = len(words), np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, n)
    row = np.repeat(np.arange(n), lengths)
    column = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
    ids[row, column] = byte_ids[letters]
    after, before = (np.tile(np.r_[x, width], (n, 1)) for x in (np.arange(1, width + 1), np.r_[width, np.arange(width - 1)]))
    place = np.arange(width)
    nodes = np.full((n, 2 * width), NO_PAIR, np.int64)
    ranks = pairs.ranks(ids[:, :-1], ids[:, 1:])
    nodes[:, width:] = np.where(ranks == NO_PAIR, NO_PAIR, ranks << 32 | place)
    for k in range(width - 1, 0, -1):
        np.minimum(nodes[:, 2 * k], nodes[:, 2 * k + 1], out=nodes[:, k])
    live = np.arange(n)
    while len(live := live[nodes[live, 1] != NO_PAIR]):
        least = nodes[live, 1]
        i = least & 0xFFFFFFFF
        j, h = after[live, i], before[live, i]
        k = after[live, j]
        merged = pairs.merged[least >> 32]
        ids[live, i], ids[live, j] = merged, -1
        after[live, i], before[live, k] = k, i
        before[:, width] = after[:, width] = width
        left, right = pairs.ranks(ids[live, h], merged), pairs.ranks(merged, ids[live, k])
        # A word's last place never starts a pair, so its leaf can take the update of a neighbour that isn't there.
        left_place = np.minimum(h, width - 1)
        for at, rank in ((j, None), (i, right), (left_place, left)):
            nodes[live, width + at] = NO_PAIR if rank is None else np.where(rank == NO_PAIR, NO_PAIR, rank << 32 | at)
        paths = [width + j, width + i, width + left_place]
        for _ in range(width.bit_length() - 1):
            paths = [path >> 1 for path in paths]
            for up in paths:
                nodes[live, up] = np.minimum(nodes[live, 2 * up], nodes[live, 2 * up + 1])
    left = ids >= 0
    ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
    flat = ids[left].astype("<u4").tobytes()
    return [flat[a:b] for a, b in zip([0, *ends], ends)]


class PairTable:
    """The merge list as arrays: ranks of many pairs at once, and the token that each rank makes."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]]):
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        ranks = np.array([rank for rank, _ in pairs.values()], np.int64)
        self.merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self.merged[ranks] = [merged for _, merged in pairs.values()]
        order = np.argsort(keys)
        self.keys, self.by_key = np.r_[keys[order], NO_PAIR], np.r_[ranks[order], NO_PAIR]

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = np.where((a < 0) | (b < 0), -1, a << 32 | b)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.by_key[at], NO_PAIR)


class Coder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, description: str):
        d = json.loads(description)
        vocab = d["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = [vocab[letters[b]] for b in range(256)]
        self.pairs = {}
        for rank, merge in enumerate(d["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.pairs.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        byte_of = {c: b for b, c in enumerate(letters)}
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.special_ids = {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.table, self.byte_array = PairTable(self.pairs), np.array(self.byte_ids)
        self.known: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Merge adjacent pairs, the leftmost of the lowest rank first, until none can be merged."""
        n, pairs = len(ids), self.pairs
        if n < 2:
            return ids
        none = (NO_PAIR, 0)
        tree = PairTree([pairs.get(pair, none)[0] for pair in zip(ids, ids[1:])])
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        while (least := tree.nodes[1]) != NO_PAIR:
            i = least & 0xFFFFFFFF
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j] = pairs[ids[i], ids[j]][1], -1
            if j < n - 1:
                tree.put(j, NO_PAIR)
            if k < n:
                before[k] = i
                tree.put(i, pairs.get((ids[i], ids[k]), none)[0])
            else:
                tree.put(i, NO_PAIR)
            if (h := before[i]) >= 0:
                tree.put(h, pairs.get((ids[h], ids[i]), none)[0])
        return [x for x in ids if x >= 0]

    def learn(self, pieces: set[str]) -> None:
        """Work out the ids of pieces that aren't known yet: short ones together, long ones one by one."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        by_width = defaultdict(list)
        for piece in pieces.difference(self.known):
            by_width[max(2, 1 << (len(piece.encode()) - 1).bit_length())].append(piece)
        for width, some in by_width.items():
            words = [piece.encode() for piece in some]
            if width <= SHORT:
                self.known.update(zip(some, merge_short(words, self.byte_array, self.table, width)))
            else:
                self.known.update((piece, np.array(self.merge([self.byte_ids[b] for b in word]), "<u4").tobytes()) for piece, word in zip(some, words))

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        out, waiting, letters = [], [], 0
        for text in texts:
            waiting.append(text)
            letters += len(text)
            if letters > AT_ONCE:
                out += self._encode(waiting)
                waiting, letters = [], 0
        return out + self._encode(waiting)

    def _encode(self, texts: list[str]) -> list[bytes]:
        # Odd parts are special tokens.
        parts = [self.cuts.split(text) if self.cuts else [text] for text in texts]
        pieces = [[PIECES.findall(part) for part in some[::2]] for some in parts]
        self.learn(set(chain.from_iterable(chain.from_iterable(pieces))))
        ids = self.known.__getitem__
        return [
            b"".join(chain(map(ids, own[0]), *([self.special_ids[token], *map(ids, more)] for token, more in zip(some[1::2], own[1:]))))
            for some, own in zip(parts, pieces)
        ]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in own}
    others = (b for b in range(256) if b not in letters)
    letters |= {b: chr(256 + i) for i, b in enumerate(list(others))}
    return [letters[b] for b in range(256)]


@lru_cache(maxsize=2)
def coder(description: str) -> Coder:
    """One coder for each vocabulary in a Python worker, kept between tasks."""
    return Coder(description)


def vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer description, and the code that uses it, to the tasks."""
    ship_package(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, words: Broadcast) -> Column:
    """Token ids of each text, as binary."""
    @F.pandas_udf("binary")
    def token_ids(texts: pd.Series) -> pd.Series:
        return pd.Series(coder(words.value).encode_all(texts), dtype=object)

    return token_ids(text)


def decode(ids: Column, words: Broadcast) -> Column:
    """The text of each row of token ids."""
    @F.pandas_udf("string")
    def texts(batch: pd.Series) -> pd.Series:
        return batch.map(coder(words.value).decode)

    return texts(ids)


def encode_and_decode(text: Column, words: Broadcast) -> Column:
    """Token ids and the text they decode to, in one pass."""
    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        one = coder(words.value)
        ids = one.encode_all(texts)
        return pd.DataFrame({"ids": ids, "decoded": map(one.decode, ids)}, dtype=object)

    return both(text)


def tokenize_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them.

    ``with_ids`` adds the ids themselves, each as four bytes, the lowest first.
    """
    coded = encode_and_decode(text_of(text_col), vocabulary(docs.sparkSession, vocabulary_path))
    return docs.select(F.col(id_col).alias("doc_id"), coded.alias("coded")).select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
        *[F.col("coded.ids").alias("ids")] * with_ids,
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the 50,000-token byte-level vocabulary, and decode them again."""
    return tokenize_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
