"""Count tokens with a finite-state transducer compiled from a subword vocabulary.

Merging adjacent pieces by score has a local property: a sequence of tokens is the right one if every two neighbours
in it are. So it suffices to know, for each place where a token may still be open, which token came before it. Those
are the transducer's states; reading a character leads to one next state and emits by how many tokens the
count changes (it can fall, when a character completes a longer token). States are compiled when first reached.

Texts are cut into chunks of equal length, which run side by side. A chunk's state map tells for any state before
it the state after it and the tokens emitted: from the first two characters on that no token holds side by side, all
states lead on alike, so a map is a short head still to be read and a constant. The maps of neighbouring chunks
are composed pairwise until one is left for each text.

Defined results: a null text is read as the empty text, which has no tokens; characters outside the vocabulary
count as their UTF-8 bytes; rows that repeat an id are counted one by one; further columns are ignored.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import text_of
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

BLANK = "▁"
CHUNK = 256
#: Characters of text that are worked on together.
AT_ONCE = 2_000_000
#: Entries of the transition table from which on a task starts it afresh with the next texts.
TABLE_ENTRIES = 40_000_000
NONE = -1


class Vocabulary:
    """Pieces with their ranks, and whether two tokens can stand side by side."""

    def __init__(self, scores: dict[str, float]):
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = {piece: order[score] for piece, score in scores.items()}
        self.pieces = list(scores)
        self.neighbours = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        self.joined = {c for pair in self.neighbours for c in pair}
        self.children: list[dict[str, int]] = [{}]
        self.token = [NONE]
        for number, piece in enumerate(self.pieces):
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.token.append(NONE)
                node = self.children[node][c]
            self.token[node] = number
        self.stand = {}

    def merge(self, text: str) -> list[str]:
        """Merge the leftmost pair of the best score until none is left."""
        parts, rank = list(text), self.rank
        while len(parts) > 1:
            best, at = min((rank.get(a + b, len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == len(rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def side_by_side(self, before: int, token: int) -> bool:
        """Whether merging the two tokens' joint text gives the two tokens again."""
        pair = (before, token)
        if pair not in self.stand:
            b = self.pieces[token]
            a = "" if before == NONE else self.pieces[before]
            self.stand[pair] = (a + b not in self.rank or not a) and self.merge(a + b) == [a, b][not a :]
        return self.stand[pair]


class Transducer:
    """Deterministic: state and character give the next state and the change of the token count."""

    def __init__(self, scores: dict[str, float]):
        self.words = Vocabulary(scores)
        self.class_of = np.full(0x110000, NONE, np.int32)
        self.letters: list[str] = []
        self.lone: dict[int, int] = {}
        self.start_afresh(128)

    def start_afresh(self, width: int) -> None:
        """Forget all states but the first, in which nothing has been read."""
        self.states = {((0, NONE, 0),): 0}
        self.entries = [((0, NONE, 0),)]
        self.next = np.full((1024, width), NONE, np.int32)
        self.emits = np.zeros((1024, width), np.int8)

    def classes(self, points: np.ndarray) -> np.ndarray:
        """Number the characters. Those that no longer token holds differ only in how many tokens they are."""
        for point in np.unique(points[self.class_of[points] == NONE]).tolist():
            c = chr(point)
            if c in self.words.joined:
                self.class_of[point] = len(self.letters)
                self.letters.append(c)
            else:
                tokens = 1 if c in self.words.rank else len(c.encode())
                if tokens not in self.lone:
                    self.lone[tokens] = len(self.letters)
                    self.letters.append("")
                self.class_of[point] = self.lone[tokens]
        if len(self.letters) > self.next.shape[1] or self.next.size > TABLE_ENTRIES:
            self.start_afresh(max(128, 1 << (len(self.letters) - 1).bit_length()))
        n = len(self.letters)
        if getattr(self, "meet", np.zeros((0, 0))).shape[0] < n:
            self.meet = np.array([[bool(a and b) and a + b in self.words.neighbours for b in self.letters] for a in self.letters])
        return self.class_of[points]

    def compile(self, state: int, letter: int) -> None:
        """Work out one transition.

        A state lists the places where a token may have begun, as a node of the trie of pieces, with the token
        before that place and the count there, relative to the count now.
        """
        words, c = self.words, self.letters[letter]
        found, reading = None, []
        for node, before, count in self.entries[state] if c else ():
            child = words.children[node].get(c)
            if child is None:
                continue
            if node == 0 and before != NONE and words.pieces[before][-1] + c not in words.neighbours:
                before = NONE
            token = words.token[child]
            if found is None and token != NONE and words.side_by_side(before, token):
                found = (token, count + 1)
            if words.children[child]:
                reading.append((child, before, count))
        if found is None:
            found = (NONE, next((n for n, k in self.lone.items() if k == letter), 0) if not c else len(c.encode()))
        token, change = found
        key = ((0, token, 0), *((node, before, count - change) for node, before, count in reading))
        if key not in self.states:
            self.states[key] = len(self.entries)
            self.entries.append(key)
            if len(self.entries) > len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, NONE)])
                self.emits = np.concatenate([self.emits, np.zeros_like(self.emits)])
        self.next[state, letter], self.emits[state, letter] = self.states[key], change

    def run(self, codes: np.ndarray, at: np.ndarray, end: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read many stretches side by side; returns the states after them and the tokens emitted."""
        at, state, count = at.copy(), state.copy(), np.zeros(len(at), np.int64)
        live = np.flatnonzero(at < end)
        while len(live):
            now, letter = state[live], codes[at[live]]
            then = self.next[now, letter]
            if then.min() < 0:
                missing = then < 0
                width = self.next.shape[1]
                for pair in np.unique(now[missing] * width + letter[missing]).tolist():
                    self.compile(*divmod(pair, width))
                then = self.next[now, letter]
            state[live] = then
            count[live] += self.emits[now, letter]
            at[live] += 1
            live = live[at[live] < end[live]]
        return state, count

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        full = [i for i, text in enumerate(texts) if text]
        counts = np.zeros(len(texts), np.int64)
        if full:
            points = np.frombuffer("".join(BLANK + texts[i] for i in full).replace(" ", BLANK).encode("utf-32-le", "surrogatepass"), "<u4")
            lengths = np.array([len(texts[i]) + 1 for i in full])
            counts[full] = self._count(self.classes(points), lengths)
        return counts

    def _count(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ends = np.cumsum(lengths)
        apart = np.r_[True, ~self.meet[codes[:-1], codes[1:]]]
        apart[ends[:-1]] = True
        chunks = -(-lengths // CHUNK)
        text = np.repeat(np.arange(len(lengths)), chunks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = (ends - lengths)[text] + number * CHUNK
        end = np.minimum(start + CHUNK, ends[text])
        places = np.r_[np.flatnonzero(apart), len(codes)]
        head = np.minimum(places[np.searchsorted(places, start)], end)
        state, count = self.run(codes, head, end, np.zeros(len(text), np.int64))
        while len(text) > len(lengths):
            first = np.r_[True, text[1:] != text[:-1]]
            number = np.arange(len(text)) - np.flatnonzero(first)[np.cumsum(first) - 1]
            right = np.flatnonzero(number % 2 == 1)
            left = right - 1
            # The left map's state, if it is known, reads on through the right one's head.
            known = head[left] < end[left]
            reads = right[known]
            after, emitted = self.run(codes, start[reads], head[reads], state[reads - 1])
            count[reads] += count[reads - 1] + emitted
            open_end = head[reads] == end[reads]
            state[reads[open_end]] = after[open_end]
            head[reads] = head[reads - 1]
            start[right] = start[left]
            text, start, end, head, state, count = (np.delete(x, left) for x in (text, start, end, head, state, count))
        return count


@lru_cache(maxsize=2)
def transducer(model: bytes) -> Transducer:
    """One transducer for each vocabulary in a Python worker, kept between tasks."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    normal = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_byte(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
    return Transducer({pieces.id_to_piece(i): pieces.get_score(i) for i in normal})


def token_counts(text: Column, model: Broadcast) -> Column:
    """The number of tokens of each text."""
    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        count, out, some, size = transducer(model.value).count, [], [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > AT_ONCE:
                out.append(count(some))
                some, size = [], 0
        return pd.Series(np.concatenate([*out, count(some)]))

    return counts(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: its bytes and tokens, and whether it has more than ``limit`` tokens."""
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    text = text_of(text_col)
    counted = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), token_counts(text, model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents in the 32,000-piece vocabulary, to find those beyond a context of 4,096."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
