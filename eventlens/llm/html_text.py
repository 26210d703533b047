"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read into its leaf blocks: stretches of text between tags that begin or end a block, each with the tags,
classes and ids of its ancestors. The field weighs these and a few features of the text, and which labels follow each
other; Viterbi decoding gives the most likely labels of the whole page. It is trained on labelled pages
(``labelled_pages``), a fixed number of them, by gradient ascent on their likelihood.

Defined results: a null page has no text; a page without an article gives the empty text; broken markup is read as
browsers do, up to its end; rows that repeat an id are extracted one by one; further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.labelled_pages import labelled_pages
from eventlens.llm.texts import text_of
from eventlens.session import ship_package
from eventlens.sources.tables import read_table

#: Pages to train on.
TRAINING_PAGES = 1500
STEPS, RATE, DECAY = 150, 0.3, 1e-4
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "object"}
#: Tags that an opening tag of the same kind closes.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Block tags that end an open paragraph.
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
LANDMARKS = {"nav", "header", "footer", "aside", "form", "article", "main", "section"}
NAMES = re.compile(r"[a-z]+")


class Element(NamedTuple):
    """An open element, with what its path from the root says about the text in it."""

    tag: str
    known: frozenset[str] = frozenset()
    marks: tuple[str, ...] = ()
    parent: str = ""

    def child(self, tag: str, names: list[str]) -> Element:
        more = {f"name {name}" for name in names}
        if tag not in INLINE:
            more.add(f"in {tag}")
        return Element(
            tag, self.known if more <= self.known else self.known | more,
            (*self.marks, tag)[-2:] if tag in LANDMARKS else self.marks, self.parent if tag in INLINE else tag)

    def features(self) -> frozenset[str]:
        return self.known | {f"marks {' '.join(self.marks)}", f"parent {self.parent}"}


class Blocks(HTMLParser):
    """Collects a page's leaf blocks as (text, features of the ancestors, share of the text in links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.counts: Counter[str] = Counter()
        self.found: list[tuple[str, frozenset[str], float]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.ancestors: frozenset[str] | None = None

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            if self.ancestors is None:
                self.ancestors = (self.open[-1] if self.open else Element("")).features()
            self.found.append((text, self.ancestors, self.linked / len(text)))
        self.pieces, self.linked = [], 0

    def leave(self, count: int) -> None:
        """Close the open tags from number ``count`` on."""
        if any(element.tag not in INLINE for element in self.open[count:]):
            self.end_block()
        self.counts.subtract(element.tag for element in self.open[count:])
        del self.open[count:]
        self.ancestors = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
        closes = CLOSED_BY_NEXT.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        if closes:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i].tag in closes:
                    self.leave(i)
                    break
                if self.open[i].tag not in INLINE and self.open[i].tag not in closes:
                    break
        if tag not in VOID:
            names = [name for key, value in attrs if key in ("class", "id", "role") and value for name in NAMES.findall(value.lower())]
            self.open.append((self.open[-1] if self.open else Element("")).child(tag, names))
            self.counts[tag] += 1
            self.ancestors = None

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag]:
            self.leave(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag in UNSEEN:
            return
        self.pieces.append(data)
        if self.counts["a"]:
            self.linked += len(data.strip())


def leaf_blocks(html: str) -> list[tuple[str, frozenset[str], float]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def features(text: str, ancestors: frozenset[str], linked: float) -> list[str]:
    return [
        *ancestors, "any", f"length {min(len(text).bit_length(), 9)}", f"linked {round(3 * linked)}",
        "sentence" if text[-1] in ".!?" else "no sentence", "copyright" if "©" in text else "no copyright",
    ]


def training_sequences(count: int) -> list[tuple[list[list[str]], list[int]]]:
    """Blocks' features and labels. Parts are told apart by marks in the markup, which the features don't see."""
    sequences = []
    for page in labelled_pages(count):
        html = "".join(re.sub(r">(?=[^<])", ">\u0001" if own else ">\u0002", part) for own, part in page)
        blocks = leaf_blocks(html)
        labels = [int("\u0001" in text) for text, _, _ in blocks]
        cleaned = [(text.replace("\u0001", "").replace("\u0002", "").strip() or ".", a, linked) for text, a, linked in blocks]
        sequences.append(([features(*block) for block in cleaned], labels))
    return sequences


def train(count: int = TRAINING_PAGES) -> dict[str, np.ndarray]:
    """Fit the field. Returns each feature's weights for (other, article), and the transitions as "next 0", "next 1"."""
    sequences = training_sequences(count)
    names = {name: i for i, name in enumerate(dict.fromkeys(n for blocks, _ in sequences for own in blocks for n in own))}
    pages, longest = len(sequences), max(len(labels) for _, labels in sequences)
    labels, there = np.zeros((pages, longest), int), np.zeros((pages, longest), bool)
    cell, feature = [], []
    for p, (blocks, own) in enumerate(sequences):
        labels[p, : len(own)], there[p, : len(own)] = own, True
        for t, block in enumerate(blocks):
            cell += [p * longest + t] * len(block)
            feature += [names[name] for name in block]
    cell, feature = np.array(cell), np.array(feature)
    weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    truth = np.eye(2)[labels] * there[..., None]
    pairs = there[:, 1:]
    true_moves = np.einsum("pti,ptj->ij", truth[:, :-1], truth[:, 1:])
    for _ in range(STEPS):
        scores = np.stack([np.bincount(cell, weights[feature, y], pages * longest) for y in (0, 1)], -1).reshape(pages, longest, 2)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] += np.where(there[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1), 0)
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(there[:, t + 1, None], np.logaddexp.reduce(moves + (scores + back)[:, t + 1, None, :], axis=2), 0)
        total = np.logaddexp.reduce(ahead + back, axis=2)
        expected = np.exp(ahead + back - total[..., None]) * there[..., None]
        both = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[:, 1:, None, None]) * pairs[..., None, None]
        miss = (truth - expected).reshape(-1, 2)
        slopes = [np.stack([np.bincount(feature, miss[cell, y], len(names)) for y in (0, 1)], -1), true_moves - both.sum(axis=(0, 1))]
        for value, slope, square in zip((weights, moves), slopes, squares):
            slope -= DECAY * pages * value
            square += slope**2
            value += RATE * slope / np.sqrt(square)
    return {name: weights[i] for name, i in names.items()} | {f"next {y}": moves[y] for y in (0, 1)}


@lru_cache(maxsize=1)
def trained(count: int) -> dict[str, np.ndarray]:
    return train(count)


def label(blocks: list[list[str]], weights: dict[str, tuple[float, float]]) -> list[int]:
    """The most likely labels of a page's blocks, by Viterbi's method."""
    none, moves = (0.0, 0.0), (weights["next 0"], weights["next 1"])
    best, came = (0.0, 0.0), []
    for number, own in enumerate(blocks):
        score = [sum(weights.get(name, none)[y] for name in own) for y in (0, 1)]
        if number:
            via = [int(best[1] + moves[1][y] > best[0] + moves[0][y]) for y in (0, 1)]
            came.append(via)
            score = [score[y] + best[via[y]] + moves[via[y]][y] for y in (0, 1)]
        best = tuple(score)
    labels = [int(best[1] > best[0])] if blocks else []
    for via in reversed(came):
        labels.append(via[labels[-1]])
    return labels[::-1]


def main_text(html: str, weights: dict[str, tuple[float, float]]) -> str:
    """The page's article, one line for each block."""
    blocks = leaf_blocks(html)
    chosen = label([features(*block) for block in blocks], weights)
    return "\n".join(text for (text, _, _), keep in zip(blocks, chosen) if keep)


def main_texts(html: Column, weights: dict[str, tuple[float, float]]) -> Column:
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, weights))

    return texts(html)


def extract_pages(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Per page (``page_id``, ``url``, ``html``): the main text and its number of characters."""
    ship_package(pages.sparkSession)
    weights = {name: tuple(map(float, value)) for name, value in trained(training_pages).items()}
    texts = pages.select("page_id", "url", main_texts(text_of("html"), weights).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_pages(read_table(spark, folder, "pages"))
