"""SpotSigs fingerprints: short chains of content words that follow common words.

Common words such as "the" or "und" are spread through every running text but not through menus and lists, so the
content words right after them spot its substance. Where a passage goes on without a common word, as in languages
that have none in the list, chains also begin at words picked by their hash. Both rules look at the passage only, so
it keeps its chains whatever is changed elsewhere. A text's fingerprint is the set of these chains. Sets are compared by Jaccard likeness; sets of very different length can't be alike, so classes of lengths prune the
comparison.

Defined results: a null text is read as the empty text; case and punctuation don't count; a text without words has
the empty fingerprint, which is like itself only; a text in which no chain begins has one signature, all its words;
equal texts have equal fingerprints. Only DataFrame functions are used, so any table or stream can be marked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.texts import text_of

#: Common words of English, German, French and Spanish after which chains begin.
ANCHORS = [
    "the", "is", "was", "that", "with", "and", "for",
    "der", "die", "und", "ist", "das", "von", "den",
    "le", "les", "des", "est", "et", "que", "une",
    "el", "los", "las", "por", "con", "una", "se",
]
CHAIN_WORDS = 2
#: So many words after an anchor, or the text's beginning, further chains begin, at one in ``PICKED`` different words.
GAP_WORDS = 8
PICKED = 4
#: Likeness below which a comparison isn't carried out and counts as none.
LEAST_LIKENESS = 0.05
START = "\u0001"


def signatures(text: str | Column, anchors: list[str] = ANCHORS, chain_words: int = CHAIN_WORDS) -> Column:
    """The sorted distinct hashes of a text's chains, as ``array<int>``.

    A chain is an anchor with the content words after it, passing over two further anchors at most, or a picked word
    with the words after it.
    """
    words = F.btrim(F.regexp_replace(F.lower(text_of(text)), r"[^\p{L}\p{N}]+", " "))
    # Every anchor begins a new stretch; the first stretch has none.
    marked = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), f"(?<= )({'|'.join(anchors)})(?= )", f"{START}$1")
    stretches = F.split(marked, START)

    rest = F.transform(stretches, lambda s: F.substr(s, F.instr(s, " ") + 1))
    both = F.struct(stretches.alias("whole"), rest.alias("rest"))
    # What a stretch has beyond its first words; nearly always nothing in languages with anchors.
    tail = lambda s: F.btrim(F.substr(s, F.length(F.substring_index(F.ltrim(s), " ", GAP_WORDS)) + 2))
    picked = lambda ws: F.filter(
        F.transform(ws, lambda w, i: F.when(F.pmod(F.hash(w), F.lit(PICKED)) == 0, F.hash(w, F.array_join(F.slice(ws, i + 2, chain_words), " ")))),
        lambda h: h.isNotNull(),
    )
    further = lambda whole: F.flatten(F.transform(F.filter(F.transform(whole, tail), lambda s: s != ""), lambda s: F.transform(F.array(F.split(s, " ")), picked)[0]))
    chains = F.transform(
        F.array(both),
        lambda t: F.concat(further(t["whole"]), F.transform(
            F.slice(t["whole"], 2, F.greatest(F.size(t["whole"]) - 1, F.lit(0))),
            lambda s, i: F.hash(
                F.substring_index(s, " ", 1),
                F.substring_index(F.concat(*[F.coalesce(F.get(t["rest"], i + k), F.lit("")) for k in (1, 2, 3)]), " ", chain_words),
            ),
        )),
    )
    found = F.transform(chains, lambda c: F.when(F.size(c) == 0, F.array(F.hash(words))).otherwise(F.array_sort(F.array_distinct(c))))[0]
    return F.when(words == "", F.array().cast("array<int>")).otherwise(found)


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits for each, in order."""
    return F.lower(F.array_join(F.transform(signatures, lambda h: F.right(F.hex(h.cast("long") + (1 << 32)), F.lit(8))), ""))


def length_class(signatures: Column, least_likeness: float = LEAST_LIKENESS) -> Column:
    """The partition of a set by its length: sets that are alike are in the same one or in neighbours."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / -math.log(least_likeness))


def likeness(a: Column, b: Column, least_likeness: float = LEAST_LIKENESS) -> Column:
    """The Jaccard likeness of two sets of signatures, 0 where their lengths rule out ``least_likeness``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(longer == 0, 1.0)
        .when(F.abs(length_class(a, least_likeness) - length_class(b, least_likeness)) > 1, 0.0)
        .when(shorter < longer * least_likeness, 0.0)
        .otherwise(shared / (F.size(a) + F.size(b) - shared))
    )
