"""Score texts with a hierarchical Pitman-Yor language model.

Every word is a dish served in the restaurant of the word before it. All these restaurants share one parent, whose
customers are their tables, and the parent's tables draw evenly from the vocabulary or bring a word never seen. A
Gibbs sweep reseats the customers of all dishes at once, given the tables that everyone else has taken; the
probabilities are averaged over the sweeps after the first.

Spark counts the pairs of neighbouring words. Words and pairs are dealt to blocks by their hashes, and a sweep is two
shuffles: the pairs' blocks tell the words' blocks how many tables are taken, and these answer. A pair seen once has
one table, so only the others are kept, besides single pairs that texts outside training ask for. A pair of a training text that isn't kept must
therefore have occurred once, and one of another text never; the same holds for words. To score a text, the most
frequent words and pairs are sent to all tasks, with a bitmap of the keys of all others that are kept. These tables have
a fixed size. Only tokens that hit the bitmap are joined.

Defined results: a null text is read as the empty text, whose only token is its end; a word that no training text
has gets the share kept for unseen words; rows that repeat an id count as one document; an empty table gives an
empty result. Further columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import text_of
from eventlens.session import remove_run_dir, run_dir, setting, ship_package, shuffles_removed
from eventlens.sources.tables import read_table

#: Words, and pairs of words, whose values are sent to every task, at most; tables of 21 and 13 MB.
FREQUENT = 1 << 20
#: Base-2 logarithm of the bits that tell whether a key may be among the others; 8 MB. Once they are full, all keys are joined.
BITMAP_BITS = 26
#: No word contains a line break, so it can stand for a text's end, and for what comes before its first word.
END = b"\n"
CONCENTRATION = 1.0
#: Of what the parent draws anew, the share for words that training has never seen. They are one outcome together.
UNSEEN_SHARE = 0.5
#: Sweeps, and how many of them come before the averaged ones. The first finds one table for each pair.
SWEEPS, BURN_IN = 6, 2
#: Customers seated one by one; the rest of a large party comes in groups.
ONE_BY_ONE = 32
#: Bytes of text that a task holds as words at a time. Each core of an executor has a block.
BLOCK_CHARS = 2_000_000
#: Parts in which the texts' rare pairs are looked up, one after the other, so that the disk holds one part's shuffle at a time.
LOOKUPS = 3
#: Bytes of text for each block of words and pairs. A task has the counts of one block in memory.
TEXT_PER_BLOCK = 8_000_000
#: What a block keeps of its words and pairs, or what it sent to another; numbers are packed, column by column.
BLOCK_COLUMNS = "block long, sender long, words binary, pairs binary, sent binary, totals array<long>"
BLOCK = pa.schema([
    ("block", pa.int64()), ("sender", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary()), ("sent", pa.binary()), ("totals", pa.list_(pa.int64())),
])


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a block's distinct words; per token its word's place among them, the previous word's, and its text."""
    # A new word gets the next number. Only distinct words stay in memory, not every token.
    place = defaultdict(count().__next__)
    parts, lengths = [np.array([place[END]])], []
    for text in texts:
        words = text.lower().split()
        words.append(END)
        parts.append(np.fromiter(map(place.__getitem__, words), np.int64, len(words)))
        lengths.append(len(words))
    codes = np.concatenate(parts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, place), np.uint64, len(place)).view(np.int64)
    return hashes, codes[1:], codes[:-1], np.repeat(np.arange(len(texts)), lengths)


def pair_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for two words' hashes, in order."""
    previous = previous.view(np.uint64)
    return (previous << np.uint64(23) | previous >> np.uint64(41)).view(np.int64) ^ word


def pair_key(previous: str, word: str) -> Column:
    """The same hash as ``pair_keys``, as a column."""
    return F.shiftleft(previous, 23).bitwiseOR(F.shiftrightunsigned(previous, 41)).bitwiseXOR(F.col(word))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches so that a block has a bounded number of bytes, or is a single text."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        start = size = 0
        for i, length in enumerate(pc.binary_length(texts).to_pylist()):
            if size and size + length > BLOCK_CHARS:
                yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
                start, size = i, 0
            size += length
        if len(texts):
            yield batch.slice(start), texts.slice(start).to_pylist()


def numbers(packed: list[bytes | pa.Buffer], columns: int) -> np.ndarray:
    """The columns that are packed in each item, joined."""
    return np.concatenate([np.frombuffer(data, np.int64).reshape(columns, -1) for data in packed] or [np.zeros((columns, 0), np.int64)], axis=1)


def by_block(keys: np.ndarray, in_all: int, columns: list[np.ndarray]) -> tuple[list[int], list[bytes]]:
    """Deal columns to blocks by their keys. Higher blocks have higher keys (unsigned); within a block, rows keep their order."""
    block = (keys.view(np.uint64) >> np.uint64(32)) * np.uint64(in_all) >> np.uint64(32)
    order = np.argsort(block.astype(np.min_scalar_type(in_all)), kind="stable")
    found, starts = np.unique(block[order], return_index=True)
    return found.tolist(), [np.stack([c[rows] for c in columns]).tobytes() for rows in np.split(order, starts[1:])][:len(found)]


def _count_texts(in_all: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            hashes, codes, before, text = tokens(texts)
            asks = ~batch.column("training").to_numpy(zero_copy_only=False)[text]
            # the last bit tells whether a text outside training asks
            pairs, counts = np.unique((before * len(hashes) + codes) * 2 + asks, return_counts=True)
            n = np.where(pairs & 1, 1, counts << 1)
            previous, word = (hashes[code] for code in np.divmod(pairs >> 1, len(hashes)))
            block, packed = by_block(pair_keys(previous, word), in_all, [previous, word, n])
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(packed, pa.binary())], ["block", "counts"])

    return count_pairs


def _merged(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place of each distinct key, in unsigned order, with its added counts and whether any text asks; ``n`` has this as last bit."""
    order = np.argsort(keys.view(np.uint64))
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    if not len(first):
        return order, n, n
    return order[first], np.add.reduceat(n >> 1, first), np.bitwise_or.reduceat(n & 1, first)


def _add_counts(in_all: int) -> Callable[[pa.Table], pa.Table]:
    def added(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        previous, word, n = numbers([part.as_buffer() for part in rows["counts"]], 3)
        at, n, asked = _merged(pair_keys(previous, word), n)
        previous, word = previous[at], word[at]
        kept = (n > 1) | (n == 1) & (asked == 1)
        pairs = np.stack([previous[kept], word[kept], n[kept]]).tobytes()
        # Every token ends one pair, so the words' counts are in those of the pairs.
        at, of_word, asked = _merged(word, n << 1 | asked)
        sent = [{"block": to, "sender": block, "sent": data} for to, data in zip(*by_block(word[at], in_all, [word[at], of_word << 1 | asked]))]
        return pa.Table.from_pylist([{"block": block, "pairs": pairs}, *sent], BLOCK)

    return added


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often the training texts have each word after each other word, in blocks, with the words' counts as messages.

    Pairs are left out that occur once and that no text outside training has. The number of blocks, ``in_all``, grows
    with the texts.
    """
    in_all = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_PER_BLOCK
    parts = texts.mapInArrow(_count_texts(in_all), "block long, counts binary")
    return parts.groupBy("block").applyInArrow(_add_counts(in_all), BLOCK_COLUMNS).withColumn("in_all", F.lit(in_all))


def uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    """A number from 0 to 1 for each key and draw, the same wherever and however often it is asked for."""
    mixed = keys.view(np.uint64) + np.uint64(draw * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed >> np.uint64(11)) / 2**53


def seat(keys: np.ndarray, customers: np.ndarray, opening: np.ndarray, discount: float, sweep: int) -> np.ndarray:
    """Draw the number of tables that each party of ``customers`` takes.

    A customer opens a table with weight ``opening`` and joins one with the number of those seated, less
    ``discount`` for each table. After the first customers, a party is seated in groups that double. A group opens
    as many tables as expected, rounded up or down at random.
    """
    tables = np.minimum(customers, 1)
    seated, live, draw = 1, np.flatnonzero(customers > 1), sweep << 8
    while len(live):
        group = 1 if seated < ONE_BY_ONE else seated
        coming = np.minimum(customers[live] - seated, group)
        joining = seated + (coming - 1) / 2 - discount * tables[live]
        tables[live] += np.floor(coming * opening[live] / (opening[live] + joining) + uniform(keys[live], draw)).astype(np.int64)
        seated, draw = seated + group, draw + 1
        live = live[customers[live] > seated]
    return tables


def _discount(once: int, twice: int) -> float:
    """The usual estimate of a discount from how many things were seen once and twice."""
    return min(0.95, max(0.1, once / max(once + 2 * twice, 1)))


def least_frequent(rows: DataFrame) -> int:
    """The count ``n`` from which on rows are frequent, so that at most ``FREQUENT`` are."""
    # Sixteen steps for each doubling of the count. The last step that would exceed the bound is left out as a whole.
    step = F.floor(16 * F.log2("n"))
    least, found = None, 0
    for _, n, size in sorted(rows.groupBy(step.alias("step")).agg(F.min("n"), F.count("*")).collect(), reverse=True):
        found += size
        if found > FREQUENT:
            break
        least = n
    return least or 1 << 62


class Parent(NamedTuple):
    """The shared parent in one sweep: its discount and customers, and the weight with which it draws a word anew."""

    discount: float
    customers: int
    fresh: float

    def p(self, in_parent: np.ndarray, parent_tables: np.ndarray) -> np.ndarray:
        return (in_parent - self.discount * parent_tables + self.fresh) / (CONCENTRATION + self.customers)


def _to_words(block: int, words: np.ndarray, pairs: np.ndarray, in_all: int) -> list[dict]:
    """Tell each word's block how many customers joined a table, among the pairs with this word and those after it."""
    _, previous, word, n, tables, _ = pairs
    joined = [np.bincount(at, n - tables, len(words)).astype(np.int64) for at in (word, previous)]
    return [{"block": to, "sender": block, "sent": sent} for to, sent in zip(*by_block(words, in_all, [words, *joined]))]


def open_block(in_all: int) -> Callable[[int, bytes, dict[int, bytes]], pa.Table]:
    """Seat the customers of every pair at one table."""
    def opened(block: int, own: bytes, messages: dict[int, bytes]) -> pa.Table:
        word, n = numbers(list(messages.values()), 2)
        at, n, asked = _merged(word, n)
        known = n > 0
        word, n, asked = word[at][known], n[known], asked[known]
        one, none = np.ones_like(n), np.zeros_like(n)
        words = np.stack([word, n, asked, n, n, one, none, none])
        previous, word, n_pair = numbers([own], 3)
        found, at = np.unique(np.r_[previous, word].view(np.uint64), return_inverse=True)
        pairs = np.stack([pair_keys(previous, word), *at.reshape(2, -1), n_pair, np.ones_like(n_pair), np.zeros_like(n_pair)])
        again = n_pair[n_pair > 1]
        totals = [len(n), n.sum(), (n == 1).sum(), (n == 2).sum(), again.sum(), (again == 2).sum()]
        kept = {"block": block, "words": words.tobytes() if len(n) else None, "pairs": pairs.tobytes() if len(n_pair) else None, "totals": totals}
        return pa.Table.from_pylist([kept, *_to_words(block, found.view(np.int64), pairs, in_all)], BLOCK)

    return opened


def exchange(kept: DataFrame, name: str, others: DataFrame, step: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Call ``step`` for each block with what it keeps under ``name`` and with the messages that ``others`` sent to it."""
    def in_block(rows: pa.Table) -> pa.Table:
        messages = dict(sorted(zip(rows["sender"].to_pylist(), rows["data"].to_pylist())))
        return step(rows["block"][0].as_py(), messages.pop(-1, b""), messages)

    own = kept.where(F.col(name).isNotNull()).select("block", F.lit(-1).cast("long").alias("sender"), F.col(name).alias("data"))
    sent = others.where("sent IS NOT NULL").select("block", "sender", F.col("sent").alias("data"))
    return own.union(sent).groupBy("block").applyInArrow(in_block, schema)


def seat_words(sweep: int, parent: Parent | None) -> Callable[[int, bytes, dict[int, bytes]], pa.Table]:
    """Count the tables of all words and draw those in the parent anew. After the last sweep, only add up."""
    def seated(block: int, own: bytes, messages: dict[int, bytes]) -> pa.Table:
        word, n, asked, in_parent, tables, parent_tables, sum_tables, sum_p = numbers([own], 8)
        places = {sender: np.searchsorted(word.view(np.uint64), numbers([sent], 3)[0].view(np.uint64)) for sender, sent in messages.items()}
        if sweep > BURN_IN:
            sum_tables, sum_p = sum_tables + tables, (sum_p.view(float) + parent.p(in_parent, parent_tables)).view(np.int64)
        if sweep < SWEEPS:
            at = np.concatenate([np.zeros(0, np.int64), *places.values()])
            _, served, serving = numbers(list(messages.values()), 3)
            # Every word also comes before one, if only before a text's end, so its restaurant has as many customers.
            in_parent, tables = (n - np.bincount(at, joined, len(n)).astype(np.int64) for joined in (served, serving))
            if sweep:
                parent_tables = seat(pair_keys(word, word), in_parent, np.full(len(n), parent.fresh), parent.discount, sweep - 1)
        words = np.stack([word, n, asked, in_parent, tables, parent_tables, sum_tables, sum_p])
        answer = np.stack([word, in_parent, tables, parent_tables] if sweep < SWEEPS else [word, n, sum_tables, sum_p])
        rows = [{"block": block, "words": words.tobytes(), "totals": [in_parent.sum(), parent_tables.sum()]}]
        return pa.Table.from_pylist(rows + [{"block": to, "sender": block, "sent": answer[:, at].tobytes()} for to, at in places.items()], BLOCK)

    return seated


def seat_pairs(sweep: int, discount: float, parent: Parent, in_all: int) -> Callable[[int, bytes, dict[int, bytes]], pa.Table]:
    """Draw the tables of all pairs anew."""
    def seated(block: int, own: bytes, messages: dict[int, bytes]) -> pa.Table:
        keys, previous, word, n, own_tables, sum_own_tables = numbers([own], 6)
        # Senders are in order, and so are their words.
        words, in_parent, tables, parent_tables = numbers(list(messages.values()), 4)
        if sweep >= BURN_IN:
            sum_own_tables = sum_own_tables + own_tables
        opening = (CONCENTRATION + discount * tables)[previous] * parent.p(in_parent, parent_tables)[word]
        pairs = np.stack([keys, previous, word, n, seat(keys, n, opening, discount, sweep), sum_own_tables])
        return pa.Table.from_pylist([{"block": block, "pairs": pairs.tobytes()}, *_to_words(block, words, pairs, in_all)], BLOCK)

    return seated


def averages(n: np.ndarray, sum_tables: np.ndarray, sum_p: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """The words' probabilities in the parent, and the shares that their restaurants leave to it."""
    averaged = SWEEPS - BURN_IN
    return sum_p.view(float) / averaged, (CONCENTRATION + discount * sum_tables / averaged) / (CONCENTRATION + n)


def word_values(discount: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in (own for batch in batches for own in batch["words"].to_pylist()):
            word, n, asked, *_, sum_tables, sum_p = numbers([own], 8)
            columns = [word, n, asked == 1, *averages(n, sum_tables, sum_p, discount)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "asked", "p", "backoff"])

    return values


def pair_values(discount: float, least: int) -> Callable[[int, bytes, dict[int, bytes]], pa.Table]:
    def values(block: int, own: bytes, messages: dict[int, bytes]) -> pa.Table:
        keys, previous, word, n, own_tables, sum_own_tables = numbers([own], 6)
        _, n_word, sum_tables, sum_p = numbers(list(messages.values()), 4)
        p, backoff = averages(n_word, sum_tables, sum_p, discount)
        share = n - discount * (sum_own_tables + own_tables) / (SWEEPS - BURN_IN)
        likely = share / (CONCENTRATION + n_word[previous]) + backoff[previous] * p[word]
        common = (n_word[previous] >= least) & (n_word[word] >= least)
        return pa.table({"key": keys, "n": n, "common": common, "p": likely.astype(np.float32)})

    return values


def learn(counts: DataFrame, out: str) -> tuple[dict, DataFrame, DataFrame]:
    """Fit the model to counted words and pairs, with tables in the folder ``out``.

    Returns what all words share; per word its count ``n``, its probability ``p`` in the parent and the share ``backoff``
    that its restaurant leaves to the parent; and per kept pair its ``key`` and the probability ``p`` of its word.
    """
    spark = counts.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def totals(rows: DataFrame, size: int) -> list[int]:
        return [x or 0 for x in rows.where("totals IS NOT NULL").agg(*[F.sum(F.col("totals")[i]) for i in range(size)]).first()]

    in_all = counts.agg(F.max("in_all")).first()[0] or 1
    words = pairs = stored(exchange(counts, "pairs", counts, open_block(in_all), BLOCK_COLUMNS), "opened")
    v, n, once_seen, twice_seen, repeated, double = totals(words, 6)
    discount, top_discount = _discount(n - repeated, double), _discount(once_seen, twice_seen)
    sum_unseen, parent = 0.0, None
    for sweep in range(SWEEPS):
        words = stored(exchange(words, "words", pairs, seat_words(sweep, parent), BLOCK_COLUMNS), f"words-{sweep}")
        customers, top_tables = totals(words, 2)
        drawn_anew = CONCENTRATION + top_discount * top_tables
        parent = Parent(top_discount, customers, drawn_anew * (1 - UNSEEN_SHARE) / max(v, 1))
        if sweep >= BURN_IN:
            sum_unseen += drawn_anew * UNSEEN_SHARE / (CONCENTRATION + customers)
        if sweep < SWEEPS - 1:
            pairs = stored(exchange(pairs, "pairs", words, seat_pairs(sweep, discount, parent, in_all), BLOCK_COLUMNS), f"parties-{sweep + 1}")
            for name in [f"words-{sweep - 1}", f"parties-{sweep}"] if sweep else ["opened"]:
                remove_run_dir(spark, f"{out}/{name}")
    last = stored(exchange(words, "words", pairs, seat_words(SWEEPS, parent), BLOCK_COLUMNS), f"words-{SWEEPS}")

    words = stored(last.where("words IS NOT NULL").select("words").mapInArrow(word_values(discount), "word long, n long, asked boolean, p double, backoff double"), "model")
    least = least_frequent(words)
    known = stored(exchange(pairs, "pairs", last, pair_values(discount, least), "key long, n long, common boolean, p float"), "known-pairs")
    once = words.where("n = 1").agg(F.max("p"), F.max("backoff")).first()
    world = {
        "vocabulary": v, "tokens": n, "unseen": sum_unseen / (SWEEPS - BURN_IN), "own_once": 1 - discount,
        # words seen once all have one table
        "p_once": once[0] or 0.0, "backoff_once": once[1] or 0.0,
    }
    return world, words.withColumn("frequent", F.col("n") >= least), known


def shared_table(frequent: DataFrame, others: DataFrame) -> dict[str, np.ndarray]:
    """The frequent rows' columns in the order of their ``key``, and a bitmap (``others``) of the other rows' keys."""
    table = frequent.toArrow()
    order = np.argsort(table["key"].to_numpy())
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    marks = others.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    bitmap[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return {name: table[name].to_numpy()[order] for name in table.column_names} | {"others": bitmap.view(np.uint64)}


def find(table: dict[str, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key its row in the table, whether it has one, and whether it may be among the others."""
    if len(table["key"]):
        at = np.minimum(np.searchsorted(table["key"], keys), len(table["key"]) - 1)
        found = table["key"][at] == keys
    else:
        at, found = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = keys.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
    marked = table["others"][place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
    return at, found, marked & ~found


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` holds and score all.

    Per text: its tokens, those known from training, the log10 probability under add-one smoothed word counts
    (``base_score``) and under the model (``score``).
    """
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    # Texts go to Python in batches of this size at most, so that long ones don't fill the memory beside the heap.
    with shuffles_removed(spark), setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(2 * BLOCK_CHARS)):
        count_tokens(texts.select("text", "training")).write.parquet(f"{out}/counts")
        world, words, pairs = learn(spark.read.parquet(f"{out}/counts"), out)
        for name in ("counts", f"words-{SWEEPS - 2}", f"words-{SWEEPS - 1}", f"words-{SWEEPS}", f"parties-{SWEEPS - 1}"):
            remove_run_dir(spark, f"{out}/{name}")
        least = least_frequent(pairs)
        rare_pairs = pairs.where(F.col("n") < least)
        shared = spark.sparkContext.broadcast((
            shared_table(
                words.where("frequent").select(F.col("word").alias("key"), F.col("n").cast("float").alias("n"), F.col("p").cast("float").alias("p"), F.col("backoff").cast("float").alias("backoff")),
                words.where("NOT frequent AND (n > 1 OR asked)").select(F.col("word").alias("key")),
            ),
            shared_table(pairs.where(F.col("n") >= least).select("key", "p"), rare_pairs),
        ))
        id_type = texts.schema["doc_id"].dataType.simpleString()
        texts.mapInArrow(
            look_up(shared, world),
            f"doc_id {id_type}, training boolean, n_tokens long, n_known long, base double, score double, "
            "key array<long>, otherwise array<float>, previous array<long>, word array<long>",
        ).write.parquet(f"{out}/texts/tokens")

    found = spark.read.parquet(f"{out}/texts/tokens")
    nothing = F.lit(0).cast("long")
    of_pairs = found.select("doc_id", F.explode(F.arrays_zip("key", "otherwise")).alias("of")).select("doc_id", "of.*")
    with shuffles_removed(spark):
        for part in range(LOOKUPS):
            asked, known = (rows.where(F.pmod("key", F.lit(LOOKUPS)) == part) for rows in (of_pairs, rare_pairs.where("common").select("key", "p")))
            scores = asked.join(known, "key", "left").groupBy("doc_id").agg(F.sum(F.log10(F.coalesce("p", "otherwise"))).alias("score"))
            scores.write.parquet(f"{out}/texts/pair-scores/part={part}")
    of_pairs = spark.read.parquet(f"{out}/texts/pair-scores").select(
        "doc_id", nothing.alias("n_tokens"), nothing.alias("n_known"), F.lit(0.0).alias("base"), "score"
    )
    of_words = found.select("doc_id", "training", F.explode(F.arrays_zip("previous", "word")).alias("of")).select("doc_id", "training", "of.*")
    dishes = words.select("word", F.col("n").alias("n_word"), F.col("p").alias("p_parent"))
    restaurants = words.select(F.col("word").alias("previous"), F.col("n").alias("n_previous"), "backoff")
    own = F.when(F.col("training"), world["own_once"]).otherwise(0.0) / (CONCENTRATION + F.coalesce("n_previous", F.lit(0)))
    p = own + F.coalesce("backoff", F.lit(1.0)) * F.coalesce("p_parent", F.lit(world["unseen"]))
    of_words = (
        of_words.withColumn("key", pair_key("previous", "word")).join(pairs.where("NOT common").select("key", "p"), "key", "left")
        .join(dishes, "word", "left").join(restaurants, "previous", "left")
        .select("doc_id", nothing.alias("n_tokens"), F.col("n_word").isNotNull().cast("long").alias("n_known"),
                F.log10(F.coalesce("n_word", F.lit(0)) + 1).alias("base"), F.log10(F.coalesce("p", p)).alias("score"))
    )
    sums = found.select("doc_id", "n_tokens", "n_known", "base", "score").unionByName(of_pairs).unionByName(of_words)
    return sums.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(int(world["tokens"])).cast("long").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * float(np.log10(world["tokens"] + world["vocabulary"] + 1))).alias("base_score"),
        F.sum("score").alias("score"),
    )


def look_up(shared: Broadcast, world: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up what the shared tables tell of each text's tokens, and list the other tokens.

    A token is listed by its pair's ``key``, with its probability if the pair isn't kept, or by its two words.
    """
    def per_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        for batch, block in blocks(batches):
            hashes, codes, before, text = tokens(block)
            size, trained = len(block), batch.column("training").to_numpy(zero_copy_only=False)[text]
            at, found, unsure = find(words, hashes)

            def value(name: str, code: np.ndarray, once: float, never: float) -> np.ndarray:
                of_word = np.where(found, words[name][at], np.nan) if len(words["key"]) else np.full(len(hashes), np.nan)
                return np.where(found[code], of_word[code], np.where(trained, once, never))

            n = value("n", codes, 1, 0)
            own = np.where(trained, world["own_once"], 0) / (CONCENTRATION + value("n", before, 1, 0))
            p = own + value("backoff", before, world["backoff_once"], 1) * value("p", codes, world["p_once"], world["unseen"])
            by_words = unsure[codes] | unsure[before]
            keys = pair_keys(hashes[before], hashes[codes])
            pair, frequent, by_key = find(pairs, keys)
            if len(pairs["key"]):
                p = np.where(frequent, pairs["p"][pair], p)
            by_key &= ~by_words
            total = lambda values, where: np.bincount(text[where], values[where], size)

            def listed(values: np.ndarray, where: np.ndarray) -> pa.Array:
                ends = np.cumsum(np.bincount(text[where], minlength=size))
                return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(values[where]))

            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("training"), pa.array(np.bincount(text, minlength=size)),
                    pa.array(total(n > 0, ~by_words).astype(np.int64)), pa.array(total(np.log10(n + 1), ~by_words)),
                    pa.array(total(np.log10(p), ~(by_words | by_key))), listed(keys, by_key), listed(p.astype(np.float32), by_key),
                    listed(hashes[before], by_words), listed(hashes[codes], by_words),
                ],
                ["doc_id", "training", "n_tokens", "n_known", "base", "score", "key", "otherwise", "previous", "word"],
            )

    return per_text


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learnt from six in seven of them."""
    scores = score_texts(read_table(spark, folder, "documents"), ~is_held_out())
    return scores.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
