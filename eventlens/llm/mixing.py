"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Every source's documents are laid end to end in a shuffled order and cut into blocks of equally many
words. A golden-ratio sequence runs through the sources' cumulative shares, so that at any moment of the
mix each source has had close to its share. The n-th slot of a source takes its n-th block, starting over
when a source is used more than once.

Defined results: a null text has no words; a null source is a source of its own, last in order; documents
without words are kept in the plan and take nothing; an empty table gives an empty plan; rows that are equal
in every column are planned one by one. Further columns of the input are ignored by ``mix_plan`` and returned
by ``mix_documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.texts import WORD, running_total, text_of
from eventlens.session import ensure_checkpoint_dir
from eventlens.sources.tables import read_table

GOLDEN = 0.6180339887498949
#: The fractional part of 2**20 times the golden ratio, so that large slot numbers keep their precision.
GOLDEN_2_20 = 0.6077874097403609
#: Cells of the unit interval in which slots look up their source.
CELLS = 1024


def golden_point(slot: Column) -> Column:
    """The slot's point of the golden-ratio sequence in [0, 1)."""
    high, low = F.floor(slot / (1 << 20)), slot % (1 << 20)
    return (F.pmod(high * GOLDEN_2_20, F.lit(1.0)) + low * GOLDEN) % 1.0


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int, block_words: int) -> DataFrame:
    """One row per source: its size, target, and the slots and blocks that reach the target.

    The weights repeat over the sources in code-point order. A target never exceeds ``max_repeats`` times
    the source's size; what is cut off goes to the other sources by weight. Sources ordered by how soon they
    reach their limit give a closed form: the common level is the highest of the levels obtained when the
    first 0, 1, 2, ... sources are held at their limits.
    """
    totals = sizes.groupBy("source_key").agg(F.min("source").alias("source"), F.sum("size").alias("source_size"))
    numbered = totals.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int"))
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_repeats)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "n")
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    levelled = limited.withColumn("level", left / F.sum("weight").over(later))
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything))
    size, words = F.col("source_size"), F.col("target_words")
    per_pass = F.ceil(size / block_words)
    planned = (
        levelled.withColumn("target", target).withColumn("target_words", F.round("target").cast("long"))
        .withColumn("blocks", per_pass)
        .withColumn("slots", F.when(size > 0, F.floor(words / size) * per_pass + F.ceil((words % F.greatest(size, F.lit(1))) / block_words)).otherwise(0))
    )
    upto = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    all_slots = F.greatest(F.sum("slots").over(everything), F.lit(1))
    return planned.withColumn("high", F.sum("slots").over(upto) / all_slots).withColumn(
        "low", (F.sum("slots").over(upto) - F.col("slots")) / all_slots
    ).select("source_key", "source_size", "target", "target_words", "blocks", "slots", "low", "high")


def schedule(spark: SparkSession, sources: DataFrame, block_words: int) -> DataFrame:
    """The mix's slots: which block of which source comes next, and how many of its words it gives."""
    n_slots = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    cells = F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))))
    shares = sources.where("slots > 0").select("source_key", "low", "high", cells.alias("cell"))
    points = spark.range(n_slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("point"))
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(shares, "cell")
        .where("point >= low AND point < high")
        .select("source_key", "slot", F.floor(F.col("slot") / 65536).alias("stretch"), F.lit(1).alias("one"))
    )
    ranked = running_total(placed, "source_key", "stretch", ["slot"], "one", "turn").select("source_key", "slot", "turn")
    given = placed.groupBy("source_key").agg(F.count("*").alias("given"))
    # The sequence misses a source's share by a few slots; those close the mix.
    late = (
        sources.join(given, "source_key", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
        .select("source_key", F.explode(F.sequence("given", F.col("slots") - 1)).alias("turn"))
        .select("source_key", (F.lit(n_slots) + F.col("turn")).alias("slot"), "turn")
    )
    block, size = F.col("turn") % F.col("blocks"), F.col("source_size")
    position = F.floor(F.col("turn") / F.col("blocks")) * size + block * block_words
    length = F.least(F.lit(block_words), size - block * block_words)
    return (
        ranked.unionByName(late).join(sources, "source_key").where("turn < slots")
        .select("source_key", "slot", block.alias("block"), F.least(length, F.col("target_words") - position).alias("block_taken"))
        .where("block_taken > 0")
    )


def mix_plan(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, block_words: int = 1024, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Per document: ``size`` in words, its source's size and target, the words that the mix takes of it, and the ``slots`` that take them.

    Repeats count, up to ``max_repeats`` times the document's size. The order is fixed by ``seed``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    shuffled = F.xxhash64(F.col(id_col), F.lit(seed))
    sizes = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source_key"),
        F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"),
        shuffled.alias("place"), F.shiftrightunsigned(shuffled, 50).alias("stretch"), F.lit(1).alias("one"),
    ).checkpoint()
    sources = source_targets(sizes, weights, max_repeats, block_words).checkpoint()
    laid = running_total(sizes, "source_key", "stretch", ["place", "doc_id", "size"], "size", "start")
    # Equal rows stay apart by their number within the stretch.
    row_no = F.row_number().over(Window.partitionBy("source_key", "stretch").orderBy("place", "doc_id", "size"))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = laid.withColumn("row_no", row_no).withColumn(
        "block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last)))
    )
    begins = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    ends = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    taken = F.when(F.col("block_taken") > begins, F.least("block_taken", ends) - begins)
    return (
        pieces.join(schedule(spark, sources, block_words), ["source_key", "block"], "left")
        .groupBy("source_key", "stretch", "row_no", "doc_id", "size")
        .agg(F.coalesce(F.sum(taken), F.lit(0)).cast("long").alias("taken"), F.sort_array(F.collect_list(F.when(taken > 0, F.col("slot")))).alias("slots"))
        .join(sources.select("source_key", "source_size", "target"), "source_key")
        .select("doc_id", "size", "source_size", "target", "taken", "slots")
    )


def mix_documents(docs: DataFrame, **plan) -> DataFrame:
    """The mixed corpus in the schedule's order: each document as often as the plan takes it, to the nearest whole document.

    Any stretch of the corpus from its beginning has each source close to its share.
    """
    id_col = plan.get("id_col", "doc_id")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    plans = mix_plan(docs, **plan).where("taken > 0").select(F.col("doc_id").alias("_planned"), times.alias("_times"), "slots")
    counted = plans.groupBy("_planned").agg(F.max(F.struct("_times", "slots")).alias("_plan")).where("_plan._times > 0")
    # The copies of a document begin at equal steps among its slots.
    slot = F.element_at("_plan.slots", (F.floor(F.col("_copy") * F.size("_plan.slots") / F.col("_plan._times")) + 1).cast("int"))
    turns = counted.select("_planned", "_plan", F.explode(F.sequence(F.lit(0), F.col("_plan._times") - 1)).alias("_copy")).select("_planned", slot.alias("_slot"))
    placed = docs.join(turns, docs[id_col].eqNullSafe(turns["_planned"]))
    return placed.orderBy(turns["_slot"], turns["_planned"]).select(*[docs[c] for c in docs.columns])


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents, with sources weighing 1, 2 and 3 in turn and used three times at most."""
    return mix_plan(read_table(spark, folder, "documents"))
