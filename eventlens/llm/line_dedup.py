"""Remove boilerplate lines: lines that appear on many distinct sites.

A HyperLogLog sketch of the sites is kept per line hash and merged by aggregation, so a line that a third of
all documents carry costs no more than a rare one. Lines whose estimate lies near the threshold get an exact
distinct count. The first occurrence of a line in the corpus stays, so nothing is lost altogether.

Defined results: a null text stays null and has no lines; a null site counts as one site; lines without a word
are never removed; lines are compared without the white space around them; rows that are equal in id and text
are cleaned alike; an empty table gives an empty result. Further columns are ignored by ``clean_lines`` and
returned untouched by ``clean_documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import ensure_checkpoint_dir
from eventlens.sources.tables import read_table

#: Sites from which on a line counts as boilerplate.
MIN_SITES = 3
#: Base-2 logarithm of the sketches' registers; their relative standard error is 1.04 / sqrt(2**12), under 2%.
SKETCH_BITS = 12
MARGIN = 0.06
LINE_KEY = ["line_hash", "line_check"]
#: Parts into which the rows of each line are split when its copies are looked for.
PARTS = 32
WHITE_SPACE = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The line keys that occur on ``min_sites`` or more distinct sites, each with its first place in the corpus."""
    spread = lines.groupBy(*LINE_KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("about"), F.min("place").alias("first_place")
    )
    low, high = min_sites * (1 - MARGIN) - 1, min_sites * (1 + MARGIN) + 1
    clear = spread.where(F.col("about") > high)
    near = spread.where(F.col("about").between(low, high))
    exact = (
        lines.select(*LINE_KEY, "site").distinct().join(near, LINE_KEY)
        .groupBy(*LINE_KEY, "first_place").count().where(F.col("count") >= min_sites)
    )
    return clear.select(*LINE_KEY, "first_place").unionByName(exact.select(*LINE_KEY, "first_place"))


def removed_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """The numbers of the lines to remove, per document (its id and the hash of its text) that has any."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.concat(F.lit("="), F.col(site_col)), F.lit("")).alias("site")
    )
    version = F.xxhash64("text").alias("text_hash")
    line = F.btrim("line", F.lit(WHITE_SPACE))
    lines = (
        texts.select("doc_id", version, "site", F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
        .where(line != "")
        .select("doc_id", "text_hash", "site", "line_no", F.xxhash64(line).alias("line_hash"), F.hash(line).alias("line_check"),
                F.struct("doc_id", "text_hash", "line_no").alias("place"))
        .checkpoint()
    )
    # A line may be in every document, so its rows are dealt to several tasks, each with a copy of what is known of it.
    found = boilerplate_lines(lines, min_sites).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parted = lines.withColumn("part", F.pmod(F.hash("place"), F.lit(PARTS)))
    return (
        parted.join(found, [*LINE_KEY, "part"]).where("NOT (place <=> first_place)")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_version")).agg(F.collect_set("line_no").alias("_removed"))
    )


def _with_removed(docs: DataFrame, removed: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, Column]:
    """``docs`` with the numbers of their removed lines, and the text without those."""
    text, numbers = docs[text_col], removed["_removed"]
    left = F.array_join(F.filter(_lines(text), lambda _, i: ~F.array_contains(numbers, i)), "\n")
    same = docs[id_col].eqNullSafe(removed["_doc"]) & (F.xxhash64(text) == removed["_version"])
    return docs.join(removed, same, "left"), F.when(numbers.isNull(), text).otherwise(left)


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Per document: the text without boilerplate lines, the number of its lines and of those removed."""
    removed = removed_lines(docs, id_col=id_col, text_col=text_col, **options)
    joined, text = _with_removed(docs, removed, id_col, text_col)
    return joined.select(
        docs[id_col].alias("doc_id"), text.alias("text"),
        F.coalesce(F.size(_lines(docs[text_col])), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(removed["_removed"]), F.lit(0)).cast("long").alias("n_removed"),
    )


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with cleaned texts; those of which no word is left go."""
    removed = removed_lines(docs, id_col=id_col, text_col=text_col, **options)
    joined, text = _with_removed(docs, removed, id_col, text_col)
    return joined.where(removed["_removed"].isNull() | (F.btrim(text, F.lit(WHITE_SPACE)) != "")).select(
        *[text.alias(c) if c == text_col else docs[c] for c in docs.columns]
    )


def remove_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that three or more sources share."""
    return clean_lines(read_table(spark, folder, "documents"))
