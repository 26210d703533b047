"""The corpus pipeline: from raw documents to a filtered, deduplicated, mixed and tokenized training corpus.

Each stage takes ``(spark, docs, folder)`` and returns a table; all but the last return the columns of
``documents``. ``run`` writes every stage's result as Parquet and reads it again for the next one, so a lost
executor or a failed stage never sends the work back to the beginning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import bpe, line_dedup, mixing, quality, simhash
from eventlens.session import run_dir
from eventlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeats of lines that many sites share, and documents that hold nothing else."""
    return line_dedup.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in an order that mixes them evenly."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts in the order of the mix, and decode them again to prove that nothing is lost."""
    # Spark may read files in any order. Sorted before they are encoded, texts are encoded once.
    ordered = docs.orderBy("_metadata.file_name", "_metadata.row_index")
    return bpe.tokenize_documents(ordered, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder`` and return the last one's result."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
