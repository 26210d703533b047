"""Quality rules whose failures are judged by the host a document comes from.

Every document is measured and held against a few rules. The failures are counted per host, and each rate is
shrunk towards the rate of all hosts with a beta prior that is fitted to the hosts' own rates, so that a host
with three pages isn't judged like one with three million. The shrunk rate, measured against the average of all hosts,
sets how strictly the host's documents are held to the rule: with a leeway of twice the limit where nothing fails, of
half as much more than the limit at an average host, and of none where twice as much fails as there. So a clear failure goes from every host, and a document that fails no rule
stays whatever its host. One that fails a base rule (too short, too repetitive) always goes.

Defined results: a null text has no words and fails; documents without a host share one; rows that repeat an id
are judged one by one; an empty table gives an empty result. Further columns are ignored by ``judge_documents``
and returned untouched by ``keep_good_documents``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.texts import text_of
from eventlens.session import ensure_checkpoint_dir, ship_package
from eventlens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host's shrunk failure rate, as a multiple of the average, from which on its documents have no leeway.
WATCHED_RATE = 2.0

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in three-word windows that occur twice."""
    words = text.encode().split()
    n = len(words)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = 0
    if len(counts) < len(windows):
        covered = 0  # words before this place are counted already
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    blanks = sum(map(text.count, WHITE_SPACE))
    return n, len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def measures(text: Column) -> Column:
    @F.pandas_udf(MEASURES)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(measure, texts), columns=[f.split()[0] for f in MEASURES.split(", ")], dtype="int64")

    return of_batch(text)


def base_rules() -> Column:
    """Whether a document fails a rule that has no leeway."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_rules(leeway: Callable[[str], Column] = lambda rule: F.lit(1)) -> dict[str, Column]:
    """The rules whose failures are counted per host, with their limits stretched by a factor for each rule."""
    words = F.col("n_words")
    mean_chars, odd = F.col("word_chars") / F.greatest(words, F.lit(1)), leeway("odd_words")
    return {
        "symbols": 10 * F.col("n_symbols") > leeway("symbols") * words,
        "same_lines": 5 * F.col("n_dup_lines") > leeway("same_lines") * words,
        "odd_words": ~mean_chars.between(2 / odd, 20 * odd),
    }


def shrunk_rates(failures: DataFrame) -> DataFrame:
    """Per host and rule: the failure rate under a beta prior fitted to all hosts by its mean and variance, as a multiple of that mean."""
    rate = F.col("failed") / F.col("n_docs")
    prior = failures.groupBy("rule").agg(
        (F.sum("failed") / F.sum("n_docs")).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread")
    )
    strength = F.col("mean") * (1 - F.col("mean")) / F.greatest("spread", F.lit(1e-6)) - 1
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n_docs") + F.col("strength"))
    return failures.join(prior.withColumn("strength", F.greatest(strength, F.lit(1.0))), "rule").select("host", "rule", (shrunk / F.greatest("mean", F.lit(1e-9))).alias("rate"))


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    watched_rate: float = WATCHED_RATE,
) -> DataFrame:
    """Per document: its measures, whether it fails a base rule, and whether it is kept."""
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    host = F.coalesce(F.concat(F.lit("="), F.col(host_col)), F.lit(""))
    measured = (
        docs.select(F.col(id_col).alias("doc_id"), host.alias("host"), measures(text_of(text_col)).alias("m")).select("doc_id", "host", "m.*").checkpoint()
    )
    rules = host_rules()
    counted = measured.groupBy("host").agg(F.count("*").alias("n_docs"), *[F.count_if(failed).alias(rule) for rule, failed in rules.items()])
    failures = counted.unpivot(["host", "n_docs"], list(rules), "rule", "failed")
    leeway = 1 + F.greatest(1 - F.col("rate") / watched_rate, F.lit(0.0))
    hosts = shrunk_rates(failures).groupBy("host").agg(*[F.max(F.when(F.col("rule") == rule, leeway)).alias(f"{rule}_leeway") for rule in rules])
    failed = reduce(or_, host_rules(lambda rule: F.col(f"{rule}_leeway")).values(), base_rules())
    return measured.join(hosts, "host").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_rules().alias("base_failed"), (~failed).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that the rules keep."""
    id_col = options.get("id_col", "doc_id")
    kept = judge_documents(docs, **options).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept"]), "left_semi")


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by rules and by the record of their source."""
    return judge_documents(read_table(spark, folder, "documents"))
