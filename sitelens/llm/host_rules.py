"""Quality rules judged by host.

Each document's failures come from simple counts over its words and lines. A
host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to them, so that a host with few documents is not condemned by chance,
and the host's verdict is joined back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import staged
from sitelens.llm.words import SPACE, SPACE_CHARACTERS, let, word_list

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _characters_in(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of five words found twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - WINDOW + 1),
                           lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n)

    def starts(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i + 1)["hash"])
                        | (F.when(i > 0, F.get(ordered, i - 1)["hash"]) == w["hash"]))
        return F.sort_array(F.transform(same, lambda w: w["at"]))

    def count(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(marked, starts), covered))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)).cast("long")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def text_counts(docs: DataFrame, host: Column, text: str = "text") -> DataFrame:
    """doc_id, host and the counts that the rules use; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    counted = let(word_list(body), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words")))
    return docs.select(
        "doc_id", host.alias("host"), counted.alias("_c"),
        (F.length(body) - _characters_in(body, SPACE_CHARACTERS)).cast("long").alias("word_chars"),
        _characters_in(body, SYMBOLS).alias("n_symbols"),
        _repeated_lines(body).alias("n_dup_lines"),
    ).select("doc_id", "host", "_c.n_words", "word_chars", "n_symbols", "n_dup_lines", "_c.n_repeat_words")


def base_failed() -> Column:
    """Too short, or too much of it repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def host_rates(counts: DataFrame, failed: Column) -> DataFrame:
    """Each host's documents, failures and shrunk failure rate.

    The prior is the beta distribution with the mean and variance of the hosts'
    own rates. Null is a host like any other. Fewer than two hosts, or hosts
    that all have one rate, give the strongest prior allowed.
    """
    hosts = counts.groupBy("host").agg(F.count(F.lit(1)).alias("documents"),
                                       F.sum(failed.cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance")).first()
    mean, variance = prior["mean"] or 0.0, prior["variance"] or 0.0
    strength = min(1000.0, max(1.0, mean * (1 - mean) / variance - 1)) if variance > 0 else 1000.0
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge(docs: DataFrame, host: Column, worst_rate: float = 0.5) -> DataFrame:
    """The counts of each document with ``base_failed`` and ``kept``.

    A host is condemned if more than ``worst_rate`` of its documents are
    expected to fail a rule: a base rule, or more than one symbol for every
    two words. A document is kept if it passes the base rules and its host is
    not condemned.
    """
    counts = staged(text_counts(docs, host), "host_rules")
    failed = base_failed() | (2 * F.col("n_symbols") > F.col("n_words"))
    verdicts = host_rates(counts, failed).select(
        F.col("host").alias("_host"), (F.col("failure_rate") > worst_rate).alias("_condemned"))
    return (counts.join(verdicts, F.col("host").eqNullSafe(F.col("_host")))
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~F.col("_condemned"))
            .drop("_host", "_condemned"))
