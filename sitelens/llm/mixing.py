"""Mix sources of documents to target weights.

Each document gets a hash-random key. Within a source, documents are taken in
key order until the source's budget is spent; a budget above the source's size
repeats it in whole epochs first. Prefix sums of sizes run over ranges of the
key, so that only the one range in which a source's budget ends is sorted, and
no task ever holds a source. What comes out is one row per source, which says
up to which key its documents are taken; applying it needs no shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.storage import staged
from sitelens.llm.words import SPACE, word_count


MOST_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn. They
    split ``share`` times the total size by weight, but none gets more than
    ``most_repeats`` times its own size; what it leaves goes to the others.
    With ``level`` the target per unit of weight, a source gets
    ``min(cap, weight * level)``. Going through the sources by cap per weight,
    the level that would follow if all sources before were at their cap rises
    to the true one and then falls, so the true one is the largest.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select("*", F.array(*[F.lit(float(w)) for w in weights])[rank % len(weights)].alias("_weight"),
                           (F.col("source_size") * float(most_repeats)).alias("_cap"))
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("_level", left / weight_left)
    target = F.least("_cap", F.col("_weight") * F.max("_level").over(everything))
    return levels.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def random_key(seed: int, *columns: Column) -> Column:
    """A key from 0 to 2**63 - 1 that depends on ``columns`` alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def source_cuts(sized: DataFrame, **targets) -> DataFrame:
    """Where each source's budget ends: one row per source.

    ``sized`` holds (source, size, key) and should be a written table, as it is
    read several times. Returns source, source_size, target, ``epochs`` (whole
    passes over the source), ``cut_key`` (documents with a smaller key are taken
    once more) and ``cut_words`` (taken from each document at that very key).
    """
    bits = max(1, sized.count().bit_length() // 2)
    ranges = (sized.withColumn("_range", F.shiftright("key", 63 - bits))
              .groupBy("source", "_range").agg(F.sum("size").alias("_words")))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    goal = F.floor(F.col("target") + 1e-6)
    budgets = (source_targets(sizes, **targets)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size")))
                           .otherwise(F.lit(0)).cast("long"))
               .withColumn("_rest", (goal - F.col("epochs") * F.col("source_size")).cast("long")))
    budgets = budgets.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))

    def ends(rows: DataFrame, order: str) -> DataFrame:
        """The row at which the running total passes what is left of the budget."""
        earlier = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return (rows.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
                .filter((F.col("_before") <= F.col("_rest"))
                        & (F.col("_rest") < F.col("_before") + F.col("_words"))))

    last_range = (ends(ranges.join(budgets, same), "_range")
                  .select("_source", "_range", (F.col("_rest") - F.col("_before")).alias("_rest")))
    in_range = (sized.join(last_range, same & (F.shiftright("key", 63 - bits) == F.col("_range")))
                .groupBy("source", "key", "_rest")
                .agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows")))
    cut = (ends(in_range, "key")
           .select(F.col("source").alias("_at"), F.col("key").alias("cut_key"),
                   F.floor((F.col("_rest") - F.col("_before")) / F.col("_rows")).alias("cut_words")))
    return (budgets.join(cut, F.col("_source").eqNullSafe(F.col("_at")), "left")
            .select(F.col("_source").alias("source"), "source_size", "target", "epochs",
                    F.coalesce("cut_key", F.lit(0)).alias("cut_key"),
                    F.coalesce("cut_words", F.lit(0)).alias("cut_words")))


def take(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and ``taken`` (words the mix takes) to rows with source, size, key.

    ``cuts`` goes to every task, so that a large source isn't gathered, unless it has very many rows.
    """
    cuts = staged(cuts, "mixing_cuts")
    per_source = cuts.withColumnRenamed("source", "_source")
    if cuts.count() <= MOST_BROADCAST_SOURCES:
        per_source = F.broadcast(per_source)
    again = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
             .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(0))
    return (rows.join(per_source, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", F.col("epochs") * F.col("size") + again)
            .drop("_source", "epochs", "cut_key", "cut_words"))


def mixed_sizes(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """doc_id, size, source_size, target and taken for each row of (doc_id, text, source).

    Sizes are word counts; a null text has none. Rows that repeat both doc_id and
    text within a source share a key and are cut alike.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               random_key(seed, F.col("doc_id"), F.col("text")).alias("key")), "mixing")
    return take(sized, source_cuts(sized, **targets)).select(
        "doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, seed: int = 0, whole: bool = False, **targets) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document comes out once for each time the mix takes it. The document at
    which a source's budget ends keeps only the words that still fit, or all of
    them with ``whole``; documents beyond it, and those without words, are left out.
    """
    names = docs.columns
    sized = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc"), "source",
                        word_count(F.col("text")).alias("size"),
                        random_key(seed, F.col("doc_id"), F.col("text")).alias("key"))
    cuts = source_cuts(staged(sized.select("source", "size", "key"), "mixing"), **targets)
    if whole:
        cuts = cuts.withColumn("cut_words", F.when(F.col("cut_words") > 0, F.lit(2 ** 62)).otherwise(0))
    copies = take(sized, cuts).filter("taken > 0").withColumn(
        "_words", F.explode(F.expr("transform(sequence(1, ceil(taken / size)), i -> least(size, taken - (i - 1) * size))")))
    spaced = F.regexp_extract_all(F.col("doc.text"), F.lit(rf"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    text = (F.when(F.col("_words") == F.col("size"), F.col("doc.text"))
            .otherwise(F.array_join(F.slice(spaced, 1, F.col("_words").cast("int")), "")))
    return copies.select(*[text.alias(n) if n == "text" else F.col(f"doc.`{n}`").alias(n) for n in names])
