"""Jobs over a folder of tables: each applies one operator to its whole table.

Where an operator returns texts, spans or packed sequences, the job reports
counts and checksums of them, which are small enough to compare between runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import (chat_format, host_rules, jaccard_join, lm_scoring, mixing, packing, part_codes, quality_model,
                          repeats, secret_scan, toxicity, vector_search, whitening)
from sitelens.llm.storage import staged, table
from sitelens.llm.training import remainder

VOCABULARY = "byte_bpe_50k.tiktoken"
SCORE_LIMIT = 0.3


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every 50th one."""
    return vector_search.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), vocabulary_path())


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, and digest the turns and learned text read back from the result."""
    formatted = chat_format.format_conversations(rows).withColumn("text", chat_format.formatted(F.col("segments")))
    back = formatted.select("conv_id", "text", chat_format.read_turns(F.col("text")).alias("turns"),
                            chat_format.read_learned(F.col("segments")).alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mixed_sizes(table(spark, root, "documents"))


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of each document, and whether it and its source pass."""
    return host_rules.judge(table(spark, root, "documents"), F.col("source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _predicted(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= SCORE_LIMIT).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learnt from four fifths of the labels."""
    held_out = remainder(F.col("doc_id"), 5) == 0
    return _predicted(quality_model.score_quality(
        table(spark, root, "documents"), table(spark, root, "labels"), ~held_out), held_out)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learnt from three quarters of the labels."""
    docs, held_out = table(spark, root, "documents"), remainder(F.col("doc_id"), 4) == 2
    model = toxicity.fit(docs, table(spark, root, "labels"), ~held_out)
    return _predicted(toxicity.score_toxicity(docs.select("doc_id", "text"), model), held_out)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of each document under a model of six sevenths of them."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    scored = lm_scoring.score_texts(table(spark, root, "documents"), ~F.coalesce(held_out, F.lit(False)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts, a digest of those found by pattern, and all spans."""
    found = secret_scan.find_secrets(table(spark, root, "documents").select("doc_id", "text"), vocabulary_path())

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_components(table(spark, root, "documents"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the rest."""
    left = repeats.remove_repeats(table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["size"]).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 16 leading whitened coordinates of each embedding."""
    return whitening.whiten(table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding in 16 bytes, with its error and that of all embeddings with its label."""
    coded, codebooks = part_codes.compress(table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = staged(coded, "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
