"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept, written as Parquet in between. All but
the last give back the columns of the documents, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import jaccard_join, mixing, packing, secret_scan, toxicity
from sitelens.llm.queries import SCORE_LIMIT, vocabulary_path
from sitelens.llm.storage import staged, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model trained on the labelled ones takes for toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.without_toxic(docs, model, SCORE_LIMIT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id, null last.

    Rows are told apart by a key of their own, as ids can be null or repeated.
    """
    keyed = staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "near_copy_rows")
    groups = jaccard_join.similar_components(keyed.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))["row"]
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(keyed.select("row", F.col("doc.doc_id").alias("doc_id")), "row")
            .groupBy("component_id").agg(first.alias("row")).select("row"))
    return keyed.join(kept, "row", "left_semi").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return secret_scan.without_secrets(docs, vocabulary_path())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole documents of each source, some of them twice, until the mix has its target weights."""
    return mixing.mix(docs, whole=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``.

    Repeated rows are near copies of one another, so one of them stays. Null and
    empty texts pass until the mix, which takes only documents with words; an
    empty table gives no sequences.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
