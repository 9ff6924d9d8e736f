"""Running per-key state written as an idempotent change log.

A streaming aggregation in ``update`` mode emits, per micro-batch, only the
keys whose state changed. Each batch is written to its own ``batch_id=N``
folder with overwrite, so a batch retried after a failure replaces its own
output instead of adding to it, and the checkpoint's offsets make a restarted
query resume exactly after the last committed batch. The current table is
the newest row per key across the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet tables in ``folder`` that match ``pattern``: files, or folders of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def change_writer(out_dir: str, extra: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function appending each batch's changed keys to the log.

    ``extra`` gets the batch as read back from the log, so its source is computed once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/changes/batch_id={batch_id}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(path)
        if extra is not None:
            extra(batch.sparkSession.read.schema(batch.schema).parquet(path), batch_id)
    return write


def run_until_caught_up(updates: DataFrame, out_dir: str, checkpoint: str,
                        extra: Callable[[DataFrame, int], None] | None = None,
                        timeout_seconds: float | None = None) -> None:
    """Process everything landed so far, then stop; a later call resumes from the checkpoint."""
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(change_writer(out_dir, extra))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not catch up in time")
    if query.exception() is not None:
        raise query.exception()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _exists(spark, path) else None


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[DataFrame | None, int]:
    snaps = _read_or_none(spark, f"{out_dir}/snapshots")
    if snaps is None:
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snaps.where(F.col("upto") == upto).drop("upto"), int(upto)


def current_state(spark: SparkSession, out_dir: str, keys: list[str], schema: StructType) -> DataFrame:
    """The newest row per key: the latest snapshot, updated by the batches logged after it.

    Batches already folded into the snapshot are pruned by their ``batch_id``
    partition, so reading stays proportional to the state plus recent batches.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    snapshot, upto = _latest_snapshot(spark, out_dir)
    log = _read_or_none(spark, f"{out_dir}/changes")
    parts = []
    if snapshot is not None:
        parts.append(snapshot.select(*keys, *values, F.lit(upto).cast("bigint").alias("batch_id")))
    if log is not None:
        parts.append(log.where(F.col("batch_id") > upto).select(*keys, *values, "batch_id"))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("s"))
    return newest.select(*keys, *[F.col(f"s.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out_dir: str, keys: list[str], schema: StructType,
            every: int = 50) -> bool:
    """Snapshot the current state once ``every`` batches have been logged since the last one.

    The snapshot goes to ``snapshots/upto=N`` (N the newest folded batch); the
    log itself is kept, and later reads skip the folded batches.
    """
    log = _read_or_none(spark, f"{out_dir}/changes")
    if log is None:
        return False
    _, upto = _latest_snapshot(spark, out_dir)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None or newest - upto < every:
        return False
    state = current_state(spark, out_dir, keys, schema)
    state.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={int(newest)}")
    return True
