"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import run_folder


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MADE: dict[str, str] = {}  # folders that this process wrote, by their unique names


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back from there."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    _MADE[path.rsplit("/", 1)[1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_alone(df: DataFrame, job: str) -> DataFrame:
    """``staged`` for a table that is read back only: Spark removes what it shuffled for it right away."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return staged(df, job)
    finally:
        conf.set(FREE_SHUFFLES, before)


def cut(df: DataFrame, job: str, *columns: str) -> DataFrame:
    """A ``staged`` table without ``columns`` that no later step needs. It takes the place of ``df``, whose files go."""
    rest = staged_alone(df.drop(*columns), job)
    jvm = df.sparkSession.sparkContext._jvm
    for name in {f.rsplit("/", 2)[1] for f in df.inputFiles()} & _MADE.keys():
        path = jvm.org.apache.hadoop.fs.Path(_MADE.pop(name))
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return rest


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
