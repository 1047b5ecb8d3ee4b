"""Session settings and lineage cutting.

`build_session` gives a session tuned for ledger workloads: adaptive query
execution (runtime partition coalescing, skew-join splitting and
broadcast conversion from measured sizes), UTC dates and Arrow transfer.

Jobs that must freeze an intermediate result (for instance the range
partitioning behind exact quantiles) cut lineage with a reliable
`checkpoint()` into the folder the cluster names in `spark.checkpoint.dir`.
Without that setting the folder lies in the warehouse, which is shared too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders that `stored` has written in this process, by name.
_stored: dict[str, str] = {}


def build_session(
    app_name: str = "ledgerlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a SparkSession with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    It comes from `SparkContext.setCheckpointDir` or from the
    `spark.checkpoint.dir` setting. Without either it lies in the session's
    warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def freeze(df: DataFrame) -> DataFrame:
    """Materialise `df` with a reliable checkpoint and return the frozen copy.

    Used where later steps read one intermediate result several times and must
    all see the same rows, even if executors are lost and tasks re-run.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet into the checkpoint folder and return the stored copy.

    Unlike a checkpoint's rows, its columns can be read on their own, which
    suits wide or large tables that later steps read in part. The copy stays until
    `discard` or `discard_all` removes it.
    """
    name = f"table-{uuid.uuid4()}"
    path = f"{checkpoint_dir(df.sparkSession)}/{name}"
    _stored[name] = path
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Remove the stored copies that these DataFrames read. Files that `stored` didn't write in this process stay."""
    for table in tables:
        for name in {part for file in table.inputFiles() for part in file.split("/")} & _stored.keys():
            _remove(table.sparkSession, _stored.pop(name))


def discard_all(spark: SparkSession) -> None:
    """Remove every copy that `stored` has written in this process. Call it once results have been read."""
    while _stored:
        _remove(spark, _stored.popitem()[1])


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
