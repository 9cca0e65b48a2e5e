"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession configured for the analytics jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    runtime, and splits skewed join partitions; a seller that holds a large
    share of all line items is expected, so skew handling stays on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir`` (or the directory given to
    ``SparkContext.setCheckpointDir``). A folder local to one machine would
    not survive the loss of that machine, so none is invented here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")
