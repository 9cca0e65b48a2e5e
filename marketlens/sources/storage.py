"""Writing and reading whole tables under a shared root folder.

A table lives in ``<root>/<namespace>/<name>/``. Each replacement writes
the new contents to a fresh version folder and only then adds a commit
marker naming it; readers take the newest marker. A job stopped midway
therefore never exposes a partial table: readers keep seeing the previous
version until the new one is complete. Files go through the Hadoop file
system API, so the root may be HDFS, an object store or a local path.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"


class TableStore:
    """Replace-whole tables grouped in namespaces under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def table_path(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace folder if it is absent."""
        p, fs = self._fs_path(f"{self.root}/{namespace}")
        if not fs.exists(p):
            fs.mkdirs(p)

    def namespace_exists(self, namespace: str) -> bool:
        p, fs = self._fs_path(f"{self.root}/{namespace}")
        return bool(fs.exists(p))

    def current_version(self, namespace: str, name: str) -> str | None:
        """Folder name of the newest committed version, or None."""
        p, fs = self._fs_path(f"{self.table_path(namespace, name)}/{_COMMITS}")
        if not fs.exists(p):
            return None
        markers = sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
        return markers[-1].split("~", 1)[1] if markers else None

    def exists(self, namespace: str, name: str) -> bool:
        return self.current_version(namespace, name) is not None

    # -- tables ----------------------------------------------------------------
    def write(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table.

        Reading the stored copy back cuts the lineage, so later steps and a
        lost executor restart from the written files, not from the sources.
        """
        self.create_namespace(namespace)
        # Later than the last commit even if this machine's clock is behind.
        last = self.current_version(namespace, name)
        stamp = f"{max(time.time_ns(), int(last[1:21]) + 1 if last else 0):020d}"
        version = f"v{stamp}-{uuid.uuid4().hex[:8]}"
        base = self.table_path(namespace, name)
        # Most of a table is keys in hexadecimal digits, which zstd halves.
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{base}/{version}")
        marker, fs = self._fs_path(f"{base}/{_COMMITS}/{stamp}~{version}")
        fs.create(marker, False).close()
        return self.read(namespace, name)

    def read(self, namespace: str, name: str) -> DataFrame:
        version = self.current_version(namespace, name)
        if version is None:
            raise FileNotFoundError(f"table {namespace}.{name} has never been written")
        return self.spark.read.parquet(f"{self.table_path(namespace, name)}/{version}")

    def row_count(self, namespace: str, name: str) -> int:
        """Rows of the stored table, counted from the written files."""
        return self.read(namespace, name).count()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Show a query under ``name`` to the SQL of this session and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
