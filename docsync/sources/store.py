"""Versioned snapshot folders on the shared file system.

A table that a job replaces (the document index, the cursor table, stream state) is kept
as numbered snapshot folders ``<root>/v=<n>``. A snapshot counts only once Spark's commit
marker ``_SUCCESS`` is in it, so a half-written snapshot is never read; readers take the
newest complete one. Writers never change an existing complete snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


class SnapshotTable:
    """A table stored as numbered, atomically committed snapshots."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:09d}"

    def versions(self) -> list[int]:
        """Versions whose snapshot is complete, ascending."""
        fs, hpath = _fs(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if fs.exists(marker):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self.versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, version: int | None = None, schema: str | None = None) -> DataFrame | None:
        """The given complete snapshot, or the newest one; None when there is none."""
        if version is None:
            version = self.latest_version()
        if version is None:
            return None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.format(self.fmt).load(self.path(version))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new snapshot (or redo ``version``) and return its number."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").format(self.fmt).save(self.path(version))
        return version

    def free_version(self) -> int:
        """A number above those of all snapshots, unfinished ones included."""
        fs, hpath = _fs(self.spark, self.root)
        names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        return 1 + max([-1, *(int(n[2:]) for n in names if n.startswith("v="))])

    def stage(self, df: DataFrame, version_col: str) -> str:
        """Write the rows of many snapshots in one job and return their folder.

        ``version_col`` holds the number of each row's snapshot, from ``free_version`` on. Nobody reads these snapshots until
        ``publish`` puts them in their place, one by one.
        """
        folder = f"{self.root}-staged/{uuid.uuid4().hex}"
        rows = df.withColumn("v", F.lpad(F.col(version_col).cast("string"), 9, "0"))
        rows = rows if version_col == "v" else rows.drop(version_col)
        fs, root = _fs(self.spark, self.root)
        fs.mkdirs(root)
        rows.repartition("v").sortWithinPartitions("v").write.partitionBy("v").format(self.fmt).save(folder)
        return folder

    def publish(self, folder: str, version: int) -> None:
        """Make one staged snapshot readable; this only renames its folder and starts no Spark job."""
        fs, target = _fs(self.spark, self.path(version))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        source = path(f"{folder}/v={version:09d}")
        fs.create(path(source, MARKER)).close()
        if not fs.rename(source, target):
            raise RuntimeError(f"cannot publish {source.toString()} as {target.toString()}")
