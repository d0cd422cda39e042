"""A folder of audit tables stored as parquet, one immutable version per write.

Parquet has no ``MERGE``, ``UPDATE`` or ``DELETE``, and Spark refuses to
overwrite a table that the writing plan still reads. So every change computes
the next version of a table as a DataFrame (anti join plus union, or a left
join that patches columns) and writes it to a new folder
``<root>/<table>/v-<version>``. Readers take the greatest committed version
(one holding Spark's ``_SUCCESS`` marker), so a job that dies half way leaves
the previous version in force and can simply be run again. One writer per
table is assumed; versions are never deleted here.

Version names sort in write order. Streaming jobs pass their batch id as the
version, which makes a replayed micro-batch rewrite the same version instead
of stacking a second change on top of the first.
"""

from __future__ import annotations

import time
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.schemas import STORED


def _version_name(version: int | None) -> str:
    if version is not None:
        return f"v-{version:020d}"
    # wall-clock versions sort after any batch-id version written earlier
    return f"v-{int(time.time() * 1000) * 1000:020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned parquet tables under one root folder.

    Tables named in ``append_only`` are logs: each version holds only the rows
    added by that write and a read unions every committed version, so adding
    rows never rewrites the log.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None,
                 append_only: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(STORED)
        if schemas:
            self.schemas.update(schemas)
        self.append_only = set(append_only)

    # --- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        jpath, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v-"):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
                if fs.exists(marker):
                    found.append(child.getName())
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    # --- reads ------------------------------------------------------------
    def read(self, name: str, before: int | None = None) -> DataFrame:
        """Latest version of a table (or the latest before a batch version).

        A table never written reads as empty with its fixed schema.
        """
        versions = self.versions(name)
        if before is not None and versions and versions[-1] >= _version_name(before):
            limit = _version_name(before)
            versions = [v for v in versions if v < limit]
        schema = self.schemas[name]
        if not versions:
            return self.spark.createDataFrame([], schema)
        if name in self.append_only:
            return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}/{v}" for v in versions])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{versions[-1]}")

    # --- writes -----------------------------------------------------------
    def write(self, name: str, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``rows`` as the next version of a table and read it back."""
        columns = self.spark.createDataFrame([], self.schemas[name]).columns
        path = f"{self.root}/{name}/{_version_name(version)}"
        rows.select(*columns).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    def overwrite(self, name: str, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace a whole table."""
        return self.write(name, rows, version)

    def append(self, name: str, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Add rows to a log table."""
        current = self.read(name, before=version)
        if name in self.append_only:
            self.write(name, rows.select(*current.columns), version)
            return self.read(name)
        return self.write(name, current.unionByName(rows.select(*current.columns)), version)

    def insert_if_absent(self, name: str, rows: DataFrame, keys: list[str],
                         version: int | None = None) -> DataFrame:
        """Add rows whose key is not in the table yet; existing rows stay as they are.

        The incoming rows must have one row per key. Existing keys are first
        narrowed to the incoming ones with a semi join, so a large table is
        scanned against the (small) incoming keys instead of being shuffled.
        """
        current = self.read(name, before=version)
        incoming = rows.select(*current.columns)
        present = current.select(*keys).join(incoming.select(*keys), keys, "left_semi")
        fresh = incoming.join(present, keys, "left_anti")
        if name in self.append_only:
            self.write(name, fresh, version)
            return self.read(name)
        return self.write(name, current.unionByName(fresh), version)

    def upsert(self, name: str, rows: DataFrame, keys: list[str], version: int | None = None) -> DataFrame:
        """Whole-row merge: incoming rows replace rows with the same key."""
        current = self.read(name, before=version)
        kept = current.join(rows.select(*keys), keys, "left_anti")
        return self.write(name, kept.unionByName(rows.select(*current.columns)), version)

    def replace_by_key(self, name: str, rows: DataFrame, key_values: DataFrame, keys: list[str],
                       version: int | None = None) -> DataFrame:
        """Delete every row whose key is in ``key_values``, then add ``rows``.

        The keys are given separately so that a key with no new rows still
        loses its old ones.
        """
        current = self.read(name, before=version)
        kept = current.join(key_values.select(*keys).distinct(), keys, "left_anti")
        return self.write(name, kept.unionByName(rows.select(*current.columns)), version)

    def update_by_key(self, name: str, changes: DataFrame, keys: list[str], columns: list[str],
                      version: int | None = None) -> DataFrame:
        """Set ``columns`` on rows matched by key; unmatched rows are unchanged."""
        current = self.read(name, before=version)
        patch = changes.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns]) \
            .withColumn("__matched", F.lit(True))
        joined = current.join(patch, keys, "left")
        out = joined.select(*[
            (F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
             if c in columns else F.col(c))
            for c in current.columns
        ])
        return self.write(name, out, version)


def write_part(df: DataFrame, label: str = "part") -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Later plans read the written parquet instead of re-running ``df``, and
    their lineage stops here, so a lost executor only costs reading files
    again. Unlike ``Dataset.checkpoint`` this runs the plan a single time.
    """
    from runaudit.session import ensure_checkpoint_dir

    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{_parts_folder(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


@cache
def _parts_name(application: str) -> str:
    return f"runaudit-parts-{application}-{uuid.uuid4().hex[:8]}"


def _parts_folder(spark: SparkSession) -> str:
    """This application's own folder of parts; the random name keeps it apart from any other's."""
    return _parts_name(spark.sparkContext.applicationId)


def remove_parts(spark: SparkSession) -> None:
    """Delete the parts that this application wrote. DataFrames that were not stored elsewhere cannot be read afterwards."""
    from runaudit.session import ensure_checkpoint_dir

    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{ensure_checkpoint_dir(spark)}/{_parts_folder(spark)}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
