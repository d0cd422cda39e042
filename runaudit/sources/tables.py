"""Typed scans of the input tables.

A folder holds one parquet table per name (``<folder>/<name>.parquet``). Each
scan names its schema, so a column that changed type fails loudly instead of
being re-inferred, and Catalyst can prune columns and push filters into the
parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runaudit.schemas import INPUTS


def typed_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan one parquet table with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


#: Up to so many runs, Spark can send the wanted ones to every task.
FEW_RUNS = 100_000


class InputTables:
    """Lazy, typed access to the input tables in one folder.

    Times in the tables are UTC instants and the audit's days (analysis date,
    daily ticks, usage per day) are UTC days, so the session time zone is set
    to UTC.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def of_requests(self, requests: DataFrame) -> InputTables:
        """The same tables with ``requests`` as their queue, and only its runs in the tables that grow with the runs.

        So what is aggregated per run costs as much as the requests do, however long the history is.
        """
        wanted = requests.select("source_run_id").distinct()
        if requests.count() > FEW_RUNS:
            # each task looks its rows up among its wanted runs, and need not sort the far more rows
            wanted = wanted.hint("shuffle_hash")
        few = {name: self[name].join(wanted, "source_run_id", "left_semi") for name in ("customer_ltv", "customer_events", "model_replies")}
        few["raw_runs"] = self.raw_runs.join(wanted.withColumnRenamed("source_run_id", "run_id"), "run_id", "left_semi")
        return InputTables(self.spark, self.folder, {**self._cache, **few, "analysis_requests": requests})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = typed_table(self.spark, self.path(name), INPUTS[name])
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUTS:
            raise AttributeError(name)
        return self[name]


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table as a file stream (new files in the folder arrive as micro-batches)."""
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(INPUTS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    # a table stored as a single file: stream the folder, keeping only that file
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
