"""Readers for the project tables.

The tables are Parquet; reads go through ``spark.read`` so that column
pruning and filter push-down reach the scan. Each reader takes the folder
that holds the tables and the table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE = "forecast_snapshots"
RESPONSES = "fetch_responses"
CITIES = "forecast_cities"
HISTORY = "forecast_history"
SCHEDULE = "fetch_schedule"
OBSERVED = "observed_weather"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw snapshot store: ``path, snapshot_name, modification_time,
    length, content``."""
    return read_table(spark, data_dir, STORE)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch log: ``city, fetched_at, status, payload, error``."""
    return read_table(spark, data_dir, RESPONSES)


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request list of cities."""
    return read_table(spark, data_dir, CITIES)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast table as earlier loads left it."""
    return read_table(spark, data_dir, HISTORY)


def read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned fetches: ``slot_id, city, planned_at, started_at``."""
    return read_table(spark, data_dir, SCHEDULE)


def read_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured weather per city and hour."""
    return read_table(spark, data_dir, OBSERVED)


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any Hadoop-compatible store."""
    status = _status(spark, path)
    return status is not None and status.isFile()


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _as_store(files: DataFrame) -> DataFrame:
    name = F.regexp_extract("path", r"/snapshot_name=([^/]+)/[^/]+$", 1)
    return files.select(
        "path",
        F.when(name != "", F.url_decode(name)).alias("snapshot_name"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        F.col("content").cast("string").alias("content"))


def read_store_files(spark: SparkSession, root: str) -> DataFrame:
    """A snapshot store kept as JSON files (as ``land_documents`` writes it)
    in the same shape as the store table.

    Each file becomes one row; the snapshot name comes from its
    ``snapshot_name=<name>`` folder, null for files outside one. Zero-byte
    files are not listed.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root))
    return _as_store(files)


def stream_store_files(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The JSON-file store as a stream of new files, shaped like the store
    table."""
    reader = (spark.readStream.schema(BINARY_FILE_SCHEMA).format("binaryFile")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_store(reader.load(root))


def stream_table(spark: SparkSession, folder: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a table as a stream. ``folder`` holds the table
    as the file ``<name>.parquet``, or as files under a ``<name>.parquet/``
    or ``<name>/`` folder (partition folders included); new files that
    appear there are picked up by later runs."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = table_path(folder, name)
    status = _status(spark, single)
    if status is not None and status.isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    if status is not None:
        return reader.parquet(single)
    return reader.parquet(f"{folder.rstrip('/')}/{name}")
