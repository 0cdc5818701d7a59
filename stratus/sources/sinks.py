"""Writers for the forecast table and the raw snapshot store.

A target is either a catalog table name (``db.table``) or a storage path
(anything with a '/' or a URI scheme). Its format's options are handed to every
read and write. Writes never swallow errors: a failed write raises to the caller.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.naming import name_fetch_date
from stratus.functions.time import utc_date
from stratus.schema import FORECAST_ROW_SCHEMA
from stratus.session import fresh_folder

Options = dict[str, str] | None


def is_path(target: str) -> bool:
    return "/" in target or ":" in target


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, target: str) -> bool:
    """Whether the target table (or a readable table at the path) exists."""
    if not is_path(target):
        return spark.catalog.tableExists(target)
    hadoop_path, fs = _file_system(spark, target)
    return fs.exists(hadoop_path)


#: Formats that keep values as text and may change or confuse some of them.
TEXT_FORMATS = ("csv", "json", "xml")


def _text_mark(options: Options) -> str:
    """What every stored value begins with, so that none looks like a null."""
    return "~" if (options or {}).get("nullValue", "").startswith("=") else "="


def encoded(rows: DataFrame, options: Options) -> DataFrame:
    """``rows`` as plain ASCII texts from which ``decoded`` restores each value.

    Texts are percent-encoded, so separators, quotes, line breaks and white space
    in them mean nothing to the format; times become whole microseconds. A null
    stays null, and an empty text is a lone mark.
    """
    def text(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            value = F.url_encode(value)
        elif isinstance(field.dataType, T.TimestampType):
            value = F.unix_micros(value)
        return F.concat(F.lit(_text_mark(options)), value.cast("string")).alias(field.name)

    return rows.select(*map(text, rows.schema.fields))


def decoded(rows: DataFrame, schema: T.StructType, options: Options) -> DataFrame:
    """The rows that ``encoded`` stored, with the types of ``schema``."""
    def value(field: T.StructField) -> Column:
        text = F.substr(F.col(field.name), F.lit(len(_text_mark(options)) + 1))
        if isinstance(field.dataType, T.StringType):
            return F.url_decode(text).alias(field.name)
        if isinstance(field.dataType, T.TimestampType):
            return F.timestamp_micros(text.cast("bigint")).alias(field.name)
        return text.cast(field.dataType).alias(field.name)

    return rows.select(*map(value, schema.fields))


def read_target(spark: SparkSession, target: str, fmt: str = "parquet", options: Options = None,
                schema: T.StructType = FORECAST_ROW_SCHEMA) -> DataFrame:
    """The target's rows. ``schema`` tells the types of formats that keep text."""
    if not is_path(target):
        spark.catalog.refreshTable(target)  # other sessions, as those of streams, may have written
    if not is_path(target) and fmt not in TEXT_FORMATS:
        return spark.table(target)
    if fmt not in TEXT_FORMATS:
        return spark.read.format(fmt).options(**(options or {})).load(target)
    if is_path(target):
        texts = T.StructType([T.StructField(name, T.StringType()) for name in schema.names])
        stored = spark.read.format(fmt).options(**(options or {})).schema(texts).load(target)
    else:
        stored = spark.table(target)  # the catalog keeps the options
    return decoded(stored, schema, options)


#: Partition columns that loads add to forecast rows, with how to derive them.
#: ``batch_id`` names a stream and its batch; other loads leave it empty.
LAYOUTS = {
    "forecast_date": lambda: F.substring("forecast_time", 1, 10),
    "fetch_date": lambda: utc_date("fetched_at"),
    "batch_id": lambda: F.lit(None).cast("string"),
}


def layout_of(table: DataFrame) -> list[str]:
    """The partition columns of a forecast table."""
    return [name for name in LAYOUTS if name in table.columns]


def laid_out(rows: DataFrame, layout: list[str]) -> DataFrame:
    """``rows`` with exactly the given partition columns, derived anew."""
    return rows.drop(*LAYOUTS).withColumns({name: LAYOUTS[name]() for name in layout})


def matching(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table``, so that an append keeps its
    layout; columns that ``rows`` lacks are null."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in table.schema.fields
               if f.name not in rows.columns and f.name not in LAYOUTS}
    return laid_out(rows.withColumns(missing), layout_of(table)).select(*table.columns)


def ensure_layout(spark: SparkSession, target: str, layout: list[str], fmt: str = "parquet",
                  columns: dict[str, str] | None = None) -> None:
    """Store an existing table anew if it has other partition columns, or lacks
    any of ``columns`` (name to type): Spark doesn't see rows beside the
    partitions of a folder."""
    if table_exists(spark, target):
        table = read_target(spark, target, fmt)
        missing = {name: F.lit(None).cast(kind) for name, kind in (columns or {}).items() if name not in table.columns}
        if layout_of(table) != layout or missing:
            replace_table(laid_out(table.withColumns(missing), layout), target, fmt, layout)


def count_rows(spark: SparkSession, target: str, fmt: str = "parquet", options: Options = None) -> int:
    """Row count of the target; 0 when it does not exist."""
    if not table_exists(spark, target):
        return 0
    return read_target(spark, target, fmt, options).count()


def _ensure_database(spark: SparkSession, target: str) -> None:
    parts = target.split(".")
    if len(parts) > 1:
        database = ".".join(parts[:-1])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def gathered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """``df`` with the rows of a table partition in one task, or in a few if they
    are many: otherwise every task would write a file to every partition."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_table(df: DataFrame, target: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, options: Options = None) -> None:
    """Append ``df`` to the target, creating the database and the table from
    the batch's columns when they are missing. Existing rows are never
    rewritten."""
    rows = encoded(df, options) if fmt in TEXT_FORMATS else gathered(df, partition_by)
    writer = rows.write.format(fmt).mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if is_path(target):
        writer.save(target)
    else:
        _ensure_database(df.sparkSession, target)
        writer.saveAsTable(target)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    if not is_path(old):
        spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
        return
    source, fs = _file_system(spark, old)
    if not fs.rename(source, _file_system(spark, new)[0]):
        raise OSError(f"can't rename {old} to {new}")


def replace_table(df: DataFrame, target: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replace the target's rows with ``df``, which may read the target.

    The new rows are written whole beside the target, which then changes names
    with them. So readers find the old rows or the new ones, and a failed write
    leaves the old ones in place. The old table stays as ``<target>_before_<id>``
    until its owner removes it. Returns the new table.
    """
    spark, run, target = df.sparkSession, uuid.uuid4().hex[:12], target.rstrip("/")
    upcoming, before = f"{target}_next_{run}", f"{target}_before_{run}"
    if is_path(target):
        append_table(df, upcoming, fmt, partition_by)
    else:
        # a folder of its own: renaming the table then moves no files
        place = spark.sql(f"DESCRIBE FORMATTED {target}").where("col_name = 'Location'").first()["data_type"]
        append_table(df, upcoming, fmt, partition_by, {"path": f"{place.rstrip('/')}_{run}"})
    remember_batches(spark, target, fmt)
    _rename(spark, target, before)
    try:
        _rename(spark, upcoming, target)
    except Exception:
        _rename(spark, before, target)
        raise
    spark.catalog.refreshByPath(target) if is_path(target) else spark.catalog.refreshTable(target)
    return read_target(spark, target, fmt)


def batch_log(target: str) -> str:
    return f"{target.rstrip('/')}_batches"


def remember_batches(spark: SparkSession, target: str, fmt: str = "parquet") -> None:
    """Log the stream batches in a table that is about to be stored anew, where
    their rows are no longer told apart."""
    table = read_target(spark, target, fmt)
    if "batch_id" in table.columns:
        batches = table.select(F.col("batch_id").cast("string")).where("batch_id is not null").distinct()
        append_table(batches, batch_log(target))


def is_remembered(spark: SparkSession, target: str, batch: str) -> bool:
    """Whether a stream's batch is part of the table though no partition shows it."""
    log = batch_log(target)
    return table_exists(spark, log) and not read_target(spark, log).where(F.col("batch_id") == batch).isEmpty()


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str],
                         fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; others stay."""
    writer = (gathered(df, partition_by).write.format(fmt).mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by))
    if is_path(target):
        writer.save(target)
    else:
        _ensure_database(df.sparkSession, target)
        if df.sparkSession.catalog.tableExists(target):
            # such an insert can't read its own table, as merges do, so the rows are
            # stored first; it takes the overwrite mode from the session only
            spark, copy = df.sparkSession, fresh_folder(df.sparkSession, "partition-staging")
            gathered(df, partition_by).select(*spark.table(target).columns).write.parquet(copy)
            conf, mode = spark.conf, "spark.sql.sources.partitionOverwriteMode"
            before = conf.get(mode)
            conf.set(mode, "dynamic")
            try:
                spark.read.parquet(copy).write.insertInto(target, overwrite=True)
            finally:
                conf.set(mode, before)
        else:
            writer.saveAsTable(target)


def land_documents(docs: DataFrame, root: str) -> None:
    """Store documents as JSON files, one ``snapshot_name=<name>`` folder per
    name. Storing a name again replaces that folder only (dynamic partition
    overwrite); every other stored snapshot is left untouched.

    ``docs`` needs ``snapshot_name`` and ``payload`` and must hold one row
    per name.
    """
    (docs.select("snapshot_name", "payload")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_name")
     .text(root))


def store_rows(docs: DataFrame) -> DataFrame:
    """Documents as rows of the store table: ``path, snapshot_name,
    modification_time, length, content, fetch_date``. The path follows from the
    name, the content and the write time, so a retried task writes the same row."""
    written_at = F.current_timestamp()
    digest = F.md5(F.concat_ws("\u0000", "snapshot_name", "payload", written_at.cast("string")))
    return docs.select(
        F.concat(F.lit("forecast-raw/snapshot_name="), F.col("snapshot_name"),
                 F.lit("/part-"), digest, F.lit(".json")).alias("path"),
        "snapshot_name",
        written_at.alias("modification_time"),
        F.octet_length("payload").cast("bigint").alias("length"),
        F.col("payload").alias("content"),
        name_fetch_date("snapshot_name").alias("fetch_date"))


def upsert_by_date(rows: DataFrame, table: str, key: str) -> None:
    """Add ``rows``, one per ``key``, to a Parquet table partitioned by their
    ``fetch_date``. A key keeps its date for good.

    Rows with new keys are appended. If some replace a stored row, the fetch dates
    of ``rows`` are written anew without the replaced ones; other dates keep their
    files.
    """
    spark = rows.sparkSession
    if table_exists(spark, table):
        stored = spark.read.schema(rows.schema).parquet(table)
        # one value a day
        dates = [row[0] for row in rows.select("fetch_date").distinct().collect()]
        touched = stored.where(F.col("fetch_date").isin([d for d in dates if d is not None])
                               | (F.col("fetch_date").isNull() & F.lit(None in dates)))
        if not touched.select(key).join(rows.select(key), key, "left_semi").isEmpty():
            others = touched.join(rows.select(key), key, "left_anti")
            overwrite_partitions(others.unionByName(rows), table, ["fetch_date"])
            return
    append_table(rows, table, partition_by=["fetch_date"])


def upsert_store_rows(docs: DataFrame, store_table: str) -> None:
    """Store documents, one per name, in a Parquet store table partitioned by the
    UTC fetch date of their names, the scalable alternative to one folder per
    name. A document replaces an earlier one of its name."""
    upsert_by_date(store_rows(docs), store_table, "snapshot_name")
