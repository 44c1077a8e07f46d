"""Reading and writing layer tables, archives and serving copies.

Layer tables are Parquet folders partitioned by ``dt`` (or ``month``). Writes
use dynamic partition overwrite, so a job replaces exactly the partitions its
rows fall in and a rerun is idempotent. Archives are dated folders replaced as
a whole, and so are the slices of serving copies. Database tables are appended to.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_utc


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("dt",)) -> None:
    """Overwrite only the partitions present in ``df`` under ``path`` (dynamic partition overwrite)."""
    ensure_utc(df.sparkSession)
    # rebalance groups rows of a partition value into few files and lets adaptive
    # execution split a heavy partition value across tasks
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written from ``like`` using its schema (no inference; empty tables read as empty)."""
    return spark.read.schema(like.schema).parquet(path)


def read_table(spark: SparkSession, path: str, like: DataFrame, start=None, end=None, only: Sequence | None = None,
               partition: str = "dt") -> DataFrame:
    """A written table's partitions from ``start`` to ``end``, or those in ``only``; files of others are not opened."""
    rows = read_written(spark, path, like).select(*like.columns)
    if start is not None:
        rows = rows.where(F.col(partition) >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col(partition) <= F.lit(end).cast("date"))
    if only is not None:
        rows = rows.where(F.col(partition).isin(list(only)))
    return rows


def compact_date(run_date) -> str:
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date[:10])
    return run_date.strftime("%Y%m%d")


def archive_snapshot(df: DataFrame, root: str, name: str, run_date) -> str:
    """Write ``df`` as ``root/name/yyyyMMdd``, replacing an earlier copy of the same date."""
    path = f"{root.rstrip('/')}/{name}/{compact_date(run_date)}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_jdbc(spark: SparkSession, url: str, table: str, split_by: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8, fetch_size: int = 10000,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table; with ``split_by`` the read is split into parallel key ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_by is not None:
        reader = (reader.option("partitionColumn", split_by).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10000,
               properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table. Appending is not idempotent; callers replace slices first if needed."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


#: Characters that would break a CSV record or be lost in it, and how the text shows them.
CSV_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
#: Texts of a missing and of an empty value.
CSV_NULL, CSV_EMPTY = "\\N", "\\e"


def export_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV with a header, replacing an earlier export at ``path``.

    Every record is one line, so that large files can be read in parts: within text, a
    line feed is written ``\\n``, a carriage return ``\\r`` and a backslash ``\\s``. NULL is
    ``\\N`` and empty text ``\\e``. Times are in UTC with microseconds. ``read_csv`` undoes all of this.
    """
    def text(name: str, kind: str) -> Column:
        if kind == "timestamp":
            c = F.date_format(F.to_utc_timestamp(name, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        else:
            c = F.col(name).cast("string")
            for raw, shown in CSV_ESCAPES if kind == "string" else ():
                c = F.replace(c, F.lit(raw), F.lit(shown))
        return F.when(c.isNull(), CSV_NULL).when(c == "", CSV_EMPTY).otherwise(c).alias(name)

    df.select(*[text(*c) for c in df.dtypes]).write.mode("overwrite").options(**CSV_OPTIONS, quoteAll="true").csv(path)


def read_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The rows that ``export_csv`` wrote, with the columns and types of ``like``."""
    def value(name: str, kind: str) -> Column:
        c = F.when(F.col(name) == CSV_EMPTY, "").otherwise(F.col(name))
        for raw, shown in reversed(CSV_ESCAPES) if kind == "string" else ():
            c = F.replace(c, F.lit(shown), F.lit(raw))
        return c.cast(kind).alias(name)

    texts = ", ".join(f"`{c}` string" for c in like.columns)
    return spark.read.schema(texts).options(**CSV_OPTIONS, nullValue=CSV_NULL).csv(path).select(*[value(*c) for c in like.dtypes])


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the whole table at ``path``, in place of an earlier run's, and read it back."""
    ensure_utc(df.sparkSession)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return read_written(df.sparkSession, path, df).select(*df.columns)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest ``n`` among the folders ``root/version=<n>``; None if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(n.split("=", 1)[1]) for n in names if n.startswith("version=")), default=None)


def register_tables(spark: SparkSession, database: str, tables: dict[str, tuple[str, DataFrame, str]]) -> None:
    """Make written tables known to the catalogue, so that any session can query ``database.<name>``.

    ``tables`` maps a name to its folder, a frame with its columns, and its partition column.
    A table that is absent is created with these columns over the folder; one that exists
    stays as it is. Either way, partitions written since the last call become visible.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, (path, like, partition) in tables.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
        table = f"`{database}`.`{name}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def slice_path(target_root: str, name: str, start) -> str:
    """Folder of one table's slice in the serving target."""
    return f"{target_root.rstrip('/')}/{name}/{start}"


def publish(slices: dict[str, tuple[DataFrame, _dt.date]], target_root: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Write each table's slice, given with its first day, to a file-based serving target.

    A slice has a folder of its own and is replaced as a whole, so a slice that has
    become empty replaces the old one too and the files hold the table's own columns
    only. Any write error propagates and fails the job.
    """
    for name, (df, start) in slices.items():
        df.write.format(fmt).mode("overwrite").options(**(options or {})).save(slice_path(target_root, name, start))
