"""File sinks and readers for the lead fact: CSV hand-off and month-partitioned Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.sources.schemas import LEAD_FACT_SCHEMA

# Accepted spellings of the lead date in CSV files, tried in order.
LEAD_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd'T'HH:mm:ss",
                     "yyyy-MM-dd", "M/d/yyyy H:mm", "M/d/yyyy")


def write_fact_csv(fact: DataFrame, path: str, files: int | None = None, rows_per_file: int = 0) -> None:
    """Write the fact as header CSV, timestamps as 'yyyy-MM-dd HH:mm:ss'.

    Every task writes the rows it has, into files of at most ``rows_per_file`` if that is
    given. ``files`` sets the number of output files instead, for a fact small enough that
    so many tasks can hold it, since its rows are shuffled to them.
    """
    out = fact.repartition(files) if files else fact
    (out.write.mode("overwrite").option("header", True).option("maxRecordsPerFile", rows_per_file)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def parse_timestamp(c, formats: Sequence[str] = LEAD_DATE_FORMATS):
    """First format that parses; unparseable text gives NULL."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)).cast("timestamp_ntz") for f in formats])


def read_lead_csv(spark: SparkSession, paths: str | Sequence[str],
                  schema: T.StructType = LEAD_FACT_SCHEMA, date_col: str = "lead_date",
                  formats: Sequence[str] = LEAD_DATE_FORMATS) -> DataFrame:
    """Read header CSV files of the lead fact and append them.

    Every field is read as text and cast by column name (a supplied schema
    would bind by position); numeric text that does not parse becomes NULL.
    Rows whose lead date is missing or unparseable are dropped; repeated rows
    stay.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(
        list(paths) if not isinstance(paths, str) else paths)
    have = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in have:
            continue
        c = F.col(f"`{f.name}`")
        if f.name == date_col or isinstance(f.dataType, T.TimestampNTZType):
            cols.append(parse_timestamp(c, formats).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols).filter(F.col(date_col).isNotNull())


def clustered(df: DataFrame, col: str) -> DataFrame:
    """Rows clustered by ``col`` for a write partitioned by it, each value
    spread over as many tasks as its size needs.

    Range partitioning on (``col``, a hash of the whole row) gives every task
    a contiguous slice, so a task writes files for one or two values only, and
    a value holding a third of all rows is cut across many tasks instead of
    the single task a hash repartition on ``col`` would give it.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.repartitionByRange(F.col(col), row_hash)


def write_month_partitions(df: DataFrame, path: str, month_col: str = "month") -> None:
    """Write ``df`` partitioned by month, replacing only the months it contains.

    Dynamic partition overwrite: rewriting one month replaces that month's
    folder and leaves the others; rerunning the same job yields the same table.
    Rows are clustered by month first (see ``clustered``) so each task writes
    few files and no month waits on one task.
    """
    (clustered(df, month_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(month_col).parquet(path))
