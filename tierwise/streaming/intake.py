"""Loading exported lead-fact files as they are delivered.

A stream over the delivery folder remembers which files it has read, so each is loaded once,
also after a stop or when it is delivered again. Every record is kept with one outcome:
loaded, or the reason why it was set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierwise.sources.files import parse_timestamp
from tierwise.sources.schemas import LEAD_FACT_SCHEMA

LOADED, CUT_SHORT, BAD_NUMBER, UNDATED = OUTCOMES = ("loaded", "cut_short", "bad_number", "undated")
# Quotes inside a quoted text are doubled, and it may hold commas and line breaks.
CSV_OPTIONS = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_BROKEN = "_broken"


def judged(records: DataFrame, schema: T.StructType = LEAD_FACT_SCHEMA, date_col: str = "lead_date") -> DataFrame:
    """Text records with their columns as the schema's types, ``outcome`` and, for those set aside, ``text``.

    ``records`` has the schema's columns as text and ``_broken``, the whole record where its
    number of fields is wrong. The first reason that applies counts: too few fields, a
    numeric column with text that is no number, or a lead date missing or unreadable.
    ``text`` is the broken record as it stood in the file, else its fields as CSV.
    """
    typed, bad_number = {}, F.lit(False)
    for field in schema.fields:
        text = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            typed[field.name] = parse_timestamp(text)
        elif not isinstance(field.dataType, T.StringType):
            typed[field.name] = text.try_cast(field.dataType)
            if isinstance(field.dataType, T.NumericType):
                bad_number |= text.isNotNull() & typed[field.name].isNull()
    outcome = (F.when(F.col(_BROKEN).isNotNull(), CUT_SHORT).when(bad_number, BAD_NUMBER)
               .when(typed[date_col].isNull(), UNDATED).otherwise(LOADED))
    text = F.when(outcome != LOADED, F.coalesce(_BROKEN, F.to_csv(F.struct(*schema.names), CSV_OPTIONS)))
    return records.select(*[typed.get(c, F.col(c)).alias(c) for c in schema.names], "file", outcome.alias("outcome"), text.alias("text"))


def start_intake(spark: SparkSession, deliveries: str, table_path: str, checkpoint_path: str,
                 files_per_batch: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start loading the CSV files in the folder ``deliveries`` into the table at ``table_path``.

    Files have a header with the fact's columns in their order; one with another header
    stops the stream. A file is known by its name. A batch that runs again after a stop
    replaces what it had written. One task reads a file, since records may span lines.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*LEAD_FACT_SCHEMA.names, _BROKEN]])
    files = (spark.readStream.schema(text).options(**CSV_OPTIONS, header=True, enforceSchema=False, multiLine=True, mode="PERMISSIVE",
                                                   columnNameOfCorruptRecord=_BROKEN, maxFilesPerTrigger=files_per_batch,
                                                   # A file delivered again after years is still known.
                                                   fileNameOnly=True, maxFileAge="36500d").csv(deliveries))

    def store(records: DataFrame, batch: int) -> None:
        (judged(records).withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("outcome", "batch").parquet(table_path))

    writer = (files.withColumn("file", F.col("_metadata.file_name")).writeStream.foreachBatch(store)
              .option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def loaded_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The lead-fact rows loaded so far; only their folders are read."""
    return spark.read.parquet(table_path).filter(F.col("outcome") == LOADED).select(*LEAD_FACT_SCHEMA.names)


def rejected_records(spark: SparkSession, table_path: str) -> DataFrame:
    """The records set aside: file, reason and original text."""
    return spark.read.parquet(table_path).filter(F.col("outcome") != LOADED).select("file", F.col("outcome").alias("reason"), "text")


def intake_report(spark: SparkSession, table_path: str) -> DataFrame:
    """Per file, its records and how many had each outcome."""
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    total = reduce(lambda a, b: a + b, [F.col(o) for o in OUTCOMES])
    return spark.read.parquet(table_path).groupBy("file").agg(*counts).select("file", total.alias("records"), *OUTCOMES)
