"""Per-loan payment totals kept current while payments arrive as a stream.

Each micro-batch is reduced to per-loan sums of positive amounts, which are added to the
stored totals of those loans. The stream's checkpoint records which files a batch read, and
the table knows each batch by its number, so a batch that runs again after a stop counts once.
The table holds one row for each loan, however many batches there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.operators.extract import payment_totals
from tierwise.sources.keyed import KeyedTable
from tierwise.sources.schemas import SOURCE_SCHEMAS
from tierwise.storage import cut_lineage

TOTAL_COLUMNS = ["total_principal_paid", "total_interest_paid", "total_fees_paid"]


def _added(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("loanid").agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])


def add_payments(table: KeyedTable, payments: DataFrame, batch: int) -> None:
    """Add one batch of payments, numbered from 0, to the stored totals. Repeating the last batch changes nothing."""
    table.update(cut_lineage(payment_totals(payments), "batch-totals"), _added, version=batch + 1)


def totals_table(path: str) -> KeyedTable:
    return KeyedTable(path, "loanid")


def start_payment_totals_stream(spark: SparkSession, source_path: str, table_path: str,
                                checkpoint_path: str, files_per_batch: int = 1,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of payments arriving in ``source_path``.

    The table belongs to the checkpoint: a stream with a new checkpoint needs a new table.
    """
    stream = (spark.readStream.schema(SOURCE_SCHEMAS["payments"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_path))
    writer = (stream.writeStream.foreachBatch(lambda rows, batch: add_payments(totals_table(table_path), rows, batch))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Totals per loan after the last complete batch."""
    return totals_table(table_path).read(spark)
