"""Stored tables that are kept current by key.

Rows lie in buckets of neighbouring keys, so changes to recent ids touch few buckets, and a
table with more ids has more of them. An update writes each touched bucket anew into the
slot that does not hold its newest version. The version before it stays readable until the
new one is complete, and an update that stopped half-way can be run again: it starts from
the versions before its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.sources.files import clustered

_OWN = ["_row", "_version", "_slot", "_bucket"]
# Keys that are sent to every task at once, at most, unless one bucket has more.
KEYS_AT_ONCE = 1_000_000
# Files of a bucket past which its rows are gathered anew.
MANY_FILES = 64


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table under ``path`` whose rows are replaced by the whole-number column ``key``.

    2 ** ``together`` neighbouring keys share a bucket. Past ``buckets`` of them, several such
    ranges share one, which bounds the number of folders. Rows without a key share one too.
    """

    path: str
    key: str
    buckets: int = 1024
    together: int = 16

    def _bucket(self) -> Column:
        block = F.shiftright(F.col(self.key).cast("bigint"), self.together)
        return F.coalesce(F.pmod(block, F.lit(self.buckets)), F.lit(-1)).cast("int")

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @staticmethod
    def _newest(stored: DataFrame, before: int | None) -> dict[int, tuple[int, int, int]]:
        """Version, slot and number of files of each bucket's newest contents older than ``before``; two rows a bucket at most."""
        older = stored if before is None else stored.filter(F.col("_version") < before)
        found = older.groupBy("_bucket", "_slot").agg(F.max("_version").alias("version"), F.count_distinct("_metadata.file_name").alias("files")).collect()
        return {r["_bucket"]: (r["version"], r["_slot"], r["files"]) for r in sorted(found, key=lambda r: r["version"])}

    @staticmethod
    def _rows(stored: DataFrame, newest: dict[int, tuple[int, int, int]]) -> DataFrame:
        """The buckets' rows in those slots; Spark opens no other folder."""
        held = [(F.col("_slot") == slot) & F.col("_bucket").isin([b for b, (_, s, _) in newest.items() if s == slot]) for slot in (0, 1)]
        return stored.filter(held[0] | held[1]).filter("_row").drop(*_OWN)

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        stored = spark.read.parquet(self.path)
        return self._rows(stored if buckets is None else stored.filter(F.col("_bucket").isin(buckets)), self._newest(stored, None))

    def parts(self, keys: DataFrame) -> list[list[int]]:
        """The buckets of ``keys`` in groups of at most ``KEYS_AT_ONCE`` rows or one bucket.

        The keys of one group are few enough to be sent to every task, so the stored rows
        need no shuffle to meet them.
        """
        groups, held = [[]], 0
        for bucket, rows in sorted(map(tuple, keys.groupBy(self._bucket().alias("_bucket")).count().collect())):
            if groups[-1] and held + rows > KEYS_AT_ONCE:
                groups, held = [*groups, []], 0
            groups[-1].append(bucket)
            held += rows
        return groups

    def within(self, df: DataFrame, buckets: list[int]) -> DataFrame:
        """Rows of ``df``, which has the key column, that belong to some buckets."""
        return df.filter(self._bucket().isin(buckets))

    def update(self, fresh: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame], keys: DataFrame | None = None,
               version: int | None = None, keep: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Set the touched buckets' rows to ``change(their rows so far, fresh)``.

        Touched are the buckets of ``fresh`` and of ``keys``, which has the key column. A
        caller that may repeat an update numbers its updates from 1 on with ``version``:
        repeating the last one then has the effect of one. ``fresh`` is read several times.

        ``keep`` picks further rows of those so far, which stay as they are. The tasks that
        read them write them again, without a shuffle, until a bucket has many files.
        """
        spark = fresh.sparkSession
        named = fresh.select(self.key) if keys is None else fresh.select(self.key).union(keys.select(self.key))
        touched = {r[0] for r in named.select(self._bucket()).distinct().collect()}
        if not touched:
            return
        stored = self._stored(spark)
        newest = {} if stored is None else self._newest(stored.filter(F.col("_bucket").isin(list(touched))), version)
        old = fresh.limit(0) if stored is None else self._rows(stored, newest).select(fresh.columns)
        number = version or 1 + max((v for v, _, _ in newest.values()), default=0)
        slots = spark.createDataFrame([(b, 1 - newest[b][1] if b in newest else 0) for b in touched], "_bucket int, _slot int")

        def placed(rows: DataFrame) -> DataFrame:
            return rows.join(F.broadcast(slots), "_bucket").withColumn("_version", F.lit(number).cast("bigint"))

        def own(rows: DataFrame) -> DataFrame:
            return rows.select(fresh.columns).withColumns({"_bucket": self._bucket(), "_row": F.lit(True)})

        # A bucket that loses all rows still needs its new version, so each gets a row that is none.
        marks = slots.select("_bucket", F.lit(False).alias("_row"))
        gathered, kept = own(change(old, fresh)).unionByName(marks, allowMissingColumns=True), None if keep is None else own(keep(old))
        if kept is not None and any(files > MANY_FILES for _, _, files in newest.values()):
            gathered, kept = gathered.unionByName(kept), None
        out = clustered(placed(gathered), "_bucket")
        out = out if kept is None else out.unionByName(placed(kept))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_slot", "_bucket").parquet(self.path))

    def replace(self, fresh: DataFrame, keys: DataFrame) -> None:
        """Put ``fresh`` in place of all rows whose key is in ``keys``; other rows stay."""
        for buckets in self.parts(fresh.select(self.key).union(keys.select(self.key))):
            some = self.within(keys, buckets)
            gone = F.broadcast(some.select(F.col(self.key).alias("_key")))
            self.update(self.within(fresh, buckets), lambda _, new: new, some,
                        keep=lambda old, gone=gone: old.join(gone, F.col(self.key) == F.col("_key"), "left_anti"))
