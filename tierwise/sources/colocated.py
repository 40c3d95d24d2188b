"""The lead-keyed source tables stored by lead id, so that joins on it need no shuffle.

The extract joins five tables on the lead id. Stored once in equal hash buckets of that id,
each bucket of one table meets the same bucket of the others, and every later extract reads
them in place.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tierwise.sources.schemas import SOURCE_SCHEMAS
from tierwise.sources.tables import Sources

LEAD_KEYS = {"leads": "id", "applicants": "leadID", "lead_sales": "leadID", "responses": "leadID", "lead_options": "leadID"}


@dataclass(frozen=True)
class LeadBuckets:
    """Bucketed copies of the lead-keyed tables under ``path``, a folder that all executors reach.

    ``buckets`` should make a bucket of the largest table about as large as a shuffle
    partition, and must be the same when the tables are opened again.
    """

    path: str
    buckets: int = 200

    def _name(self, table: str) -> str:
        return f"{table}_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"

    def store(self, src: Sources) -> None:
        """Write the tables, one file for each bucket."""
        for table, key in LEAD_KEYS.items():
            (src.table(table).repartition(self.buckets, key).write.bucketBy(self.buckets, key).sortBy(key)
             .option("path", f"{self.path}/{table}").saveAsTable(self._name(table)))

    def open(self, spark: SparkSession, others: Sources) -> Sources:
        """The source tables, with the lead-keyed ones read from their buckets.

        A session that does not know the stored tables yet is told of them first.
        """
        for table, key in LEAD_KEYS.items():
            if not spark.catalog.tableExists(self._name(table)):
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS[table])
                spark.sql(f"CREATE TABLE {self._name(table)} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
                          f"INTO {self.buckets} BUCKETS LOCATION :path", {"path": f"{self.path}/{table}"})
        return others.replace(**{table: spark.table(self._name(table)) for table in LEAD_KEYS})
