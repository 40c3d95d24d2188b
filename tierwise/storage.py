"""Where jobs keep checkpoints and stored tables: the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder every executor can reach.

    Read from the session (``spark.checkpoint.dir`` or a directory already set
    on the context). A job never invents a machine-local folder: without a
    shared folder it stops with an explanation.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared "
                           "by all executors (for example on HDFS or object storage)")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for a table this run writes."""
    return f"{shared_dir(spark).rstrip('/')}/tierwise/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used before a result feeds several actions (counts, samples, the final
    write), so the upstream joins run once and a lost executor re-reads the
    stored files instead of recomputing the whole extract. One job writes the
    data (an RDD checkpoint of an unpersisted plan would compute it twice),
    and later reads prune columns and push filters into the files.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Grouped Pandas UDFs call helpers of this package on the executors. A zip of it goes
    to every worker through Spark's own file distribution, as ``--py-files`` would, so
    it does not matter where the shared folder is.
    """
    import shutil
    import tempfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = Path(__file__).resolve().parent
    if root.is_dir():  # a package imported from a zip came with the job already
        folder = tempfile.mkdtemp(prefix="tierwise-")
        sc.addPyFile(shutil.make_archive(f"{folder}/tierwise-{uuid.uuid4().hex[:12]}", "zip", root.parent, root.name))
    _shipped.add(sc.applicationId)
