"""Inputs at the edges: no priced rows, wrong column types, and workers without the package."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import types as T

from tierwise.operators.tiers import decile_of_rank
from tierwise.sources.tables import SchemaError, conform, widens


def test_no_decile_without_ranked_rows(spark):
    rows = spark.createDataFrame([(None,), (None,)], "r long")
    assert [x[0] for x in rows.select(decile_of_rank(rows.r, 0)).collect()] == [None, None]


def test_text_in_a_number_column_stops_the_read(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DoubleType())])
    with pytest.raises(SchemaError, match="leads.id"):
        conform(spark.createDataFrame([("7", 1.0)], "id string, price double"), schema, "leads")
    widened = conform(spark.createDataFrame([(7, 2)], "id int, price int"), schema, "leads")
    assert widened.schema == schema
    assert tuple(widened.first()) == (7, 2.0)


@pytest.mark.parametrize(("src", "to", "fits"), [
    (T.LongType(), T.IntegerType(), False), (T.LongType(), T.DoubleType(), False),
    (T.DecimalType(10, 2), T.DoubleType(), True), (T.DateType(), T.TimestampNTZType(), True),
    (T.DoubleType(), T.LongType(), False), (T.NullType(), T.StringType(), True)])
def test_which_types_widen(src, to, fits):
    assert widens(src, to) == fits


WORKER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from tierwise.storage import ship_package
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
ship_package(spark)

def found(batches):
    import tierwise.operators.stl as stl
    for batch in batches:
        batch["path"] = stl.__file__
        yield batch

print("FOUND", spark.range(1).mapInPandas(found, "id long, path string").first().path)
"""


def test_workers_get_the_package_without_a_local_shared_folder(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", WORKER_SCRIPT, root], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=120, check=False)
    assert "FOUND" in done.stdout, done.stderr[-2000:]
    assert ".zip" in done.stdout
