"""Partitioned writes: every row lands once, and a large partition value is
written by several tasks, not one."""

from __future__ import annotations

import datetime as dt
import os

from tests.helpers import lead, sources
from tierwise.sources.files import write_fact_csv, write_month_partitions


def _files(folder):
    return [f for f in os.listdir(folder) if f.endswith(".parquet")]


def test_large_month_is_written_by_several_tasks(spark, tmp_path):
    # Month 1 holds 90% of the rows, as a hot month might.
    rows = [(i, dt.date(2024, 1 if i % 10 else 2 + i % 3, 1), float(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "lead_id bigint, month date, cost double")
    path = str(tmp_path / "by_month")
    # Adaptive execution merges small partitions into one; at this size that
    # would hide how the rows are cut.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_month_partitions(df, path)
    finally:
        spark.conf.set(key, previous)
    back = spark.read.parquet(path)
    assert back.count() == 4000
    assert sorted(r["lead_id"] for r in back.collect()) == list(range(4000))
    assert len(_files(os.path.join(path, "month=2024-01-01"))) > 1


def test_csv_files_are_cut_by_rows_without_a_shuffle(spark, tmp_path):
    write_fact_csv(spark.range(0, 1000, 1, 5), str(tmp_path / "csv"), rows_per_file=60)
    sizes = [sum(1 for _ in open(f)) - 1 for f in (tmp_path / "csv").glob("part-*")]
    assert sorted(sizes) == [20] * 5 + [60] * 15
