"""Tables kept current by key, and the stored lead fact after changes in its source tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import D, T, lead, sources
from tierwise.plans.refresh import affected_leads, changed_blocks, row_changes, table_changes
from tierwise.sources import keyed
from tierwise.sources.files import clustered
from tierwise.sources.keyed import KeyedTable
from tierwise.streaming.payments import TOTAL_COLUMNS, add_payments, current_totals, totals_table

KEYED = "id bigint, cost double"


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_keyed_table_replaces_and_removes_keys(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), "id", together=1)
    first = [(i, float(i)) for i in range(6)] + [(4, 4.0), (None, 9.0)]
    table.replace(spark.createDataFrame(first, KEYED), spark.createDataFrame([], KEYED))
    assert rows(table.read(spark)) == sorted(first, key=str)
    fresh = spark.createDataFrame([(3, 30.0), (3, 31.0)], KEYED)
    for _ in range(3):
        table.replace(fresh, spark.createDataFrame([(2, 0.0), (3, 0.0), (5000, 0.0)], KEYED))
        assert rows(table.read(spark)) == sorted([(0, 0.0), (1, 1.0), (3, 30.0), (3, 31.0), (4, 4.0), (4, 4.0), (5, 5.0), (None, 9.0)], key=str)
    for _ in range(2):
        table.replace(fresh.limit(0), spark.createDataFrame([(4, 0.0), (5, 0.0)], KEYED))
    assert [r[0] for r in rows(table.read(spark))] == [0, 1, 3, 3, None]


def test_an_update_run_again_starts_from_the_version_before(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), "id", together=1)

    def add(old, new):
        return old.union(new).groupBy("id").agg(F.sum("cost").alias("cost"))

    def update(ids, version):
        table.update(spark.createDataFrame([(i, 1.0) for i in ids], KEYED), add, version=version)

    update([1, 2, 7], 1)
    update([1], 2)
    update([1, 7, 9], 2)  # the second update had stopped after its first bucket
    assert rows(table.read(spark)) == [(1, 2.0), (2, 1.0), (7, 2.0), (9, 1.0)]
    update([7], 3)
    assert rows(table.read(spark)) == [(1, 2.0), (2, 1.0), (7, 3.0), (9, 1.0)]


def test_keyed_table_keeps_far_keys_in_few_folders(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), "id", buckets=4)
    ids = [i * 10**14 - 5 for i in range(50)]
    table.replace(spark.createDataFrame([(i, 0.0) for i in ids], KEYED), spark.createDataFrame([], KEYED))
    assert [r[0] for r in table.read(spark).orderBy("id").collect()] == sorted(ids)
    assert len([d for d in os.listdir(tmp_path / "t" / "_slot=0") if d.startswith("_bucket=")]) <= 4


def test_payment_totals_grow_with_loans_not_with_batches(spark, tmp_path):
    def batch(amounts):
        return spark.createDataFrame([(i, loan, None, x, None, 1.0) for i, (loan, x) in enumerate(amounts)],
                                     "id bigint, loanid bigint, paymentdate timestamp_ntz, principalpaid double, interestpaid double, otherfeepaid double")

    path = str(tmp_path / "totals")
    table = totals_table(path)
    for n in range(6):
        add_payments(table, batch([(1, 10.0), (2, -5.0), (100_000 * n, 1.0)]), n)
        if n % 2:
            add_payments(table, batch([(1, 10.0), (2, -5.0), (100_000 * n, 1.0)]), n)
    got = {r.loanid: tuple(r[c] for c in TOTAL_COLUMNS) for r in current_totals(spark, path).collect()}
    assert got == {1: (60.0, 0.0, 6.0), 2: (0.0, 0.0, 6.0)} | {100_000 * n: (1.0, 0.0, 1.0) for n in range(6)}
    assert spark.read.parquet(path).filter("_row").count() <= 2 * len(got)


def state(spark, **changed):
    sale, due = T(2024, 6, 2), T(2024, 7, 1)
    base = dict(
        leads=[lead(i, campaign=i % 2) for i in range(1, 9)], campaigns=[(0, 5.0), (1, 6.0)], applicants=[(1, 900.0, "Bank"), (1, 900.0, "Bank")],
        lead_sales=[(i, 10.0 + i, sale) for i in range(1, 9)], responses=[(i, "Accepted", 100 + i) for i in range(1, 8)] + [(8, "Accepted", 107), (3, "Accepted", None)],
        loans=[(100 + i, 300.0, 1, 1, None, sale, sale) for i in range(1, 8)], payment_schedule=[(100 + i, 1, due) for i in range(1, 8)],
        payments=[(i, 100 + i, due, 0.1, 0.2, None) for i in range(1, 8)], lead_options=[(i, 0) for i in range(1, 9)])
    return sources(spark, **(base | changed))


CHANGED = {
    "campaigns": ([(0, 5.5), (1, 6.0)], {2, 4, 6, 8}),
    "lead_options": ([(i, 0) for i in range(1, 9)] + [(4, 0)], {4}),
    "payments": ([(7, 107, T(2024, 7, 1), 0.1, 0.2, None)], {1, 2, 3, 4, 5, 6}),
    "payment_schedule": ([(107, 1, T(2030, 1, 1))], set(range(1, 9))),
    "responses": ([(1, "Accepted", 101), (2, "Rejected", 102), (9, "Accepted", 101)], set(range(2, 10))),
}


@pytest.mark.parametrize("table", CHANGED)
def test_which_leads_a_change_bears_on(spark, table):
    changed, leads = CHANGED[table]
    after = state(spark, **{table: changed})
    changes = {table: row_changes(state(spark).table(table), after.table(table))}
    assert {r.lead_id for r in affected_leads(after, changes).collect()} == leads


def test_rows_that_the_fact_does_not_use_bear_on_no_lead(spark):
    sale, due = T(2020, 1, 1), T(2024, 8, 1)
    before, after = state(spark), state(
        spark, leads=[lead(i, campaign=i % 2) for i in range(1, 9)] + [lead(20, leadsold=0)], lead_sales=[(i, 10.0 + i, T(2024, 6, 2)) for i in range(1, 9)] + [(1, 5.0, sale)],
        responses=[(i, "Accepted", 100 + i) for i in range(1, 8)] + [(8, "Accepted", 107), (3, "Accepted", None), (4, "Rejected", None)],
        payment_schedule=[(100 + i, 1, T(2024, 7, 1)) for i in range(1, 8)] + [(102, 2, due)])
    changes = table_changes(before, after)
    assert {t for t, df in changes.items() if df.count()} == {"leads", "lead_sales", "responses", "payment_schedule"}
    assert affected_leads(after, changes).count() == 0


def test_blocks_differ_by_copies_and_by_where_nulls_stand(spark):
    far, due = 1 << 20, T(2024, 7, 1)
    before = state(spark, payments=[(1, 5, due, 1.0, None, None), (2, far, due, 1.0, 2.0, None)], lead_options=[(1, 0), (far, 0), (far, 0), (2 * far, 1)])
    after = state(spark, payments=[(2, far, due, 1.0, 2.0, None), (1, 5, due, None, 1.0, None)], lead_options=[(2 * far, 1), (1, 0), (far, 0)])
    assert {tuple(r) for r in changed_blocks(before, after).collect()} == {("payments", 0), ("lead_options", far >> 12)}
    assert rows(table_changes(before, after)["lead_options"]) == [(far, 0, -1)]


@pytest.mark.parametrize("many_files", [0, 64])
def test_keys_are_replaced_in_parts(spark, tmp_path, monkeypatch, many_files):
    monkeypatch.setattr(keyed, "KEYS_AT_ONCE", 5)
    monkeypatch.setattr(keyed, "MANY_FILES", many_files)
    table = KeyedTable(str(tmp_path / "t"), "id", together=1)
    table.replace(spark.createDataFrame([(i, 0.0) for i in range(12)], KEYED), spark.createDataFrame([], KEYED))
    gone = spark.createDataFrame([(i, 0.0) for i in range(0, 12, 3)] * 2, KEYED)
    assert len(table.parts(gone)) > 1
    table.replace(spark.createDataFrame([(3, 1.0), (3, 1.0), (9, 1.0)], KEYED), gone)
    assert rows(table.read(spark)) == sorted([(i, 0.0) for i in range(12) if i % 3] + [(3, 1.0), (3, 1.0), (9, 1.0)], key=str)


def test_stored_rows_that_stay_are_not_shuffled(spark, tmp_path, monkeypatch):
    table, seen = KeyedTable(str(tmp_path / "t"), "id"), []
    monkeypatch.setattr(keyed, "clustered", lambda df, col: seen.append(df.filter("_row").count()) or clustered(df, col))
    table.replace(spark.createDataFrame([(i, 0.0) for i in range(50)], KEYED), spark.createDataFrame([], KEYED))
    table.replace(spark.createDataFrame([(7, 1.0)], KEYED), spark.createDataFrame([(7, 0.0), (8, 0.0)], KEYED))
    assert seen == [50, 1] and table.read(spark).count() == 49


def test_row_changes_count_copies_and_nulls(spark):
    schema = "a int, b date"
    before = spark.createDataFrame([(1, None), (1, None), (2, D(2024, 1, 1))], schema)
    after = spark.createDataFrame([(1, None), (3, dt.date(2024, 1, 1))], schema)
    assert rows(row_changes(before, after)) == [(1, None, -1), (2, D(2024, 1, 1), -1), (3, D(2024, 1, 1), 1)]
