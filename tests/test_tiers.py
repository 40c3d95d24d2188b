"""Hand-worked cases of ranking, deciles and tier labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import D
from tierwise.functions import tier_label
from tierwise.operators.ranking import SortKey, exact_rank
from tierwise.operators.tiers import COST_ORDER, cost_deciles, fixed_tiers, through_month, tiered_leads

SCHEMA = ("lead_id bigint, LoanID bigint, acquisition_cost double, NC_flg int, "
          "Store_Type string, fundedAmount double, first_payment_default int")


def _rows(spark, costs, ids=None):
    ids = ids or list(range(1, len(costs) + 1))
    data = [(i, None, c, 0, "LEAD_GEN", None, None) for i, c in zip(ids, costs)]
    return spark.createDataFrame(data, SCHEMA)


def _deciles(spark, costs, **kw):
    out = cost_deciles(_rows(spark, costs), materialize=False, **kw)
    return [r["tier_decile_rank"] for r in out.orderBy("cost_rank").collect()]


def test_months_after_the_last_are_left_out(spark):
    rows = spark.createDataFrame([(D(2024, m, 1),) for m in (5, 6, 7)], "month date")
    assert [through_month(rows, last).count() for last in (None, D(2024, 6, 17), D(2024, 4, 30))] == [3, 2, 0]


def test_twelve_distinct_costs_are_not_ntile(spark):
    assert _deciles(spark, [float(c) for c in range(12)]) == [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]


def test_one_row_is_middle_decile(spark):
    assert _deciles(spark, [3.0]) == [4]


def test_ties_break_by_highest_lead_id_first(spark):
    out = cost_deciles(_rows(spark, [5.0] * 20), materialize=False)
    top = out.orderBy("cost_rank").limit(2).collect()
    assert [r["lead_id"] for r in top] == [20, 19]
    assert {r["tier_decile_rank"] for r in top} == {0}


def test_null_cost_gets_null_rank_and_nan_label(spark):
    df = _rows(spark, [1.0, None, 2.0]).withColumn("month", F.lit(None).cast("date"))
    ranked = cost_deciles(df, materialize=False)
    tiered = tiered_leads(ranked).collect()
    nulls = [r for r in tiered if r["acquisition_cost"] is None]
    assert nulls[0]["cost_rank"] is None and nulls[0]["tier"] == "nan – nan"


def test_equal_costs_share_one_label(spark):
    df = _rows(spark, [5.0] * 20).withColumn("month", F.lit(None).cast("date"))
    labels = {r["tier"] for r in tiered_leads(cost_deciles(df, materialize=False)).collect()}
    assert labels == {"5.0 – 5.0"}


@pytest.mark.parametrize("lo,hi,label", [
    (0.125, 1.015, "0.12 – 1.01"), (5.0, 12.5, "5.0 – 12.5"), (10.0, 100.0, "10.0 – 100.0"),
    (0.005, 2.675, "0.0 – 2.68"), (1234.5, 80.1, "1234.5 – 80.1")])
def test_tier_label_rounds_half_even_on_scaled_doubles(spark, lo, hi, label):
    df = spark.createDataFrame([(lo, hi)], "lo double, hi double")
    assert df.select(tier_label("lo", "hi")).first()[0] == label


def test_fixed_bands(spark):
    df = _rows(spark, [-1.0, 0.0, 10.0, 99.99, 100.0, None])
    got = [r["cost_band"] for r in fixed_tiers(df).orderBy("lead_id").collect()]
    assert got == [None, "0-10", "10-20", "50-100", "100+", None]


def test_ranges_rank_equals_global_window_under_heavy_tie(spark):
    rnd = random.Random(7)
    costs = [25.0 if rnd.random() < 0.66 else rnd.choice([1.0, 5.5, 30.25, 80.0])
             for _ in range(3000)]
    ids = rnd.sample(range(1, 10**6), len(costs))
    data = [(i, rnd.choice([None, 1, 2]), c, 0, "LEAD_GEN", None, None)
            for i, c in zip(ids, costs)]
    df = spark.createDataFrame(data, SCHEMA)
    ranked, n = exact_rank(df, COST_ORDER, "r", rows_per_range=200)
    assert n == len(costs)
    w = Window.orderBy(*[k.order() for k in COST_ORDER])
    ref = df.withColumn("ref", F.row_number().over(w))
    got = sorted((r["lead_id"], r["LoanID"], r["r"]) for r in ranked.collect())
    want = sorted((r["lead_id"], r["LoanID"], r["ref"]) for r in ref.collect())
    assert got == want


def test_rank_handles_descending_and_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 3), (3, 1), (4, None), (5, 2)], "a int, b int")
    keys = [SortKey("b", ascending=False, nulls_first=False), SortKey("a")]
    ranked, _ = exact_rank(df, keys, "r", rows_per_range=2)
    got = [r["a"] for r in ranked.orderBy("r").collect()]
    assert got == [2, 5, 3, 1, 4]


def test_rank_spreads_identical_copies(spark):
    # A third of the rows are copies of one row: equal in every key.
    copies = [(7, 3, 25.0)] * 300
    others = [(i, None if i % 5 == 0 else i, float(i % 11)) for i in range(1, 601)]
    df = spark.createDataFrame(copies + others,
                               "lead_id bigint, LoanID bigint, acquisition_cost double")
    ranked, n = exact_rank(df, COST_ORDER, "r", rows_per_range=50)
    rows = ranked.collect()
    assert n == 900 and sorted(r["r"] for r in rows) == list(range(1, 901))
    w = Window.orderBy(*[k.order() for k in COST_ORDER])
    ref = df.withColumn("ref", F.row_number().over(w))
    got = sorted((r["lead_id"], r["LoanID"], r["r"]) for r in rows)
    want = sorted((r["lead_id"], r["LoanID"], r["ref"]) for r in ref.collect())
    assert got == want
