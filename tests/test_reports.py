"""Hand-worked cases of the tier, planning and coefficient reports, and the stored report jobs."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from tierwise.operators import drivers, planning, tiers
from tierwise.plans import breakeven, jobs, models
from tierwise.plans import planning as planning_q

INF = float("inf")


def test_volume_bin_stats(spark):
    rows = [("t", 0, 1.0, 10, 2.0, 0.5, 0.1), ("t", 0, 3.0, 20, 4.0, None, 0.3), ("t", 0, 2.0, 60, 0.0, 0.0, 0.2), ("t", 4, 5.0, 7, 1.0, INF, 0.4), ("u", 0, 9.0, 8, 1.0, 1.0, 1.0)]
    binned = spark.createDataFrame(rows, "tier string, vol_decile int, ROI double, originations long, net_bad_debt_per_loan double, conversion_trend double, conversion_rate double")
    got = {(r.tier, r.vol_decile): tuple(r)[2:] for r in planning.volume_bin_stats(binned).collect()}
    assert got == {("t", 0): (3, 2.0, 20.0, 2.0, 0.25, pytest.approx(0.2)), ("t", 4): (1, 5.0, 7.0, 1.0, INF, 0.4), ("u", 0): (1, 9.0, 8.0, 1.0, 1.0, 1.0)}


TIERED = "lead_id long, LoanID long, acquisition_cost double, decile_min double, decile_max double, tier string"


def test_tier_catalog_orders_labels_as_text(spark):
    rows = [(1, 1, 9.0, 8.996, 9.1, "9.0 – 9.1"), (2, 1, 9.0, 9.0, 9.1, "9.0 – 9.1"), (3, 1, 12.0, 12.005, 13.0, "12.0 – 13.0"), (4, 1, None, None, None, "nan – nan")]
    got = tiers.tier_catalog(spark.createDataFrame(rows, TIERED)).orderBy("tier_order").collect()
    assert list(map(tuple, got)) == [("12.0 – 13.0", 1, 12.0, 1), ("9.0 – 9.1", 2, 9.0, 2), ("nan – nan", 3, None, 1)]


def test_tier_preview_takes_the_latest_leads_and_orders_ties(spark):
    rows = [(i, 5, 1.0, 1.0, 2.0, "x") for i in range(60)] + [(59, None, 1.0, 1.0, 2.0, "x"), (59, 1, None, 1.0, 2.0, "x"), (59, 1, 0.5, 1.0, 2.0, "x")]
    got = tiers.tier_preview(spark.createDataFrame(rows, TIERED)).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 51))
    assert [(r.lead_id, r.LoanID, r.acquisition_cost) for r in got[:5]] == [(59, 1, 0.5), (59, None, 1.0), (59, 5, 1.0), (59, 1, None), (58, 5, 1.0)]
    assert got[-1].lead_id == 13


def test_target_matrices_have_a_column_for_each_tier(spark):
    rows = [("b", 1, "Jan", 2.0, 20.0), ("a", 1, "Jan", INF, None), ("b", 2, "Feb", 3.0, 30.0)]
    targets = spark.createDataFrame(rows, "tier string, month_num int, month_of_year string, loans_to_MOIC double, funding_to_MOIC double")
    out = planning.target_matrices(targets, ["a", "b", "c"])
    assert out.columns == ["measure", "month_num", "month_of_year", "a", "b", "c"]
    assert list(map(tuple, out.collect())) == [
        ("loans_to_MOIC", 1, "Jan", INF, 2.0, None), ("loans_to_MOIC", 2, "Feb", None, 3.0, None),
        ("funding_to_MOIC", 1, "Jan", None, 20.0, None), ("funding_to_MOIC", 2, "Feb", None, 30.0, None)]


def test_coefficient_table_lists_every_model(spark):
    ridge = spark.createDataFrame([("t", 5, 1.5, None)], "tier string, n_rows long, ridge_coef_d_x double, ridge_coef_d_y double")
    spline = spark.createDataFrame([("t", 5, 2.5)], "tier string, n_rows long, ridge_coef_spline_0 double")
    got = drivers.coefficient_table({"ridge": ridge, "spline": spline}).collect()
    assert set(map(tuple, got)) == {("t", "ridge", "d_x", 1.5), ("t", "ridge", "d_y", None), ("t", "spline", "spline_0", 2.5)}


def test_stored_reports_hold_what_the_queries_return(spark, tmp_path):
    path = data_dir("odd")
    unit = {(r.tier, r.month): r for r in breakeven.unit_economics(spark, path).collect()}
    report = jobs.break_even_report(spark, path, str(tmp_path / "a")).collect()
    for measure in ("leads", "ROI", "break_even_leads"):
        assert {(r.tier, r.month): r[measure] for r in report} == pytest.approx({k: r[measure] for k, r in unit.items()})
    stored = {r.table_name: r for r in jobs.planning_report(spark, path, str(tmp_path / "b")).collect()}
    for name in ("volume_bin_stats", "target_matrices"):
        assert stored[name].rows == spark.read.parquet(stored[name].path).count() == getattr(planning_q, name)(spark, path).count()
    found = jobs.margin_driver_report(spark, path, str(tmp_path / "c"))
    assert sorted(map(str, found.collect())) == sorted(map(str, models.coefficient_table(spark, path).collect()))


def test_weekly_costs_are_split_without_rest(spark):
    path = data_dir("sf0.001")
    weekly = {r.week_end: r.lead_cost for r in planning_q.weekly_lead_cost(spark, path).collect()}
    rows = models.weekly_cost_stl(spark, path).collect()
    assert {r.week_end: r.observed for r in rows} == pytest.approx(weekly) and len(weekly) > 20
    assert all(r.trend + r.seasonal + r.residual == pytest.approx(r.observed) and r.short_series for r in rows)
