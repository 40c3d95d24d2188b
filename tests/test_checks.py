"""Application-check costs, profit by age, and plans tried on past months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import lead, sources
from tierwise.operators import checks, drivers, planning
from tierwise.operators.audits import source_key_audit
from tierwise.plans import breakeven, models
from tierwise.plans import planning as planning_q
from tierwise.plans.pipeline import BreakEven
from tierwise.sources.schemas import FURTHER_SCHEMAS, SOURCE_SCHEMAS

M3, M4, M5 = (dt.date(2025, m, 1) for m in (3, 4, 5))
NOON = dt.datetime(2025, 3, 9, 12)


def _checks(spark, *rows):
    return spark.createDataFrame(rows, FURTHER_SCHEMAS["application_costs"])


def test_check_costs_count_each_check_once_and_repeat_with_the_lead_row(spark):
    costs = _checks(spark, (1, 10, NOON, 4.0, None), (1, 10, NOON, 4.0, None), (2, 10, None, 1.0, 2.0),
                    (3, 99, NOON, 7.0, 7.0))
    leads = spark.createDataFrame([(1, 10), (1, 10), (2, 11), (3, None)], "lead_id bigint, LoanID bigint")
    got = sorted(tuple(r) for r in checks.with_check_costs(leads, costs).select("lead_id", "uw_cost", "bank_cost").collect())
    assert got == [(1, 5.0, 2.0), (1, 5.0, 2.0), (2, 0.0, 0.0), (3, 0.0, 0.0)]


def test_profit_by_age(spark):
    panel = spark.createDataFrame([("A", M3, 30.0, 100.0), ("A", M5, 5.0, 0.0)],
                                  "tier string, month date, cost double, funded_total double")
    loans = spark.createDataFrame([("A", M3, 10, 2)], "tier string, month date, LoanID bigint, rows bigint")
    day = dt.datetime
    payments = spark.createDataFrame([
        (1, 10, day(2025, 2, 1), 1.0, None, None),      # before the lead's month: from age 0 on
        (2, 10, day(2025, 4, 30, 23), 20.0, -5.0, 3.0),  # the last hour of age 1; the reversal is left out
        (3, 10, day(2025, 5, 1), 40.0, 0.0, 0.0),
        (4, 10, None, 500.0, 0.0, 0.0), (5, 10, day(2025, 6, 1), 700.0, 0.0, 0.0), (6, 11, day(2025, 4, 1), 9.0, 0.0, 0.0)],
        SOURCE_SCHEMAS["payments"])
    got = checks.vintage_profit(panel, loans, payments, _checks(spark, (1, 10, NOON, 3.0, 1.0)), M5)
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (M3, 0, 30.0, 8.0, 100.0, 2.0, -136.0), (M3, 1, 30.0, 8.0, 100.0, 48.0, -90.0),
        (M3, 2, 30.0, 8.0, 100.0, 128.0, -10.0), (M5, 0, 5.0, 0.0, 0.0, 0.0, -5.0)]


def test_spline_rows_of_the_same_month(spark):
    rows = spark.createDataFrame([("A", M3, 1.0), ("A", M4, 2.0)], "tier string, month date, d_x double")
    splines = spark.createDataFrame([("A", m, *[float(m.month)] * 6) for m in (M3, M4, M5)],
                                    ", ".join(["tier string, month date", *(f"{s} double" for s in drivers.SPLINE_FEATURES)]))

    def pairs(align):
        return sorted((r["month"], r["spline_month"], r["spline_0"])
                      for r in drivers.aligned_design(rows, splines, align=align).collect())

    assert pairs("month") == [(M3, M3, 3.0), (M4, M4, 4.0)]
    assert pairs("tail") == [(M3, M4, 4.0), (M4, M5, 5.0)]
    with pytest.raises(ValueError):
        drivers.aligned_design(rows, splines, align="week")


def test_backtest_knows_no_later_month(spark):
    job = BreakEven(spark, data_dir("sf0.01"))
    panel = job.panel()
    months = sorted(r[0] for r in panel.select("month").distinct().collect())
    whole = {tuple(r) for r in planning.volume_plan_backtest(panel, months[-1]).collect()}
    final = {(r["tier"], r["optimal_loans"], r["ROI"]) for r in planning_q.optimal_volume(spark, data_dir("sf0.01")).collect()}
    assert final and {r[1:4] for r in whole if r[0] == months[-1]} == final
    cutoff, after = months[-4], months[-3]
    short = planning.volume_plan_backtest(panel.filter(F.col("month") <= after), after)
    rows = {tuple(r) for r in short.filter(F.col("cutoff") == cutoff).collect()}
    assert rows and rows == {r for r in whole if r[0] == cutoff}
    empty = panel.limit(0)
    assert planning.volume_plan_backtest(empty, None).isEmpty()


def test_long_run_series_have_every_month_and_add_up(spark):
    rows = models.long_run_seasonality(spark, data_dir("sf0.01")).collect()
    series = {}
    for r in rows:
        assert abs(r["observed"] - r["trend"] - r["seasonal"] - r["residual"]) < 1e-6
        series.setdefault((r["segment"], r["tier"], r["measure"]), set()).add(r["month"])
    assert series and all(len(m) == 39 and min(m) == dt.date(2022, 3, 1) for m in series.values())


def test_segment_panel_equals_the_panel_of_one_segment(spark):
    path = data_dir("odd")
    cols = ["tier", "month", "leads", "originations", F.round("cost", 4), F.round("ROI", 6)]
    one = BreakEven(spark, path).panel().select(*cols).collect()
    every = BreakEven(spark, path).segment_panels.filter("segment = 'vip_peak'").select(*cols).collect()
    assert one and sorted(map(tuple, one), key=str) == sorted(map(tuple, every), key=str)


def test_loaded_costs_reach_the_economics_and_the_driver_models(spark):
    path = data_dir("sf0.01")
    unit = breakeven.loaded_cost_economics(spark, path)
    assert unit.filter("cost_per_loan < lead_cost_per_loan").isEmpty()
    assert not unit.filter("cost_per_loan > lead_cost_per_loan").isEmpty()
    fitted = models.loaded_driver_report(spark, path)
    assert fitted.columns == ["tier", "n_rows", "alpha_spline", "R2_spline", *(f"ridge_coef_{c}" for c in (
        "d_originations", "d_net_bad_debt", "d_default_rate", "d_lead_cost", "d_uw_cost", "d_total_cost",
        *drivers.SPLINE_FEATURES))]
    rows = fitted.collect()
    assert rows and all(r["n_rows"] >= 5 for r in rows) and any(r["ridge_coef_d_uw_cost"] for r in rows)


def test_key_audit_finds_orphans_in_one_count_of_keys(spark):
    src = sources(spark, leads=[lead(1), lead(1), lead(2, campaign=5), lead(3, campaign=None)], campaigns=[(1, 2.0), (1, 2.0)],
                  lead_options=[(1, 0), (4, 0), (4, 0), (None, 0)])
    audit = source_key_audit(src)
    # A join would hold the keys of both sides, sorted and counted, in one task.
    assert "LeftAnti" not in audit._jdf.queryExecution().executedPlan().toString()
    found = {r.table_name: r.orphans for r in audit.collect()}
    assert {t: n for t, n in found.items() if n} == {"leads": 1, "lead_options": 2}
