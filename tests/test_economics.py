"""Hand-worked cases of unit economics, planning and reports."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tierwise.operators import economics, planning, reports

PANEL = ("tier string, month date, leads bigint, originations bigint, cost double, "
         "funded_total double, fpd_funded double, defaults bigint, interest double, "
         "fees double, payments double")


def _month(m, y=2024):
    return dt.date(y, m, 1)


@pytest.fixture
def five_months(spark):
    # leads, originations, cost, cash (all as payments), fpd_funded, defaults
    data = [(10, 4, 200.0, 700.0, 300.0, 1), (10, 0, 100.0, 0.0, 0.0, 1), (5, 0, 50.0, 0.0, 0.0, 0),
            (8, 2, 100.0, 100.0, 300.0, 1), (4, 2, 0.0, 300.0, 0.0, 0)]
    rows = [("A", _month(i + 1), l, o, c, 0.0, f, d, 0.0, 0.0, cash)
            for i, (l, o, c, cash, f, d) in enumerate(data)]
    panel = spark.createDataFrame(rows, PANEL)
    return economics.conversion_trend(economics.unit_economics(panel))


def test_unit_economics_table(five_months):
    rows = five_months.orderBy("month").collect()
    col = {k: [r[k] for r in rows] for k in rows[0].asDict()}
    assert col["default_rate"] == [0.25, 0, 0, 0.5, 0]
    assert col["net_bad_debt_per_loan"] == [75, 0, 0, 150, 0]
    assert col["conversion_rate"] == [0.4, 0, 0, 0.25, 0.5]
    assert col["lead_cost_per_loan"] == [50, 0, 0, 50, 0]
    assert col["net_margin_per_loan"] == [100, 0, 0, -100, 150]
    assert col["ROI"] == [2, 0, 0, -2, 0]
    assert col["break_even_originations"] == [2, 0, 0, -1, 0]
    assert col["break_even_leads"] == [5, 0, 0, -4, 0]
    assert col["break_even_conversion"] == [0.5, 0, 0, -0.5, 0]
    trend = col["conversion_trend"]
    assert trend[0] is None and trend[1] == -1 and trend[2] is None
    assert trend[3] == math.inf and trend[4] == pytest.approx(1.0)


def test_break_even_conversion_is_inverse_roi(five_months):
    for r in five_months.collect():
        if r["ROI"] and r["break_even_conversion"]:
            assert r["ROI"] * r["break_even_conversion"] == pytest.approx(1.0)


def _unit(spark, tier, origs, rois=None):
    rois = rois or [2.0] * len(origs)
    rows = [(tier, _month(1 + i % 12, 2023 + i // 12), o, r, 0.1, 0.5, 1.0)
            for i, (o, r) in enumerate(zip(origs, rois))]
    return spark.createDataFrame(rows, "tier string, month date, originations bigint, ROI double, "
                                       "conversion_rate double, conversion_trend double, "
                                       "net_bad_debt_per_loan double")


def test_volume_bins_merge_equal_edges(spark):
    df = _unit(spark, "A", [0, 0, 0, 1, 1, 2, 5, 9])
    got = [r["vol_decile"] for r in planning.volume_bins(df).orderBy("month").collect()]
    assert got == [0, 0, 0, 2, 2, 5, 6, 7]


def test_constant_volume_tier_is_dropped(spark):
    assert planning.volume_bins(_unit(spark, "A", [3, 3, 3, 3])).count() == 0


def test_optimal_volume_prefers_lower_bin_on_ties(spark):
    stats = spark.createDataFrame(
        [("A", 1, 2, 2.0, 3.5, 0.0, 0.0, 0.1), ("A", 4, 2, 2.0, 9.0, 0.0, 0.0, 0.1),
         ("A", 6, 2, 1.0, 12.0, 0.0, 0.0, 0.1), ("B", 0, 2, 1.3, 3.0, 0.0, 0.0, 0.1),
         ("C", 0, 2, float("nan"), 3.0, 0.0, 0.0, 0.1)],
        "tier string, vol_decile int, months bigint, avg_ROI double, median_volume double, "
        "avg_net_bad double, avg_conv_trend double, avg_conv_rate double")
    rows = planning.optimal_volume(stats).collect()
    assert [(r["tier"], r["vol_decile"], r["optimal_loans"]) for r in rows] == [("A", 1, 3)]


def test_moic_targets_example(spark):
    rows = [("A", _month(3, 2023), 100.0, 30.0, 600.0, 2), ("A", _month(3, 2024), 300.0, 50.0, 1400.0, 3)]
    unit = spark.createDataFrame(rows, "tier string, month date, total_variable_cost double, "
                                       "net_margin_per_loan double, funded_total double, "
                                       "originations bigint")
    out = {r["month_num"]: r for r in planning.moic_targets(unit).collect()}
    assert len(out) == 12
    assert out[3]["profit_target"] == pytest.approx(80, abs=1e-9)
    assert out[3]["loans_to_MOIC"] == pytest.approx(2, abs=1e-9)
    assert out[3]["funding_to_MOIC"] == pytest.approx(800, abs=1e-9)
    assert out[3]["month_of_year"] == "Mar"
    assert all(out[m]["loans_to_MOIC"] is None for m in out if m != 3)


def test_lead_volume_panel_zero_fills_common_months(spark):
    panel = spark.createDataFrame([("A", _month(1), 3), ("A", _month(4), 2), ("B", _month(1), 1),
                                   ("B", _month(2), 5)], "tier string, month date, leads bigint")
    got = {(r["tier"], r["month"].month): r["leads"]
           for r in reports.lead_volume_panel(panel).collect()}
    assert got == {("A", 1): 3, ("A", 2): 0, ("A", 4): 2, ("B", 1): 1, ("B", 2): 5, ("B", 4): 0}


@pytest.mark.parametrize("values,expected", [([0.0, 15.0, 30.0], {0: 1, 15: 1, 29: 1}),
                                             ([2.0, 2.0], {15: 2})])
def test_histogram_bins(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "break_even_conversion double")
    rows = reports.break_even_histogram(df).orderBy("bin").collect()
    assert len(rows) == 30
    assert {r["bin"]: r["n"] for r in rows if r["n"]} == expected
    if values == [2.0, 2.0]:
        assert rows[0]["bin_lo"] == 1.5 and rows[-1]["bin_hi"] == 2.5


def test_default_quartiles(spark):
    rates = [0.1, 0.2, 0.3, 0.4, 0.5]
    df = spark.createDataFrame([("A", _month(i + 1), r) for i, r in enumerate(rates)] +
                               [("B", _month(i + 1), 0.0) for i in range(3)],
                               "tier string, month date, default_rate double")
    got = {(r["tier"], r["month"].month): r["default_rate_quartile"]
           for r in planning.default_quartiles(df).collect()}
    assert [got[("A", m)] for m in range(1, 6)] == ["Q1", "Q1", "Q2", "Q3", "Q4"]
    assert {got[("B", m)] for m in range(1, 4)} == {"Q0"}


def test_group_payback_months(spark):
    # (provider, tier, month, cost, net): P1 pays back in its third month across
    # a gap year-end; P2 never does; the NULL provider is its own group and
    # zero cost pays back at once.
    rows = [("P1", "A", _month(11), 100.0, 20.0), ("P1", "A", _month(12), 50.0, 60.0),
            ("P1", "A", _month(2, 2025), 10.0, 80.0), ("P1", "A", _month(3, 2025), 10.0, 0.0),
            ("P2", "A", _month(1), 30.0, 10.0), ("P2", "A", _month(2), 30.0, 10.0),
            (None, "B", _month(5), 0.0, 0.0)]
    econ = spark.createDataFrame(
        rows, "LeadProvider string, tier string, month date, cost double, net double")
    got = {(r["LeadProvider"], r["tier"]): r for r in
           economics.group_payback(econ, "LeadProvider").collect()}
    p1 = got[("P1", "A")]
    assert p1["first_month"] == _month(11) and p1["months_observed"] == 4
    assert p1["payback_month"] == _month(2, 2025) and p1["months_to_payback"] == 4
    assert p1["total_cost"] == 170.0 and p1["total_net"] == 160.0
    p2 = got[("P2", "A")]
    assert p2["payback_month"] is None and p2["months_to_payback"] is None
    assert p2["ROI"] == pytest.approx(20.0 / 60.0)
    free = got[(None, "B")]
    assert free["months_to_payback"] == 1 and free["ROI"] == 0.0
