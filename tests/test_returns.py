"""Margin bridge, matured profit, reversals and default risk against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.helpers import D, T
from tierwise.operators.default_risk import TRAITS, fit_default_risk
from tierwise.operators.returns import loan_reversals, margin_bridge, matured_profit

MEASURES = ["originations", "interest", "fees", "payments", "fpd_funded"]


def test_margin_bridge_leaves_no_rest(spark):
    r = random.Random(1)
    rows = [(s, t, D(2024, m, 1), r.choice([0, 1, 4, 9]), *[float(r.randint(0, 900)) for _ in range(4)])
            for s in "ab" for t in "xyz" for m in (1, 2, 3, 5, 6) if r.random() < 0.8]
    panel = spark.createDataFrame(rows, "segment string, tier string, month date, originations long, interest double, fees double, payments double, fpd_funded double")
    expected = {}
    for s in "ab":
        months = sorted({x[2] for x in rows if x[0] == s and x[3]})
        for before, now in zip(months, months[1:]):
            at = {m: {x[1]: [v / x[3] for v in x[4:]] + [x[3]] for x in rows if x[0] == s and x[2] == m and x[3]} for m in (before, now)}
            total = {m: sum(v[4] for v in at[m].values()) for m in at}
            out = dict.fromkeys(["margin", "change", "mix", "interest", "fees", "principal", "bad_debt"], 0.0)
            for t in at[before].keys() | at[now].keys():
                p, q = (at[m].get(t) or at[o][t] for m, o in ((before, now), (now, before)))
                a, b = (at[m][t][4] / total[m] if t in at[m] else 0 for m in (before, now))
                m, n = (v[0] + v[1] + v[2] - v[3] for v in (p, q))
                out["margin"] += b * n
                out["change"] += b * n - a * m
                out["mix"] += (b - a) * (m + n) / 2
                for k, name in enumerate(["interest", "fees", "principal", "bad_debt"]):
                    out[name] += (a + b) / 2 * (q[k] - p[k]) * (-1 if k == 3 else 1)
            expected[s, now] = out
    got = {(x.segment, x.month): x for x in margin_bridge(panel).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    for key, out in expected.items():
        assert {c: got[key][c] for c in out} == pytest.approx(out, abs=1e-9)
        assert out["change"] == pytest.approx(sum(out[c] for c in list(out)[2:]), abs=1e-9)


def test_young_months_are_projected_from_older_ones(spark):
    collected = {1: [10.0, 50.0, 60.0], 2: [20.0, 40.0], 3: [5.0, 7.0]}
    rows = [("t", D(2025, m, 1), a, 30.0, 1.0, 100.0, c) for m, cs in collected.items() for a, c in enumerate(cs)]
    vintages = spark.createDataFrame(rows, "tier string, month date, age int, lead_cost double, check_cost double, lent double, collected double")
    got = {(x.cutoff.month, x.month.month): x for x in matured_profit(vintages, D(2025, 3, 1)).collect()}
    assert {k: (x.age, round(x.projected, 9)) for k, x in got.items()} == {
        (1, 1): (0, 10), (2, 1): (1, 50), (2, 2): (0, 60), (3, 1): (2, 60), (3, 2): (1, 50), (3, 3): (0, 45)}
    assert got[3, 3].projected_profit == pytest.approx(45 - 131)


def test_which_first_payments_bounced(spark):
    day = [T(2025, 1, d) for d in range(1, 10)]
    first = [(10 * i, i, day[1], 50.0, 5.0, None) for i in range(1, 8)]
    more = [(11, 1, day[3], -50.0, -5.0, -2.0), (11, 1, day[3], -50.0, -5.0, -2.0),  # taken back, and the row copied
            (21, 2, day[2], 50.0, 5.0, None), (22, 2, day[3], -50.0, -5.0, None),    # the second payment was taken back
            (31, 3, day[0], -50.0, -5.0, None), (41, 4, day[3], -50.0, None, None),  # too early; another amount
            (51, 5, day[1], -50.0, -5.0, None), (61, 6, day[3], -50.0, -5.0, None)]  # the same day; never funded
    loans = [(i, 0.0 if i == 6 else 300.0, 1, 1, 10 * i, None, None) for i in range(1, 8)] * 2
    found = loan_reversals(
        spark.createDataFrame(loans, "id long, fundedamount double, loantypeid int, status int, firstpaymentid long, approvedate timestamp_ntz, signaturetime timestamp_ntz"),
        spark.createDataFrame(first + more, "id long, loanid long, paymentdate timestamp_ntz, principalpaid double, interestpaid double, otherfeepaid double"))
    assert sorted(map(tuple, found.collect())) == [(1, 114.0, 1), (2, 55.0, 0), (3, 55.0, 0), (4, 50.0, 0), (5, 55.0, 1), (6, 55.0, 0), (7, 0.0, 0)]


def risk_rows(outcome) -> list[tuple]:
    r = random.Random(6)
    rows = []
    for i in range(400):
        traits = (r.choice([0, 3, 9, None]), r.choice([0, 1]), r.choice(["PEAK", "OFF"]), r.choice(["p1", "p2", "p3", None]), r.choice(["Bank", " bank ", "Card", None]))
        rows.append((i, i, 100.0, *traits, outcome(i, traits, r)))
    return [*rows, (999, 999, 50.0, 5, 1, "NEW", "p9", "?", None)]


RISK = "lead_id long, LoanID long, fundedAmount double, tier_decile_rank int, NC_flg int, Store_Type string, LeadProvider string, paymethod string, outcome int"


def test_default_risk_minimizes_the_penalized_error(spark):
    rows = risk_rows(lambda i, t, r: None if i % 5 == 0 else int(r.random() < (0.6 if t[3] == "p1" else 0.2)))
    scored, weights = fit_default_risk(spark.createDataFrame(rows, RISK))
    w = {(x.trait, x.value): x.weight for x in weights.collect()}
    gradient = dict.fromkeys(w, 0.0)
    found = {x.lead_id: x for x in scored.collect()}
    assert len(found) == len(rows)
    for lead, _, lent, *traits, outcome in rows:
        shown = [*traits[:4], traits[4] and traits[4].strip().lower()]
        keys = [("constant", None)] + [(t, None if v is None else str(v)) for t, v in zip(TRAITS, shown)]
        risk = 1 / (1 + math.exp(-sum(w.get(k, 0.0) for k in keys)))
        assert found[lead].default_risk == pytest.approx(risk, abs=1e-9)
        assert found[lead].expected_loss == pytest.approx(lent * (risk if outcome is None else outcome))
        if outcome is not None:
            for k in keys:
                gradient[k] += risk - outcome
    # At the minimum every weight balances its rows' errors, and the constant has no penalty.
    assert np.allclose([g + (w[k] if k[0] != "constant" else 0) for k, g in gradient.items()], 0, atol=1e-4)


@pytest.mark.parametrize("only", [0, 1, None])
def test_default_risk_without_two_outcomes(spark, only):
    scored, weights = fit_default_risk(spark.createDataFrame(risk_rows(lambda i, *_: only if i % 2 else None), RISK))
    assert {x.default_risk for x in scored.collect()} == {only} and weights.count() == 0
