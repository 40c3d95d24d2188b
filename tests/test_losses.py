"""Hand-worked cases of losses, of the fact at one row per lead, and of miswritten text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import lead, sources
from tierwise.operators.audits import store_code_variants
from tierwise.operators.economics import bid_ceilings, loss_report
from tierwise.plans import breakeven

MONTH = dt.date(2024, 6, 1)
TIERED = ("segment string, tier string, month date, fundedAmount double, fpd_funded double, loanStatus int, "
          "total_principal_paid double, total_interest_paid double, total_fees_paid double")


def test_loss_views(spark):
    rows = [("new", "A", MONTH, 500.0, 500.0, 3, 100.0, None, 0.0),   # default, paid later, written off
            ("new", "A", MONTH, 300.0, 300.0, 1, None, 0.0, None),    # default that never paid
            ("new", "A", MONTH, 200.0, 0.0, 3, 250.0, 10.0, 0.0),     # written off after more than its principal
            ("new", "B", MONTH, None, 0.0, None, None, None, None)]
    got = {r["tier"]: tuple(r)[3:] for r in loss_report(spark.createDataFrame(rows, TIERED)).collect()}
    assert got == {"A": (1000.0, 800.0, 300.0, 400.0), "B": (0.0, 0.0, 0.0, 0.0)}


def test_losses_agree_with_the_panel(spark):
    path = data_dir("sf0.01")
    losses = breakeven.loss_report(spark, path)
    assert losses.filter("never_pay_funded > fpd_funded").isEmpty()
    columns = ["tier", "month", F.round("funded_total", 4), F.round("fpd_funded", 4)]
    ours = losses.filter("segment = 'vip_peak'").select(*columns).collect()
    assert sorted(map(tuple, ours)) == sorted(map(tuple, breakeven.tier_month(spark, path).select(*columns).collect()))


def test_bid_ceiling_is_the_price_that_earns_the_multiple(spark):
    row = (0, "LEAD_GEN", 5, 20.0, 9.0, 0, 100.0, 42.0, 0.0, 0.0)
    clean = spark.createDataFrame(
        [row] * 10 + [(1, "TEST", None, None, None, 1, 70.0, 0.0, None, 0.0)],
        "NC_flg int, Store_Type string, campaign bigint, acquisition_cost double, lead_post_price double, "
        "first_payment_default int, fundedAmount double, total_principal_paid double, "
        "total_interest_paid double, total_fees_paid double")
    got = {r["segment"]: tuple(r)[1:] for r in bid_ceilings(clean).collect()}
    assert got["vip_peak"][:5] == (5, 10, 20.0, 9.0, 420.0)
    assert abs(got["vip_peak"][5] - 30) < 1e-9
    assert got["new"] == (None, 1, 0.0, None, -70.0, -50.0)


def test_store_codes_that_miss_their_mapping_narrowly(spark):
    rows = [lead(1, "NA "), lead(1, "NA "), lead(2, "NA "), lead(3, "NA"), lead(4, "offpeak"), lead(5, "Kiosk-7"),
            lead(6, None), lead(7, "Na", originaldate=None)]
    got = store_code_variants(sources(spark, leads=rows).leads).collect()
    assert sorted(map(tuple, got)) == [(MONTH, "NA ", 2, "LEAD_GEN"), (MONTH, "offpeak", 1, "LEAD_GEN_OFF PEAK")]
