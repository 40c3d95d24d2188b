"""What moved margins, what money came back after all, and what young months will still earn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import flag, safe_div
from tierwise.operators.economics import segment_tier_month, unit_economics
from tierwise.operators.extract import loan_key, salted_loan_key

PER_LOAN = {"interest": "interest", "fees": "fees", "principal": "payments", "bad_debt": "fpd_funded"}


def margin_bridge(panel: DataFrame) -> DataFrame:
    """Each segment's net margin per loan and what changed it since its previous month with loans.

    ``panel`` has segment, tier, month and the tier-month measures. The change is split without
    remainder into ``mix`` (dearer or cheaper tiers gaining share) and the change of each part of
    the margin, all weighted midway between both months. A tier missing in one month has no share
    there and the other month's figures per loan. A segment's first month gives no row.
    """
    month = Window.partitionBy("segment", "month")
    cells = panel.filter("originations > 0").select(
        "segment", "tier", "month", (F.col("originations") / F.sum("originations").over(month)).alias("share"),
        *[(F.col(c) / F.col("originations")).alias(name) for name, c in PER_LOAN.items()])
    following = cells.select("segment", "month").distinct().withColumn(
        "next", F.lead("month").over(Window.partitionBy("segment").orderBy("month")))
    parts, sides = F.struct("share", *PER_LOAN).alias("parts"), ("now", "before")
    now = cells.select("segment", "tier", "month", F.lit("now").alias("side"), parts)
    before = cells.join(following.filter("next is not null"), ["segment", "month"]).select(
        "segment", "tier", F.col("next").alias("month"), F.lit("before").alias("side"), parts)
    first = cells.groupBy("segment").agg(F.min("month").alias("first"))
    both = (now.union(before).groupBy("segment", "tier", "month")
            .agg(*[F.max(F.when(F.col("side") == t, F.col("parts"))).alias(t) for t in sides])
            .join(first, "segment").filter("month > first"))
    share = {t: F.coalesce(F.col(f"{t}.share"), F.lit(0.0)) for t in sides}
    value = {(t, c): F.coalesce(F.col(f"{t}.{c}"), F.col(f"{o}.{c}")) for t, o in (("now", "before"), ("before", "now")) for c in PER_LOAN}
    total = {t: value[t, "interest"] + value[t, "fees"] + value[t, "principal"] - value[t, "bad_debt"] for t in share}
    moved = {c: (share["now"] + share["before"]) / 2 * (value["now", c] - value["before", c]) * (-1 if c == "bad_debt" else 1) for c in PER_LOAN}
    return both.groupBy("segment", "month").agg(
        F.sum(share["now"] * total["now"]).alias("margin"),
        F.sum(share["now"] * total["now"] - share["before"] * total["before"]).alias("change"),
        F.sum((share["now"] - share["before"]) * (total["now"] + total["before"]) / 2).alias("mix"),
        *[F.sum(c).alias(name) for name, c in moved.items()])


def _months(later, earlier):
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def matured_profit(vintages: DataFrame, last_month: dt.date) -> DataFrame:
    """Profit that each (tier, month) of leads will have earned once its loans mature, as projected at every cutoff.

    ``vintages`` has one row for each (tier, month) and age in months (see ``checks.vintage_profit``).
    A cutoff knows only what had been collected by its month. Older vintages show which share of
    the money lent comes back at each age; what a vintage has not reached yet is added at that rate.
    Every row here is a sum over a month's leads, so a copy for each later cutoff stays small.
    """
    before = Window.partitionBy("tier", "month").orderBy("age")
    cutoffs = F.sequence(F.add_months("month", F.col("age")), F.lit(last_month).cast("date"), F.expr("interval 1 month"))
    known = (vintages.withColumn("gained", F.col("collected") - F.lag("collected").over(before))
             .filter(F.add_months("month", F.col("age")) <= F.lit(last_month)).withColumn("cutoff", F.explode(cutoffs)))
    rate = F.when(F.col("age") > 0, safe_div(F.sum("gained"), F.sum("lent"))).otherwise(0.0)
    later = Window.partitionBy("cutoff").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    still = known.groupBy("cutoff", "age").agg(rate.alias("rate")).select(
        "cutoff", "age", F.coalesce(F.sum("rate").over(later), F.lit(0.0)).alias("still"))
    projected = F.col("collected") + F.col("lent") * F.col("still")
    return (known.filter(F.col("age") == _months("cutoff", "month")).join(still, ["cutoff", "age"]).select(
        "cutoff", "tier", "month", "age", "collected", projected.alias("projected"),
        (projected - F.col("lead_cost") - F.col("check_cost") - F.col("lent")).alias("projected_profit")))


def loan_reversals(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per loan with payments: ``reversed``, all money taken back, and ``bounced``, whether the first payment was.

    A funded loan's first payment bounced if a later row of the loan takes back exactly its
    principal and interest before the same amounts are paid again.
    """
    amounts = {c: F.coalesce(c, F.lit(0.0)) for c in ("principalpaid", "interestpaid", "otherfeepaid")}
    paid = payments.select("id", "loanid", "paymentdate", *[v.alias(c) for c, v in amounts.items()])
    taken = paid.groupBy("loanid").agg(F.sum(sum(F.greatest(-F.col(c), F.lit(0.0)) for c in amounts)).alias("reversed"))
    funded = loans.filter("fundedamount > 0 and firstpaymentid is not null").select(F.col("id").alias("loanid"), F.col("firstpaymentid").alias("id")).distinct()
    first = (paid.join(funded, ["loanid", "id"]).filter("principalpaid + interestpaid > 0").groupBy("loanid")
             .agg(F.min(F.struct("paymentdate", "principalpaid", "interestpaid")).alias("first")))
    back = (F.col("principalpaid") == -F.col("first.principalpaid")) & (F.col("interestpaid") == -F.col("first.interestpaid"))
    again = (F.col("principalpaid") == F.col("first.principalpaid")) & (F.col("interestpaid") == F.col("first.interestpaid"))
    date, since = F.col("paymentdate"), F.col("first.paymentdate")
    found = paid.join(first, "loanid").groupBy("loanid").agg(
        F.min(F.when(back & (date >= since), date)).alias("back"), F.min(F.when(again & (date > since), date)).alias("again"))
    return taken.join(found.filter("back < again or (back is not null and again is null)").select("loanid", F.lit(1).alias("bounced")), "loanid", "left").select(
        "loanid", "reversed", F.coalesce("bounced", F.lit(0)).alias("bounced"))


def reversal_report(ranked: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """The tier-month panel of every segment with reversed payments taken back out of income.

    ``bounced`` counts lead rows whose loan's first payment was reversed, and
    ``bounced_funded`` is the money lent on them.
    """
    found = loan_reversals(loans, payments).select(loan_key(F.col("loanid")).alias("_r_key"), "reversed", "bounced")
    rows = (ranked.withColumn("_loan_key", salted_loan_key(F.col("LoanID"), F.col("lead_id")))
            .join(found, F.col("_loan_key") == F.col("_r_key"), "left").drop("_loan_key", "_r_key")
            .withColumn("bounced_funded", F.col("fundedAmount") * flag(F.col("bounced") == 1)))
    unit = unit_economics(segment_tier_month(rows, ["reversed", "bounced", "bounced_funded"]))
    cash = F.col("interest") + F.col("fees") + F.col("payments")
    return unit.select("segment", "tier", "month", cash.alias("cash"), "reversed", "ROI",
                       safe_div(cash - F.col("reversed") - F.col("fpd_funded"), "cost").alias("net_ROI"),
                       F.col("bounced").cast("bigint").alias("bounced"), "bounced_funded")
