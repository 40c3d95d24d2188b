"""What checking loan applications cost, and what bought leads earned after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions import month_start
from tierwise.operators.extract import loan_key, salted_loan_key
from tierwise.operators.tiers import tier_sql_chain

CHECK_COSTS = ["uw_cost", "bank_cost"]


def loan_check_costs(checks: DataFrame) -> DataFrame:
    """Per loan id, its underwriting and bank-verification cost.

    Rows with equal check ids are copies and count once; a missing amount is 0.
    """
    once = checks.dropDuplicates(["id"])
    return once.groupBy("loanid").agg(
        F.sum(F.coalesce("underwriting_cost", F.lit(0.0))).alias("uw_cost"),
        F.sum(F.coalesce("bankVerificationCost", F.lit(0.0))).alias("bank_cost"))


def with_check_costs(tiered: DataFrame, checks: DataFrame) -> DataFrame:
    """Every lead row with its loan's two check costs, 0 where it has none.

    Rows without a loan spread over many tasks through the salted loan key.
    """
    costs = loan_check_costs(checks).select(loan_key(F.col("loanid")).alias("_cost_key"), *CHECK_COSTS)
    rows = tiered.withColumn("_loan_key", salted_loan_key(F.col("LoanID"), F.col("lead_id")))
    return (rows.join(costs, F.col("_loan_key") == F.col("_cost_key"), "left").drop("_loan_key", "_cost_key")
            .fillna(0.0, CHECK_COSTS))


def vintage_profit(panel: DataFrame, bought_loans: DataFrame, payments: DataFrame, checks: DataFrame,
                   last_month: dt.date) -> DataFrame:
    """Cash profit of each (tier, month) of bought leads at every age in months up to ``last_month``.

    ``bought_loans`` counts the lead rows of each (tier, month, LoanID) in ``rows``, and each
    of them collects its loan's payments. Payments are summed per loan and calendar month
    before the join, then per vintage and age, so only these small sums are accumulated.
    Reversals and undated payments are left out; payments dated before the lead's month
    count from age 0 on.
    """
    vintage = ["tier", "month"]
    received = sum((F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(0.0))
                    for c in ("principalpaid", "interestpaid", "otherfeepaid")), F.lit(0.0))
    monthly = (payments.filter(F.col("paymentdate").isNotNull())
               .groupBy(F.col("loanid").alias("LoanID"), month_start("paymentdate").alias("paid_month"))
               .agg(F.sum(received).alias("received")))
    months_on = ((F.year("paid_month") - F.year("month")) * 12 + F.month("paid_month") - F.month("month"))
    by_age = (bought_loans.join(monthly, "LoanID")
              .groupBy(*vintage, F.greatest(months_on, F.lit(0)).alias("age"))
              .agg(F.sum(F.col("rows") * F.col("received")).alias("received")))
    costs = loan_check_costs(checks).withColumnRenamed("loanid", "LoanID")
    check_cost = (bought_loans.join(costs, "LoanID").groupBy(*vintage)
                  .agg(F.sum(F.col("rows") * (F.col("uw_cost") + F.col("bank_cost"))).alias("check_cost")))
    end = F.lit(last_month)
    ages = F.sequence(F.lit(0), (F.year(end) - F.year("month")) * 12 + F.month(end) - F.month("month"))
    grid = (panel.filter(F.col("month") <= end)
            .select(*vintage, F.col("cost").alias("lead_cost"), F.col("funded_total").alias("lent"))
            .join(check_cost, vintage, "left").withColumn("age", F.explode(ages)))
    so_far = Window.partitionBy(*vintage).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(by_age, [*vintage, "age"], "left")
            .withColumn("collected", F.sum(F.coalesce("received", F.lit(0.0))).over(so_far))
            .withColumn("check_cost", F.coalesce("check_cost", F.lit(0.0)))
            .select(*vintage, "age", "lead_cost", "check_cost", "lent", "collected",
                    (F.col("collected") - F.col("lead_cost") - F.col("check_cost") - F.col("lent")).alias("profit")))


# Reference SQL (DuckDB dialect): every age looks at all payments of every lead row anew.
VINTAGE_PROFIT_SQL = f"""WITH {tier_sql_chain()},
spent AS (SELECT loanid, SUM(COALESCE(underwriting_cost, 0) + COALESCE(bankVerificationCost, 0)) AS spent
          FROM (SELECT DISTINCT * FROM application_costs) GROUP BY loanid),
vintages AS (SELECT tier, month, COALESCE(SUM(acquisition_cost), 0) AS lead_cost,
                    COALESCE(SUM(spent), 0) AS check_cost, COALESCE(SUM(fundedAmount), 0) AS lent
             FROM tiered LEFT JOIN spent ON spent.loanid = tiered.LoanID GROUP BY tier, month),
aged AS (SELECT *, UNNEST(range(date_diff('month', month, DATE '2025-05-01') + 1))::INTEGER AS age FROM vintages),
cash AS (SELECT tier, month, paymentdate, GREATEST(COALESCE(principalpaid, 0), 0)
                + GREATEST(COALESCE(interestpaid, 0), 0) + GREATEST(COALESCE(otherfeepaid, 0), 0) AS received
         FROM tiered JOIN payments ON payments.loanid = tiered.LoanID)
SELECT aged.tier, aged.month, age, lead_cost, check_cost, lent, COALESCE(SUM(received), 0) AS collected,
       COALESCE(SUM(received), 0) - lead_cost - check_cost - lent AS profit
FROM aged LEFT JOIN cash ON cash.tier = aged.tier AND cash.month = aged.month
     AND paymentdate < aged.month + to_months(age + 1)
GROUP BY aged.tier, aged.month, age, lead_cost, check_cost, lent"""
