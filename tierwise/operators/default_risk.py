"""Each funded loan's risk of first-payment default, from what was known when the lead was bought."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.params import DEFAULT, Params

TRAITS = ["tier_decile_rank", "NC_flg", "Store_Type", "LeadProvider", "paymethod"]


def with_outcomes(rows: DataFrame, defaults: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Lead rows with ``outcome``: whether the loan's first payment defaulted, NULL while it is not due yet."""
    due = F.col("first_due") < F.lit(params.as_of).cast("timestamp_ntz")
    known = defaults.select(F.col("loan_id").alias("LoanID"), F.when(due, F.col("first_payment_default")).alias("outcome"))
    return rows.join(known, "LoanID", "left")


def fit_default_risk(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``default_risk`` and ``expected_loss``, and the fitted weights (trait, value, weight).

    ``rows`` has the traits, fundedAmount and outcome. A logistic regression gives every value of
    every trait a weight, NULL included; half the sum of squared weights is added to the error, so
    rare values stay near 0 and unseen ones are 0. The constant is free, which makes risks and
    outcomes agree on average. Rows are counted per combination of traits before fitting. With
    one kind of outcome alone, that is every row's risk; without any, risks are NULL.
    """
    shown = {f"_{t}": F.coalesce(F.concat(F.lit("="), F.col(t).cast("string")), F.lit("NULL")) for t in TRAITS[:-1]}
    rows = rows.withColumns(shown | {"_paymethod": F.coalesce(F.concat(F.lit("="), F.lower(F.trim("paymethod"))), F.lit("NULL"))})
    names = list(rows.columns[-len(TRAITS):])
    counted = rows.filter("outcome is not null").groupBy(*names, F.col("outcome").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("n")).persist()
    n, least, most = counted.agg(F.sum("n"), F.min("label"), F.max("label")).first()
    spark = rows.sparkSession
    if least == most:
        risk, weights = F.lit(least).cast("double"), []
    else:
        index = StringIndexer(inputCols=names, outputCols=[f"{c}_i" for c in names], handleInvalid="keep", stringOrderType="alphabetAsc")
        encode = OneHotEncoder(inputCols=[f"{c}_i" for c in names], outputCols=[f"{c}_v" for c in names], dropLast=False)
        # Spark divides the error by the number of rows, and so must the penalty be.
        fit = LogisticRegression(featuresCol="_x", weightCol="n", regParam=1 / n, standardization=False, tol=1e-14, maxIter=1000,
                                 probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_y")
        join = VectorAssembler(inputCols=[f"{c}_v" for c in names], outputCol="_x")
        model = Pipeline(stages=[index, encode, join, fit]).fit(counted)
        rows, risk = model.transform(rows), vector_to_array("_p")[1]
        sizes = model.stages[1].categorySizes
        at, weights = 0, [("constant", None, float(model.stages[3].intercept))]
        for trait, labels, size in zip(TRAITS, model.stages[0].labelsArray, sizes):
            weights += [(trait, v[1:] if v[0] == "=" else None, float(model.stages[3].coefficients[at + k])) for k, v in enumerate(labels)]
            at += size
    counted.unpersist()
    loss = F.col("fundedAmount") * F.coalesce(F.col("outcome").cast("double"), F.col("default_risk"))
    made = [c for c in rows.columns if c.startswith("_")]
    return (rows.withColumn("default_risk", risk).withColumn("expected_loss", loss).drop(*made),
            spark.createDataFrame(weights, "trait string, value string, weight double"))
