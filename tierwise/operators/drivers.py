"""What moves the margin: month-on-month changes per series and ridge models of
the margin change, fitted for every series at once.

Changes are window lags (one shuffle on the series keys). Each series' model
is a small least-squares problem solved in a grouped Pandas UDF: one SVD per
series serves the whole penalty grid, and leave-one-out errors come from the
hat matrix in closed form rather than from refitting.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.functions import nan_to_null
from tierwise.storage import ship_package
from tierwise.params import DEFAULT

DELTA_FEATURES = ["d_originations", "d_net_bad_debt", "d_default_rate", "d_lead_cost",
                  "d_total_cost"]
TARGET = "d_net_margin"
SPLINE_FEATURES = [f"spline_{i}" for i in range(6)]

# Source column of each change.
_DELTA_OF = {
    "d_net_bad_debt": "net_bad_debt_per_loan",
    "d_default_rate": "default_rate",
    "d_lead_cost": "lead_cost_per_loan",
    "d_total_cost": "cost_per_loan",
    "d_net_margin": "net_margin_per_loan",
}


def model_rows(unit: DataFrame, by: Sequence[str] = (), min_rows: int = 5,
               extra: dict[str, str] | None = None) -> DataFrame:
    """Month-on-month changes within each series (previous present month).

    ``d_originations`` is NULL when either month has no originations; the other
    changes allow zeros and are NULL only on a series' first row. Rows with all
    changes are kept, then only series with at least ``min_rows`` of them.
    ``extra`` adds changes of further columns (name -> source column).
    """
    keys = [*by, "tier"]
    w = Window.partitionBy(*keys).orderBy("month")
    orig = F.col("originations").cast("double")
    prev_orig = F.lag(orig).over(w)
    cols = {"d_originations": F.when((orig != 0) & (prev_orig != 0), orig - prev_orig)}
    sources = dict(_DELTA_OF)
    sources.update(extra or {})
    for name, src in sources.items():
        cols[name] = F.col(src).cast("double") - F.lag(F.col(src).cast("double")).over(w)
    names = list(cols)
    df = unit.select(*keys, "month", *[c.alias(n) for n, c in cols.items()])
    complete = df.filter(F.greatest(*[F.col(n).isNull() for n in names]) == F.lit(False))
    counted = complete.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    ordered = ["d_originations", *[n for n in names if n not in ("d_originations", TARGET)],
               TARGET]
    return counted.filter(F.col("_rows") >= min_rows).select(*keys, "month", *ordered)


def ridge_loo(X: np.ndarray, y: np.ndarray, alphas: Sequence[float]):
    """Ridge with an unpenalized intercept for every alpha; pick the alpha with
    the lowest mean squared leave-one-out error (the smallest on ties).

    Returns (alpha, coefficients, in-sample R squared). With centred X = U S V',
    the fitted values are U diag(s^2/(s^2+a)) U' y_c + mean(y) and the
    leave-one-out residual is e_i / (1 - h_i), h_i = 1/n + sum_k U_ik^2 s_k^2/(s_k^2+a).
    """
    n = len(y)
    xm = X.mean(axis=0)
    ym = y.mean()
    Xc = X - xm
    yc = y - ym
    U, s, Vt = np.linalg.svd(Xc, full_matrices=False)
    uty = U.T @ yc
    best = None
    for a in alphas:
        shrink = s ** 2 / (s ** 2 + a)
        fitted = U @ (shrink * uty)
        h = 1.0 / n + (U ** 2) @ shrink
        loo = (yc - fitted) / (1.0 - h)
        err = float(np.mean(loo ** 2))
        if best is None or err < best[0]:
            best = (err, a)
    a = best[1]
    coef = Vt.T @ ((s / (s ** 2 + a)) * uty)
    pred = Xc @ coef + ym
    ss_res = float(np.sum((y - pred) ** 2))
    ss_tot = float(np.sum((y - ym) ** 2))
    if ss_tot == 0.0:
        r2 = 1.0 if ss_res == 0.0 else 0.0
    else:
        r2 = 1.0 - ss_res / ss_tot
    return float(a), coef, r2


def fit_ridge(rows: DataFrame, keys: Sequence[str], features: Sequence[str],
              target: str = TARGET, alphas: Sequence[float] = DEFAULT.ridge_alphas,
              alpha_col: str = "alpha", r2_col: str = "R2_ridge") -> DataFrame:
    """One ridge model per series: keys, n_rows, alpha, R squared and one
    ``ridge_coef_<feature>`` per feature, features unscaled."""
    keys = list(keys)
    features = list(features)
    alphas = [float(a) for a in alphas]
    coef_cols = [f"ridge_coef_{f}" for f in features]
    schema = T.StructType([*[rows.schema[k] for k in keys],
                           T.StructField("n_rows", T.LongType()),
                           T.StructField(alpha_col, T.DoubleType()),
                           T.StructField(r2_col, T.DoubleType()),
                           *[T.StructField(c, T.DoubleType()) for c in coef_cols]])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month", kind="mergesort")
        X = pdf[features].to_numpy(dtype=float)
        y = pdf[target].to_numpy(dtype=float)
        alpha, coef, r2 = ridge_loo(X, y, alphas)
        rec = {k: [pdf[k].iloc[0]] for k in keys}
        rec.update({"n_rows": [len(y)], alpha_col: [alpha], r2_col: [r2]})
        rec.update({c: [float(v)] for c, v in zip(coef_cols, coef)})
        return pd.DataFrame(rec)

    ship_package(rows.sparkSession)
    out = rows.select(*keys, "month", *features, target).groupBy(*keys).applyInPandas(fit, schema)
    return out.select(*keys, "n_rows", nan_to_null(alpha_col).alias(alpha_col),
                      nan_to_null(r2_col).alias(r2_col),
                      *[nan_to_null(c).alias(c) for c in coef_cols])


def margin_drivers(rows: DataFrame, by: Sequence[str] = (),
                   alphas: Sequence[float] = DEFAULT.ridge_alphas,
                   features: Sequence[str] = DELTA_FEATURES) -> DataFrame:
    """Ridge of the margin change on the other changes, per series."""
    return fit_ridge(rows, [*by, "tier"], features, alphas=alphas)


def aligned_design(rows: DataFrame, splines: DataFrame, by: Sequence[str] = (),
                   align: str = "tail") -> DataFrame:
    """Pair each series' k model rows with its spline rows.

    With ``align`` 'tail' they are the last k spline rows by position from the end,
    whatever their months (``spline_month`` shows the pairing); with 'month', each model
    row gets the spline row of its own month. Either way it is an equi-join.
    """
    if align not in ("tail", "month"):
        raise ValueError(f"align is 'tail' or 'month', not {align!r}")
    keys = [*by, "tier"]
    deltas = [c for c in rows.columns if c.startswith("d_")]
    if align == "month":
        return rows.join(splines.select(*keys, "month", *SPLINE_FEATURES), on=[*keys, "month"]).select(
            *keys, "month", F.col("month").alias("spline_month"), *deltas, *SPLINE_FEATURES)
    from_end = Window.partitionBy(*keys).orderBy(F.col("month").desc())
    left = rows.withColumn("_pos", F.row_number().over(from_end))
    right = splines.select(*keys, F.col("month").alias("spline_month"), *SPLINE_FEATURES) \
        .withColumn("_pos", F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.col("spline_month").desc())))
    return (left.join(right, on=[*keys, "_pos"], how="inner")
            .select(*keys, "month", "spline_month", *deltas, *SPLINE_FEATURES))


def seasonal_margin_drivers(design: DataFrame, by: Sequence[str] = (),
                            alphas: Sequence[float] = DEFAULT.ridge_alphas,
                            features: Sequence[str] = DELTA_FEATURES) -> DataFrame:
    """The margin-driver ridge with the six spline features added."""
    return fit_ridge(design, [*by, "tier"], [*features, *SPLINE_FEATURES], alphas=alphas,
                     alpha_col="alpha_spline", r2_col="R2_spline")


def coefficient_table(models: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Coefficients of several models in long form: (series, model, feature, value)."""
    parts = []
    for model, df in models.items():
        coefs = [c for c in df.columns if c.startswith("ridge_coef_")]
        long = df.unpivot([*by, "tier"], coefs, "column", "value")
        parts.append(long.select(
            *by, "tier", F.lit(model).alias("model"),
            F.regexp_replace("column", "^ridge_coef_", "").alias("feature"),
            F.col("value").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
