"""Monthly spend series, smoothing and a per-account seasonal forecast.

The series is one row per account and month that has charges, so a whole
account's history is a few hundred rows at most: per-account windows and a
grouped Pandas fit are bounded by months, not by charges.

The model is a flat level with multiplicative yearly seasonality,
``y(t) = m * (1 + X(t) b)``, with ``X`` the sines and cosines of Fourier orders
1 to 10 over a 365.25-day period (Taylor and Letham, 2018). With ``g = m b``
it is linear, ``y = m + X g``; it is fitted per account by ridge regression
with an unpenalised level on the series scaled by its largest absolute value.
The 80% band is ``yhat +/- 1.2816 sigma`` with ``sigma`` the residual RMS. All
three outputs are clipped at 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from cardledger.session import ship_package

BY = ["account_id"]
SMOOTHING_ROWS = 3
DEFAULT_HORIZON = 3
FOURIER_ORDER = 10
PERIOD_DAYS = 365.25
RIDGE_PENALTY = 0.01
BAND_Z = 1.2816
# The first months average fewer months than the others; they count this much in the fit.
WARM_UP_WEIGHT = 0.001

FORECAST_COLUMNS = "ds DATE, y DOUBLE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE, n_months INT"
BACKTEST_ORIGINS = 12


def monthly_totals(clean: DataFrame, by: list[str] = BY) -> DataFrame:
    """Sum of amounts per group and first-of-month date, as a double."""
    return clean.groupBy(*by, F.trunc("trans_date", "month").alias("ds")).agg(
        F.sum("amount").cast("double").alias("total")
    )


def smoothed_spend(clean: DataFrame, by: list[str] = BY, rows: int = SMOOTHING_ROWS) -> DataFrame:
    """Mean of each month's total and up to ``rows - 1`` previous months that have data."""
    w = Window.partitionBy(*by).orderBy("ds").rowsBetween(-(rows - 1), 0)
    return monthly_totals(clean, by).withColumn("y", F.avg("total").over(w))


def forecast_calendar(smoothed: DataFrame, horizon: int = DEFAULT_HORIZON, by: list[str] = BY) -> DataFrame:
    """Smoothed history followed by ``horizon`` future month starts after the last history month."""
    history = smoothed.select(*by, "ds", "y", F.lit(False).alias("is_future"))
    if horizon <= 0:
        return history
    last = smoothed.groupBy(*by).agg(F.max("ds").alias("_last"))
    future = last.select(
        *by, F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("_i"), "_last"
    ).select(*by, F.add_months("_last", F.col("_i")).alias("ds"), F.lit(None).cast("double").alias("y"),
             F.lit(True).alias("is_future"))
    return history.unionByName(future)


def fourier_terms(days: np.ndarray, order: int = FOURIER_ORDER, period: float = PERIOD_DAYS) -> np.ndarray:
    """Sines and cosines of dates given as days since 1970."""
    cols = []
    for k in range(1, order + 1):
        angle = 2.0 * np.pi * k * days / period
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def fit_predict(rows: pa.Table, by: list[str] = BY, penalty: float = RIDGE_PENALTY) -> pa.Table:
    """Fit one group's history rows and predict all its rows (history and future)."""
    days = rows.column("ds").cast(pa.int32()).to_numpy()
    order = np.argsort(days)
    rows, days = rows.take(order), days[order].astype(float)
    hist = ~rows.column("is_future").to_numpy()
    y = rows.column("y").to_numpy()[hist].astype(float)
    n_months = int(hist.sum())
    design = np.column_stack([np.ones(len(days)), fourier_terms(days)])
    scale = float(np.max(np.abs(y))) or 1.0
    a = design[hist]
    weight = np.ones(n_months)
    if n_months >= SMOOTHING_ROWS:
        weight[:SMOOTHING_ROWS - 1] = WARM_UP_WEIGHT
    reg = np.eye(a.shape[1]) * penalty
    reg[0, 0] = 0.0
    beta = np.linalg.solve((a * weight[:, None]).T @ a + reg, a.T @ (weight * y / scale))
    fitted = design @ beta * scale
    resid = y - fitted[hist]
    sigma = float(np.sqrt(np.average(resid ** 2, weights=weight)))
    yhat = np.maximum(fitted, 0.0)
    lower = np.maximum(fitted - BAND_Z * sigma, 0.0)
    upper = np.maximum(fitted + BAND_Z * sigma, 0.0)
    found = {"yhat": yhat, "yhat_lower": np.minimum(lower, yhat), "yhat_upper": np.maximum(upper, yhat),
             "n_months": np.full(len(days), n_months, dtype=np.int32)}
    return pa.table({c: rows.column(c) for c in [*by, "ds", "y"]} | {c: pa.array(v) for c, v in found.items()})


def forecast_spend(calendar: DataFrame, by: list[str] = BY) -> DataFrame:
    """Fit and prediction per group over a forecast calendar; under two history months gives no rows."""
    ship_package(calendar.sparkSession)
    months = calendar.filter(~F.col("is_future")).groupBy(*by).agg(F.count(F.lit(1)).alias("_m"))
    eligible = calendar.join(months.filter(F.col("_m") >= 2).select(*by), by, "left_semi")
    types = dict(calendar.dtypes)
    schema = ", ".join([*(f"{c} {types[c]}" for c in by), FORECAST_COLUMNS])
    # Fitting is slow for its little data, which would else be left to a few tasks.
    spark = calendar.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return eligible.repartition(tasks, *by).groupBy(*by).applyInArrow(lambda rows: fit_predict(rows, by), schema)


def backtest(months: DataFrame, horizon: int, origins: int = BACKTEST_ORIGINS) -> DataFrame:
    """Forecasts made at each account's latest ``origins`` months, beside what was then spent.

    ``months`` has account_id, the first day of each month with charges as
    trans_date, and the month's amount. An account's first and last month are no
    origins: one has no history, the other nothing to compare with. A forecast
    sees the months up to its origin only; smoothing looks back, so the
    smoothed series is the same for all origins.
    """
    by = ["account_id", "origin"]
    smoothed = smoothed_spend(months)
    ahead = F.row_number().over(Window.partitionBy("account_id").orderBy(F.desc("ds"))) - 1
    first = F.min("ds").over(Window.partitionBy("account_id"))
    starts = (
        smoothed.withColumns({"ahead": ahead, "first": first})
        .where(F.col("ahead").between(1, origins) & (F.col("ds") > F.col("first")))
        .select("account_id", F.col("ds").alias("origin"), F.col("y").alias("naive"))
    )
    history = smoothed.join(starts, "account_id").where("ds <= origin")
    predicted = forecast_spend(forecast_calendar(history, horizon, by), by).where("ds > origin").drop("y")
    spent = months.select("account_id", F.col("trans_date").alias("ds"), F.col("amount").alias("actual"))
    return (
        predicted.join(spent, ["account_id", "ds"])
        .join(starts, by)
        .withColumn("months_ahead", F.months_between("ds", "origin").cast("int"))
        .withColumn("in_band", F.col("actual").cast("double").between(F.col("yhat_lower"), F.col("yhat_upper")))
    )
