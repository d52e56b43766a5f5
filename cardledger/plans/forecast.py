"""Forecast jobs over the stored charge ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import forecast as FC
from cardledger.operators.anomalies import clean_ledger
from cardledger.session import checkpoint_dir
from cardledger.sources import tables

APP_HORIZON = 4


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ledger(tables.charge_ledger(spark, tables_dir))


def smoothed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per account, smoothed over the current and two previous months with data."""
    return FC.smoothed_spend(_clean(spark, tables_dir)).select("account_id", "ds", "total", "y")


def forecast_calendar(spark: SparkSession, tables_dir: str, horizon: int = FC.DEFAULT_HORIZON) -> DataFrame:
    """Smoothed history and the future month starts to predict, per account."""
    return FC.forecast_calendar(FC.smoothed_spend(_clean(spark, tables_dir)), horizon)


def forecast_spend(spark: SparkSession, tables_dir: str, horizon: int = FC.DEFAULT_HORIZON) -> DataFrame:
    """Seasonal forecast of each account's smoothed monthly spend with an 80% band."""
    return FC.forecast_spend(FC.forecast_calendar(FC.smoothed_spend(_clean(spark, tables_dir)), horizon))


def spend_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every account's monthly spend four months ahead."""
    return forecast_spend(spark, tables_dir, APP_HORIZON)


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the four-month forecast over each account's latest year and compare it with real spending.

    ``naive`` is the smoothed spend of the month in which the forecast was
    made; a forecast that is no nearer to ``actual`` is not worth its cost.
    """
    months = _clean(spark, tables_dir).groupBy("account_id", F.trunc("trans_date", "month").alias("trans_date")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount")
    )
    checkpoint_dir(spark)
    # A few rows an account, read by several steps.
    return FC.backtest(months.checkpoint(), APP_HORIZON).select(
        "account_id", "origin", "ds", "months_ahead", "n_months", "actual", "naive", "yhat", "yhat_lower", "yhat_upper", "in_band"
    )


# DuckDB SQL for the smoothed monthly series.
SMOOTHED_SPEND_SQL = """
WITH m AS (SELECT account_id, CAST(date_trunc('month', trans_date) AS DATE) AS ds,
                  CAST(sum(amount) AS DOUBLE) AS total
           FROM charge_ledger WHERE trans_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT account_id, ds, total,
       avg(total) OVER (PARTITION BY account_id ORDER BY ds ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS y
FROM m
"""

FORECAST_CALENDAR_SQL = (
    "WITH s AS (" + SMOOTHED_SPEND_SQL + "), last AS (SELECT account_id, max(ds) AS d FROM s GROUP BY 1) "
    "SELECT account_id, ds, y, false AS is_future FROM s "
    "UNION ALL SELECT account_id, CAST(d + to_months(CAST(i AS INTEGER)) AS DATE), NULL, true "
    "FROM last, range(1, 4) r(i)"
)
