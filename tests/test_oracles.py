import os

import pytest

from cardledger.plans import anomalies, forecast, merchants, reports, reviews, settlement, statements, store

from oracle import assert_same, duck

CASES = [
    (reviews.recurring_charges, reviews.RECURRING_CHARGES_SQL),
    (reports.spend_totals, reports.SPEND_TOTALS_SQL),
    (reports.payment_totals, reports.PAYMENT_TOTALS_SQL),
    (reports.months_covered, reports.MONTHS_COVERED_SQL),
    (reports.spend_vs_payments, reports.SPEND_VS_PAYMENTS_SQL),
    (reports.dashboard_kpis, reports.DASHBOARD_KPIS_SQL),
    (reports.monthly_trend, reports.MONTHLY_TREND_SQL),
    (reports.category_breakdown, reports.CATEGORY_BREAKDOWN_SQL),
    (reports.monthly_spend, reports.MONTHLY_SPEND_SQL),
    (reports.category_spend, reports.CATEGORY_SPEND_SQL),
    (reports.top_merchants, reports.TOP_MERCHANTS_SQL),
    (reports.account_monthly_category_spend, reports.ACCOUNT_MONTHLY_CATEGORY_SPEND_SQL),
    (reports.monthly_spend_vs_payments, reports.MONTHLY_SPEND_VS_PAYMENTS_SQL),
    (anomalies.clean_ledger, anomalies.CLEAN_LEDGER_SQL),
    (anomalies.calendar_features, anomalies.CALENDAR_FEATURES_SQL),
    (anomalies.log_amount, anomalies.LOG_AMOUNT_SQL),
    (anomalies.category_deviation, anomalies.CATEGORY_DEVIATION_SQL),
    (anomalies.flag_by_contamination, anomalies.FLAG_BY_CONTAMINATION_SQL),
    (store.withdraw_uploads_job, store.WITHDRAW_UPLOADS_SQL),
    (reviews.uncounted_repeats, reviews.UNCOUNTED_REPEATS_SQL),
    (reviews.category_suggestions, reviews.CATEGORY_SUGGESTIONS_SQL),
    (settlement.charge_payoff, settlement.CHARGE_PAYOFF_SQL),
    (merchants.merchant_groups, merchants.MERCHANT_GROUPS_SQL),
    (forecast.smoothed_spend, forecast.SMOOTHED_SPEND_SQL),
    (statements.duplicate_upload_audit, statements.DUPLICATE_UPLOAD_AUDIT_SQL),
    (reports.normalize_fields, reports.NORMALIZE_FIELDS_SQL),
    (reports.row_fingerprint_query, reports.ROW_FINGERPRINT_SQL),
    (reports.categorize, reports.CATEGORIZE_SQL),
    (reports.payment_flag, reports.PAYMENT_FLAG_SQL),
    (store.new_rows, store.NEW_ROWS_SQL),
    (store.upsert_charges, store.UPSERT_CHARGES_SQL),
    (store.prepare_transactions, store.PREPARE_TRANSACTIONS_SQL),
    (store.prepare_payments, store.PREPARE_PAYMENTS_SQL),
    (store.upsert_payments, store.UPSERT_PAYMENTS_SQL),
    (store.read_table, store.READ_TABLE_SQL),
    (store.append_table, store.APPEND_TABLE_SQL),
    (store.ensure_ledgers, store.ENSURE_LEDGERS_SQL),
    (reports.duplicate_fingerprint_audit, reports.DUPLICATE_FINGERPRINT_AUDIT_SQL),
    (anomalies.merchant_key, anomalies.MERCHANT_KEY_SQL),
    (anomalies.standardize_columns, anomalies.STANDARDIZE_COLUMNS_SQL),
    (statements.statement_text_scan, statements.STATEMENT_TEXT_SCAN_SQL),
    (statements.statement_lines, statements.STATEMENT_LINES_SQL),
    (reports.recent_transactions, reports.RECENT_TRANSACTIONS_SQL),
    (reports.recent_payments, reports.RECENT_PAYMENTS_SQL),
    (statements.detect_issuer, statements.DETECT_ISSUER_SQL),
    (statements.issuer_mix, statements.ISSUER_MIX_SQL),
    (statements.statement_year, statements.STATEMENT_YEAR_SQL),
    (anomalies.amount_medians, anomalies.AMOUNT_MEDIANS_SQL),
    (anomalies.merchant_deviation, anomalies.MERCHANT_DEVIATION_SQL),
    (anomalies.anomaly_features, anomalies.ANOMALY_FEATURES_SQL),
    (anomalies.top_anomalies, anomalies.TOP_ANOMALIES_SQL),
    (anomalies.anomaly_kpis, anomalies.ANOMALY_KPIS_SQL),
    (forecast.forecast_calendar, forecast.FORECAST_CALENDAR_SQL),
    (statements.trailing_amount, statements.TRAILING_AMOUNT_SQL),
    (statements.statement_sections, statements.STATEMENT_SECTIONS_SQL),
    (statements.candidate_lines, statements.CANDIDATE_LINES_SQL),
    (statements.entry_dates, statements.ENTRY_DATES_SQL),
    (statements.line_fields, statements.LINE_FIELDS_SQL),
    (statements.route_entries, statements.ROUTE_ENTRIES_SQL),
    (statements.printed_category, statements.PRINTED_CATEGORY_SQL),
    (statements.ingest_statement_charges, statements.INGEST_STATEMENT_CHARGES_SQL),
    (statements.ingest_statement_payments, statements.INGEST_STATEMENT_PAYMENTS_SQL),
    (statements.combine_statements, statements.COMBINE_STATEMENTS_SQL),
    (statements.category_spend_from_statements, statements.CATEGORY_SPEND_FROM_STATEMENTS_SQL),
    (statements.statement_dashboard_kpis, statements.STATEMENT_DASHBOARD_KPIS_SQL),
    (statements.rejected_entry_lines, statements.REJECTED_ENTRY_LINES_SQL),
    (statements.statement_parse_audit, statements.STATEMENT_PARSE_AUDIT_SQL),
    (store.batch_save_job, store.BATCH_SAVE_JOB_SQL),
    (store.report_views, reports.REPORT_VIEWS_SQL),
    (statements.parse_coverage_trend, statements.PARSE_COVERAGE_TREND_SQL),
    (store.statement_save_job, store.STATEMENT_SAVE_JOB_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_duckdb_sql(spark, data_root, scale, query, sql):
    tables_dir = os.path.join(data_root, scale)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql)


def test_amount_medians_category_and_overall(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    got = anomalies.amount_medians(spark, tables_dir).filter("level <> 'merchant'")
    assert_same(got, duck(tables_dir), anomalies.CATEGORY_MEDIANS_SQL)


def test_recent_positions_match_row_number(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = reports.recent_transactions(spark, tables_dir).select("account_id", "position", "entry_id")
    assert_same(got, duck(tables_dir), reports.RECENT_TRANSACTIONS_POSITIONS_SQL)


def test_undated_rows_are_ordered_in_several_blocks(spark, monkeypatch):
    import datetime as dt

    from pyspark.sql import functions as F

    from cardledger.operators import reports as operators

    monkeypatch.setattr(operators, "ID_BLOCK", 100)
    day = F.when(F.col("id") % 3 == 0, F.lit(dt.date(2024, 1, 1)))
    text = F.lit("x")
    rows = spark.range(1, 2001).select(
        F.col("id").alias("entry_id"), F.lit(1).alias("account_id"), day.alias("trans_date"), day.alias("post_date"),
        text.alias("bank"), text.alias("description"), text.alias("category"), F.lit(1).cast("decimal(18,2)").alias("amount"))
    found = operators.recent_rows(rows).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, 2001))
    assert [r.entry_id for r in found] == sorted(range(1, 2001), key=lambda i: (i % 3 == 0, -i))


def test_parse_coverage_agrees_with_the_audit(spark, data_root):
    from pyspark.sql import functions as F

    tables_dir = os.path.join(data_root, "sf0.01")
    cov = statements.parse_coverage_trend(spark, tables_dir).agg(F.sum("entries")).collect()[0][0]
    audit = statements.statement_parse_audit(spark, tables_dir).agg(F.sum(F.col("charges") + F.col("payments")))
    assert cov == audit.collect()[0][0]
