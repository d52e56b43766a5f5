import os

import pytest

from cardledger.plans import reports, statements, store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    statements.ingest_statement_charges, statements.category_spend_from_statements,
    statements.statement_parse_audit, reports.dashboard_kpis, reports.top_merchants,
    reports.monthly_spend_vs_payments, store.prepare_transactions, store.new_rows,
], ids=lambda q: q.__name__)
def test_plans_stay_in_the_jvm(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(reports.monthly_spend(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<account_id:bigint,trans_date:date,amount:decimal(18,2)>" in plan


def test_top_merchants_limits_groups_before_the_shuffle(spark, data_root):
    plan = _plan(reports.top_merchants(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_only_stored_rows_near_the_batch_are_hashed(spark, data_root):
    plan = store.added_charges(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "sha2" in line], plan


def test_entry_dates_are_made_from_numbers(spark, data_root):
    plan = _plan(statements.entry_dates(spark, os.path.join(data_root, "sf0.001")))
    assert "make_date" in plan
    assert "format_string" not in plan and "gettimestamp" not in plan


def test_patterns_of_a_line_are_matched_once(spark, data_root):
    plan = statements.combine_statements(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9][0-9,]*") == 1, plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "split(line" in line], plan
