"""Each report with reference SQL equals that SQL run by DuckDB over the same Parquet tables."""

import datetime
import decimal

import duckdb
import pytest

from feedyard.plans import bucket_reports, exceptions, field_reports, quality, reports
from feedyard.plans.reports_sql import REFERENCE_SQL

REPORTS = {
    "checks_by_account_status": reports.checks_by_account_status,
    "daily_cashed_checks": reports.daily_cashed_checks,
    "account_activity_summary": reports.account_activity_summary,
    "top_payees_by_amount": reports.top_payees_by_amount,
    "check_control_totals": reports.check_control_totals,
    "payment_control_totals": reports.payment_control_totals,
    "payments_by_unit_and_cycle": reports.payments_by_unit_and_cycle,
    "stale_uncashed_payments": reports.stale_uncashed_payments,
    "check_payment_reconciliation": reports.check_payment_reconciliation,
    "journal_balance_check": reports.journal_balance_check,
    "trial_balance_by_account_month": reports.trial_balance_by_account_month,
    "pending_reversals": reports.pending_reversals,
    "journal_control_totals": reports.journal_control_totals,
    "backdated_journal_lines": reports.backdated_journal_lines,
    "cast_decimal": field_reports.cast_decimal_values,
    "cast_date": field_reports.cast_date_values,
    "cast_bigint": field_reports.cast_bigint_values,
    "cast_identity": field_reports.cast_identity_values,
    "select_fields": field_reports.select_fields,
    "filter_rows": field_reports.filter_rows,
    "filter_source_file": field_reports.filter_source_file,
    "apply_mapping_checks": field_reports.apply_mapping_checks,
    "match_catalog": field_reports.match_catalog,
    "path_basename": bucket_reports.path_basename,
    "file_manifest": bucket_reports.file_manifest,
    "archive_path": bucket_reports.archive_path,
    "match_loaded_files": bucket_reports.match_loaded_files,
    "skip_loaded_files": bucket_reports.skip_loaded_files,
    "resent_files": bucket_reports.resent_files,
    "duplicate_check_lines": quality.duplicate_check_lines,
    "archive_collision_check": bucket_reports.archive_collision_check,
    "file_arrival_lag": bucket_reports.file_arrival_lag,
    "ledger_landing_reconciliation": bucket_reports.ledger_landing_reconciliation,
    "header_layout_report": bucket_reports.header_layout_report,
    "dedupe_loaded_checks": quality.dedupe_loaded_checks,
    "cast_failure_report": field_reports.cast_failure_report,
    "detect_date_formats": field_reports.detect_date_formats,
    "schema_profile": field_reports.schema_profile,
    "quarantine_invalid_checks": quality.quarantine_invalid_checks,
    "quarantine_invalid_journal_lines": quality.quarantine_invalid_journal_lines,
    "payment_check_amount_drift": reports.payment_check_amount_drift,
    "late_cashed_checks": reports.late_cashed_checks,
    "outstanding_checks_at_month_end": reports.outstanding_checks_at_month_end,
    "load_history_gaps": bucket_reports.load_history_gaps,
    "repeated_payment_requests": exceptions.repeated_payment_requests,
    "journal_reversal_pairs": exceptions.journal_reversal_pairs,
}

TABLES = ["landing_objects", "check_rows", "payment_rows", "journal_rows", "load_history", "load_writes", "feed_fields", "ledger_postings"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def test_every_reference_sql_has_a_report():
    assert set(REFERENCE_SQL) == set(REPORTS)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, duck, tables_dir, name):
    got = _bag(REPORTS[name](spark, tables_dir).collect())
    want = _bag(duck.execute(REFERENCE_SQL[name]).fetchall())
    assert got == want
