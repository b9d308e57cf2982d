"""Jobs whose result SQL can state, compared with DuckDB running that SQL on the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from snaptrail.plans import (
    correction_jobs,
    file_jobs,
    history_jobs,
    ledger_jobs,
    report_jobs,
    snapshot_jobs,
)

TABLES = [
    "crime_snapshots",
    "snapshot_lines",
    "crime_history",
    "offense_codes",
    "offense_code_feed",
    "load_attempts",
    "observation_index",
]

CASES = {
    "retroactive_corrections": (
        correction_jobs.retroactive_corrections,
        correction_jobs.RETROACTIVE_CORRECTIONS_SQL,
    ),
    "yearly_count_restatement": (
        correction_jobs.yearly_count_restatement,
        correction_jobs.YEARLY_COUNT_RESTATEMENT_SQL,
    ),
    "recently_edited_page": (
        report_jobs.recently_edited_page,
        report_jobs.RECENTLY_EDITED_PAGE_SQL,
    ),
    "version_counts": (report_jobs.version_counts, report_jobs.VERSION_COUNTS_SQL),
    "change_list": (report_jobs.change_list, report_jobs.CHANGE_LIST_SQL),
    "changed_records_refresh": (
        history_jobs.changed_records_refresh,
        history_jobs.CHANGED_RECORDS_SQL,
    ),
    "version_page": (report_jobs.version_page, report_jobs.VERSION_PAGE_SQL),
    "last_version_page": (report_jobs.last_version_page, report_jobs.LAST_VERSION_PAGE_SQL),
    "class_transition_counts": (
        report_jobs.class_transition_counts,
        report_jobs.CLASS_TRANSITION_COUNTS_SQL,
    ),
    "reclassified_by_code_refresh": (
        report_jobs.reclassified_by_code_refresh,
        report_jobs.RECLASSIFIED_BY_CODE_REFRESH_SQL,
    ),
    "page_count": (report_jobs.page_count, report_jobs.PAGE_COUNT_SQL),
    "key_page": (report_jobs.key_page, report_jobs.KEY_PAGE_SQL),
    "load_coverage": (ledger_jobs.load_coverage, ledger_jobs.LOAD_COVERAGE_SQL),
    "load_attempt_summary": (
        ledger_jobs.load_attempt_summary,
        ledger_jobs.LOAD_ATTEMPT_SUMMARY_SQL,
    ),
    "load_gaps": (ledger_jobs.load_gaps, ledger_jobs.LOAD_GAPS_SQL),
    "dedupe_keep_last": (snapshot_jobs.dedupe_keep_last, snapshot_jobs.DEDUPE_KEEP_LAST_SQL),
    "duplicate_rank": (snapshot_jobs.duplicate_rank, snapshot_jobs.DUPLICATE_RANK_SQL),
    "duplicate_line_report": (
        snapshot_jobs.duplicate_line_report,
        snapshot_jobs.DUPLICATE_LINE_REPORT_SQL,
    ),
    "versions_with_code_class": (
        report_jobs.versions_with_code_class,
        report_jobs.VERSIONS_WITH_CODE_CLASS_SQL,
    ),
    "code_match_audit": (report_jobs.code_match_audit, report_jobs.CODE_MATCH_AUDIT_SQL),
    "deleted_report_all_scope": (
        report_jobs.deleted_report_all_scope,
        report_jobs.DELETED_REPORT_ALL_SCOPE_SQL,
    ),
    "deleted_report": (report_jobs.deleted_report, report_jobs.DELETED_REPORT_SQL),
    "code_feed_validation": (
        ledger_jobs.code_feed_validation,
        ledger_jobs.CODE_FEED_VALIDATION_SQL,
    ),
    "code_dimension_refresh": (
        ledger_jobs.code_dimension_refresh,
        ledger_jobs.CODE_DIMENSION_REFRESH_SQL,
    ),
    "staged_snapshot_validation": (
        ledger_jobs.staged_snapshot_validation,
        ledger_jobs.STAGED_SNAPSHOT_VALIDATION_SQL,
    ),
    "landed_file_inventory": (
        file_jobs.landed_file_inventory,
        file_jobs.LANDED_FILE_INVENTORY_SQL,
    ),
}


def normal(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(normal(x) for x in r) for r in con.execute(f"SELECT {cols} FROM ({sql})").fetchall()]


@pytest.mark.parametrize("scale", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = sorted((tuple(normal(x) for x in r) for r in df.collect()), key=key)
    want = sorted(duck(folder, sql, df.columns), key=key)
    assert len(got) == len(want)
    assert got == want
