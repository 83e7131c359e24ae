"""Data request jobs: record every request in the audit log and write extracts where requested."""

import secrets
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.jobs.ingest import open_audit_log
from tallyard.operators.lookups import lookup_join
from tallyard.operators.reshape import constant_table
from tallyard.plans.requests import (
    METHODOLOGY_NOTES,
    QUESTION,
    Request,
    answer_index,
    answer_rows,
    distinct_forms,
    extract_rows,
    with_question,
    with_summary,
)
from tallyard.sources.audit_log import LOG_COLUMNS, AuditLog
from tallyard.sources.schemas import AREA, PUBLISHED_SCHEMAS, to_ddl
from tallyard.sources.store import Store
from tallyard.sources.tables import PublishedTables
from tallyard.storage import folders
from tallyard.storage.formats import read_csv, write_csv
from tallyard.storage.workspace import new_staging_path, stage

# Extracts are partitioned by form id modulo this bucket count. One partition per form would create
# millions of small files.
EXTRACT_BUCKETS = 16

SUMMARY_PREFIX = "total="

_EXTRACT_SCHEMA = """form_id bigint, year int, local_government_area string,
    offence_division string, measure_count bigint, methodology_note string, shelf int"""


def answer_and_log(forms: DataFrame, index: DataFrame, log: AuditLog) -> None:
    """Look up results in an `answer_index` for forms not yet logged, and append them to the log.

    Staging gives Spark size statistics for the small forms table, so it can filter the log and the
    index at scan time without shuffling either.
    """
    forms = stage(distinct_forms(forms), "forms")
    matched_index_df = lookup_join(
        index, with_question(forms).select(*QUESTION), QUESTION, "semi"
    )
    results_df = with_summary(
        forms.join(log.answered_among(forms), "form_id", "anti"), matched_index_df
    )
    log.append(
        results_df.selectExpr(
            "* EXCEPT (total, years, yoy_pct)",
            "IF(row_count > 0, 'completed', 'no_rows') AS status",
            f"'{SUMMARY_PREFIX}' || total AS summary",
        )
    )


def answer_request(store: Store, request: Request, output: str) -> DataFrame:
    """Run one request against a store, log it, and write its rows to `<output>/<request id>`.

    Returns one row with the request id, summary metrics and methodology note.
    """
    # Ingested forms have incrementing ids, so a negative id cannot collide with them.
    form_id = -1 - secrets.randbits(62)
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    form_record = {
        **asdict(request),
        "form_id": form_id,
        "submitted_at": now,
        "output_format": "CSV",
    }
    form_df = constant_table(
        store.spark, [form_record], to_ddl(PUBLISHED_SCHEMAS["request_forms"])
    )

    result_df = stage(request.answer(store), "answer")
    log = store.audit_log()
    index = answer_index(result_df)
    answer_and_log(form_df, index, log)
    request_id = log.entries().filter(F.col("form_id") == form_id).first().request_id

    key_columns = ["year", AREA, "offence_division"]
    extract_df = result_df.select(*key_columns, "measure_count").orderBy(*key_columns)
    write_csv(extract_df, folders.join(output, request_id), mode="error")
    return with_summary(form_df, index).select(
        F.lit(request_id).alias("request_id"),
        "row_count",
        "total",
        "years",
        "yoy_pct",
        F.lit(METHODOLOGY_NOTES[request.request_type]).alias("methodology_note"),
    )


def request_audit_append(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process the forms in `folder`, log them in the store at `output`, and return the full log."""
    tables = PublishedTables(spark, folder)
    log = open_audit_log(
        tables, Store(spark, output or new_staging_path(spark, "store"))
    )
    answer_and_log(tables.raw("request_forms"), answer_index(answer_rows(tables)), log)
    return log.entries().select(*LOG_COLUMNS)


def request_extracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    shelves: int = EXTRACT_BUCKETS,
) -> DataFrame:
    """Write CSV extracts to `<output>/request_extracts` for all forms with `wants_file` set."""
    tables = PublishedTables(spark, folder)
    forms = distinct_forms(tables.raw("request_forms").filter("wants_file"))
    bucketed_df = extract_rows(forms, tables).withColumn(
        "shelf", F.pmod("form_id", F.lit(shelves))
    )
    path = folders.join(
        output or new_staging_path(spark, "requests"), "request_extracts"
    )
    # Rebalance to produce evenly sized files even when the buckets are skewed.
    write_csv(bucketed_df.hint("rebalance", "shelf"), path, partition_by=["shelf"])
    return read_csv(spark, path, _EXTRACT_SCHEMA).drop("methodology_note", "shelf")


def read_extract(
    spark: SparkSession, output: str, form_id: int, shelves: int = EXTRACT_BUCKETS
) -> DataFrame:
    """Read one form's rows and note from `request_extracts` output, scanning only its partition."""
    extracts_df = read_csv(
        spark, folders.join(output, "request_extracts"), _EXTRACT_SCHEMA
    )
    matches_form = (F.col("shelf") == form_id % shelves) & (F.col("form_id") == form_id)
    return extracts_df.filter(matches_form).drop("shelf")
