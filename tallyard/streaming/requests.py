"""Streaming jobs for request forms.

There is no watermark: late forms are always processed, and duplicates are detected no matter how
long after the original they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.concurrency import run_concurrently
from tallyard.jobs.ingest import open_audit_log
from tallyard.jobs.requests import SUMMARY_PREFIX, answer_and_log
from tallyard.plans.requests import ALL_AREAS, answer_index, answer_rows, distinct_forms
from tallyard.sources.store import Store
from tallyard.sources.tables import PublishedTables
from tallyard.storage.workspace import new_staging_path, stage
from tallyard.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_folder,
    maintain_aggregate,
    read_stream,
    run_stream,
)


def stream_request_service(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Process incoming forms, log each once in the store at `output`, and return the responses.

    Responses use a snapshot of the data taken when the stream starts. The audit log tracks which
    forms have been processed, so duplicate forms and replayed batches are not logged twice.
    """
    source_tables = PublishedTables(spark, folder)
    store = Store(spark, output or new_staging_path(spark, "store"))
    index_df, _ = run_concurrently(
        spark,
        lambda: stage(answer_index(answer_rows(source_tables)), "answer_index"),
        lambda: open_audit_log(source_tables, store),
    )
    run_stream(
        read_stream(source_tables, "request_forms", pace),
        lambda forms_df: answer_and_log(forms_df, index_df, store.audit_log()),
        checkpoint_folder(store.folder, "request_service"),
        pace,
    )
    responses_df = store.audit_log().entries().filter("form_id IS NOT NULL")
    total_expr = f"bigint(replace(summary, '{SUMMARY_PREFIX}', '')) AS total"
    return responses_df.selectExpr(
        "form_id", "request_id", "status", "row_count", total_expr
    )


def stream_request_activity(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `<output>/request_activity`: distinct form counts by day and request type."""
    forms_df = distinct_forms(
        read_stream(PublishedTables(spark, folder), "request_forms", pace)
    )
    daily_df = forms_df.groupBy(
        F.expr("date(submitted_at) AS request_day"), "request_type"
    ).agg(
        F.expr("count(*) AS forms"),
        F.expr("count_if(wants_file) AS file_forms"),
        F.expr(f"count_if(lga = '{ALL_AREAS}') AS all_area_forms"),
    )
    output = output or new_staging_path(spark, "streams")
    keys = ["request_day", "request_type"]
    return maintain_aggregate(daily_df, keys, output, "request_activity", pace)
