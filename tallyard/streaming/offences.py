"""Streaming jobs for published offence cells. Late rows always count, so there is no watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.jobs.revisions import DEFAULT_BUCKETS
from tallyard.operators.profiling import FIGURE_FAULTS, fault_counts, fault_free_score
from tallyard.sources.sheets import OFFENCE_CELLS
from tallyard.sources.tables import PublishedTables
from tallyard.storage.workspace import new_staging_path
from tallyard.streaming.ledger import CellLedger
from tallyard.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_folder,
    maintain_aggregate,
    read_stream,
    run_stream,
)

# A year's figures are due by the end of this month of the same year.
DUE_MONTH = 6


def stream_division_totals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update `<output>/division_totals`; a revised cell replaces its previous value.

    Each batch is upserted into a `CellLedger`, which applies the batch's deltas to the totals.
    """
    output = output or new_staging_path(spark, "streams")
    ledger = CellLedger(spark, output, buckets)
    stream_df = read_stream(PublishedTables(spark, folder), OFFENCE_CELLS.name, pace)
    run_stream(
        stream_df, ledger.record, checkpoint_folder(output, "division_totals"), pace
    )
    return ledger.totals()


def stream_quality_monitor(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `<output>/daily_quality`: data quality issue counts and scores by publication date."""
    sheet = OFFENCE_CELLS
    raw_df = read_stream(PublishedTables(spark, folder), sheet.name, pace)
    cells_df = sheet.with_common_names(sheet.non_blank(raw_df))
    is_late = f"""year(published_at) > year
               OR year(published_at) = year AND month(published_at) > {DUE_MONTH}"""
    daily_df = cells_df.groupBy(F.expr("date(published_at) AS published_day")).agg(
        *fault_counts({**FIGURE_FAULTS, "late_rows": is_late})
    )
    scored_df = daily_df.withColumns(
        {
            "completeness": fault_free_score("missing_count", "row_count"),
            "validity": fault_free_score("negative_count + negative_rate", "row_count"),
        }
    )
    output = output or new_staging_path(spark, "streams")
    return maintain_aggregate(
        scored_df, ["published_day"], output, "daily_quality", pace
    )
