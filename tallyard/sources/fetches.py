"""Filter and deduplicate source file download attempts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.ranking import top_n

# Downloads of this size or smaller are treated as error pages or failed transfers.
MAX_INCOMPLETE_BYTES = 1000
IS_COMPLETE = f"bytes > {MAX_INCOMPLETE_BYTES}"

CATALOGUE_SCHEMA = {
    "source_key": "string",
    "dataset_name": "string",
    "local_filename": "string",
    "bytes": "bigint",
    "catalogue_url": "string",
    "publisher": "string",
    "licence": "string",
    "reporting_period": "string",
    "publication_date": "date",
    "fetch_id": "bigint",
}


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return fetches with a non-null `body`, adding its size as a `bytes` column."""
    return fetches.filter("body IS NOT NULL").selectExpr(
        "*", "bigint(octet_length(body)) AS bytes"
    )


def deduplicate_fetches(fetches: DataFrame, per: str) -> DataFrame:
    """Keep the earliest complete fetch for each `per` key, or the latest if none is complete."""
    earliest_complete_order = [
        F.expr(f"IF({IS_COMPLETE}, {column}, NULL)").asc_nulls_last()
        for column in ("fetched_at", "fetch_id")
    ]
    sort_order = [*earliest_complete_order, F.desc("fetched_at"), F.desc("fetch_id")]
    return top_n(fetches, [per], sort_order, 1).drop("rank_no")


def build_source_records(fetches: DataFrame) -> DataFrame:
    """Return provenance for each source's selected fetch, with the `CATALOGUE_SCHEMA` columns."""
    deduplicated = deduplicate_fetches(
        filter_successful_fetches(fetches).drop("body"), per="source_key"
    )
    return deduplicated.withColumnRenamed("file_name", "local_filename").select(
        *CATALOGUE_SCHEMA
    )
