"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.session import with_setting
from tallyard.storage import folders
from tallyard.storage.workspace import short_lived_staging

# Document sort key; also distinguishes documents with duplicate or null ids.
DOCUMENT_KEY = ["doc_rank", "doc_variant"]

# Matches a word, treating only ASCII whitespace as a delimiter.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_LABELS = 1000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NULL_ID_RANK = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus folder, which may be any cluster URI."""
    return spark.read.parquet(folders.join(folder, f"{name}.parquet"))


def sanitised_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns: the document id (nulls last) and a hash of the text."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK))
    return [rank.alias("doc_rank"), F.xxhash64(sanitised_text()).alias("doc_variant")]


def pack_row(docs: DataFrame, drop_columns: list[str], *columns: Column) -> DataFrame:
    """Pack all input columns except `drop_columns` into a `row` struct and append `columns`.

    This lets an operator add intermediate columns without name collisions, then call `unpack_row`.
    """
    return docs.drop(*drop_columns).select(F.struct("*").alias("row"), *columns)


def unpack_row(df: DataFrame, *result_columns: Column | str) -> DataFrame:
    """Expand the `row` struct and append `result_columns`, resolved first to avoid name clashes."""
    projected_df = df.select("row", *result_columns)
    return projected_df.select("row.*", *projected_df.columns[1:])


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up the intermediate files written in this context, except tables staged as `lasting`.

    Shuffle files are deleted as soon as their table is staged. Otherwise they would remain until
    garbage collection, and a job would need disk space for all of its shuffles at once.
    """
    with with_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), short_lived_staging(
        spark
    ):
        yield


def sample_per_label(
    df: DataFrame, label: Column, sample_hash: Column, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows per non-null label, taking the lowest 64-bit `sample_hash`.

    Each label is pre-filtered to about twice `max_rows` before the shuffle, so that a dominant
    label does not cause partition skew.
    """
    counts = (
        df.filter(label.isNotNull())
        .groupBy(label)
        .count()
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"Cannot learn more than {MAX_LABELS} labels.")
    if not counts:
        return df.limit(0)
    fractions = F.create_map(
        *(F.lit(x) for name, n in counts for x in (name, (2 * max_rows + 30) / n))
    )
    candidates_df = df.filter(sample_hash / 2.0**64 + 0.5 <= fractions[label])
    row_num = F.row_number().over(Window.partitionBy(label).orderBy(sample_hash))
    return unpack_row(
        pack_row(candidates_df, [], row_num.alias("place")).filter(
            F.col("place") <= max_rows
        )
    )
