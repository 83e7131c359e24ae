"""Helpers for building small, fully synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es".split(),
    "bb": "sch ung ein ver ich keit zu ge ü ö tz en".split(),
    "cc": "é eau oi ou ment que ai è ç tre le on".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12 34 !!",
    "\x00",
    "É😀 漢字 İ\r\n\tß K",
]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate `n_words` random words in a synthetic language."""
    syllable_counts = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=n)) for n in syllable_counts
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows, coalesced to at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to `texts` and `EDGE_CASE_TEXTS`; append a duplicate first row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[1][1])]


def with_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns to the corpus, each set to the sentinel string `mine`."""
    return docs_df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))
