"""Queries that run the corpus operators with production settings on the tables in a directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars) and, for toxicity, `labels`
(doc_id, toxic). Every query returns one row per document.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.llm.bpe import Vocabulary, encode_and_decode, load_vocabulary
from tallyard.llm.corpus import read_table
from tallyard.llm.exact_dedup import find_exact_duplicates
from tallyard.llm.language_id import identify_languages, train_language_model
from tallyard.llm.license_templates import FAMILY_NAMES, TEMPLATES
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.line_dedup import remove_duplicate_lines
from tallyard.llm.mixing import (
    build_curriculum,
    source_sizes,
    with_targets,
    with_word_sizes,
)
from tallyard.llm.near_dedup import find_near_duplicates
from tallyard.llm.quality import apply_cascade, plan_cascade
from tallyard.llm.quality_rules import METRICS
from tallyard.llm.suffix_dedup import remove_repeated_substrings
from tallyard.llm.toxicity import score_toxicity, train_toxicity_model
from tallyard.storage.workspace import stage

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3

# Round-robin (weight, schedule) per source: the highest weight decays, the lowest ramps up.
MIX_CYCLE = ((5, (1.5, 1.0, 0.5)), (2, (1.0, 1.0, 1.0)), (1, (0.25, 0.75, 2.0)))
MIX_TOTAL_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def is_held_out() -> Column:
    """Flag documents in the 25% holdout split, which is excluded from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load `TOKENIZER_FILE` from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_vocabulary(os.path.join(directory, TOKENIZER_FILE))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal of substrings of at least 100 bytes that also occur earlier."""
    return remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license matches per document; the `base` columns cover only license family names."""
    scanned = scan_licenses(_read_texts(spark, data_dir))
    all_matches = F.col("licenses")
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        all_matches, lambda match: match["template"].isin(family_indices)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        F.coalesce(F.array_max(all_matches["score"]), F.lit(0.0)).alias("score"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        _read_texts(spark, data_dir), load_default_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return remove_duplicate_lines(_read_texts(spark, data_dir)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").cast("long").alias("n_passages"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the copy to keep."""
    return find_exact_duplicates(_read_texts(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a similarity of at least 0.8."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base filter and all rules."""
    docs = _read_texts(spark, data_dir)
    results = apply_cascade(docs, plan_cascade(docs))
    return results.select("doc_id", *METRICS, "base_failed", "kept")


def build_mix_plan(doc_sizes: DataFrame) -> DataFrame:
    """Compute each source's target and schedule, assigning `MIX_CYCLE` round-robin by name."""
    cycle_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(MIX_CYCLE)
    weights = F.lit([weight for weight, _ in MIX_CYCLE])
    schedules = F.lit([list(schedule) for _, schedule in MIX_CYCLE])
    settings = {"weight": weights[cycle_index], "schedule": schedules[cycle_index]}
    sources = source_sizes(doc_sizes).withColumns(settings)
    return stage(with_targets(sources, MIX_TOTAL_SHARE, MIX_MAX_EPOCHS), "mix-targets")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first and last curriculum positions."""
    docs = with_word_sizes(read_table(spark, data_dir, "documents"))
    row_no = F.monotonically_increasing_id().alias("row_no")
    doc_sizes = stage(docs.select("doc_id", "source", "size", row_no), "mix-sizes")
    plan = build_mix_plan(doc_sizes)
    samples = stage(build_curriculum(doc_sizes, plan), "mix-draws")
    sample_stats = samples.groupBy("row_no").agg(
        F.sum("taken").alias("taken"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )
    docs_with_plan = doc_sizes.join(
        plan, doc_sizes["source"].eqNullSafe(plan["source"])
    )
    return docs_with_plan.join(sample_stats, "row_no", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "first_position",
        "last_position",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
