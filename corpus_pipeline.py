"""Five-stage pipeline that converts raw documents to token ids in training order.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve the documents schema. `run` checkpoints each stage's output as Parquet in the shared
checkpoint directory, so losing an executor never forces an earlier stage to be recomputed.

    spark-submit corpus_pipeline.py corpus/ tokens/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.bpe import encode_texts
from tallyard.llm.corpus import pack_row, read_table, unpack_row
from tallyard.llm.language_id import identify_languages, train_language_model
from tallyard.llm.line_dedup import remove_duplicate_lines
from tallyard.llm.mixing import build_curriculum, with_sequence_numbers, with_word_sizes
from tallyard.llm.near_dedup import drop_near_duplicates
from tallyard.llm.queries import load_default_vocabulary, is_held_out, build_mix_plan
from tallyard.session import build_session
from tallyard.storage.workspace import stage

# Low enough to accept bilingual text, high enough to reject text with no clear language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill null `lang` values.

    If there are no labelled documents to train on, the input is returned unchanged.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs
    predictions_df = identify_languages(pack_row(docs, [], F.col("text")), model)
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    accepted_df = predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return unpack_row(accepted_df.withColumn("row", row_with_lang))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents left blank as a result."""
    deduped_df = remove_duplicate_lines(
        pack_row(docs, [], F.col("doc_id"), F.col("text"))
    )
    was_emptied = (F.col("n_exact") + F.col("n_near") > 0) & ~F.col("kept_text").rlike(
        r"\S"
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    cleaned_df = unpack_row(
        deduped_df.filter(~was_emptied).withColumn("row", updated_row)
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row per time a document is sampled.

    Texts are never truncated, so a source's last sample is kept only if at least half fits its budget.
    """
    sized_df = with_word_sizes(
        pack_row(docs, [], F.col("doc_id"), F.col("source"), F.col("text"))
    )
    samples_df = build_curriculum(sized_df.drop("text"), build_mix_plan(sized_df))
    return unpack_row(samples_df.filter(2 * F.col("taken") >= F.col("size")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source, sequence number, `token_ids` and `n_tokens`."""
    numbered_df = with_sequence_numbers(docs.select("doc_id", "lang", "source", "text"))
    encoded_df = encode_texts(numbered_df, load_default_vocabulary())
    return encoded_df.drop("text").withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
