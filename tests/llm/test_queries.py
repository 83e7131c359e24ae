"""Test the built-in queries and the corpus pipeline on a folder of Parquet tables."""

import hashlib
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyard.llm import queries
from tallyard.llm.corpus import read_table
from tallyard.sql_definitions import get_sql_definition
from tallyard.storage.workspace import stage
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def write_corpus(folder, documents):
    """Write (text, lang, source) tuples as a documents table with IDs from 0; return the folder."""
    rows = [
        dict(
            zip(SCHEMA.names, (doc_id, text, lang, source, text and len(text) or None))
        )
        for doc_id, (text, lang, source) in enumerate(documents)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMA), Path(folder, "documents.parquet")
    )
    return str(folder)


def assert_matches_definition(result, name, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(get_sql_definition(name))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_exact_duplicates_match_sql_definition(spark, sample_folder):
    result = queries.exact_duplicate_groups(spark, sample_folder)
    assert_matches_definition(result, "exact_duplicate_groups", sample_folder)


def test_quality_metrics_match_sql_definition(spark, sample_folder):
    result = queries.quality_verdicts(spark, sample_folder).drop("kept")
    assert_matches_definition(result, "text_measures", sample_folder)


def test_language_identification_is_accurate_on_held_out_documents(
    spark, sample_folder
):
    true_langs = dict(
        read_table(spark, sample_folder, "documents").select("doc_id", "lang").collect()
    )
    result = queries.document_languages(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in result if row.held_out
    ]
    assert len(result) == len(true_langs) and sum(is_correct) >= 0.95 * len(is_correct)


def test_toxicity_classifier_detects_held_out_toxic_documents(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, folder, "labels"), "doc_id")
    confusion_matrix = Counter(
        map(tuple, labelled_df.select("toxic", "predicted").collect())
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_token_digests_and_license_findings(spark, tmp_path):
    text = "Hello world. MIT License or CC BY-SA, mit license"
    folder = write_corpus(
        tmp_path, [(doc_text, "aa", "a") for doc_text in (None, "Hello world", text)]
    )
    empty, hello, _ = sorted(queries.token_digests(spark, folder).collect())
    contents = b"", struct.pack("<2I", 15496, 995), b"Hello world"
    digests = [hashlib.sha256(content).hexdigest() for content in contents]
    assert (empty, hello) == (
        (0, 0, digests[0], digests[0]),
        (1, 2, digests[1], digests[2]),
    )

    findings = queries.license_findings(spark, folder)
    assert "Python" not in findings._jdf.queryExecution().executedPlan().toString()
    empty, _, licensed = sorted(findings.collect())
    assert empty == (0, 0, 0, None, None, "", "", 0.0)
    assert licensed == (2, 10, 3, 2, 8, "cc-by,mit", "cc-by,cc-by-sa,mit", 0.6)


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    documents = [
        ("w " * 10, None, source) for source in ("a", "B", "é", None) for _ in range(4)
    ]
    folder = write_corpus(tmp_path, [*documents, (None, None, "a")])
    result = sorted(queries.source_mix(spark, folder).collect())
    assert [row.target for row in result[:16:4]] == pytest.approx(
        [160 / 3, 80, 80 / 3, 80]
    )
    sampled_sizes = [
        sum(row.taken for row in result[n : n + 4]) for n in range(0, 16, 4)
    ]
    assert sampled_sizes == [53, 80, 27, 80]
    assert result[16][:3] == (16, 0, 40) and all(
        row.taken <= 2 * row.size for row in result
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    footer = "ther onan rehe ined ndha aten"
    clean_docs = [
        (generate_text(rng, 150, lang), lang, f"site {lang}")
        for lang in list(SYLLABLES) * 8
    ]
    documents = [
        (f"{text}\n{footer}", lang, source) for text, lang, source in clean_docs
    ]
    documents += [(generate_text(rng, 150, "bb"), None, None), documents[0]]
    documents += [(clean_docs[1][0] + " ungein verich", "bb", "copier")]
    documents += [(None, "aa", "x"), ("12 34", "aa", "x")]
    folder = write_corpus(tmp_path, documents)
    conflicting_columns = "score", "size", "row", "kept_text"
    docs = with_conflicting_columns(
        read_table(spark, folder, "documents"), *conflicting_columns
    )

    input_dtypes, results = docs.dtypes, []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, folder), name)
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id))
    identified, cleaned, deduplicated, mixed, encoded = results
    assert [row.doc_id for row in identified] == list(range(27)) and identified[
        24
    ].lang == "bb"
    assert [row.doc_id for row in cleaned] == [*range(25), 26]
    assert [row.text for row in cleaned[:24]] == [
        documents[0][0],
        *(text for text, _, _ in clean_docs[1:]),
    ]
    assert all(
        row.n_chars == len(row.text) and row.kept_text == "mine" for row in cleaned
    )
    assert deduplicated == cleaned[:25] and set(mixed) <= set(deduplicated)
    sizes = [
        sum(len(plain.split_on_whitespace(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert sizes[1] == pytest.approx(1.5 * sizes[0], rel=0.05)
    tokens = queries.load_default_vocabulary().tokens
    decoded = [
        b"".join(tokens[token_id] for token_id in row.token_ids).decode()
        for row in encoded
    ]
    assert decoded == [row.text for row in mixed]
    assert sorted(row.sequence_no for row in encoded) == list(range(len(mixed)))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_pipeline_handles_empty_and_unlabelled_corpora(spark, tmp_path, texts):
    folder = write_corpus(tmp_path, [(text, None, None) for text in texts])
    sampled_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert sampled_ids == {
        doc_id for doc_id, text in enumerate(texts) if plain.split_on_whitespace(text)
    }
