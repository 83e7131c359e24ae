"""Test shuffling records as per-shard arrays, and the substring deduplication built on it."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyard.llm import shards, suffix_dedup
from tallyard.llm.shards import ShardPartitioner, flatten_shard_batches
from tests.llm import plain
from tests.llm.corpora import generate_text, make_corpus_df, with_edge_case_rows


def test_shard_batches_assign_every_record_to_its_shard():
    keys = np.arange(-500, 500)
    shard_batches = pa.record_batch(
        ShardPartitioner(7).parcels(pa.record_batch({"key": keys}), keys)
    )
    assert len(shard_batches) == 7
    assert all(
        key % 7 == row["shard"]
        for row in shard_batches.to_pylist()
        for key in row["key"]
    )
    assert (
        sorted(flatten_shard_batches(shard_batches)["key"].to_pylist()) == keys.tolist()
    )


def test_shard_count_scales_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 10)
    texts = spark.range(5000).select(F.lit("x" * 20).alias("text"))
    assert ShardPartitioner.for_texts(texts, "text").count == 10000


def test_anchor_spans_are_shuffled_in_batches(spark, monkeypatch):
    rng = random.Random(5)
    passage = generate_text(rng, 30_000)
    rows = with_edge_case_rows([passage, generate_text(rng, 50) + passage])
    shuffle_row_counts = []
    original_map = ShardPartitioner.map

    def map_and_count_rows(self, shard_batches, *args):
        shuffle_row_counts.append(shard_batches.count())
        return original_map(self, shard_batches, *args)

    monkeypatch.setattr(ShardPartitioner, "map", map_and_count_rows)
    monkeypatch.setattr(ShardPartitioner, "for_texts", lambda *_: ShardPartitioner(6))
    result = suffix_dedup.remove_repeated_substrings(
        make_corpus_df(spark, rows)
    ).collect()
    expected = plain.deduplicate_bytes(rows, 100)
    assert len(result) == len(rows) and all(
        row.kept == expected[row.doc_id][0] for row in result
    )
    assert 0 < max(shuffle_row_counts) < len(passage) / 1000
