"""Exact substring deduplication using a suffix array built per bucket.

Suffixes are bucketed by the anchor of their first window, which co-locates matching prefixes.

1. Count the anchors. An anchor that occurs once has no duplicate, so its span is never bucketed.
2. Extract the spans of the other anchors and shuffle them to their buckets. Each task sends only
   the earliest of its identical spans, and skewed anchors are salted by window content.
3. Sort each bucket's suffixes with deep-shallow sorting. Adjacent suffixes that match on a full
   window are duplicates, and all but the earliest are marked for removal.
4. Join the removal ranges back to their documents and remove those bytes.

There is one span for every few dozen bytes, so spans and removal ranges are shuffled as arrays,
sharded by anchor or by document, rather than as individual rows.

Hashes are used only for bucketing. Every removal is verified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.anchors import ANCHOR_BYTES, find_anchor_spans, hash_windows
from tallyard.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
    run_offsets,
    is_run_start,
    segment_sums,
)
from tallyard.llm.batches import (
    BLOCK_SIZE,
    Columns,
    map_batches,
    columns_to_numpy,
    with_computed_columns,
)
from tallyard.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    pack_row,
    unpack_row,
    working_space,
)
from tallyard.llm.shards import (
    SHARD_BYTES,
    ShardPartitioner,
    shard_batch_schema,
    flatten_shard_batches,
)
from tallyard.llm.suffix_sort import rank_suffixes, sliding_uint64_words
from tallyard.llm.texts import binary_array, list_of_structs, utf8_bytes
from tallyard.storage.workspace import stage

MAX_WIDTH = 1024

_SORT_BATCH_SIZE = 1 << 17
_KEY_SCHEMA = "doc_rank long, doc_variant long"
_SPAN_SCHEMA = f"{_KEY_SCHEMA}, anchor long, start int, n_windows int, periodic boolean"
_REMOVAL_RANGE_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept binary"
_RESULT_COLUMNS = ["n_bytes", "n_removed", "removed_spans", "kept"]


def remove_repeated_substrings(
    docs: DataFrame, width: int = 100, bucket_windows: int = 250_000
) -> DataFrame:
    """Remove every byte covered by a `width`-byte substring that also occurs earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller offset in the same document. Matches never cross
    documents, may overlap, and are evaluated on the original input. Adds `n_bytes`, `n_removed`,
    the merged `removed_spans` (`start` inclusive, `end` exclusive) and the `kept` bytes, which are
    binary because a removal may split a character. A bucket holds at most about `bucket_windows`
    suffixes.

    Null text is treated as empty, and texts shorter than `width` are unchanged. Null ids sort last.
    Rows with the same id and different texts are ordered by a hash of the text; duplicate rows
    count as one document and get the same result. Empty input returns no rows.
    """
    if not ANCHOR_BYTES <= width <= MAX_WIDTH:
        raise ValueError(
            f"The width must be between {ANCHOR_BYTES} and {MAX_WIDTH} bytes."
        )
    content = (
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("content")
    )
    content_df = docs.select(*document_key(), content)
    shards = ShardPartitioner.for_texts(content_df, "content")
    with working_space(docs.sparkSession):
        shared_spans_df = _find_shared_spans(content_df, shards, width, bucket_windows)
        sharded_docs_df = content_df.withColumn(
            "shard", F.pmod(_document_shard_hash(), F.lit(shards.count)).cast("int")
        )
        bucketed_spans_df = shards.map(
            sharded_docs_df.selectExpr(
                "shard", "struct(* EXCEPT (shard)) AS document"
            ).unionByName(shared_spans_df.drop("n_salts"), allowMissingColumns=True),
            shard_batch_schema(
                f"{_SPAN_SCHEMA}, salt int, n_salts int, content binary"
            ),
            partial(
                _emit_spans,
                crowded=_find_skewed_anchors(shared_spans_df),
                shards=shards,
                width=width,
            ),
        )
        removal_ranges_df = shards.map(
            bucketed_spans_df,
            shard_batch_schema(f"{_KEY_SCHEMA}, start int, end int"),
            partial(_emit_removal_ranges, shards=shards, width=width),
        )
        doc_ranges_df = shards.map(
            removal_ranges_df,
            f"{_KEY_SCHEMA}, marks array<struct<start: int, end: int>>",
            _group_ranges_by_document,
        )
        doc_ranges_df = stage(doc_ranges_df, "repeated-substrings", lasting=True)
    packed_df = pack_row(docs, _RESULT_COLUMNS, *document_key(), content)
    packed_df = packed_df.join(doc_ranges_df.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    deduplicated_df = with_computed_columns(
        packed_df, _RESULT_SCHEMA, _remove_ranges, of=F.struct("content", "marks")
    )
    return unpack_row(deduplicated_df, *_RESULT_COLUMNS)


def _document_shard_hash() -> Column:
    """Return the hash that assigns a document to a shard."""
    return F.col("doc_rank").bitwiseXOR(F.col("doc_variant"))


def _record_shard_hashes(records: pa.RecordBatch) -> np.ndarray:
    """Compute `_document_shard_hash` for each record in an Arrow batch."""
    return np.bitwise_xor(*columns_to_numpy(records, *DOCUMENT_KEY))


def _find_shared_spans(
    content_df: DataFrame, shards: ShardPartitioner, width: int, bucket_windows: int
) -> DataFrame:
    """Return the spans whose anchor occurs more than once, batched by document shard.

    Window counts are pre-aggregated per batch: one span per anchor is sent to the anchor's shard
    with the total as its `weight`. The others are already known to be shared, so a frequent anchor
    does not overload one shard.
    """

    def find_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in slice_by_size(
            pc.binary_length(batch["content"]).to_numpy(), SHARD_BYTES
        ):
            docs = batch[block]
            anchor_spans = find_anchor_spans(*utf8_bytes(docs["content"]), width)
            spans = pa.record_batch(
                {
                    name: values
                    for name, values in anchor_spans._asdict().items()
                    if name != "text"
                }
                | {name: docs[name].take(anchor_spans.text) for name in DOCUMENT_KEY}
                | {
                    "weight": _sum_onto_one_row_per_key(
                        anchor_spans.anchor, anchor_spans.n_windows
                    )
                }
            )
            has_weight = spans["weight"].to_numpy() > 0
            yield shards.parcels(
                spans,
                np.where(has_weight, anchor_spans.anchor, _record_shard_hashes(spans)),
            )

    def filter_shared_spans(parcels: pa.RecordBatch) -> Iterator[Columns]:
        spans = flatten_shard_batches(parcels)
        total_windows = _sum_onto_one_row_per_key(
            *columns_to_numpy(spans, "anchor", "weight")
        )
        n_windows, periodic = columns_to_numpy(spans, "n_windows", "periodic")
        spans = spans.append_column(
            "n_salts", pa.array(-(-total_windows // bucket_windows))
        )
        shared_spans = spans.drop_columns("weight").filter(
            (total_windows != n_windows) | periodic
        )
        yield shards.parcels(shared_spans, _record_shard_hashes(shared_spans))

    spans_df = map_batches(
        content_df, shard_batch_schema(f"{_SPAN_SCHEMA}, weight int"), find_spans
    )
    shared_spans_df = shards.map(
        spans_df,
        shard_batch_schema(f"{_SPAN_SCHEMA}, n_salts int"),
        filter_shared_spans,
    )
    return stage(shared_spans_df, "shared-stretches")


def _sum_onto_one_row_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each key's sum on one of its rows, and 0 on the others."""
    order = np.argsort(keys)
    bounds = run_offsets(keys[order])
    totals = np.zeros(len(keys), np.int64)
    totals[order[bounds[:-1]]] = segment_sums(values[order], bounds)
    return totals


def _find_skewed_anchors(shared_spans_df: DataFrame) -> pa.Table:
    """Collect each `anchor` with `n_salts` > 1. There is at most one per full bucket of windows."""
    anchors_df = shared_spans_df.filter("array_max(n_salts) > 1").select(
        F.inline(F.arrays_zip("anchor", "n_salts"))
    )
    return anchors_df.filter("n_salts > 1").toArrow()


def _emit_spans(
    batch: pa.RecordBatch, crowded: pa.Table, shards: ShardPartitioner, width: int
) -> Iterator[Columns]:
    """Yield each shared span with its content, once per distinct salt among its windows.

    `crowded` holds the skewed anchors and their salt counts. Duplicates of an earlier span are
    resolved locally. They are emitted without content and sharded by document instead of by anchor,
    so that a passage found in a third of all documents does not overload one bucket.
    """
    docs = pa.RecordBatch.from_struct_array(batch["document"].drop_null())
    shared_spans = flatten_shard_batches(batch)
    n_salts = crowded["n_salts"].take(
        pc.index_in(shared_spans["anchor"], crowded["anchor"])
    )
    shared_spans = shared_spans.append_column(
        "n_salts", n_salts.fill_null(1).combine_chunks()
    )
    shared_spans = shared_spans.append_column(
        "salt", pa.array(np.zeros(len(shared_spans), np.int32))
    )
    for spans in _extract_span_content(docs, shared_spans, width):
        is_duplicate = _is_duplicate(spans)
        is_skewed = spans["n_salts"].to_numpy() > 1
        duplicates = spans.filter(is_duplicate)
        resolved = dict(zip(duplicates.schema.names, duplicates.columns)) | {
            "anchor": _record_shard_hashes(duplicates),
            "salt": np.full(len(duplicates), -1),
            "content": pa.nulls(len(duplicates), pa.large_binary()),
        }
        salted = _salt_spans(spans.filter(~is_duplicate & is_skewed), width)
        rekeyed_batches = (
            pa.record_batch(columns).cast(spans.schema)
            for columns in (resolved, salted)
        )
        output = pa.concat_batches(
            [spans.filter(~is_duplicate & ~is_skewed), *rekeyed_batches]
        )
        yield shards.parcels(
            output, np.add(*columns_to_numpy(output, "anchor", "salt"))
        )


def _salt_spans(spans: pa.RecordBatch, width: int) -> Columns:
    """Return one row per span and salt, trimmed to the first and last window with that salt."""
    _, span_idx, starts, salts = _expand_windows(spans, width)
    order = np.lexsort((salts, span_idx))
    bounds = run_offsets(span_idx[order], salts[order])
    first = order[bounds[:-1]]
    last = order[bounds[1:] - 1]
    rows = spans.take(span_idx[first])
    lengths = last - first + width
    data, offsets = utf8_bytes(spans["content"])
    return dict(zip(rows.schema.names, rows.columns)) | {
        "salt": salts[first],
        "start": rows["start"].to_numpy() + starts[first] - offsets[span_idx[first]],
        "n_windows": last - first + 1,
        "content": _copy_byte_ranges(data, starts[first], lengths),
    }


def _extract_span_content(
    docs: pa.RecordBatch, spans: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of distinct spans in corpus order, with their bytes as `content`."""
    spans = _sort_records(spans, *DOCUMENT_KEY, "start")
    spans = spans.filter(is_run_start(*columns_to_numpy(spans, *DOCUMENT_KEY, "start")))
    bounds = run_offsets(*columns_to_numpy(spans, *DOCUMENT_KEY))
    data, offsets = utf8_bytes(docs["content"])
    offset_by_doc = dict(zip(zip(*columns_to_numpy(docs, *DOCUMENT_KEY)), offsets))
    doc_offsets = [
        offset_by_doc[key]
        for key in zip(*columns_to_numpy(spans.take(bounds[:-1]), *DOCUMENT_KEY))
    ]
    start, n_windows = columns_to_numpy(spans, "start", "n_windows")
    starts = np.repeat(np.array(doc_offsets, np.int64), np.diff(bounds)) + start
    lengths = n_windows + width - 1
    for block in slice_by_size(lengths, SHARD_BYTES):
        yield spans[block].append_column(
            "content", _copy_byte_ranges(data, starts[block], lengths[block])
        )


def _copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping byte ranges into a binary array."""
    view = memoryview(data)
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    return binary_array(
        b"".join([view[start:end] for start, end in bounds]),
        lengths_to_offsets(lengths),
    )


def _sort_records(records: pa.RecordBatch, *sort_keys: str) -> pa.RecordBatch:
    return records.sort_by([(key, "ascending") for key in sort_keys])


def _is_duplicate(spans: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Flag spans that duplicate an earlier one with the same `keys`, by ranking first suffixes."""
    data, offsets = utf8_bytes(spans["content"])
    columns = columns_to_numpy(spans, "anchor", "n_windows", *keys)
    order = np.lexsort(columns)
    buckets = np.empty(len(spans), np.int64)
    buckets[order] = np.cumsum(is_run_start(*(column[order] for column in columns))) - 1
    ranks = rank_suffixes(
        sliding_uint64_words(data), offsets[:-1], np.diff(offsets), buckets
    )
    return _has_earlier_occurrence(ranks, _position_ranks(spans))


def _position_ranks(spans: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of sorted spans by corpus position. Duplicate rows tie."""
    return np.cumsum(is_run_start(*columns_to_numpy(spans, *DOCUMENT_KEY, "start")))


def _has_earlier_occurrence(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    earliest = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(earliest, ranks, positions)
    return earliest[ranks] < positions


def _expand_windows(spans: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Return the spans' 64-bit words, and each window's span index, word offset and salt."""
    data, offsets = utf8_bytes(spans["content"])
    words = sliding_uint64_words(data)
    n_windows, n_salts = columns_to_numpy(spans, "n_windows", "n_salts")
    span_idx = parent_indices(n_windows)
    starts = concat_ranges(offsets[:-1], n_windows)
    salts = np.zeros(len(span_idx), np.int64)
    salted_idx = np.flatnonzero(n_salts[span_idx] > 1)
    hashes = hash_windows(words, starts[salted_idx], width)
    salts[salted_idx] = hashes % n_salts[span_idx[salted_idx]].astype(np.uint64)
    return words, span_idx, starts, salts


def _emit_removal_ranges(
    parcels: pa.RecordBatch, shards: ShardPartitioner, width: int
) -> Iterator[Columns]:
    """Yield the byte ranges to remove for one shard of buckets, batched by document shard."""
    spans = _sort_records(
        flatten_shard_batches(parcels), "anchor", "salt", *DOCUMENT_KEY, "start"
    )
    bounds = run_offsets(*columns_to_numpy(spans, "anchor", "salt"))
    bucket_sizes = segment_sums(spans["n_windows"].to_numpy() + width, bounds)
    removal_ranges = pa.concat_batches(
        [
            pa.record_batch(
                {
                    name: np.asarray(ranges[name], np.int64)
                    for name in _REMOVAL_RANGE_COLUMNS
                }
            )
            for block in slice_by_size(bucket_sizes, 8 * BLOCK_SIZE)
            for ranges in _find_removal_ranges(
                spans[bounds[block.start] : bounds[block.stop]], width
            )
        ]
    )
    yield shards.parcels(removal_ranges, _record_shard_hashes(removal_ranges))


def _group_ranges_by_document(parcels: pa.RecordBatch) -> Iterator[Columns]:
    ranges = _sort_records(flatten_shard_batches(parcels), *DOCUMENT_KEY)
    bounds = run_offsets(*columns_to_numpy(ranges, *DOCUMENT_KEY))
    doc_idx, starts, ends = _merge_ranges(
        parent_indices(np.diff(bounds)), *columns_to_numpy(ranges, "start", "end")
    )
    yield {name: ranges[name].take(bounds[:-1]) for name in DOCUMENT_KEY} | {
        "marks": list_of_structs(run_offsets(doc_idx), start=starts, end=ends)
    }


def _find_removal_ranges(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Yield the byte ranges to remove for a batch of complete buckets."""
    is_resolved = batch["salt"].to_numpy() < 0
    spans = batch.filter(~is_resolved)
    is_duplicate = _is_duplicate(spans, "salt")
    for duplicates in (batch.filter(is_resolved), spans.filter(is_duplicate)):
        start, n_windows = columns_to_numpy(duplicates, "start", "n_windows")
        yield duplicates.append_column("end", pa.array(start + n_windows + width - 1))

    spans = spans.filter(~is_duplicate)
    bucket_sizes = np.diff(run_offsets(*columns_to_numpy(spans, "anchor", "salt")))
    spans = spans.filter(
        np.repeat(bucket_sizes > 1, bucket_sizes)
        | columns_to_numpy(spans, "periodic")[0]
    )
    bounds = run_offsets(*columns_to_numpy(spans, "anchor", "salt"))
    for block in slice_by_size(
        segment_sums(spans["n_windows"].to_numpy(), bounds), _SORT_BATCH_SIZE
    ):
        yield _find_repeated_windows(
            spans[bounds[block.start] : bounds[block.stop]], width
        )


def _find_repeated_windows(spans: pa.RecordBatch, width: int) -> Columns:
    """Sort the suffixes of complete buckets and return merged ranges of windows seen earlier."""
    words, span_idx, starts, salts = _expand_windows(spans, width)
    anchor, salt, start, n_windows = columns_to_numpy(
        spans, "anchor", "salt", "start", "n_windows"
    )
    in_bucket = np.flatnonzero(salts == salt[span_idx])
    span_idx, starts, positions = (
        span_idx[in_bucket],
        starts[in_bucket],
        concat_ranges(start, n_windows)[in_bucket],
    )
    buckets = np.cumsum(is_run_start(anchor, salt)) - 1
    ranks = rank_suffixes(
        words, starts, np.full(len(in_bucket), width), buckets[span_idx]
    )

    doc_idx = np.cumsum(is_run_start(*columns_to_numpy(spans, *DOCUMENT_KEY)))
    repeats = np.flatnonzero(
        _has_earlier_occurrence(ranks, doc_idx[span_idx] << 32 | positions)
    )
    span_idx, range_starts, range_ends = _merge_ranges(
        span_idx[repeats], positions[repeats], positions[repeats] + width
    )
    return {name: spans[name].take(span_idx) for name in DOCUMENT_KEY} | {
        "start": range_starts,
        "end": range_ends,
    }


def _merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each group and return them in sorted order."""
    starts = np.sort(group_ids << 32 | starts)
    ends = np.sort(group_ids << 32 | ends)
    is_gap = np.ones(len(group_ids) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _remove_ranges(docs: pa.StructArray) -> Columns:
    data, offsets = utf8_bytes(docs.field("content"))
    n_ranges = pc.list_value_length(docs.field("marks")).fill_null(0).to_numpy()
    ranges = pa.RecordBatch.from_struct_array(docs.field("marks").flatten())
    doc_idx, starts, ends = _merge_ranges(
        parent_indices(n_ranges), *columns_to_numpy(ranges, "start", "end")
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(offsets[doc_idx] + starts, ends - starts)] = False
    span_offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
    n_bytes = np.diff(offsets)
    n_removed = segment_sums(ends - starts, span_offsets)
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed_spans": list_of_structs(span_offsets, start=starts, end=ends),
        "kept": binary_array(data[keep_mask], lengths_to_offsets(n_bytes - n_removed)),
    }
