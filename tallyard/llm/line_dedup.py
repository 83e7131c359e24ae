"""Exact and near-duplicate line removal using a partition-based edit distance join.

If a line is split into `max_edits + 1` segments, any line within `max_edits` of it contains one of
those segments unchanged at a nearby position (Pass-Join; Li, Deng, Wang and Feng, 2011). Each
distinct line is therefore indexed by its segments, and probes the index with the substrings that
could be a segment of a line of equal or slightly shorter length. Lines with the same key form a
block, within which candidate pairs are verified by edit distance.

Oversized blocks are split without losing matches: their lines share a segment, so the remainders
must be within the same edit distance and can be joined recursively.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import slice_by_size, concat_ranges, run_offsets
from tallyard.llm.batches import Columns, map_groups, columns_to_numpy
from tallyard.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    pack_row,
    unpack_row,
    sanitised_text,
    working_space,
)
from tallyard.llm.edit_distance import MAX_EDITS, bigram_parities, within_edit_distance
from tallyard.llm.texts import code_points
from tallyard.operators.evaluation import with_column_once
from tallyard.storage.workspace import stage

# When sizing a block, a long line counts as one extra line per this many characters.
_CHARACTERS_PER_LINE = 2048
_PAIR_BATCH_SIZE = 1 << 17
_RESULT_COLUMNS = ["kept_text", "n_lines", "n_exact", "n_near"]


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, block_lines: int = 2048
) -> DataFrame:
    """Remove every line that equals an earlier line or is within `max_edits` edits of one.

    Lines are split on line feeds and ordered by doc_id, then line number. Any earlier input line
    can match, even one that is itself removed. Blank lines are always kept, and lines shorter than
    `min_length` characters match only exact duplicates. Adds `kept_text`, `n_lines`, and the counts
    of exact duplicates (`n_exact`) and near-duplicates (`n_near`) removed. `block_lines` limits
    the work per task and does not affect the result.

    Null or empty texts have no lines and are left unchanged. Lines are never truncated. Null ids
    sort last. Rows with the same id and different texts are ordered by text hash; duplicate rows
    are treated as one document and get the same result. Empty input returns no rows.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_length < 1:
        raise ValueError(
            f"Allow 0 to {MAX_EDITS} edits, in lines of one character or more."
        )
    with working_space(docs.sparkSession):
        lines = stage(_distinct_lines(docs), "distinct-lines")
        near_duplicates = _find_near_duplicate_lines(
            lines, max_edits, min_length, block_lines
        )
        first_occurrences = lines.select("place.*", F.lit(False).alias("is_near"))
        line_flags = first_occurrences.union(
            near_duplicates.select("*", F.lit(True))
        ).repartition(*DOCUMENT_KEY)
        doc_line_numbers = line_flags.groupBy(*DOCUMENT_KEY).agg(
            F.collect_list(F.when(~F.col("is_near"), F.col("line_no"))).alias("first"),
            F.collect_set(F.when(F.col("is_near"), F.col("line_no"))).alias("near"),
        )
        doc_line_numbers = stage(doc_line_numbers, "line-verdicts", lasting=True)
    return _rebuild_documents(docs, doc_line_numbers)


def _split_lines() -> Column:
    return F.when(
        F.octet_length("text") > 0, F.split(sanitised_text(), "\n")
    ).otherwise(F.array())


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r")) == ""


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the distinct non-blank lines, with the position of the first occurrence in `place`.

    Partial aggregation combines duplicates before the shuffle.
    """
    keyed_docs = docs.select(*document_key(), _split_lines().alias("lines"))
    # With an inner explode, the optimizer would add a non-empty filter that splits each text again.
    lines = keyed_docs.select(
        *DOCUMENT_KEY, F.posexplode_outer("lines").alias("line_no", "line")
    )
    return (
        lines.filter(~_is_blank(F.col("line")))
        .groupBy(F.xxhash64("line").alias("digest"), "line")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "line_no")).alias("place"))
        .select(F.monotonically_increasing_id().alias("line_id"), "place", "line")
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_length: int, block_lines: int
) -> DataFrame:
    """Return the positions of near-duplicates of earlier lines. Positions may be repeated."""
    blocks = _build_initial_blocks(lines, max_edits, min_length)
    final_blocks = []
    while True:
        blocks = stage(blocks, "line-blocks")
        can_split = F.length("rest") - F.col("surplus") > max_edits
        needs_split = (
            (F.col("load") > block_lines) & (F.col("n_members") > 2) & can_split
        )
        final_blocks.append(
            blocks.filter(~needs_split).select("key", "indexed", "place.*", "line")
        )
        if blocks.filter(needs_split).isEmpty():
            break
        blocks = _split_blocks(blocks.filter(needs_split), max_edits)
    return map_groups(
        reduce(DataFrame.union, final_blocks),
        ["key"],
        [*DOCUMENT_KEY, "line_no"],
        "doc_rank long, doc_variant long, line_no int",
        partial(_verify_blocks, max_edits=max_edits),
    )


def _build_initial_blocks(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Assign lines to blocks. Keys are joined without the text, as few lines need it afterwards."""
    length_diff = F.explode(F.lit(list(range(max_edits + 1)))).alias("surplus")
    entries = lines.select(
        "line_id", F.lit(0).alias("key"), F.col("line").alias("rest")
    )
    entries = with_column_once(entries, "length", F.length("rest")).select(
        "*", length_diff
    )
    entries = entries.filter(F.col("length") - F.col("surplus") >= min_length)
    keys = _segment_keys(
        entries.withColumn("indexed", F.col("surplus") == 0), max_edits
    )
    members = keys.drop("rest", "length").join(
        _find_shared_keys(keys).hint("shuffle_hash"), "key"
    )
    return _remove_segment(
        lines.join(stage(members, "line-keys").hint("shuffle_hash"), "line_id")
    )


def _split_blocks(blocks: DataFrame, max_edits: int) -> DataFrame:
    # Deduplicate to avoid fan-out: a repetitive line can match a block through several substrings.
    entries = _strip_common_affixes(blocks.drop("load", "n_members").distinct())
    keys = _segment_keys(entries.withColumn("length", F.length("rest")), max_edits)
    return _remove_segment(keys.join(_find_shared_keys(keys), "key"))


def _segment_keys(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit a key per substring of `rest` that could be a segment of a string shorter by `surplus`.

    Segment i is probed only at shifts reachable with i edits before it and the remaining edits
    after it. The unshifted segments of `indexed` entries form the index.
    """
    n_segments = max_edits + 1
    probes = [
        [
            [segment, shift]
            for segment in range(n_segments)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]
        for length_diff in range(n_segments)
    ]
    probe_rows = entries.withColumn("probe", F.explode(F.lit(probes)[F.col("surplus")]))
    segment = F.col("probe")[0]
    shift = F.col("probe")[1]
    target_length = F.col("length") - F.col("surplus")

    def segment_offset(index: Column) -> Column:
        return (index.cast("long") * target_length / n_segments).cast("int")

    start = segment_offset(segment) + shift
    size = segment_offset(segment + 1) - segment_offset(segment)
    # Slice ASCII text as bytes: slicing by character rescans from the start for every probe.
    segment_bytes = F.when(
        F.octet_length("rest") == F.col("length"),
        F.substring(F.col("rest").cast("binary"), start + 1, size),
    ).otherwise(F.substring("rest", start + 1, size).cast("binary"))
    keyed_rows = probe_rows.filter(
        (start >= 0) & (start + size <= F.col("length"))
    ).withColumns(
        {
            "key": F.xxhash64("key", target_length, segment, segment_bytes),
            "indexed": F.col("indexed") & (shift == 0),
            "cut_start": start,
            "cut_end": start + size,
        }
    )
    return keyed_rows.drop("probe")


def _find_shared_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that have multiple members, at least one indexed, with their block sizes."""
    block_stats = keys.groupBy("key").agg(
        F.count("*").alias("n_members"),
        F.sum(1 + F.floor(F.col("length") / _CHARACTERS_PER_LINE)).alias("load"),
        F.max("indexed").alias("is_indexed"),
    )
    return stage(
        block_stats.filter("n_members > 1 AND is_indexed").drop("is_indexed"),
        "shared-keys",
    )


def _remove_segment(members: DataFrame) -> DataFrame:
    text = F.col("rest" if "rest" in members.columns else "line")
    remainder = F.concat(
        F.left(text, "cut_start"), F.substr(text, F.col("cut_end") + 1)
    )
    return members.withColumn("rest", remainder).drop("cut_start", "cut_end")


def _strip_common_affixes(blocks: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, typical of templated lines, from `rest`.

    This preserves edit distances and avoids splitting on segments that all lines share.
    """

    def common_prefix_length(text: Column) -> Column:
        char_matches = F.zip_with(
            F.split(F.min(text), ""), F.split(F.max(text), ""), F.equal_null
        )
        return F.array_position(F.array_append(char_matches, False), False) - 1

    remainder = F.col("rest")
    min_target_length = F.min(F.length(remainder) - F.col("surplus"))
    prefix_length = F.least(common_prefix_length(remainder), min_target_length)
    suffix_length = F.least(
        common_prefix_length(F.reverse(remainder)), min_target_length - prefix_length
    )
    affix_lengths = stage(
        blocks.groupBy("key").agg(
            prefix_length.alias("head"), suffix_length.alias("tail")
        ),
        "common-ends",
    )
    stripped = F.substr(
        remainder,
        F.col("head") + 1,
        F.length(remainder) - F.col("head") - F.col("tail"),
    )
    return (
        blocks.join(affix_lengths, "key")
        .withColumn("rest", stripped)
        .drop("head", "tail")
    )


def _verify_blocks(batch: pa.RecordBatch, max_edits: int) -> Iterator[Columns]:
    """Yield the lines that are within `max_edits` of an earlier line in the same block.

    Each line is compared with earlier lines in chunks of increasing size until it finds a match.
    """
    key, indexed = columns_to_numpy(batch, "key", "indexed")
    characters, offsets = code_points(batch["line"])
    parities = bigram_parities(characters, offsets)
    block_offsets = run_offsets(key)
    line_run_offsets = run_offsets(
        key, *columns_to_numpy(batch, *DOCUMENT_KEY, "line_no")
    )
    next_candidate = np.repeat(block_offsets[:-1], np.diff(block_offsets))
    candidate_end = np.repeat(line_run_offsets[:-1], np.diff(line_run_offsets))
    is_near_duplicate = np.zeros(len(batch), bool)
    chunk_size = 2
    while len(
        pending := np.flatnonzero(~is_near_duplicate & (next_candidate < candidate_end))
    ):
        n_candidates = np.minimum(chunk_size, (candidate_end - next_candidate)[pending])
        for batch_slice in slice_by_size(n_candidates, _PAIR_BATCH_SIZE):
            later = np.repeat(pending[batch_slice], n_candidates[batch_slice])
            earlier = concat_ranges(
                next_candidate[pending[batch_slice]], n_candidates[batch_slice]
            )
            hamming_distance = np.bitwise_count(parities[later] ^ parities[earlier])
            passes_filter = (hamming_distance <= 4 * max_edits) & (
                indexed[later] | indexed[earlier]
            )
            later = later[passes_filter]
            earlier = earlier[passes_filter]
            is_near_duplicate[
                later[
                    within_edit_distance(characters, offsets, later, earlier, max_edits)
                ]
            ] = True
        next_candidate += chunk_size
        chunk_size *= 8
    yield batch.filter(is_near_duplicate)


def _rebuild_documents(docs: DataFrame, doc_line_numbers: DataFrame) -> DataFrame:
    rows = pack_row(docs, _RESULT_COLUMNS, *document_key())
    rows = rows.join(doc_line_numbers.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    rows = with_column_once(
        rows.withColumn("text", F.col("row.text")), "lines", _split_lines()
    )
    lines = F.col("lines")
    first_indices, near_duplicate_indices = (
        F.coalesce(name, F.array()) for name in ("first", "near")
    )
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_is_blank(line), index))
    )
    kept_indices = F.sort_array(
        F.concat(F.array_except(first_indices, near_duplicate_indices), blank_indices)
    )
    kept_text = F.array_join(
        F.transform(kept_indices, lambda index: lines[index]), "\n"
    )
    return unpack_row(
        rows,
        F.when(F.col("text").isNotNull(), kept_text).alias("kept_text"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(first_indices) - F.size(blank_indices))
        .cast("long")
        .alias("n_exact"),
        F.size(near_duplicate_indices).cast("long").alias("n_near"),
    )
