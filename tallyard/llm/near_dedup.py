"""Near-duplicate document clustering using ProbMinHash LSH banding and exact verification.

Exact duplicates are first collapsed into a single node. Nodes whose signatures match in a band
share a bucket, and each bucket is processed in tiles of bounded size. Tiles are filtered on
signatures alone, so text is joined only for the remaining candidates. Each tile then emits just
enough verified edges to connect its similar nodes, rather than all pairs.

A bucket too large for one tile is hash-partitioned into chunks. The chunks differ between bands,
so verifying within chunks already connects a large cluster of near duplicates. The chunks are then
compared pairwise, skipping pairs within the bucket's largest cluster, so no candidate is dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import slice_by_size, concat_ranges, run_offsets
from tallyard.llm.batches import (
    Columns,
    map_groups,
    columns_to_numpy,
    with_computed_columns,
)
from tallyard.llm.components import connected_components
from tallyard.llm.corpus import pack_row, sanitised_text, working_space
from tallyard.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from tallyard.llm.texts import binary_array, utf8_bytes
from tallyard.storage.workspace import stage

# When sizing tiles, a text counts as one extra node per this many bytes.
_BYTES_PER_NODE = 8192
_PAIR_BATCH_SIZE = 1 << 13
_FLOAT_TOLERANCE = 1e-9
_TILE_COLUMNS = ["tile", "node", "class", "side", "band", "signature"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 10,000 for a pair exactly at the
    threshold and 1 in a million at 0.85. `tile_nodes` bounds the work per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_slots: int = 5
    tile_nodes: int = 256

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_slots

    @property
    def min_agreement(self) -> float:
        """Minimum matching slots for a candidate: 4 standard deviations below the threshold."""
        std_dev = math.sqrt(self.n_slots * self.threshold * (1 - self.threshold))
        return self.n_slots * self.threshold - 4 * std_dev


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and a `kept` flag for every row.

    Two texts are connected if they are equal, or if the probability Jaccard similarity of their
    lower-cased word shingles reaches the threshold. Each connected component is a cluster. Its
    `class_id` is its smallest doc_id, and that document is kept.

    Null text is treated as empty, and a text without words matches only its exact duplicates. A
    text shorter than the shingle size forms a single shingle. Null ids sort last, and ties between
    equal ids are broken by text digest. Duplicate rows are all counted and get the same result.
    Other columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster, preserving all columns."""
    kept_keys = (
        _cluster_documents(docs, similarity)
        .filter("kept")
        .select(_row_key(F.col("digest")))
    )
    rows = pack_row(docs, [], _row_key(_digest())).join(
        kept_keys, "row_key", "left_semi"
    )
    return rows.dropDuplicates(["row_key"]).select("row.*")


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2(sanitised_text(), 256)), 1, 16).alias("digest")


def _row_key(digest: Column) -> Column:
    return F.concat_ws(":", F.hex(digest), F.col("doc_id")).alias("row_key")


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with working_space(docs.sparkSession):
        sketches = stage(_compute_sketches(docs, similarity), "sketches")
        nodes = sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("load").alias("load"),
            F.first("signature").alias("signature"),
        )
        nodes = stage(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        roots = _find_roots(docs, nodes, similarity)
        clustered_nodes = stage(
            _with_cluster(nodes.drop("signature"), roots), "classed-nodes"
        )
        canonical = F.min(F.struct(F.col("first_id").isNull(), "first_id", "digest"))
        clusters = clustered_nodes.groupBy("class").agg(
            canonical["first_id"].alias("class_id"),
            canonical["digest"].alias("kept_digest"),
            F.sum("copies").alias("class_size"),
        )
        assignments = clustered_nodes.join(stage(clusters, "classes"), "class")
        has_canonical_id = F.col("doc_id").eqNullSafe(F.col("class_id"))
        is_kept = (has_canonical_id & (F.col("digest") == F.col("kept_digest"))).alias(
            "kept"
        )
        rows = sketches.select("doc_id", "digest").join(assignments, "digest")
        result = rows.select("doc_id", "class_id", "class_size", is_kept, "digest")
        return stage(result, "near-duplicates", lasting=True)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_signature_column(texts: pa.Array) -> Columns:
        shingles = build_weighted_shingles(texts, similarity.shingle_words)
        signatures = compute_signatures(shingles, similarity.n_slots)
        encoded = binary_array(
            signatures, np.arange(len(texts) + 1) * signatures[0].nbytes
        )
        has_no_words = np.diff(shingles.offsets) == 0
        return {
            "signature": encoded.take(
                pa.array(np.arange(len(texts)), mask=has_no_words)
            )
        }

    load = 1 + F.floor(F.octet_length(sanitised_text()) / _BYTES_PER_NODE)
    sketches = with_computed_columns(
        docs.select("doc_id", "text"), "signature binary", compute_signature_column
    )
    return sketches.select("doc_id", _digest(), load.alias("load"), "signature")


def _with_cluster(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("class", F.coalesce("root", "node")).drop("root")


def _find_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component `root` of every node connected to a node with a smaller id."""
    members = stage(_bucket_members(nodes, similarity), "bucket-members")
    texts = stage(
        _join_node_texts(docs, nodes.join(members, "node", "semi")), "candidate-texts"
    )
    is_oversized = F.col("bucket_load") > similarity.tile_nodes
    chunk = _chunk(F.ceil(F.col("bucket_load") / similarity.tile_nodes))
    chunks = members.withColumns(
        {
            "tile": F.xxhash64("bucket", chunk),
            "class": F.col("node"),
            "side": F.lit(0),
            "band": F.when(is_oversized, 0).otherwise(F.col("band")),
        }
    )
    roots = connected_components(_links(texts, chunks, similarity))
    if members.filter(is_oversized).isEmpty():
        return roots
    oversized_buckets = stage(
        _with_cluster(members.filter(is_oversized), roots), "crowded-buckets"
    )
    cross_edges = _links(
        texts, _build_cross_cluster_tiles(oversized_buckets, similarity), similarity
    )
    return connected_components(roots.union(cross_edges))


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a row per node and band in a shared bucket. Only these rows shuffle a signature."""
    band_bytes = 2 * similarity.band_slots
    band = F.explode(F.sequence(F.lit(0), F.lit(similarity.n_bands - 1))).alias("band")
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = nodes.filter("signature IS NOT NULL").select("*", band)
    banded = banded.select("node", "band", "load", bucket.alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").agg(
        F.sum("load").alias("bucket_load"), F.count("*").alias("n")
    )
    shared_buckets = stage(bucket_sizes.filter("n > 1").drop("n"), "shared-buckets")
    return banded.join(shared_buckets, "bucket").join(
        nodes.select("node", "signature"), "node"
    )


def _chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), n_chunks)


def _build_cross_cluster_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles covering every node pair in a bucket, except pairs within its largest cluster."""
    cluster_loads = members.groupBy("bucket", "class").agg(F.sum("load").alias("load"))
    layout = cluster_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "class"))["class"].alias("largest"),
        F.ceil(F.max("load") / similarity.tile_nodes).alias("n_major"),
        F.ceil((F.sum("load") - F.max("load")) / similarity.tile_nodes).alias(
            "n_minor"
        ),
    )
    n_major = F.col("n_major")
    n_minor = F.col("n_minor")
    other_chunk = F.col("other")
    in_largest = F.col("class") == F.col("largest")
    chunk = F.when(in_largest, n_minor + _chunk(n_major)).otherwise(_chunk(n_minor))
    n_tiles = F.when(in_largest, n_minor).otherwise(n_minor + n_major)
    joined = members.join(stage(layout.filter(n_minor > 0), "bucket-layout"), "bucket")
    return joined.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    ).withColumns(
        {
            "tile": F.xxhash64(
                "bucket", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
            ),
            "side": F.signum(chunk - other_chunk).cast("int"),
        }
    )


def _join_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up each node's text. The join key includes its first doc_id to avoid duplicate skew."""
    first_copies = nodes.withColumnRenamed("first_id", "doc_id")
    node_keys = first_copies.select("node", _row_key(F.col("digest")))
    texts = docs.select(_row_key(_digest()), sanitised_text().alias("text"))
    joined = texts.join(node_keys.hint("shuffle_hash"), "row_key")
    return joined.dropDuplicates(["row_key"]).select("node", "text")


def _links(
    texts: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges that connect all similar nodes within each tile."""
    candidates = map_groups(
        tiles.select(*_TILE_COLUMNS),
        ["tile"],
        ["node"],
        "tile long, node long, class long, side int, band int, signature binary",
        partial(_filter_candidates, similarity=similarity),
    )
    candidates = stage(candidates, "screened-tiles")
    if candidates.isEmpty():
        return candidates.select("node", F.col("node").alias("root"))
    return map_groups(
        texts.join(candidates.hint("shuffle_hash"), "node").select(
            *_TILE_COLUMNS, "text"
        ),
        ["tile"],
        ["node"],
        "node long, root long",
        partial(_verify_candidates, similarity=similarity),
    )


def _find_candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (later, earlier) row indices of pairs with sufficiently similar signatures.

    A pair that also matches in an earlier band is handled by that band. When a tile holds two
    chunks, distinguished by `side`, only cross-chunk pairs are considered.
    """
    tile, clusters, side, band = columns_to_numpy(
        tiles, "tile", "class", "side", "band"
    )
    signatures = (
        utf8_bytes(tiles["signature"])[0].view(np.uint16).reshape(len(tiles), -1)
    )
    tile_offsets = run_offsets(tile)
    n_earlier = concat_ranges(0, np.diff(tile_offsets))
    rows, candidates = np.arange(len(tiles)), []
    for batch in slice_by_size(n_earlier, _PAIR_BATCH_SIZE):
        later = np.repeat(rows[batch], n_earlier[batch])
        earlier = concat_ranges(rows[batch] - n_earlier[batch], n_earlier[batch])
        is_eligible = (clusters[later] != clusters[earlier]) & (
            side[later] + side[earlier] == 0
        )
        pairs = np.stack([later, earlier])[:, is_eligible]
        matches = signatures[pairs[0]] == signatures[pairs[1]]
        is_candidate = matches.sum(1, dtype=np.int16) >= similarity.min_agreement
        pairs = pairs[:, is_candidate]
        matches = matches[is_candidate]
        first_band = (
            matches.reshape(-1, similarity.n_bands, similarity.band_slots)
            .all(2)
            .argmax(1)
        )
        candidates.append(pairs[:, first_band >= band[pairs[0]]])
    return tuple(np.concatenate(candidates, axis=1))


def _filter_candidates(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    yield tiles.take(np.union1d(*_find_candidate_pairs(tiles, similarity)))


def _verify_candidates(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Merge the clusters of similar rows, skipping pairs already in the same cluster."""
    later, earlier = _find_candidate_pairs(tiles, similarity)
    shingles = build_weighted_shingles(tiles["text"], similarity.shingle_words)
    threshold = similarity.threshold - _FLOAT_TOLERANCE
    cluster_ids, row_cluster = np.unique(tiles["class"].to_numpy(), return_inverse=True)
    roots = np.arange(len(cluster_ids))
    offsets = run_offsets(later).tolist()
    for start, end in zip(offsets, offsets[1:]):
        row = later[start]
        pending = earlier[start:end]
        batch_size = 2
        while len(
            pending := pending[roots[row_cluster[pending]] != roots[row_cluster[row]]]
        ):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            for candidate in batch[
                similarity_upper_bounds(shingles, row, batch) >= threshold
            ]:
                low, high = sorted(roots[row_cluster[[row, candidate]]])
                if (
                    low != high
                    and probability_jaccard(shingles, row, candidate) >= threshold
                ):
                    roots[roots == high] = low
    merged = np.flatnonzero(roots != np.arange(len(cluster_ids)))
    yield {"node": cluster_ids[merged], "root": cluster_ids[roots[merged]]}
