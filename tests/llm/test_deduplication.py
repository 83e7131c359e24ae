"""Test the four deduplication methods against reference implementations."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyard.llm import near_dedup
from tallyard.llm.components import connected_components
from tallyard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyard.llm.line_dedup import remove_duplicate_lines
from tallyard.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyard.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import plain
from tests.llm.corpora import (
    generate_text,
    make_corpus_df,
    with_conflicting_columns,
    with_edge_case_rows,
)


def apply_random_edits(rng, tokens, n_edits, alphabet):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return tokens


def assert_doc_ids_preserved(result, rows):
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )


@pytest.mark.parametrize("digest", [F.xxhash64, lambda content: F.length(content) % 2])
def test_exact_dedup_groups_by_content_despite_hash_collisions(spark, digest):
    long_text = "Long " * 200_000
    texts = [
        "Same",
        "sAME",
        "É",
        "é",
        "k",
        "K",
        long_text,
        long_text.upper(),
        long_text + "!",
    ]
    rows = (
        with_edge_case_rows(texts + ["same", "other"] * 20)
        + [(None, "only without id")] * 2
    )
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows), "content", "salt", "kept"
    )
    result = find_exact_duplicates(docs, partitions_per_salt=1, digest=digest).collect()

    groups = {}
    for doc_id, text in rows:
        content = (text or "").encode().lower()
        groups.setdefault(hashlib.sha256(content).hexdigest(), []).append(doc_id)
    expected = []
    for sha, ids in groups.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected += [
            (member_id, ids[0], len(ids), rank == 0, sha)
            for rank, member_id in enumerate(ids)
        ]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_exact_dedup_keeps_highest_id_row_unchanged(spark):
    rows = [
        (1, "same"),
        (3, "Same"),
        (3, "Same"),
        (None, "SAME"),
        (None, "x"),
        (4, ""),
        (5, None),
    ]
    result = drop_exact_duplicates(
        with_conflicting_columns(make_corpus_df(spark, rows), "row_key")
    ).collect()
    assert Counter(result) == Counter(
        [(3, "Same", "mine"), (None, "x", "mine"), (5, None, "mine")]
    )


@pytest.mark.parametrize(("width", "bucket_windows"), [(100, 250_000), (31, 40)])
def test_substring_dedup_matches_reference(spark, width, bucket_windows):
    rng = random.Random(width)
    passages = [generate_text(rng, n, "cc") for n in (8, 15, 18, 25, 60)]
    texts = [
        " ".join(
            rng.choice([*passages, generate_text(rng, 12, "cc")]) for _ in range(5)
        )
        for _ in range(60)
    ]
    window_text = generate_text(rng, 40)[:width]
    long_text = generate_text(rng, 12_000)
    texts += [
        window_text[:-1],
        window_text[1:],
        window_text,
        window_text,
        long_text,
        long_text[5000:] + "." + long_text,
    ]
    texts += [
        "q" * width,
        "r" * (width + 1),
        "s" * 3000,
        "tic tac " * 90,
        "ic tac t" * 20,
    ]
    rows = with_edge_case_rows(texts)
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows), "content", "marks", "row", "KEPT"
    )
    result = remove_repeated_substrings(docs, width, bucket_windows).collect()

    expected = plain.deduplicate_bytes(rows, width)
    assert_doc_ids_preserved(result, rows)
    for row in result:
        assert (row.kept, list(map(tuple, row.removed_spans))) == expected[row.doc_id]
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(row.kept)
        )
        assert row.content == row.marks == row.row == "mine"


@pytest.mark.parametrize(("max_edits", "block_lines"), [(2, 2048), (1, 8)])
def test_line_dedup_removes_near_duplicates_of_earlier_lines(
    spark, max_edits, block_lines
):
    rng = random.Random(max_edits)
    originals = [generate_text(rng, n, "bb") for n in (1, 2, 3, 4, 6)]
    lines = [
        "".join(apply_random_edits(rng, line, 2 * max_edits, "aü "))
        for line in originals * 25
    ]
    users = rng.choices(range(10 ** (max_edits + 1)), k=40)
    lines += [f"Posted by user {user} today" for user in users] + ["", " "] * 5
    texts = ["\n".join(rng.choices(lines, k=6)) for _ in range(50)]
    rows = with_edge_case_rows(texts)
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows), "lines", "first", "n_near"
    )
    result = remove_duplicate_lines(docs, max_edits, 10, block_lines).collect()

    expected = plain.deduplicate_lines(rows, max_edits, 10)
    assert_doc_ids_preserved(result, rows)
    assert sum(row.n_near for row in result) > 15
    for row in result:
        assert (row.kept_text, row.n_exact, row.n_near) == expected[row.doc_id]
        assert row.n_lines == (row.text.count("\n") + 1 if row.text else 0)
        assert row.lines == row.first == "mine"


def test_line_dedup_compares_long_lines_without_truncation(spark):
    line = generate_text(random.Random(0), 4000)
    near_duplicate = f"X{line}Y"
    distinct_line = f"{line[:9000]}XYZ{line[9000:]}"
    result = remove_duplicate_lines(
        make_corpus_df(spark, enumerate([line, near_duplicate, distinct_line]))
    )
    assert [row.kept_text for row in sorted(result.collect())] == [
        line,
        "",
        distinct_line,
    ]


def make_near_duplicates():
    rng = random.Random(9)
    texts = []
    for n_words, n_copies in [(70, 36), (50, 3), (90, 4), (3, 2)]:
        words = generate_text(rng, n_words).split()
        texts += [
            " ".join(apply_random_edits(rng, words, 2, ["new", "word"]))
            for _ in range(n_copies)
        ]
    words = [f"w{i}" for i in range(24)]
    # The first two have a similarity of exactly 0.8; the third is linked only through the second.
    texts += [" ".join(words[:n]) for n in (24, 20, 17, 13)]
    return with_edge_case_rows([*texts, texts[0].upper() + "!", "!!", "??", "!!"])


@pytest.mark.parametrize("tile_nodes", [256, 3])
def test_near_duplicate_clusters_match_all_pairs_reference(spark, tile_nodes):
    rows = make_near_duplicates()
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows), "signature", "digest", "class_id"
    )
    result = find_near_duplicates(
        docs, SimilarityConfig(tile_nodes=tile_nodes)
    ).collect()

    expected = plain.cluster_near_duplicates(rows, 0.8)
    sizes = Counter(expected[doc_id] for doc_id, _ in rows)
    assert_doc_ids_preserved(result, rows)
    assert max(sizes.values()) > 20
    for doc_id, class_id, class_size, is_kept in result:
        assert class_id == expected[doc_id]
        assert (class_size, is_kept) == (sizes[class_id], doc_id == class_id)


def test_cross_chunk_pass_finds_links_missed_within_chunks(spark, monkeypatch):
    find_links, calls = near_dedup._links, []

    def skip_first_pass(texts, tiles, similarity):
        calls.append(tiles)
        return find_links(
            texts, tiles.limit(0) if len(calls) == 1 else tiles, similarity
        )

    monkeypatch.setattr(near_dedup, "_links", skip_first_pass)
    rows = make_near_duplicates()
    result = find_near_duplicates(
        make_corpus_df(spark, rows), SimilarityConfig(tile_nodes=1)
    )
    assert dict(
        result.select("doc_id", "class_id").collect()
    ) == plain.cluster_near_duplicates(rows, 0.8)


def test_near_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(random.Random(1), 60_000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, "a"),
        (7, "a"),
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, [*rows, (None, "b"), (8, None), (9, "")]), "row_key"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 7, None, 8]
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(2).sample(range(1, 60), 40)
    chains = [nodes[:25], nodes[25:]]
    edges = [
        sorted(edge, reverse=True) for chain in chains for edge in zip(chain, chain[1:])
    ]
    result = connected_components(
        spark.createDataFrame(edges * 2, "node long, root long")
    ).collect()
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node > min(chain)
    ]
    assert sorted(result) == sorted(expected)


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_duplicates,
        remove_repeated_substrings,
        remove_duplicate_lines,
        drop_near_duplicates,
    ],
)
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(make_corpus_df(spark, [])).collect() == []
