"""Test source mixture targets, sampling and curriculum ordering."""

import random
from collections import Counter

import pytest

from tallyard.llm.mixing import (
    build_curriculum,
    source_sizes,
    with_sequence_numbers,
    with_targets,
)
from tallyard.storage.workspace import stage
from tests.llm.corpora import with_conflicting_columns

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
SETTINGS_SCHEMA = "name string, weight int, schedule array<double>"
FLAT_SCHEDULE = [1.0, 1.0]


def plan_mixture(doc_sizes_df, settings, total_share, max_epochs):
    rows = [(source, *setting) for source, setting in settings.items()]
    settings_df = doc_sizes_df.sparkSession.createDataFrame(rows, SETTINGS_SCHEMA)
    sources_df = source_sizes(doc_sizes_df)
    weighted_df = sources_df.join(
        settings_df, sources_df.source.eqNullSafe(settings_df["name"])
    )
    return with_targets(weighted_df, total_share, max_epochs)


@pytest.mark.parametrize(
    ("total_share", "expected"),
    [
        (0.05, [10, 4, 2, 2, 0, 0]),
        (1.5, [20, 100, 200, 220, 0, 0]),
        (9, [20, 100, 200, 380, 0, 0]),
    ],
)
def test_excess_budget_of_capped_sources_is_redistributed(spark, total_share, expected):
    names = ["a", "b", "c", None, "empty", "unwanted"]
    rows = zip(names, [10, 50, 100, 190, 0, 10], [5, 2, 1, 1, 5, 0])
    sources_df = spark.createDataFrame(
        list(rows), "source string, source_size long, weight int"
    )
    targets = dict(
        with_targets(sources_df, total_share, 2).select("source", "target").collect()
    )
    assert [targets[row.source] for row in sources_df.collect()] == pytest.approx(
        expected
    )


def test_samples_meet_targets_and_follow_schedules(spark):
    rng = random.Random(0)
    rows = [
        (n, ["rises", "dips", None][n % 3], rng.randint(1, 30)) for n in range(1500)
    ]
    rows += [
        rows[0],
        (None, None, 7),
        (2000, "rises", 0),
        (2001, "dips", None),
        (2002, "other", 5),
    ]
    doc_sizes_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOC_SIZE_SCHEMA), "offset", "position"
    )
    settings = {
        "rises": (4, [0.0, 1.0]),
        "dips": (1, [1.0, 0.0, 0.0, 1.0]),
        None: (2, FLAT_SCHEDULE),
    }
    plan = plan_mixture(doc_sizes_df, settings, 1.4, 2)
    samples = build_curriculum(doc_sizes_df, plan).collect()
    assert samples == build_curriculum(doc_sizes_df.repartition(5), plan).collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    assert all(
        0 < sample.taken <= sample.size and sample.offset == "mine"
        for sample in samples
    )
    sample_counts = Counter(sample.doc_id for sample in samples)
    assert sample_counts.pop(0) == 4 and max(sample_counts.values()) == 2
    assert not sample_counts.keys() & {2000, 2001, 2002}

    def get_cumulative_size(source, position):
        return sum(
            sample.taken
            for sample in samples
            if sample.source == source and sample.position <= position
        )

    shares = {"rises": [1 / 9, 4 / 9], "dips": [1 / 2, 1 / 2], None: [1 / 3, 2 / 3]}
    for source, target in plan.select("source", "target").collect():
        assert get_cumulative_size(source, 1) == pytest.approx(target, abs=0.5)
        cumulative_sizes = [
            get_cumulative_size(source, position) for position in (1 / 3, 2 / 3)
        ]
        assert cumulative_sizes == pytest.approx(
            [share * target for share in shares[source]], abs=16
        )


def test_all_zero_schedule_is_rejected(spark):
    doc_sizes_df = spark.createDataFrame([(1, "a", 5)], DOC_SIZE_SCHEMA)
    with pytest.raises(Exception, match="A schedule needs"):
        build_curriculum(
            doc_sizes_df, plan_mixture(doc_sizes_df, {"a": (1, [0.0, 0.0])}, 1, 1)
        )


def test_sequence_numbers_restore_row_order_of_staged_table(spark):
    payload_expr = "repeat(md5(string(id)), int(id / 50)) AS piece"
    df = spark.range(0, 3000, numPartitions=12).selectExpr("id", payload_expr)
    result = (
        with_sequence_numbers(stage(df, "sorted")).select("id", "sequence_no").collect()
    )
    assert sorted(result) == [(n, n) for n in range(3000)]
