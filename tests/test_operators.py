"""Tests for the generic operators against brute-force reference implementations."""

from random import Random

import numpy as np
import pytest

from tallyard.operators import lookups, periods
from tallyard.operators.lookups import lookup_join
from tallyard.operators.periods import with_rolling_mean, with_yearly_change
from tallyard.operators.ranking import with_position
from tallyard.operators.reshape import combine_single_rows
from tests.comparison import assert_same_rows

MANY_SMALL_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "11",
}


def test_yearly_change_uses_previous_available_year(spark):
    series_df = spark.createDataFrame(
        [
            ("a", 2020, 100),
            ("a", 2025, 110),
            ("a", 2026, 99),
            ("b", 2025, 0),
            ("b", 2026, 5),
        ],
        "name string, year int, measure_count bigint",
    )
    result_df = with_rolling_mean(with_yearly_change(series_df, ["name"]), ["name"])
    assert_same_rows(
        result_df.select("name", "year", "yoy_count", "yoy_pct", "avg_3yr").collect(),
        [
            ("a", 2020, None, None, None),
            ("a", 2025, 10, 10.0, None),
            ("a", 2026, -11, -10.0, 103.0),
            ("b", 2025, None, None, None),
            ("b", 2026, 5, None, None),
        ],
    )


@pytest.mark.parametrize("last_of_b", [2026, 2020])
def test_filters_to_latest_year_per_group(spark, last_of_b):
    values = f"('a', 2020), ('a', 2026), ('b', 2019), ('b', {last_of_b}), (NULL, 2026)"
    latest_df = periods.filter_to_latest_year(
        spark.sql(f"VALUES {values} AS t (name, year)"), per="name"
    )
    assert_same_rows(latest_df.collect(), [("a", 2026), ("b", last_of_b), (None, 2026)])


@pytest.mark.parametrize("few_rows", [lookups.MAX_FEW_ROWS, 1])
def test_positions_are_consecutive_across_partitions(
    spark, configured, monkeypatch, few_rows
):
    configured(MANY_SMALL_PARTITIONS)
    monkeypatch.setattr(lookups, "MAX_FEW_ROWS", few_rows)
    partition_expr = "nullif(least(id % 9, 3), 0) AS part"
    df = spark.range(3000).selectExpr("id", partition_expr, "hash(id) AS h")
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY part ORDER BY h, id)",
        "count(*) OVER (PARTITION BY part)",
    )
    assert_same_rows(
        with_position(df, ["h", "id"], ["part"]).collect(), expected_df.collect()
    )


def test_lookup_matches_null_keys(spark):
    df = spark.sql("VALUES (1, 'a'), (2, NULL), (3, 'z') AS t (id, key)")
    lookup_df = spark.sql("VALUES ('a', 10), (NULL, 20) AS t (key, found)")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]).collect(),
        [(1, "a", 10), (2, None, 20), (3, "z", None)],
    )


def test_combine_single_rows_returns_one_row_when_an_input_is_empty(spark):
    dfs = [spark.sql("SELECT 1 AS a"), spark.sql("SELECT 2 AS b").limit(0)]
    assert combine_single_rows(dfs).collect() == [(1, None)]


def proportional_fitting_index(cells, base_period):
    """Compute the index by iterative proportional fitting of unit and period totals."""
    index = {period: 1.0 for _, period, _ in cells}
    for _ in range(600):
        unit_levels = {
            unit: sum(v for u, _, v in cells if u == unit)
            / sum(index[p] for u, p, _ in cells if u == unit)
            for unit in {u for u, _, _ in cells}
        }
        index = {
            period: sum(v for _, p, v in cells if p == period)
            / sum(unit_levels[u] for u, p, _ in cells if p == period)
            for period in index
        }
    return {period: 100 * value / index[base_period] for period, value in index.items()}


def assert_converged(rows):
    points = np.array([[row.v.get(name, 0) for name in "abc"] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[range(len(rows)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98


def random_vectors(count):
    rng = Random(8)
    return [{name: rng.random() for name in rng.sample("abc", 2)} for _ in range(count)]


def test_few_rows_raises_instead_of_truncating(spark):
    assert len(lookups.few_rows(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 2"):
        lookups.few_rows(spark.range(3), 2)
