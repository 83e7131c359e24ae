"""Quality filtering with a short-circuit rule cascade, ordered by selectivity and cost.

Each rule is profiled on a sample for run time and rejections. The cascade starts with the rule that
rejects the most documents per second, then repeats that choice for the remaining documents. Each
rule runs only on documents that passed the earlier ones. Order affects cost, never what is kept.
"""

import time
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import slice_by_size
from tallyard.llm.batches import BLOCK_SIZE, Columns, map_batches, with_computed_columns
from tallyard.llm.corpus import sanitised_text
from tallyard.llm.quality_rules import (
    METRICS,
    RULES,
    Rule,
    fails_base_filter,
    compute_metrics,
)

MAX_RULES = 63


class CascadeStep(NamedTuple):
    """A rule, its cost in seconds per document, and the fraction of its input that it rejects."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Order the rules by profiling them on the executors with about `sample_size` documents."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"A cascade has at most {MAX_RULES} rules.")

    def profile_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_SIZE
        ):
            metrics = compute_metrics(batch["text"][block])
            if len(candidates := metrics.filter(~fails_base_filter(metrics))):
                yield _profile_rules(rules, candidates)

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = docs.sample(fraction=fraction, seed=seed).select(
        sanitised_text().alias("text")
    )
    profiles = map_batches(
        sample, "rejections long, seconds array<double>", profile_batch
    )
    seconds = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    mask_stats = profiles.groupBy("rejections").agg(F.count("*"), seconds).collect()
    mask_counts = {mask: count for mask, count, _ in mask_stats}
    total_seconds = sum(
        (np.array(elapsed) for _, _, elapsed in mask_stats), np.zeros(len(rules))
    )
    return order_rules(
        rules, total_seconds / max(sum(mask_counts.values()), 1), mask_counts
    )


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], mask_counts: Mapping[int, int]
) -> list[CascadeStep]:
    """Order rules greedily. `mask_counts` maps each bitmask of rejecting rules to a document count.

    Rules that reject no additional documents come last, cheapest first.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_docs = max(sum(mask_counts.values()), 1)
        n_rejected = {
            r: sum(n for mask, n in mask_counts.items() if mask >> r & 1)
            for r in remaining
        }
        best = max(
            remaining, key=lambda r: (n_rejected[r] / max(costs[r], 1e-12), -costs[r])
        )
        steps.append(
            CascadeStep(rules[best], float(costs[best]), n_rejected[best] / n_docs)
        )
        mask_counts = {
            mask: n for mask, n in mask_counts.items() if not mask >> best & 1
        }
        remaining.remove(best)
    return steps


def apply_cascade(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Add the `METRICS` columns, `base_failed`, `kept` and `rejected_by` (first rejecting rule).

    Null or empty text has no words, so it fails the base filter and skips all rules. Long texts
    are not truncated. Rows are processed independently, so null ids and duplicate rows pass
    through; empty input returns no rows. If several rules would reject a text, `rejected_by`
    depends on the timing-based rule order; no other column does.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        metrics = compute_metrics(texts)
        base_failed = fails_base_filter(metrics)
        is_kept = ~base_failed
        rejected_by = np.full(len(texts), None)
        remaining = metrics.filter(is_kept)
        for rule, _, _ in cascade:
            if len(remaining) and (is_rejected := rule.rejects(remaining)).any():
                rejected_indices = np.flatnonzero(is_kept)[is_rejected]
                is_kept[rejected_indices], rejected_by[rejected_indices] = (
                    False,
                    rule.name,
                )
                remaining = remaining.filter(~is_rejected)
        results = {
            "base_failed": base_failed,
            "kept": is_kept,
            "rejected_by": rejected_by,
        }
        return {name: metrics[name] for name in METRICS} | results

    metric_fields = ", ".join(f"{name} long" for name in METRICS)
    schema = f"{metric_fields}, base_failed boolean, kept boolean, rejected_by string"
    return with_computed_columns(docs, schema, evaluate_batch)


def _profile_rules(rules: Sequence[Rule], docs: pa.RecordBatch) -> Columns:
    """Return each document's bitmask of rejecting rules and each rule's mean time per document."""
    rejection_masks = np.zeros(len(docs), np.int64)
    seconds = []
    for i, rule in enumerate(rules):
        # Warm up to exclude one-time costs, such as compiling a regex or filling a lookup table.
        rule.rejects(docs[:1])
        start_time = time.thread_time()
        is_rejected = rule.rejects(docs)
        seconds.append((time.thread_time() - start_time) / len(docs))
        rejection_masks |= is_rejected.astype(np.int64) << i
    return {"rejections": rejection_masks, "seconds": [seconds] * len(docs)}
