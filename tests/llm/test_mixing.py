"""Test source targets against a reference implementation and check that the mix meets them."""

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from slottrace.llm import queries
from slottrace.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from tests.llm.support import get_physical_plan

ROW_SCHEMA = "doc_id long, text string, source string, mix string"


def assert_meets_targets(rows):
    """Assert that each source's target is correct and is met to within half its largest document.

    ``rows`` must have ``source``, ``size``, ``source_size``, ``target`` and ``repetitions``.
    """
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {
        source: sizes.total() * weights[source] / sum(weights.values())
        for source in sizes
    }
    while over_cap := [
        source for source in weights if targets[source] > 3 * sizes[source]
    ]:
        excess = sum(targets[source] - 3 * sizes[source] for source in over_cap)
        targets |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }
        for source, weight in weights.items():
            targets[source] += excess * weight / sum(weights.values())

    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(0 <= row.repetitions <= 3 for row in source_rows)
        sampled_size = sum(row.size * row.repetitions for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_redistributes_excess_from_capped_sources(spark):
    rng = Random(0)
    counts = {"B": 2, "a": 30, "hot": 600, "é": 55, "￿": 100, "😀": 40, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, "w\t" * rng.randrange(50), source, "clash")
        for i, source in enumerate(sources)
    ]
    rows += [
        rows[-1],
        (None, "a\xa0b c", "a", "clash"),
        (-1, "w " * 5000, "hot", "clash"),
    ]
    rows += [(-2, None, "😀😀", "clash"), (-3, " ", "😀😀", "clash")]
    documents_df = spark.createDataFrame(rows, ROW_SCHEMA)
    weights_df = assign_cyclic_weights(documents_df, [5, 2, 1])
    plan_rows = plan_mix(documents_df, weights_df).collect()
    assert len(plan_rows) == len(rows)
    assert all(row.size == len((row.text or "").encode().split()) for row in plan_rows)
    assert_meets_targets(plan_rows)

    mixed_rows = mix_sources(documents_df.repartition(3), weights_df).collect()
    assert Counter(map(tuple, mixed_rows)) == Counter(
        r[:4] for r in plan_rows for _ in range(r.repetitions)
    )


def test_epoch_cap_takes_precedence_over_budget(spark):
    documents_df = spark.createDataFrame(
        [(1, "a b", "x", None), (2, "c", "unweighted", None)], ROW_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [("x", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    plan_df = plan_mix(documents_df, weights_df, budget_share=10, max_epochs=2)
    actual = plan_df.select("doc_id", "target", "repetitions").collect()
    assert sorted(actual) == [(1, 4, 2), (2, 0, 0)]


def test_source_mix_query_meets_targets_without_python_udfs(spark, corpus):
    mix_df = queries.source_mix(spark, corpus)
    assert not any(
        keyword in get_physical_plan(mix_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = mix_df.join(
        spark.read.parquet(f"{corpus}/documents.parquet"), "doc_id"
    ).collect()
    assert all(row.taken == row.size * row.repetitions for row in rows)
    assert_meets_targets(rows)
