"""Mixing sources to target weights by capped water-filling, in built-in functions alone.

Sources share a budget of words by weight. One that would have to be read more than ``max_epochs``
times is clamped there, and the others share its excess by weight, until none is above. Every
document of a source is then repeated for each whole epoch. For the fraction of an epoch that is
left, documents are taken in a seeded order up to the point nearest the target, so a source misses
its target by at most half a document.

A null text has no words. A null source is a source of its own. A source without a positive, finite
weight, or without words, gives nothing. If all sources are clamped, the mix falls short of its
budget. Rows that share a ``doc_id``, or have none, all count and are drawn together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.llm.frames import (
    materialize_lookup,
    with_running_total,
    unique_column_name,
    materialize,
)
from slottrace.operators.statistics import with_global_row_number

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``repetitions``.

    ``weights`` has ``source`` and ``weight``; the weights of a repeated source add up. The budget
    is ``budget_share`` of all words. Only sizes are shuffled, and the texts stay where they are.
    """
    name = unique_column_name(documents, "mix")
    planned = _with_plan(documents, name, weights, budget_share, max_epochs, seed)
    fields = {
        field: F.col(name)[field] for field in ("source_size", "target", "repetitions")
    }
    return planned.withColumns({"size": _word_count(), **fields}).drop(name)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as :func:`plan_mix` repeats it."""
    name = unique_column_name(documents, "mix")
    planned = _with_plan(documents, name, weights, budget_share, max_epochs, seed)
    repeats = F.array_repeat(F.lit(0), F.col(name)["repetitions"])
    return planned.withColumn(name, F.explode(repeats)).drop(name)


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Weights that run through ``pattern`` over the sources by code point, null last."""
    sources = documents.select("source").distinct()
    ranked = with_global_row_number(sources, [F.col("source").asc_nulls_last()], "rank")
    turn = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in pattern])[turn].alias("weight")
    )


def water_fill(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add the ``target`` of each row of a written table with ``source_size`` and ``weight``."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, clamped_before = 0.0, -1
    while True:
        clamped = cap <= weight * level
        state = sources.agg(
            (F.sum("source_size") * float(budget_share)).alias("budget"),
            F.count_if(clamped).alias("clamped"),
            F.sum(F.when(clamped, cap).otherwise(0)).alias("given"),
            F.sum(F.when(~clamped, weight)).alias("free_weight"),
        ).first()
        if state.clamped == clamped_before or not state.free_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (state.budget - state.given) / state.free_weight)
        clamped_before = state.clamped


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _with_plan(
    documents: DataFrame,
    name: str,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Add the struct ``name`` of ``source_size``, ``target`` and ``repetitions``."""
    if budget_share < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "the budget cannot be negative, and max_epochs is a whole number from 1"
        )
    draw = F.xxhash64(F.lit(seed), "doc_id")
    # In an array, a null source is equal to itself.
    origin = F.array(F.col("source").cast("string"))
    draws = materialize(
        documents.groupBy(origin.alias("origin"), draw.alias("draw")).agg(
            F.sum(_word_count()).alias("size")
        )
    )
    weight = F.col("weight").cast("double")
    weighed = (
        weights.where((weight > 0) & (weight < math.inf))
        .groupBy(origin.alias("origin"))
        .agg(F.sum(weight).alias("weight"))
    )
    sizes = draws.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(sizes.join(weighed, "origin", "left").fillna({"weight": 0.0}))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = water_fill(sources, budget_share, max_epochs).withColumn("epochs", epochs)

    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    last_draws = (
        with_running_total(draws, "origin", "draw", "size")
        .join(materialize_lookup(targets), "origin")
        .where(F.col("before") + F.col("size") / 2 < rest)
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )
    plans = targets.join(last_draws, "origin", "left").select(F.struct("*").alias(name))
    plan = F.col(name)
    once_more = F.when(draw <= plan["last_draw"], 1).otherwise(0)
    outcome = F.struct(
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["epochs"] + once_more).cast("int").alias("repetitions"),
    )
    return documents.join(
        materialize_lookup(plans), origin == plan["origin"]
    ).withColumn(name, outcome)
