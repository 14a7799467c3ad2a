"""Decompose booking rates into center, weekday and hour factors."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slottrace.functions.columns import array_literal, evaluate_once
from slottrace.functions.times import iso_weekday, to_local
from slottrace.schemas import BOOKED
from slottrace.workspace import materialize

log = logging.getLogger(__name__)

# Convergence tolerances for expected versus observed bookings, checked for every weekday and hour.
RELATIVE_TOLERANCE = 0.004
ABSOLUTE_TOLERANCE = 0.04
MAX_PASSES = 100

# The factors shared by all centers are stored in one vector: weekday terms, then hour terms.
_WEEKDAYS, _HOURS = 7, 24
_TERMS = _WEEKDAYS + _HOURS


def fit_rate_factors(final_statuses: DataFrame) -> DataFrame:
    """Fit ``booked = slots * center_factor * weekday_factor * hour_factor`` to final statuses.

    Fits a Poisson model with Newton's method. Center factors are derived in Spark from the 31
    shared factors, so each iteration collects only aggregates over those terms to the driver.
    """
    center_weeks = materialize(_aggregate_center_weeks(final_statuses))
    shared_factors = np.ones(_TERMS)
    for iteration in range(1, MAX_PASSES + 1):
        centers = _with_factors(center_weeks, shared_factors)
        expected, booked = _week_totals(_explode_cells(centers))
        residuals = _sum_per_term(booked - expected)
        tolerance = np.maximum(
            RELATIVE_TOLERANCE * _sum_per_term(booked), ABSOLUTE_TOLERANCE
        )
        if np.all(np.abs(residuals) <= tolerance):
            log.info("the rate factors converged in %d passes", iteration)
            return _explode_cells(centers)
        step = _damped_newton_step(_compute_hessian(expected, centers), residuals)
        shared_factors = np.where(
            _sum_per_term(booked) > 0, shared_factors * np.exp(step), 0.0
        )
    raise RuntimeError(f"the rate factors did not converge in {MAX_PASSES} passes")


def _aggregate_center_weeks(final_statuses: DataFrame) -> DataFrame:
    """Return one row per center, with counts in up to 168 weekday-hour ``cells``."""
    local_time = to_local("appointment")
    is_booked = F.col("final_status") == BOOKED
    return (
        final_statuses.groupBy(
            "id",
            iso_weekday(local_time).alias("weekday"),
            F.hour(local_time).alias("hour"),
        )
        .agg(F.count("*").alias("slots"), F.count_if(is_booked).alias("booked"))
        .groupBy("id")
        .agg(
            F.sum("booked").alias("center_booked"),
            F.collect_list(F.struct("weekday", "hour", "slots", "booked")).alias(
                "cells"
            ),
        )
    )


def _with_factors(center_weeks: DataFrame, shared_factors: np.ndarray) -> DataFrame:
    factors = array_literal(shared_factors.tolist(), "double")

    def with_shared_factors(cell: Column) -> Column:
        with_weekday = cell.withField("weekday_factor", factors[cell.weekday - 1])
        return with_weekday.withField("hour_factor", factors[cell.hour + _WEEKDAYS])

    center_factor = F.coalesce(
        F.try_divide("center_booked", _exposure(F.col("cells"))), F.lit(0.0)
    )
    return center_weeks.withColumn(
        "cells", F.transform("cells", with_shared_factors)
    ).withColumn("center_factor", evaluate_once(center_factor))


def _exposure(cells: Column) -> Column:
    """Return the expected bookings for ``cells``, assuming a center factor of 1."""
    weighted = F.transform(
        cells, lambda cell: cell.slots * cell.weekday_factor * cell.hour_factor
    )
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def _explode_cells(centers: DataFrame) -> DataFrame:
    factor_columns = ["center_factor", "weekday_factor", "hour_factor"]
    expected = F.expr(
        "slots * center_factor * weekday_factor * hour_factor AS expected"
    )
    cells = centers.select("id", "center_factor", F.inline("cells"))
    return cells.select(
        "id", "weekday", "hour", "slots", "booked", *factor_columns, expected
    )


def _week_totals(cells: DataFrame) -> np.ndarray:
    """Collect total expected and observed bookings by weekday and hour."""
    totals = np.zeros((2, _WEEKDAYS, _HOURS))
    totals_df = cells.groupBy("weekday", "hour").sum("expected", "booked")
    for weekday, hour, *sums in totals_df.collect():
        totals[:, weekday - 1, hour] = sums
    return totals


def _sum_per_term(week_totals: np.ndarray) -> np.ndarray:
    return np.concatenate([week_totals.sum(axis=1), week_totals.sum(axis=0)])


def _compute_hessian(expected: np.ndarray, centers: DataFrame) -> np.ndarray:
    """Differentiate each term's expected bookings with respect to the log of each shared factor."""
    hessian = np.diag(_sum_per_term(expected))
    hessian[:_WEEKDAYS, _WEEKDAYS:], hessian[_WEEKDAYS:, :_WEEKDAYS] = (
        expected,
        expected.T,
    )

    def compute_term_share(term: Column) -> Column:
        cells = F.filter(
            "cells", lambda cell: term.isin(cell.weekday - 1, cell.hour + _WEEKDAYS)
        )
        return _exposure(cells) * F.col("center_factor") / F.col("center_booked")

    # Center factors are refitted to preserve each center's total, which partly offsets any change.
    corrections = (
        centers.where("center_booked > 0")
        .withColumn(
            "shares",
            F.transform(F.sequence(F.lit(0), F.lit(_TERMS - 1)), compute_term_share),
        )
        .selectExpr(
            "posexplode(flatten(transform(shares, x -> transform(shares, y -> x * y))))",
            "center_booked",
        )
        .groupBy("pos")
        .agg(F.expr("sum(col * center_booked)"))
    )
    for flat_index, correction in corrections.collect():
        hessian.flat[flat_index] -= correction
    return hessian


def _damped_newton_step(hessian: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Compute the Newton step, damping large steps so that every iteration improves the fit."""
    step = np.linalg.lstsq(hessian, residuals, rcond=1e-12)[0]
    step_range = np.ptp(step[:_WEEKDAYS]) + np.ptp(step[_WEEKDAYS:])
    return step * np.log1p(step_range) / step_range
