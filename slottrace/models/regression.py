"""Linear regression of time to booking on center features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slottrace.functions.columns import array_literal
from slottrace.operators.bookings import first_bookings
from slottrace.operators.demand import mean_hours_to_booking
from slottrace.operators.sightings import Sightings

CENTER_FEATURES = ["distance_km", "tests", "child"]

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-10


def build_center_features(
    master: DataFrame, sightings: Sightings, distances: DataFrame
) -> DataFrame:
    """Return features and ``mean_hours`` to booking for centers with coordinates and a booking."""
    test_counts = sightings.series().groupBy("id").agg(F.count("*").alias("tests"))
    pediatric_centers = (
        master.where("center_age_group = 'child'")
        .selectExpr("center_id AS id", "1 AS child")
        .distinct()
    )
    return (
        mean_hours_to_booking(first_bookings(sightings), ["id"])
        .join(distances.select("id", "distance_km"), "id")
        .join(test_counts, "id")
        .join(pediatric_centers, "id", "left")
        .fillna(0, ["child"])
    )


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Fit ordinary least squares and return one ``coefficient`` per ``term``, intercept included.

    Solves the normal equations from means and covariances computed in a single aggregation. All
    coefficients are null if there is no unique solution.
    """
    columns = [F.col(name).cast("double") for name in (*features, target)]
    row_count, means, covariances = df.select(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *(F.array(*(F.covar_pop(x, y) for y in columns)) for x in columns[:-1])
        ),
    ).first()
    terms = ["intercept", *features]
    solution = (
        _solve_normal_equations(np.array(means), np.array(covariances))
        if row_count >= len(terms)
        else None
    )
    coefficients = array_literal(solution or [None] * len(terms), "double")
    return df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.map_from_arrays(F.lit(terms), coefficients)).alias(
            "term", "coefficient"
        )
    )


def _solve_normal_equations(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    feature_cov = covariances[:, :-1]
    target_cov = covariances[:, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if not stddevs.all():
        return None
    correlations = feature_cov / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _MIN_EIGENVALUE:
        return None
    slopes = np.linalg.solve(correlations, target_cov / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
