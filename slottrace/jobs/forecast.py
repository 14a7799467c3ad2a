"""Train, backtest and save the booking forecast model, and score the coming week."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from slottrace.models.forecast import (
    BookingModel,
    evaluate_forecast,
    build_weekly_examples,
)
from slottrace.operators.sightings import Sightings
from slottrace.sources.stored import StoredTable
from slottrace.workspace import materialize

log = logging.getLogger(__name__)


def backtest_forecast(master: DataFrame, model_folder: str) -> DataFrame:
    """Train on the data available a week before the latest scrape, and score the held-out week.

    Saves the model and its ``errors`` table in ``model_folder``. Returns the predictions with the
    actual outcomes.
    """
    examples = materialize(build_weekly_examples(Sightings.from_master(master)))
    train_examples = examples.where("week > 1")
    predictions = (
        BookingModel.fit(train_examples)
        .save(model_folder)
        .score(examples.where("week = 1"))
    )
    errors_table = StoredTable(master.sparkSession, f"{model_folder}/errors")
    metrics = errors_table.replace(
        evaluate_forecast(predictions, train_examples)
    ).first()
    log.info(
        "over %d slots the mean squared error is %s; the baseline's is %s", *metrics
    )
    return predictions


def forecast_coming_week(master: DataFrame, model_folder: str) -> DataFrame:
    """Use a saved model to score the slots in the week after the latest scrape."""
    examples = build_weekly_examples(Sightings.from_master(master)).where("week = 0")
    return (
        BookingModel.load(master.sparkSession, model_folder)
        .score(examples)
        .drop("booked")
    )
