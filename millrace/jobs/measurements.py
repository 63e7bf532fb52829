"""Jobs that refresh the measurement mart and train the weight forecast."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.measurements.mart import find_missing_readings
from millrace.operators.measurements.models import (
    WeightForecast,
    evaluate_forecast,
    build_trajectories,
)
from millrace.scratch import materialize
from millrace.sources.folders import Folder
from millrace.sources.stored_table import StoredTable
from millrace.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def open_mart(spark: SparkSession, path: str) -> StoredTable:
    """Open the measurement mart at ``path``."""
    return StoredTable(spark, path, SCHEMAS["dm_measurements"])


def refresh_mart(
    mart: StoredTable, measurement: DataFrame, concept: DataFrame
) -> DataFrame:
    """Append the readings missing from the mart, and return them.

    Missing readings are found by comparing against the mart rather than a load-time watermark, so
    late-arriving readings are always loaded, and reruns and restarts don't create duplicates.
    """
    missing = materialize(find_missing_readings(mart.read(), measurement, concept))
    mart.append(missing)
    return missing


def train_forecast(weights: DataFrame, output: str) -> DataFrame:
    """Fit the forecast on the training split, and score every person.

    Writes ``model.json`` and the held-out error, ``evaluation.json``, to a new folder.
    """
    trajectories = materialize(build_trajectories(weights))
    model = WeightForecast.fit(trajectories.filter("NOT held_out"))
    scored = model.predict(trajectories)
    evaluation = evaluate_forecast(scored).asDict()
    folder = Folder(weights.sparkSession, output)
    folder.publish_json("model.json", asdict(model))
    folder.publish_json("evaluation.json", evaluation)
    log.info("Weight forecast on held-out people: %s", evaluation)
    return scored


def load_forecast(spark: SparkSession, path: str) -> WeightForecast:
    """Load the model saved by ``train_forecast``."""
    return WeightForecast(**Folder(spark, path).read_json("model.json"))
