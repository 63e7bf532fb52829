"""Streaming jobs that track body weight baselines and changes."""

from pyspark.sql import DataFrame

from millrace.operators.measurements.baselines import (
    get_baseline_values,
    compute_change_from_stored_baselines,
)
from millrace.operators.measurements.series import (
    get_baseline_and_latest,
    get_weight_readings,
)
from millrace.scratch import materialize
from millrace.sources.stored_table import ChangeId, StoredTable
from millrace.streaming.runner import StreamJob


def weight_baselines(
    measurements: DataFrame, concept: DataFrame, location: str
) -> StreamJob:
    """Maintain each person's baseline and latest weight in ``baselines``.

    A late-arriving row with an earlier date can replace the baseline.
    """
    schema = (
        "person_id bigint, baseline_date date, baseline_weight double, "
        "latest_date date, latest_weight double, weight_change double"
    )
    table = StoredTable(
        concept.sparkSession, f"{location}/baselines", schema, ["person_id"]
    )
    summary_df = get_baseline_and_latest(get_weight_readings(measurements, concept))
    return StreamJob.upserting(summary_df, table, location)


def weight_changes(
    measurements: DataFrame, mart: DataFrame, concept: DataFrame, location: str
) -> StreamJob:
    """Append weight changes from the data mart's baselines to ``changes``, skipping duplicates."""
    table = StoredTable(
        mart.sparkSession,
        f"{location}/changes",
        "person_id bigint, weight_change double, days_between bigint",
        ["person_id", "weight_change", "days_between"],
    )
    baselines = materialize(get_baseline_values(mart))

    def process_batch(batch_df: DataFrame, _: ChangeId) -> None:
        table.append_missing(
            compute_change_from_stored_baselines(baselines, batch_df, concept)
        )

    return StreamJob(measurements, process_batch, table, location)
