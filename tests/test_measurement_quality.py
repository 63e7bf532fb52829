"""Test data quality profiling on a table too large for one task. All readings are synthetic."""

import math
from datetime import date

import pytest

from millrace.plans import measurements, measurements_sql
from millrace.session import temporary_settings
from tests.awkward import timestamp_from_offset
from tests.support import (
    add_rows,
    assert_matches_sql,
    large_scale_settings,
    largest_task_share,
)

ROWS_PER_TASK = 200
SPECIAL_VALUES = [0.0, -0.0, None, math.nan, math.inf, -math.inf]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with temporary_settings(
        spark, large_scale_settings(ROWS_PER_TASK, edges_per_task=50)
    ):
        yield


def write_skewed_tables(output_dir, count: int) -> str:
    """Write skewed measurement data and return its directory.

    The data includes ``count`` distinct readings, ``count`` rows with different IDs for the
    same all-null reading, and ``count`` exact duplicates of one row.
    """
    day = date(2024, 1, 1)
    rows = [(n, n, n % 3, n / 2, day) for n in range(count)]
    rows += rows[::7]
    rows += [(count + n, None, None, None, None) for n in range(count)]
    rows += [(2 * count, 5, 2, 2.5, day)] * count
    rows += [(-1 - n, -1, 1, value, day) for n, value in enumerate(SPECIAL_VALUES * 5)]
    return add_rows(
        output_dir,
        measurement=[(*row, timestamp_from_offset(0)) for row in rows],
        concept=[(1, "Pulse")],
    )


@pytest.mark.parametrize("count", [1000, 3000])
def test_readings_per_task_stay_bounded_as_table_grows(spark, tmp_path, count):
    data_dir = write_skewed_tables(tmp_path, count)
    readings_df = measurements.measurement_distinct_readings(spark, data_dir)
    assert_matches_sql(
        readings_df, measurements_sql.MEASUREMENT_DISTINCT_READINGS, data_dir
    )
    assert largest_task_share(readings_df) * count < ROWS_PER_TASK


def test_partitioned_profile_does_not_double_count(spark, tmp_path):
    data_dir = write_skewed_tables(tmp_path, 1000)
    profile_df = measurements.measurement_quality_profile(spark, data_dir)
    assert_matches_sql(
        profile_df, measurements_sql.MEASUREMENT_QUALITY_PROFILE, data_dir
    )
