"""Tests for change from baseline (against hand-calculated results) and the data mart refresh."""

from datetime import date

import pytest

from millrace.jobs.measurements import open_mart, refresh_mart
from millrace.operators.measurements.baselines import compute_change_from_baseline
from millrace.sources.tables import read_tables, table_path
from tests.awkward import DM_MEASUREMENTS, timestamp_from_offset
from tests.support import Stopped, make_df, collect_rows, stopping_at

CONCEPT_NAMES = [
    "Body weight",
    "Body height",
    "Body weight Measured",
    "Ideal body weight",
]

# (person ID, index into CONCEPT_NAMES, value, month, day); all dates are in 2024.
READINGS = [
    *[(1, 0, 80.0, 1, 31), (1, 0, 82.0, 2, 1), (1, 0, 82.0, 2, 1), (1, 0, 80.0, 2, 10)],
    *[(1, 0, 0.0, 2, 15), (1, 0, 78.5, 3, 1), (1, 1, 180.0, 1, 1), (1, 1, 179.0, 1, 8)],
    *[(2, 0, 60.0, 1, 10), (2, 0, 61.0, 1, 10)],
    (3, 0, 70.0, 1, 5),
    *[(4, 0, None, 1, 1), (4, 0, 90.0, 1, 2), (4, 0, 91.0, 1, 3)],
    *[(5, 0, 50.0, 1, 10), (5, 2, 49.0, 1, 5), (5, 3, 55.0, 1, 12)],
    *[(6, 0, 0.0, 1, 1), (6, 0, 65.0, 1, 4)],
]


@pytest.fixture
def tables(spark):
    rows = [
        (person_id, concept_id, value, date(2024, *month_day))
        for person_id, concept_id, value, *month_day in READINGS
    ]
    return (
        make_df(
            spark,
            "dm_measurements",
            [(p, CONCEPT_NAMES[concept_id], *rest) for p, concept_id, *rest in rows],
        ),
        make_df(
            spark,
            "measurement",
            [(n, *row, timestamp_from_offset(0)) for n, row in enumerate(rows)],
        ),
        make_df(spark, "concept", enumerate(CONCEPT_NAMES)),
    )


@pytest.mark.usefixtures("any_scale")
def test_changes_from_baseline(tables):
    assert collect_rows(compute_change_from_baseline(*tables)) == [
        (1, -1.5, 30),
        (1, 2.0, 1),
        (2, -1.0, 0),
        (2, 1.0, 0),
        (5, -1.0, -5),
        (5, 5.0, 2),
        (6, 65.0, 3),
    ]


def test_concept_filters_are_configurable(tables):
    assert collect_rows(
        compute_change_from_baseline(*tables, "BODY HEIGHT", "HEIGH")
    ) == [(1, -1.0, 7)]
    assert collect_rows(compute_change_from_baseline(*tables, phrase="body%")) == []


def test_numeric_date_mode_subtracts_dates_as_integers(tables):
    result_df = compute_change_from_baseline(*tables, date_mode="numeric")
    assert collect_rows(result_df)[:2] == [(1, -1.5, 170), (1, 2.0, 70)]
    with pytest.raises(ValueError, match="date mode"):
        compute_change_from_baseline(*tables, date_mode="lunar")


def test_refresh_mart_is_idempotent_after_interruption(spark, awkward_dir, tmp_path):
    mart = open_mart(spark, tmp_path / "mart")
    mart.start_from(table_path(awkward_dir, "dm_measurements"))
    source_dfs = read_tables(spark, awkward_dir, "measurement", "concept")
    with stopping_at("mart"), pytest.raises(Stopped):
        refresh_mart(mart, *source_dfs)
    appended_count = refresh_mart(mart.reopen(), *source_dfs).count()
    assert appended_count > 0 and refresh_mart(mart.reopen(), *source_dfs).isEmpty()
    assert mart.reopen().read().count() == len(DM_MEASUREMENTS) + appended_count
