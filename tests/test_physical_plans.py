"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from millrace.plans import all_queries


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("orders_point_lookup", "EqualTo(order_id,12345)"),
        ("orders_customer_range_summary", "EqualTo(customer_id,42)"),
        ("orders_customer_range_summary", "LessThanOrEqual(order_date,2024-06-30)"),
        ("orders_parameterized_view", "GreaterThanOrEqual(order_date,2024-03-01)"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("weight_change_from_baseline", "loaded_at"),
        ("mean_by_key", "notes"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    assert unread not in plan_of(name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "weight_change_from_baseline",
        "orders_daily_status_grid",
        "word_count_sorted",
        "medline_parse_fields",
        "keyword_cooccurrence",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "Python", "Arrow") if node in plan
    ]


@pytest.mark.usefixtures("as_if_large")
def test_preview_avoids_shuffle_and_comparison_avoids_full_row_shuffle(plan_of):
    assert "Exchange" not in plan_of("orders_preview_update")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput (.*)", plan_of("orders_update_rollback")
    )
    assert exchange_inputs and not any(
        "notes" in columns for columns in exchange_inputs
    )
