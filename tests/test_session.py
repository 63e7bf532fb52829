"""Tests for session settings and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from millrace import scratch
from millrace.plans import orders, orders_sql
from millrace.scratch import materialize, short_lived_results
from millrace.session import temporary_settings
from millrace.sizing import known_sizes
from tests.support import assert_matches_sql


def make_unconfigured_session() -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_short_lived_results_are_deleted_on_context_exit(spark):
    before_df = materialize(spark.range(3))
    with short_lived_results():
        scoped_df = materialize(spark.range(3))
    after_df = materialize(spark.range(3))
    files = [
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (before_df, scoped_df, after_df)
    ]
    assert [file.exists() for file in files] == [True, False, True]


def test_metrics_are_recomputed_when_observation_is_missing(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_reported", lambda observation: None)
    df, metrics = scratch.materialize_with_metrics(spark.range(3), top=F.max("id"))
    assert (known_sizes[df].rows, metrics) == (3, {"top": 2})


def test_temporary_settings_are_restored_after_exception(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.millrace.rowsPerTask"]
    with pytest.raises(KeyError), temporary_settings(
        spark, dict.fromkeys(config_keys, 3)
    ):
        raise KeyError
    assert [spark.conf.get(key, None) for key in config_keys] == ["8", None]


def test_delays_are_independent_of_session_time_zone_and_dst(spark, awkward_dir):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        delays_df = orders.order_feed_delays(spark, awkward_dir)
        assert_matches_sql(delays_df, orders_sql.ORDER_FEED_DELAYS, awkward_dir)
