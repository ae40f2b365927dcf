"""Shared checkpoint folder: read from the session, never invented locally."""

from __future__ import annotations

from ferry.session import RECOMMENDED_CONF, checkpoint_root


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_recommended_settings_split_skewed_joins_and_keep_the_ui_off():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
