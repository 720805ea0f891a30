"""Session settings and the shared working folder."""

from __future__ import annotations

from loglens.session import DEFAULT_CONF, checkpoint_root, work_path


def test_defaults_are_applied(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert "RocksDB" in DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"]


def test_work_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root.endswith("checkpoint")
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(f"{root}/loglens/x-") and b.startswith(f"{root}/loglens/x-")
