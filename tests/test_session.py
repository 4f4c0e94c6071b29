"""Session helpers: the shared checkpoint folder and fresh output paths."""

from __future__ import annotations

from starledger.session import DEFAULT_CONF, fresh_path, shared_dir


def test_shared_dir_and_fresh_paths(spark):
    root = shared_dir(spark)
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_defaults_applied(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == DEFAULT_CONF["spark.sql.session.timeZone"]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
