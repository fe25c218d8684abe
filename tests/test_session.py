"""The session defaults that the jobs rely on at scale."""

from reelsense.session import DEFAULT_CONF, run_dir, shared_dir


def test_defaults_cover_skew_state_and_ui():
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/"))
