"""Session helpers: the shared folder comes from the session; every run gets its own folder."""

from millrace.session import DEFAULT_CONF, new_work_dir, shared_dir


def test_shared_folder_is_read_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")


def test_each_run_gets_a_fresh_folder(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and "/millrace/job/" in a


def test_defaults_keep_utc_and_adaptive_execution():
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
