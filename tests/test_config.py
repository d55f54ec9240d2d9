"""Work folders come from the session's checkpoint setting."""

from logweave import config


def test_checkpoint_root_reads_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert config.checkpoint_root(spark) == root
    a, b = config.work_dir(spark, "job"), config.work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/logweave/job-")


def test_recommended_settings_apply(spark):
    before = {k: spark.conf.get(k, None) for k in config.RECOMMENDED}
    try:
        config.apply_recommended(spark)
        assert all(spark.conf.get(k) == v for k, v in config.RECOMMENDED.items())
    finally:
        for k, v in before.items():
            if v is not None:
                spark.conf.set(k, v)
