"""Working folders come from the session's checkpoint folder."""

from sitepulse.session import checkpoint_root, new_run_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = checkpoint_root(spark)
    assert root == (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/") and second.startswith(root + "/")
