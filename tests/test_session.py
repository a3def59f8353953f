"""Where outputs go: below the session's checkpoint folder, one folder per input."""

from ordersight.session import checkpoint_root, store_root


def test_store_folders_follow_the_checkpoint_root(spark, data_dir):
    root = checkpoint_root(spark)
    a = store_root(spark, f"{data_dir}/sf0.001")
    b = store_root(spark, f"{data_dir}/sf0.001/")
    c = store_root(spark, f"{data_dir}/sf0.01")
    assert a.startswith(root + "/") and a == b and a != c
    uri = store_root(spark, "s3a://bucket/exports")
    assert uri == store_root(spark, "s3a://bucket/exports/") and uri != a
