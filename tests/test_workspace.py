from rowgate.workspace import is_absolute, join, normalize, resolve, shared_root


def test_paths():
    assert join("s3://b/x/", "/a/", "b") == "s3://b/x/a/b"
    assert resolve("/root", "landing/p/") == "/root/landing/p"
    assert resolve("/root", "/abs/p") == "/abs/p" and resolve("/root", "hdfs://n/p") == "hdfs://n/p"
    assert is_absolute("file:/x") and not is_absolute("rel/x")
    assert normalize("file:///a/b/") == "/a/b" == normalize("/a/./b") == normalize("file:/a/b")


def test_shared_root_comes_from_the_session(spark):
    assert shared_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
