"""How folder names are resolved to mounted paths or other stores."""

import pytest

from tessera.session import local_path
from tessera.sources import geotiff


@pytest.mark.parametrize("path, expected", [
    ("/data/x", "/data/x"),
    ("data/x", "data/x"),
    ("data/x:y", "data/x:y"),
    ("file:/data/x", "/data/x"),
    ("file:///data/x", "/data/x"),
    ("hdfs://host:8020/data/x", None),
    ("hdfs:/data/x", None),
    ("s3a://bucket/x", None),
])
def test_local_path(path, expected):
    assert local_path(path) == expected


def test_spark_names_of_s3_are_understood(monkeypatch):
    from pyarrow import fs

    asked = []

    class Store:
        @staticmethod
        def from_uri(uri):
            asked.append(uri)
            return "store", uri.partition("://")[2]

    monkeypatch.setattr(fs, "FileSystem", Store)
    assert geotiff._fs_and_path("s3a://bucket/x.tif") == ("store", "bucket/x.tif")
    geotiff._fs_and_path("hdfs://host/x.tif")
    assert asked == ["s3://bucket/x.tif", "hdfs://host/x.tif"]


def test_file_uri_is_written_where_it_points(tmp_path):
    geotiff.write_atomic(f"file:{tmp_path}/a/b.tif", b"abc")
    assert (tmp_path / "a" / "b.tif").read_bytes() == b"abc"
