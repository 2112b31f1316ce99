"""Shared folders for intermediate and staged data.

Jobs that must write before they can read (laid-out landing files, sink
round trips, stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by every executor and survives the loss
of any one of them. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, creating one only for local sessions."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="rowgate-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return join(shared_root(spark), "rowgate", f"{label}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def is_absolute(path: str) -> bool:
    return path.startswith("/") or bool(_SCHEME.match(path))


def resolve(root: str | None, path: str) -> str:
    """A configured path: absolute as given, relative against ``root``."""
    if root is None or is_absolute(path):
        return path
    return join(root, path)


def normalize(path: str) -> str:
    """A comparable form of a path: local scheme dropped, no trailing slash, no dot parts."""
    p = path
    if p.startswith("file://"):
        p = p[len("file://"):]
    elif p.startswith("file:"):
        p = p[len("file:"):]
    if not _SCHEME.match(p):
        p = os.path.normpath(p) if p else p
    return p.rstrip("/") or "/"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for a remote file system."""
    if path.startswith("file:") or not _SCHEME.match(path):
        return normalize(path)
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that the session can write to."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
