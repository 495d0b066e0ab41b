"""Session-level locations: the warehouse that holds our tables and the
checkpoint folder used to cut lineage before a table is rewritten."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for tables derived from one source folder.

    It lives under the session's ``spark.sql.warehouse.dir`` (shared storage on
    a cluster) and is named after the source so that tables derived from
    different snapshots never mix.
    """
    root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))
    src = _strip_slash(str(source_dir))
    tag = hashlib.sha1(src.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(src) or "source"
    return f"{root}/regscope_{base}_{tag}"


def checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """The checkpoint folder named by the session.

    ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``) is used
    as given. Only when neither is set is a folder under ``fallback_root`` (or
    the warehouse) registered, which is what happens in tests and local runs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    root = fallback_root or _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))
    path = f"{_strip_slash(root)}/_checkpoints/{uuid.uuid4().hex}"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path
