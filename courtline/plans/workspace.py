"""Where jobs store what they write.

Jobs write tables, models and reports under the shared folder named by
``spark.checkpoint.dir``, so every executor can read them back and a lost
executor never loses a stage that was already written.  Each run takes a
fresh sub-folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode (one machine, as in
    tests), a fresh local folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="courtline-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{shared_root(spark)}/courtline/{job}/{uuid.uuid4().hex}"


def store_folder(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """A folder that stays the same across runs (model store, run history),
    one for each ``data_dir`` if that is given."""
    own = f"/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}" if data_dir else ""
    return f"{shared_root(spark)}/courtline/store/{name}{own}"
