"""Where jobs keep their materialized data.

Everything the jobs write (checkpoints, warehouse tables, exports, stream
progress) lives under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. It is read from the session; only a
single-machine session without one gets a scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Version of the on-disk layout of stored tables, ledgers and stream progress.
STORE_LAYOUT = "v1"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes sure ``DataFrame.checkpoint`` can be used. A cluster session
    that names no such folder is an error; a single-machine session gets a
    scratch folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not base and current:
        base = current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no cluster folder to share; use a scratch one.
        base = tempfile.mkdtemp(prefix="starmart-")
    if current is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def full_path(path: str) -> str:
    """``path`` independent of the working directory; addresses with a scheme are so already."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def store_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over the tables in ``source``.

    Stable so that reruns resume (incremental loads, streams) or replace
    (refreshes) what the previous run published.
    """
    tag = hashlib.sha1(full_path(source).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/starmart/{STORE_LAYOUT}/{job}/{tag}"


def run_id() -> str:
    """A sortable identifier for one run of a job."""
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
