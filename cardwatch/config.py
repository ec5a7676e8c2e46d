"""Defaults of the detectors and where jobs keep their output.

Durations are given in seconds.  The defaults are those of the deployed
detector: 10-minute windows sliding by 30 seconds over all cards, a
5-second watermark and a band of one sigma.  The documented
detector uses a trailing window of ``m`` rows and a band of ``k`` sigmas.
"""

from __future__ import annotations

import os
import uuid

WINDOW_SECONDS = 600
SLIDE_SECONDS = 30
WATERMARK_SECONDS = 5
BAND_SIGMAS = 1.0

TRAILING_ROWS = 10
TRAILING_SIGMAS = 2.0

FRAUD_TYPE = "HIGH_TRANSACTION_VALUE_FRAUD"

# Width of the time chunks that split one card's (or the whole stream's)
# ordered history across tasks.  Rows that need earlier rows across a chunk
# border get them from a small per-chunk carry table.
KEYED_CHUNK_SECONDS = 86400
GLOBAL_CHUNK_SECONDS = 60

WAREHOUSE_CONF = "spark.cardwatch.warehouse"


def checkpoint_root(spark) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting itself is the same for every application, so a stream resumes
    where an earlier application stopped; the folder that Spark derives from
    it for its own checkpoints is new for each application.

    Jobs use it for streaming checkpoints and for tables that cut lineage.
    It must be set by the deployment; tests set their own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share"
        )
    return path


def warehouse(spark) -> str:
    """Root folder of the tables written by the jobs.

    ``spark.cardwatch.warehouse`` if set, else a folder under the checkpoint
    root.
    """
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if path:
        return path
    return checkpoint_root(spark).rstrip("/") + "/cardwatch-tables"


def table_path(spark, name: str) -> str:
    return warehouse(spark).rstrip("/") + "/" + name


def fresh_path(spark, name: str) -> str:
    """A new, unused folder under the warehouse for one run of a job."""
    return table_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(*parts: str) -> str:
    return os.path.join(*parts)
