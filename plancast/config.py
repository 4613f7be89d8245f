"""Shared defaults: the warehouse calendar range and the shared work folder."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import SparkSession

# The warehouse calendar: facts dated outside it are refused by the warehouse
# and ignored by the week-based reports.
CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# Longest text the warehouse accepts in its VARCHAR(255) columns.
MAX_TEXT_LENGTH = 255

# Stores each plan's cluster file is expected to list.
EXPECTED_STORES_PER_PLAN = 30


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and job state.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    folder).  Every executor must be able to reach it, so a machine-local
    folder is never chosen here; a session without one is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/plancast/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared folder; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/plancast/checkpoints"
    sc.setCheckpointDir(folder)
    return folder
