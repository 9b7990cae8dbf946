"""Disk that long jobs no longer need."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def free_unused(spark: SparkSession) -> None:
    """Lets Spark delete shuffle files, and checkpoints where it is set to clean them, that no table
    in use depends on. It does so once their objects are collected, which may otherwise take longer
    than the job."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
