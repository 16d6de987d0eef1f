"""Shared storage for intermediate tables and job outputs.

Iterative jobs cut their lineage with reliable ``DataFrame.checkpoint()`` and jobs that
must materialize a table write it under the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). The
library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class CheckpointDirUnset(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        raise CheckpointDirUnset("set spark.checkpoint.dir to a folder shared by the cluster")
    return found.rstrip("/")


def scratch_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/storelens/{job}-{uuid.uuid4().hex[:12]}"


class RoundTables:
    """Rounds of an iterative job written as Parquet tables under one fresh shared folder.

    Reading a written round back starts a new plan whose size estimate is the real size of
    its files. A reliable ``checkpoint()`` would also cut the lineage, but it keeps the
    estimate of the plan it replaced, and a loop that joins the previous round with itself
    multiplies that estimate every round until planning itself runs out of memory. Each
    round's table replaces the one before, which is deleted once the new one is written;
    the last table stays, since the returned DataFrame reads it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = scratch_location(spark, job)
        self.count = 0
        self.previous: str | None = None

    def keep(self, df):
        from storelens import fs

        path = f"{self.root}/round-{self.count:05d}"
        self.count += 1
        df.write.parquet(path)
        if self.previous is not None:
            fs.remove_tree(self.spark, self.previous)
        self.previous = path
        return self.spark.read.parquet(path)

    def keep_fixed(self, df, name: str):
        """Write a table that stays for the whole job (inputs read every round)."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
