"""Intermediate tables in the session's shared folder, which outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgeflow.session import new_work_dir


class Workspace:
    """A new folder for one run of a job; tables written to it are read back, which also cuts their lineage."""

    def __init__(self, frame: DataFrame, purpose: str):
        self.folder = new_work_dir(frame.sparkSession, purpose)
        self.written = 0

    def keep(self, frame: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written}"
        frame.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)
