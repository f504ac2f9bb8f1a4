"""A Parquet table that supports read-modify-write updates."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake import storage
from tallylake.operators.frames import create_empty_df


class DoubleBufferedTable:
    """A Parquet table whose revisions alternate between two directories under ``path``.

    Spark cannot safely overwrite a directory that it is reading, so each revision is written to the
    inactive one. A commit marker, written last, makes it current and checkpoints the writer's
    progress. A job that fails midway thus leaves the previous revision current, and a retry can
    tell whether the work was committed. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _folder(self, revision: int) -> str:
        return f"{self.path}/{'odd' if revision % 2 else 'even'}"

    def _current(self) -> dict | None:
        marker_texts = (
            storage.read_text_file(self.spark, f"{self._folder(slot)}/_revision")
            for slot in (0, 1)
        )
        commits = [json.loads(text) for text in marker_texts if text]
        return max(commits, key=lambda commit: commit["revision"], default=None)

    def progress(self) -> dict:
        """Return the progress saved with the latest commit, or an empty dict if there is none."""
        commit = self._current()
        return commit["progress"] if commit else {}

    def read(self) -> DataFrame:
        """Read the current revision (initially empty). It stays readable during the next write."""
        commit = self._current()
        if commit is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._folder(commit["revision"])
        )

    def replace(self, rows: DataFrame, **progress: object) -> None:
        """Atomically commit ``rows`` as the next revision, with ``progress`` stored as JSON."""
        commit = self._current()
        revision = commit["revision"] + 1 if commit else 0
        revision_dir = self._folder(revision)
        rows.to(StructType.fromDDL(self.schema)).write.mode("overwrite").parquet(
            revision_dir
        )
        commit = {"revision": revision, "progress": progress}
        storage.write_text_atomically(
            self.spark, f"{revision_dir}/_revision", json.dumps(commit)
        )

    def upsert(
        self, changes: DataFrame, key_columns: Sequence[str], **progress: object
    ) -> None:
        """Upsert ``changes``, replacing existing rows that match on ``key_columns``."""
        existing = self.read()
        versions = existing.selectExpr("*", "false AS is_new").unionByName(
            changes.selectExpr("*", "true AS is_new")
        )
        latest = F.max_by(F.struct(*existing.columns), "is_new").alias("latest")
        self.replace(
            versions.groupBy(*key_columns).agg(latest).select("latest.*"), **progress
        )
