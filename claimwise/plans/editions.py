"""Outputs that are replaced as a whole, so that readers never see half of a new one.

Every edition is written to a folder of its own. A log beside them says which
ones were begun and which were finished, and only a finished edition is ever
current. The switch to a new edition is the one log entry at its end: a job
that stops before it leaves the earlier edition as it was, and the next job
writes its own outputs over what the stopped one left behind.

An edition that another application began is taken to be in progress for a
day. Finished editions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_EVENT = "edition string, content string, application string, finished boolean"
_IN_PROGRESS: set[str] = set()


@dataclass(frozen=True)
class Editions:
    """The editions below one folder; ``content`` says what an edition was made from."""

    spark: SparkSession
    folder: str

    def _write(self, edition: str, content: str, finished: bool) -> None:
        event = [(edition, content, self.spark.sparkContext.applicationId, finished)]
        (self.spark.createDataFrame(event, _EVENT).withColumn("at", F.current_timestamp()).coalesce(1)
         .write.mode("append").parquet(f"{self.folder}/log"))

    def _latest(self) -> DataFrame | None:
        """The last event of every edition."""
        try:
            log = self.spark.read.parquet(f"{self.folder}/log")
        except AnalysisException:
            return None
        return (log.withColumn("old", F.col("at") < F.current_timestamp() - F.expr("interval 1 day"))
                .groupBy("edition").agg(F.max_by(F.struct("*"), F.struct("at", "finished")).alias("last")).select("last.*"))

    def begin(self, content: str = "") -> str:
        """The folder for a new edition; it may hold leftovers, which its writer replaces."""
        latest, left = self._latest(), []
        if latest is not None:
            own = F.col("application") == self.spark.sparkContext.applicationId
            left = latest.where(~F.col("finished") & (own | F.col("old"))).orderBy("at").limit(100).collect()
        free = [row["edition"] for row in left if self.path(row["edition"]) not in _IN_PROGRESS]
        edition = free[0] if free else uuid.uuid4().hex
        _IN_PROGRESS.add(self.path(edition))
        self._write(edition, content, False)
        return self.path(edition)

    def finish(self, path: str, content: str = "") -> None:
        """Make the edition in this folder the current one."""
        self._write(path.rsplit("/", 1)[1], content, True)
        _IN_PROGRESS.discard(path)

    def leave(self, path: str) -> None:
        """Give an edition up; the next one takes its folder."""
        _IN_PROGRESS.discard(path)

    def current(self, content: str | None = None) -> str | None:
        """The newest finished edition, made from ``content`` if that is given."""
        latest = self._latest()
        if latest is None:
            return None
        made = latest.where("finished" if content is None else F.col("finished") & (F.col("content") == content))
        newest: Row = made.agg(F.max_by("edition", "at").alias("edition")).first()
        return None if newest["edition"] is None else self.path(newest["edition"])

    def path(self, edition: str) -> str:
        return f"{self.folder}/{edition}"
