"""Directory layout for the micro-batch output of a streaming job.

Each batch writes all its outputs to a staging folder and commits with a single rename to `batch-N`.
Readers match those folders with a glob, so commit cost is independent of the number of batches.
Compaction starts a new generation with a single folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from answermill.sources import filesystem
from answermill.sources.versions import list_numbered_folders


@dataclass(frozen=True)
class BatchFolders:
    """The micro-batch output folders under a job's `path`."""

    spark: SparkSession
    path: str

    @cached_property
    def generation(self) -> int:
        """The current generation number."""
        return max(
            list_numbered_folders(self.spark, self.path, "generation"), default=0
        )

    def folder(self, batch_id: int | str = "*") -> str:
        """Return the path of a committed batch, or by default a glob matching all batches."""
        return f"{self.path}/generation={self.generation}/batch-{batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed. Compaction retains only the latest batch ID."""
        return filesystem.exists(self.spark, self.folder(batch_id))

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        names = filesystem.list_directory(self.spark, self.folder().rpartition("/")[0])
        return max((int(name.removeprefix("batch-")) for name in names), default=None)

    def new_draft(self, batch_id: int) -> str:
        """Return a unique staging path for a batch attempt."""
        return f"{self.path}/drafts/{batch_id}-{uuid.uuid4().hex}"

    def obsolete_folders(self) -> list[str]:
        """List earlier generations and the staging folders of batches before the latest commit."""
        old_generations = list_numbered_folders(self.spark, self.path, "generation")[
            :-1
        ]
        last_batch_id = self.last_batch() or 0
        drafts = filesystem.list_directory(self.spark, f"{self.path}/drafts")
        stale = [
            f"drafts/{name}"
            for name in drafts
            if int(name.partition("-")[0]) < last_batch_id
        ]
        return [
            f"{self.path}/{name}"
            for name in [*map("generation={}".format, old_generations), *stale]
        ]
