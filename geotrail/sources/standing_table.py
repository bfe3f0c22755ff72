"""State tables that are updated incrementally by merging batches."""

import json
import logging
from collections.abc import Callable, Sequence
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from geotrail.sources.files import Folder, create_empty_df, read_table

# Once a table has this many segments, the newest ones are compacted together with the next batch.
MAX_SEGMENTS = 8

_log = logging.getLogger(__name__)


class StateTable:
    """A merge-on-read table stored as a few Parquet *segments*, which ``combine`` merges at read time.

    A merge writes only its batch, as a new segment, so its cost scales with the batch size. The newest segments
    are periodically compacted; a large, older segment is rewritten only once the newer ones reach a comparable size.

    Each segment is written to a directory that no reader uses, then published by a small commit file listing the
    table's segments. A failure before the commit leaves the table unchanged. The commit also stores the caller's
    ``progress``, so data and progress are updated atomically. Unreferenced directories are reused to keep storage
    from growing over time. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._combine = combine
        self._commit = {
            "number": 0,
            "segments": [],
            "previous_segments": [],
            "progress": {},
        }
        latest_commit_file = max(self._folder.find("_commits/*.json"), default=None)
        if latest_commit_file:
            self._commit = json.loads(self._folder.read_text(latest_commit_file))

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata of the latest commit; empty for a new table."""
        return self._commit["progress"]

    def read(self) -> DataFrame:
        """Read the current version of the table, combining its segments."""
        segments = self._commit["segments"]
        return (
            self._combine(self._read(segments))
            if len(segments) > 1
            else self._read(segments)
        )

    def merge(self, changes: DataFrame, progress: dict[str, Any]) -> None:
        """Merge ``changes`` into the table using ``combine``, compacting segments if needed."""
        retained_segments = list(self._commit["segments"])
        if len(retained_segments) >= MAX_SEGMENTS:
            to_compact = [retained_segments.pop(), retained_segments.pop()]
            while retained_segments and self._folder.size(
                retained_segments[-1]
            ) <= 2 * sum(map(self._folder.size, to_compact)):
                to_compact.append(retained_segments.pop())
            changes = self._read(to_compact).unionByName(changes)
        self._add_segment(retained_segments, changes, progress)

    def replace(self, df: DataFrame, progress: dict[str, Any]) -> None:
        """Replace the table's contents with ``combine(df)``."""
        self._add_segment([], df, progress)

    def forget_old_versions(self) -> None:
        """Vacuum old versions by emptying the segment directories that the current version does not reference."""
        for segment in self._folder.find("data-*").keys() - self._commit["segments"]:
            if not self._folder.find(f"{segment}/_EMPTIED"):
                create_empty_df(self._spark, self._schema).write.mode(
                    "overwrite"
                ).parquet(self._folder.child(segment))
                self._folder.write_text(f"{segment}/_EMPTIED")

    def _read(self, segments: Sequence[str]) -> DataFrame:
        return read_table(self._spark, self._folder.path, self._schema, list(segments))

    def _add_segment(
        self, retained_segments: list[str], df: DataFrame, progress: dict[str, Any]
    ) -> None:
        referenced_segments = {
            *self._commit["segments"],
            *self._commit["previous_segments"],
        }
        new_segment = next(
            name
            for index in count()
            if (name := f"data-{index}") not in referenced_segments
        )
        self._combine(df).write.mode("overwrite").parquet(
            self._folder.child(new_segment)
        )
        commit = {
            "number": self._commit["number"] + 1,
            "segments": [*retained_segments, new_segment],
            "previous_segments": self._commit["segments"],
            "progress": progress,
        }
        self._folder.publish_text(
            f"_commits/{commit['number']:012d}.json", json.dumps(commit)
        )
        self._commit = commit
        _log.info(
            "version %d of %s has %d segment(s)",
            commit["number"],
            self._folder.path,
            len(retained_segments) + 1,
        )
