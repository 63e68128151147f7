"""A merge-on-read Parquet table whose upsert cost scales with batch size rather than table size."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matinee.sources import files


@dataclass(frozen=True)
class MergedTable:
    """A snapshot plus subsequent change batches, merged on read by ``combine``.

    ``combine`` reduces rows to one per key and must give the same result whether applied all at once
    or incrementally (e.g. sums or latest record per key). After ``max_changes`` batches, the next merge
    compacts the table into a new snapshot. A folder is only visible once it is marked complete, so an
    interrupted merge does not affect readers. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    max_changes: int = 16

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._read(self._live_parts(version))

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` for a new table."""
        return max(map(_parse_part_number, self._live_parts()), default=None)

    def merge(self, changes: DataFrame, version: int | None = None) -> int:
        """Upsert ``changes``, which must have one row per key, and return the resulting table version.

        Streaming callers pass the batch ID as ``version`` to make batch replays idempotent.
        """
        live_parts = self._live_parts()
        latest_version = max(map(_parse_part_number, live_parts), default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            # The stateful operators in a replayed batch must still run, or their state is lost.
            changes.write.format("noop").mode("append").save()
            return latest_version
        if len(live_parts) > self.max_changes:
            part_type = "snapshot"
            changes = self.combine(self._scan(live_parts).unionByName(changes))
        else:
            part_type = "changes" if live_parts else "snapshot"
        path = files.join(self.folder, f"{version:012d}-{part_type}")
        changes.write.mode("overwrite").parquet(path)
        files.mark_complete(self.spark, path)
        return version

    def superseded(self) -> list[str]:
        """Return the folders needed only by earlier versions, for cleanup by a retention job."""
        min_version = min(map(_parse_part_number, self._live_parts()), default=0)
        return [
            files.join(self.folder, name)
            for name in self._parts()
            if _parse_part_number(name) < min_version
        ]

    def _parts(self) -> list[str]:
        names = files.list_names(self.spark, self.folder)
        return [
            name for name in names if re.fullmatch(r"\d{12}-(snapshot|changes)", name)
        ]

    def _live_parts(self, version: int | None = None) -> list[str]:
        live_parts = []
        for name in reversed(self._parts()):
            in_version_range = version is None or _parse_part_number(name) <= version
            if in_version_range and files.is_complete(
                self.spark, files.join(self.folder, name)
            ):
                live_parts.append(name)
                if name.endswith("snapshot"):
                    break
        return live_parts

    def _scan(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(files.join(self.folder, name) for name in parts)
        )

    def _read(self, parts: list[str]) -> DataFrame:
        return self.combine(self._scan(parts)) if len(parts) > 1 else self._scan(parts)


def _parse_part_number(part: str) -> int:
    return int(part.partition("-")[0])
