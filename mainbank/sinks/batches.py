"""A streaming sink whose write cost scales with the batch size rather than the table size."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession

from mainbank.filesystem import ScratchFolder, SharedPath
from mainbank.operators.combine import create_literal_df, union_by_name
from mainbank.sinks.tables import ParquetTable
from mainbank.sources.schemas import cast_to_schema


class BatchTable:
    """A table that stores each batch as a separate part and combines parts with an associative ``merge_fn``.

    When a level would reach ``fan_in`` parts, they are compacted into one, which keeps read and write amplification
    logarithmic. Parts superseded by compaction are deleted only if this instance wrote them. Those from earlier runs
    remain on disk, unreferenced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        merge_fn: Callable[[DataFrame], DataFrame],
        *partition_by: str,
        fan_in: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self._fold = merge_fn
        self._partition_by = partition_by
        self._fan_in = fan_in
        self._written: dict[str, ScratchFolder] = {}
        # Alternate between two commit files so that an interrupted write leaves the previous commit readable.
        self._commits = [
            SharedPath(spark, f"{path}/_commit_{slot}") for slot in range(2)
        ]

    def is_new(self) -> bool:
        return not self._latest()["levels"]

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return the merged rows of all batches, filtering by ``condition`` before the merge."""
        part_names = list(chain.from_iterable(self._latest()["levels"]))
        df = union_by_name(
            self._parts(part_names) or [create_literal_df(self.spark, [], self.columns)]
        ).filter(condition)
        return (
            cast_to_schema(self._fold(df), self.columns) if len(part_names) > 1 else df
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch whose own rows are already merged. Replaying a batch after a restart is idempotent."""
        last_commit = self._latest()
        if batch_id <= last_commit["batch_id"]:
            # A stateful stream commits its state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return

        levels = [*last_commit["levels"], []]
        target_level = next(
            level
            for level, part_names in enumerate(levels)
            if len(part_names) < self._fan_in - 1
        )
        if to_compact := list(chain.from_iterable(levels[:target_level])):
            batch_df = self._fold(
                union_by_name(
                    [cast_to_schema(batch_df, self.columns), *self._parts(to_compact)]
                )
            )
        part = ScratchFolder(self.spark, self.path)
        self._part(part.name).append(batch_df)
        self._written[part.name] = part

        levels[: target_level + 1] = [
            *[[]] * target_level,
            [*levels[target_level], part.name],
        ]
        commit = {
            "batch_id": batch_id,
            "levels": levels if levels[-1] else levels[:-1],
            "turn": 1 - last_commit["turn"],
        }
        self._commits[commit["turn"]].write_text(json.dumps(commit))
        for name in self._written.keys() & set(to_compact):
            self._written.pop(name).remove()

    def _latest(self) -> dict:
        commits = [
            json.loads(text)
            for text in map(SharedPath.read_text, self._commits)
            if text.endswith("}")
        ]
        return max(
            commits,
            key=lambda commit: commit["batch_id"],
            default={"batch_id": -1, "levels": [], "turn": 1},
        )

    def _part(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/{name}", self.columns, *self._partition_by
        )

    def _parts(self, names: Iterable[str]) -> list[DataFrame]:
        return [self._part(name).read() for name in names]
