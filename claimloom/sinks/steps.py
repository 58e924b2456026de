"""Crash-safe Parquet tables written incrementally in numbered steps, such as daily loads or micro-batches."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from claimloom.operators.skew import salted_join
from claimloom.sinks.formats import write_parquet
from claimloom.sources.tables import empty_table
from claimloom.storage.commits import BACKUP_FOLDER
from claimloom.storage.hadoop import HadoopFiles, escape_glob


@dataclass(frozen=True)
class VersionedTable:
    """A table with one folder per step. A marker file commits a step, so an interrupted one can be rewritten."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def finished(self) -> dict[int, str]:
        """Return the committed steps in ascending order, mapped to their labels."""
        markers = HadoopFiles(self.spark).matching(self.path, "step=*/_FINISHED*")
        step_labels = (
            re.search(r"step=(\d+)/_FINISHED-(.*)\Z", marker).groups()
            for marker in markers
        )
        return dict(sorted((int(step), label) for step, label in step_labels))

    def write(self, step: int, df: DataFrame, label: str = "") -> None:
        write_parquet(df, self._folder(step), self.partition_by)
        HadoopFiles(self.spark).touch(f"{self._folder(step)}/_FINISHED-{label}")

    def append(self, df: DataFrame, label: str = "") -> int:
        """Write ``df`` as the step after the last committed one and return its number."""
        step = max(self.finished(), default=-1) + 1
        self.write(step, df, label)
        return step

    def read(
        self, schema: StructType | str, steps: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given steps, or all committed steps. Use ``read_with_step`` for a partitioned table."""
        return self._scan(schema, steps)

    def read_with_step(
        self, schema: StructType | str, steps: Iterable[int] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the ``step`` partition column."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self._scan(
            StructType([*fields, StructField("step", LongType())]),
            steps,
            basePath=self.path,
        )

    def retire(self, steps: Iterable[int]) -> None:
        """Move superseded steps to ``_replaced/`` so that readers no longer list them."""
        fs = HadoopFiles(self.spark)
        for step in steps:
            fs.move(self._folder(step), f"{self.path}/{BACKUP_FOLDER}/step={step}")

    def schema_of(self, step: int) -> StructType:
        return self.spark.read.parquet(escape_glob(self._folder(step))).schema

    def _scan(
        self, schema: StructType | str, steps: Iterable[int] | None, **options: str
    ) -> DataFrame:
        folders = [
            escape_glob(self._folder(step))
            for step in (self.finished() if steps is None else steps)
        ]
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).options(**options).parquet(*folders)

    def _folder(self, step: int) -> str:
        return f"{self.path}/step={step}"


@dataclass(frozen=True)
class AppendOnlyTable:
    """A micro-batch table with additive schema evolution. Tiered compaction keeps its step count logarithmic.

    Batch ``n`` is written as step ``2n + 1`` at level 0. If a level has ``fan_in`` steps, they are first compacted
    with all lower levels into step ``2n`` at the next level. Only earlier batches are compacted, because the current
    one may still be replayed with different rows. A step's label holds its level and the first step it covers.
    """

    steps: VersionedTable
    first_schema: str
    fan_in: int = 16

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, which must contain at least the columns of ``schema(before=batch_id)``."""
        levels = self._levels(before=batch_id)
        full_levels = [
            level
            for level, n_steps in Counter(levels.values()).items()
            if n_steps >= self.fan_in
        ]
        if full_levels and 2 * batch_id not in levels:
            steps_to_compact = [
                step for step, level in levels.items() if level <= max(full_levels)
            ]
            label = f"{max(full_levels) + 1}-{steps_to_compact[0]}"
            self.steps.write(
                2 * batch_id,
                self.steps.read(self.schema(batch_id), steps_to_compact),
                label,
            )
            levels = self._levels(before=batch_id)
        self.steps.retire(
            step
            for step in self.steps.finished()
            if step < 2 * batch_id and step not in levels
        )
        self.steps.write(2 * batch_id + 1, df, f"0-{2 * batch_id + 1}")

    def read(self) -> DataFrame:
        return self.steps.read(self.schema(), self._levels())

    def schema(self, before: int | None = None) -> StructType:
        """Return the latest step's schema, which covers all earlier steps because columns are only ever added."""
        steps = list(self._levels(before))
        return (
            self.steps.schema_of(steps[-1])
            if steps
            else StructType.fromDDL(self.first_schema)
        )

    def _levels(self, before: int | None = None) -> dict[int, int]:
        """Return the compaction level of each step that has not been superseded."""
        levels: dict[int, int] = {}
        for step, label in self.steps.finished().items():
            if before is None or step <= 2 * before:
                level, first_step = map(int, label.split("-"))
                levels = {
                    prev_step: prev_level
                    for prev_step, prev_level in levels.items()
                    if prev_step < first_step
                } | {step: level}
        return levels


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, updated by upserts.

    A step stores only the changed rows. Every ``full_every`` steps a full snapshot is written
    instead, which caps the number of steps a reader has to merge.
    """

    steps: VersionedTable
    schema: StructType | str
    keys: Sequence[str]
    full_every: int = 16

    def upsert(self, step: int, updates_df: DataFrame) -> None:
        """Insert or update rows by key. Replaying a step is idempotent."""
        prev_steps = self._current_steps(before=step)
        if prev_steps:
            self.steps.retire(
                old_step
                for old_step in self.steps.finished()
                if old_step < prev_steps[0]
            )
        if len(prev_steps) < self.full_every:
            self.steps.write(step, updates_df, "changes" if prev_steps else "full")
        else:
            existing_df = self.steps.read_with_step(self.schema, prev_steps)
            self.steps.write(
                step,
                self._latest(
                    existing_df.unionByName(updates_df.withColumn("step", lit(step)))
                ),
                "full",
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally considering only steps earlier than ``before``."""
        steps = self._current_steps(before)
        versions_df = self.steps.read_with_step(self.schema, steps)
        return self._latest(versions_df) if len(steps) > 1 else versions_df.drop("step")

    def _current_steps(self, before: int | None) -> list[int]:
        committed_steps = {
            step: label
            for step, label in self.steps.finished().items()
            if before is None or step < before
        }
        last_snapshot_step = max(
            (step for step, label in committed_steps.items() if label == "full"),
            default=0,
        )
        return [step for step in committed_steps if step >= last_snapshot_step]

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        columns = versions_df.drop("step").columns
        latest_values = (
            max_by(name, "step").alias(name)
            for name in columns
            if name not in self.keys
        )
        return versions_df.groupBy(*self.keys).agg(*latest_values).select(*columns)


@dataclass(frozen=True)
class GroupedTable:
    """A table with multiple rows per key, identified by ``row_id``. An upsert replaces all rows for its keys.

    It acts like a per-key partition overwrite, for keys that are too numerous and too small to partition by.
    Rows are written once. An index maps each key to its current step, and unreferenced steps are not read.
    """

    steps: VersionedTable
    schema: StructType
    keys: Sequence[str]
    row_id: str

    def upsert(self, step: int, updates_df: DataFrame) -> None:
        """Replace all rows for the updated keys. The step is committed once indexed, and replaying it is idempotent."""
        self.steps.write(step, updates_df)
        written_df = self.steps.read_with_step(self.schema, [step])
        self._index.upsert(
            step, written_df.select(*self.keys, col("step").alias("home")).distinct()
        )

    def last_step(self) -> int | None:
        return max(self._index.steps.finished(), default=None)

    def read(self) -> DataFrame:
        index_df = self._index.read().withColumnRenamed("home", "step")
        versions_df = self.steps.read_with_step(
            self.schema, index_df.agg(collect_set("step")).first()[0]
        )
        return salted_join(
            versions_df, index_df, [*self.keys, "step"], [self.row_id]
        ).select(self.schema.names)

    @property
    def _index(self) -> KeyedTable:
        schema = StructType(
            [*(self.schema[key] for key in self.keys), StructField("home", LongType())]
        )
        return KeyedTable(
            VersionedTable(self.steps.spark, f"{self.steps.path}/_index"),
            schema,
            self.keys,
        )
