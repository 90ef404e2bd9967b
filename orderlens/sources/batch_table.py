"""Upserts and exactly-once appends on plain Parquet, which has no native MERGE.

Each batch writes one folder containing the rows it adds and tombstones for the rows it removes::

    batches-0-7/sign=1/...      eight earlier batches, compacted into one folder
    batches-8-8/sign=1/...      rows added by batch 8
    batches-8-8/sign=-1/...     tombstones: earlier rows replaced by batch 8

A folder is committed once Spark writes its ``_SUCCESS`` marker, so batches are atomic to readers.
A batch reads only earlier folders and overwrites its own, so replaying it after a restart is
idempotent. A table supports one writer at a time.

A superseded folder is retained for one more batch, for readers and replays, and is then deleted by
the process that wrote it. Superseded folders from earlier processes remain but are never read.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlens import files
from orderlens.operators.joins import KeyBloomFilter, join_null_safe
from orderlens.operators.pruning import covering_ranges
from orderlens.session import broadcast_threshold
from orderlens.sources.tables import empty_table
from orderlens.workspace import cached

ADDED, REMOVED = 1, -1

# This many folders of similar span are compacted into one, so a table of n batches is read from
# O(log n) folders and each row is rewritten O(log n) times.
FOLD_AFTER = 8
# Up to this table size, a full scan is faster than computing a data-skipping filter.
FULL_SCAN_BYTES = 256 * 1024**2

_FOLDER_NAME = re.compile(r"batches-(\d+)-(\d+)")


class _BatchRange(NamedTuple):
    first: int
    last: int

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


class BatchTable:
    """A Parquet table updated in numbered batches. Merges require unique ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        spans = self._spans()
        return spans[-1].last + 1 if spans else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding a recent batch given by ``before``."""
        return self._surviving_rows(self._spans(before))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows that an append or merge added (``sign`` 1) and removed (``sign`` -1)."""
        spans = [_BatchRange(batch_id, batch_id)]
        return self._scan(spans, ADDED).union(self._scan(spans, REMOVED)).drop("batch")

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows of ``df`` whose key was not in the table before the given batch.

        A Bloom filter limits the shuffle to rows whose key may already exist.
        """
        if not self._spans(before):
            return df
        existing = self._matching(df, before)
        return KeyBloomFilter(existing, self._keys).rework(
            df,
            lambda candidates: join_null_safe(candidates, existing, self._keys, "anti"),
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._fold(before=batch_id)
        if self._keys:
            # Each task sorts its output, and a whole input split is too large to hold in memory.
            df = df.select(*self._schema.names).hint("rebalance", *self._keys)
        self._write(_BatchRange(batch_id, batch_id), df)

    def insert_new(self, batch_id: int, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and insert the rows whose key is not in the table yet."""
        existing = self._matching(df, before=batch_id)
        new_rows = join_null_safe(
            df.dropDuplicates(self._keys), existing, self._keys, "anti"
        )
        self.append(batch_id, new_rows)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Intended for small tables such as running totals."""
        self._write(_BatchRange(0, batch_id), df)

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the existing rows that match ``df`` by key with ``combine(existing, df)``.

        ``existing`` may include a few Bloom filter false positives, which ``combine`` must
        pass through unchanged.
        """
        self._fold(before=batch_id)
        span = _BatchRange(batch_id, batch_id)
        if not self._spans(before=batch_id):
            self._write(span, combine(empty_table(self._spark, self._schema), df))
            return
        with cached(df), cached(self._matching(df, before=batch_id)) as existing:
            self._write(span, combine(existing, df), removed=existing)

    def upsert(
        self, batch_id: int, df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df`` by key. Rows matching ``delete_where`` delete the existing row instead."""

        def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
            upserts = updates if delete_where is None else updates.filter(~delete_where)
            unchanged = join_null_safe(existing, updates, self._keys, "anti")
            return unchanged.union(upserts.select(*existing.columns))

        self.merge(batch_id, df, apply_updates)

    def _matching(self, df: DataFrame, before: int) -> DataFrame:
        """Return rows stored before a batch that match ``df`` by key, plus rare false positives.

        Files are sorted by the first key column, so range filters skip data in large tables. Even
        if the keys are scattered, the Bloom filter drops non-matching rows before any shuffle.
        """
        spans = self._spans(before)
        if not spans:
            return empty_table(self._spark, self._schema)
        size = sum(
            files.size_in_bytes(self._spark, self._folder(span)) for span in spans
        )
        in_range = (
            covering_ranges(df, self._keys[0])
            if size > FULL_SCAN_BYTES
            else F.lit(True)
        )
        bloom = KeyBloomFilter(df, self._keys)
        return self._surviving_rows(
            spans, lambda existing: bloom.narrow(existing.filter(in_range))
        )

    def _spans(self, before: int | None = None) -> list[_BatchRange]:
        """Return the fewest committed ranges that cover the batches so far, oldest first."""
        selected = []
        for span in sorted(
            self._listed_spans(), key=lambda span: (span.first, -span.last)
        ):
            is_covered = bool(selected) and span.first <= selected[-1].last
            is_past_cutoff = before is not None and span.last >= before
            if not (is_covered or is_past_cutoff) and self._has(span, "_SUCCESS"):
                selected.append(span)
        return selected

    def _listed_spans(self) -> list[_BatchRange]:
        matches = map(_FOLDER_NAME.fullmatch, files.list_names(self._spark, self._path))
        return [_BatchRange(int(match[1]), int(match[2])) for match in matches if match]

    def _remove_superseded(self, before: int) -> None:
        for span in set(self._listed_spans()) - set(self._spans(before)):
            if span.last < before:
                files.remove_managed_folder(self._spark, self._folder(span))

    def _fold(self, before: int) -> None:
        while len(tail := self._spans(before)[-FOLD_AFTER:]) == FOLD_AFTER:
            if tail[0].batches >= FOLD_AFTER * tail[-1].batches:
                break
            # Retain tombstones as long as there are older folders for them to apply to.
            removed = (
                self._scan(tail, REMOVED) if self._spans(before=tail[0].first) else None
            )
            self._write(
                _BatchRange(tail[0].first, tail[-1].last),
                self._surviving_rows(tail),
                removed,
            )

    def _surviving_rows(
        self,
        spans: list[_BatchRange],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = self._scan(spans, ADDED)
        tombstones = self._scan(spans, REMOVED)
        if key_filter:
            df = self._without(key_filter(df), key_filter(tombstones))
        elif self._removed_bytes(spans) <= max(broadcast_threshold(self._spark), 0):
            df = self._without(df, tombstones)
        else:
            bloom = KeyBloomFilter(tombstones, self._keys)
            df = bloom.rework(
                df, lambda candidates: self._without(candidates, tombstones)
            )
        return df.select(*self._schema.names)

    def _without(self, df: DataFrame, tombstones: DataFrame) -> DataFrame:
        join_conditions = [
            F.equal_null(f"added.{key}", f"removed.{key}") for key in self._keys
        ]
        join_conditions.append(F.col("added.batch") < F.col("removed.batch"))
        return df.alias("added").join(
            tombstones.alias("removed"), join_conditions, "anti"
        )

    def _removed_bytes(self, spans: list[_BatchRange]) -> int:
        return sum(
            files.size_in_bytes(self._spark, path)
            for path in self._parts(spans, REMOVED)
        )

    def _parts(self, spans: list[_BatchRange], sign: int) -> list[str]:
        partition = f"sign={sign}"
        return [
            f"{self._folder(span)}/{partition}"
            for span in spans
            if self._has(span, partition)
        ]

    def _scan(self, spans: list[_BatchRange], sign: int) -> DataFrame:
        schema = StructType([*self._schema, StructField("batch", LongType())])
        paths = self._parts(spans, sign)
        if not paths:
            return empty_table(self._spark, schema).withColumn("sign", F.lit(sign))
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("sign", F.lit(sign))
        )

    def _write(
        self, span: _BatchRange, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        columns = [F.col(field.name).cast(field.dataType) for field in self._schema]
        columns.append(F.lit(span.first).cast("long").alias("batch"))
        df = added.select(*columns, F.lit(ADDED).alias("sign"))
        if removed is not None:
            df = df.union(removed.select(*columns, F.lit(REMOVED)))
        if not files.exists(self._spark, self._folder(span)):
            files.create_managed_folder(self._spark, self._folder(span))
        df.sortWithinPartitions("sign", *self._keys[:1]).write.save(
            self._folder(span),
            "parquet",
            "overwrite",
            "sign",
            partitionOverwriteMode="static",
        )
        if not self._has(span, "_SUCCESS"):
            raise RuntimeError(
                "Stored tables need the output committer to write _SUCCESS markers"
            )
        self._remove_superseded(before=span.last - 1)

    def _folder(self, span: _BatchRange) -> str:
        return f"{self._path}/batches-{span.first}-{span.last}"

    def _has(self, span: _BatchRange, name: str) -> bool:
        return files.exists(self._spark, f"{self._folder(span)}/{name}")
