"""A persistent index from each digest to the first document containing it, stored as sorted runs.

Each batch appends one run: a Parquet folder bucketed and sorted by digest. Batches are joined to
the runs with a bucketed sort-merge join, so the index itself is never shuffled::

    run-0-1-level-1-buckets-200-5f0c2a9e/    batches 0 and 1, compacted
    run-2-2-level-0-buckets-200-b41d7c03/    batch 2

A run is committed once Spark writes its ``_SUCCESS`` marker, and folders are never overwritten, so
an interrupted job can be safely rerun. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import files
from orderlens.session import shuffle_partitions

_RUN_NAME = re.compile(r"run-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-\w+")


class Run(NamedTuple):
    """Metadata for a folder containing the index entries of batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    name: str


class DigestIndex:
    """Maps each binary ``digest`` to its ``owner``, a ``doc_id``. An owner never changes.

    ``buckets`` only applies to a new index and defaults to the number of shuffle partitions. Choose
    it based on the expected final index size, since each bucket is read by a single task.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark = spark
        # The catalog would resolve a relative path against the warehouse directory.
        self._folder = files.qualify_path(spark, folder)
        runs = self.runs()
        self._buckets = (
            runs[0].buckets if runs else buckets or shuffle_partitions(spark)
        )

    def runs(self) -> list[Run]:
        """Return the minimal set of committed runs that covers all batches, oldest first."""
        matches = map(_RUN_NAME.fullmatch, files.list_names(self._spark, self._folder))
        all_runs = [
            Run(*map(int, match.groups()), match[0]) for match in matches if match
        ]
        live_runs = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if (not live_runs or run.first > live_runs[-1].last) and self._is_complete(
                run.name
            ):
                live_runs.append(run)
        return live_runs

    def add(self, df: DataFrame) -> None:
        """Append entries whose digest is not yet indexed. Expects one ``owner`` per ``digest``."""
        runs = self.runs()
        new_entries_df = (
            self._merge_join(df, runs, "anti") if runs else self._in_buckets(df)
        )
        batch_id = runs[-1].last + 1 if runs else 0
        self._write(new_entries_df, batch_id, batch_id, level=0)

    def with_owners(self, digests_df: DataFrame) -> DataFrame:
        """Add the ``owner`` column, null for unmatched rows. Expects distinct ``digest`` values."""
        runs = self.runs()
        if not runs:
            return digests_df.withColumn("owner", F.lit(None).cast("long"))
        return self._merge_join(digests_df, runs, "left")

    def compact(self, fan_in: int) -> None:
        """Merge the newest runs into one run at the next level whenever ``fan_in`` share a level.

        An index of n batches then has O(log n) runs, and each entry is rewritten O(log n) times.
        Superseded runs are deleted if this process wrote them; others remain but are never read.
        """
        if fan_in < 2:
            raise ValueError("Compaction merges at least two runs")
        while (
            len(tail := self.runs()[-fan_in:]) == fan_in
            and tail[0].level <= tail[-1].level
        ):
            # Digests are already distinct. The groupBy forces a bucketed scan, one task per bucket.
            merged_df = (
                self._read(tail).groupBy("digest").agg(F.min("owner").alias("owner"))
            )
            self._write(merged_df, tail[0].first, tail[-1].last, tail[-1].level + 1)
            for run in tail:
                files.remove_managed_folder(self._spark, f"{self._folder}/{run.name}")

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, "digest")

    def _merge_join(self, df: DataFrame, runs: Sequence[Run], how: str) -> DataFrame:
        return self._in_buckets(df).join(self._read(runs).hint("merge"), "digest", how)

    def _read(self, runs: Sequence[Run]) -> DataFrame:
        """Read runs via a short-lived table, as Spark only gets bucket specs from the catalog."""
        table = _generate_table_name()
        location = f"{self._folder}/{{{','.join(run.name for run in runs)}}}"
        self._spark.sql(
            f"CREATE TABLE {table} (digest BINARY, owner BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS"
            " LOCATION :location",
            {"location": location},
        )
        try:
            return self._spark.table(table).select("digest", "owner")
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _write(self, entries_df: DataFrame, first: int, last: int, level: int) -> None:
        name = f"run-{first}-{last}-level-{level}-buckets-{self._buckets}-{uuid.uuid4().hex[:8]}"
        table = _generate_table_name()
        path = f"{self._folder}/{name}"
        files.create_managed_folder(self._spark, path)
        writer = entries_df.select("digest", "owner").write.bucketBy(
            self._buckets, "digest"
        )
        writer.sortBy("digest").saveAsTable(table, "parquet", path=path)
        # The table is external, so dropping it only removes the catalog entry.
        self._spark.sql(f"DROP TABLE {table}")
        if not self._is_complete(name):
            raise RuntimeError(
                "The index needs the output committer to write _SUCCESS markers"
            )

    def _is_complete(self, name: str) -> bool:
        return files.exists(self._spark, f"{self._folder}/{name}/_SUCCESS")


def _generate_table_name() -> str:
    return f"orderlens_digests_{uuid.uuid4().hex}"
