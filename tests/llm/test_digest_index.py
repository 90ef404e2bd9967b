"""Tests for the digest index: storage layout, joins, compaction and interrupted writes."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlens import files
from orderlens.llm.digest_index import DigestIndex
from tests.support import physical_plan, collect_tuples


def make_digest_claims(spark, start, end, owner):
    digest = F.unhex(F.md5(F.col("id").cast("string"))).alias("digest")
    return spark.range(start, end).select(
        "id", digest, F.lit(owner).cast("long").alias("owner")
    )


def test_runs_are_bucketed_sorted_compacted_and_never_shuffled(spark, tmp_path):
    folder = tmp_path / "it's an index"
    for batch in range(3):
        index = DigestIndex(spark, str(folder), buckets=3 + batch)
        index.add(make_digest_claims(spark, 0, 100 * (batch + 1), owner=batch))
        index.compact(fan_in=2)

    assert [run[:4] for run in index.runs()] == [(0, 1, 1, 3), (2, 2, 0, 3)]
    assert len(list(folder.iterdir())) == 2 and not spark.catalog.listTables()
    file_digests = [
        pq.read_table(file)["digest"].to_pylist() for file in folder.glob("*/*.parquet")
    ]
    assert len(file_digests) == 6 and sum(map(len, file_digests)) == 300
    assert all(digests == sorted(digests) for digests in file_digests)

    owners = index.with_owners(make_digest_claims(spark, 0, 301, None).drop("owner"))
    plan = physical_plan(owners)
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert dict(collect_tuples(owners, "id", "owner")) == {
        **{n: n // 100 for n in range(300)},
        300: None,
    }


def test_ignores_incomplete_runs_and_never_deletes_preexisting_runs(
    spark, tmp_path, monkeypatch
):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    index.add(make_digest_claims(spark, 0, 5, owner=1))
    (tmp_path / index.runs()[0].name / "_SUCCESS").unlink()
    index.add(make_digest_claims(spark, 0, 1, owner=2))

    # Simulate a new process, which owns none of the existing folders.
    monkeypatch.setattr(files, "_own_folders", set())
    index.add(make_digest_claims(spark, 0, 2, owner=3))
    index.compact(fan_in=2)
    assert len(index.runs()) == 1 and len(list(tmp_path.iterdir())) == 3
    owners = index.with_owners(make_digest_claims(spark, 0, 3, None).drop("owner"))
    assert dict(collect_tuples(owners, "id", "owner")) == {0: 2, 1: 3, 2: None}
