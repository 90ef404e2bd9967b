"""Test BatchTable against a dictionary-based reference."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens.schema import LONG, TEXT, schema_of
from orderlens.sources import batch_table
from orderlens.sources.batch_table import BatchTable
from tests.support import physical_plan, shuffled_rows, collect_tuples, collect_sorted

SCHEMA = schema_of(key=TEXT, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path), SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    def build_df(values):
        pairs = [
            F.struct(F.lit(key).cast("string"), F.lit(value))
            for key, value in values.items()
        ]
        return spark.range(1).select(F.inline(F.array(*pairs))).toDF("key", "value")

    return build_df


def test_upserts_deletes_and_compaction_produce_correct_snapshots(
    table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLD_AFTER", 2)
    monkeypatch.setattr(batch_table, "FULL_SCAN_BYTES", 0)
    rng = random.Random(1)
    snapshots = [{}]
    for batch_id in range(9):
        values = {key: rng.randrange(4) for key in rng.sample([None, "", *"abcde"], 4)}
        table.upsert(batch_id, rows(values), delete_where=F.col("value") == 0)
        assert collect_sorted(table.read(before=batch_id)) == sorted(
            snapshots[-1].items(), key=repr
        )
        snapshots.append(
            {key: value for key, value in {**snapshots[-1], **values}.items() if value}
        )

    assert (tmp_path / "batches-0-7").is_dir() and not (
        tmp_path / "batches-0-1"
    ).exists()
    assert collect_sorted(table.read()) == sorted(snapshots[-1].items(), key=repr)


@pytest.mark.parametrize(
    "change, batches, most", [("append", 100, 18), ("replace", 6, 3)]
)
def test_folder_count_stays_bounded_across_batches(
    table, rows, tmp_path, change, batches, most
):
    for batch_id in range(batches):
        getattr(table, change)(batch_id, rows({"key": batch_id}).coalesce(1))
        assert len(list(tmp_path.iterdir())) <= most
    expected = range(batches) if change == "append" else [batches - 1]
    assert sorted(row.value for row in table.read().collect()) == list(expected)


def test_upsert_with_sparse_keys_does_not_shuffle_table(spark, table, as_if_large):
    def build_range_df(step):
        return (
            spark.range(0, 200_000, step)
            .select(F.hex("id"), F.lit(step))
            .toDF("key", "value")
        )

    table.append(0, build_range_df(1))
    table.upsert(1, build_range_df(1999))
    assert shuffled_rows(spark, lambda: table.upsert(2, build_range_df(1000))) < 2000
    value_counts = dict(collect_tuples(table.read().groupBy("value").count()))
    assert value_counts == {1: 199_700, 1999: 100, 1000: 200}


def test_batch_replay_is_idempotent(table, rows):
    def sum_by_key(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("key")
            .agg(F.sum("value").alias("value"))
        )

    for batch_id in (0, 0, 1, 1):
        table.merge(batch_id, rows({"a": 1, f"only {batch_id}": 5}), sum_by_key)
    assert collect_sorted(table.read()) == [("a", 2), ("only 0", 5), ("only 1", 5)]
    assert collect_sorted(table.changes(1)) == [
        ("a", 1, -1),
        ("a", 2, 1),
        ("only 1", 5, 1),
    ]


def test_uncommitted_batch_is_ignored(table, rows, tmp_path):
    table.append(0, rows({"a": 1}))
    rows({"b": 2}).write.parquet(f"{tmp_path}/batches-1-1/sign=1")
    assert (table.next_batch(), collect_sorted(table.read())) == (1, [("a", 1)])

    table.append(1, rows({"c": 3}))
    assert collect_sorted(table.read()) == [("a", 1), ("c", 3)]


def test_only_new_keys_are_inserted(table, rows):
    table.insert_new(0, rows({None: 1}))
    table.insert_new(1, rows({None: 2, "b": 2}).union(rows({"b": 2})))
    assert collect_sorted(table.read()) == [("b", 2), (None, 1)]


def test_large_table_is_sorted_and_lookup_pushes_down_key_range(
    spark, table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FULL_SCAN_BYTES", 0)
    key_column = F.format_string("K%06d", F.col("id") * 7919 % 50_000).alias("key")
    table.append(
        0,
        spark.range(50_000, numPartitions=1).select(
            key_column, F.col("id").alias("value")
        ),
    )
    (file,) = tmp_path.glob("batches-0-0/*/*.parquet")
    stored_keys = pq.ParquetFile(file).read()["key"].to_pylist()
    assert stored_keys == sorted(stored_keys)

    unseen_df = table.unseen(rows({"K049999": 0, "K050000": 0}), before=1)
    assert collect_sorted(unseen_df) == [("K050000", 0)]
    assert "GreaterThanOrEqual(key,K0" in physical_plan(unseen_df)


def test_large_append_is_sorted_across_multiple_tasks(
    spark, table, tmp_path, as_if_large
):
    single_partition_df = spark.range(8000, numPartitions=1)
    table.append(0, single_partition_df.select(F.hex("id"), "id").toDF("key", "value"))
    keys_per_file = [
        pq.ParquetFile(file).read()["key"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, keys_per_file)) == 8000 and max(map(len, keys_per_file)) < 2000
    assert all(keys == sorted(keys) for keys in keys_per_file)
