"""Tests that incremental, replayed, out-of-order and interrupted loads match a single full load."""

import gzip
import random
from datetime import date, datetime

import pytest

from orderlens.loading import order_files
from orderlens.loading.clean_store import CleanOrderStore
from orderlens.loading.corrected_store import CorrectedOrderStore, RevenueSummaryStore
from orderlens.loading.order_files import (
    ChangedFilesError,
    FileQualityGate,
    OrderFileStore,
)
from orderlens.plans import loading, loading_sql
from orderlens.quality.cleaning import clean_orders
from orderlens.repair.corrections import apply_changes
from orderlens.sources.batch_table import BatchTable
from orderlens.sources.conform import select_export_columns
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_df,
    order,
    shuffled_bytes,
    fail_on_nth_call,
    collect_tuples,
    collect_sorted,
    write_tables,
)


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_clean_store_handles_overlapping_replayed_and_interrupted_loads(
    spark, awkward, awkward_dir, tmp_path, monkeypatch
):
    raw_rows = awkward["raw_orders"]

    def load(rows):
        CleanOrderStore(spark, str(tmp_path)).load(make_df(spark, rows))

    load(raw_rows[:300])
    rows_before = collect_sorted(CleanOrderStore(spark, str(tmp_path)).read())
    fail_on_nth_call(monkeypatch, BatchTable, "append", call=1)
    with pytest.raises(Stopped):
        load(raw_rows[500:])
    assert collect_sorted(CleanOrderStore(spark, str(tmp_path)).read()) == rows_before

    load(raw_rows[200:500])
    load(raw_rows[500:])
    files_before = list_parquet_files(tmp_path)
    load(raw_rows[100:600])
    assert list_parquet_files(tmp_path) == files_before
    stored_df = CleanOrderStore(spark, str(tmp_path)).read()
    assert_matches_sql(stored_df, awkward_dir, loading_sql.LOAD_CLEAN_ORDERS)


def test_row_repeated_within_batch_is_counted_once(spark, tmp_path):
    store = CleanOrderStore(spark, str(tmp_path))
    store.load(make_df(spark, [order(1), order(1), order(2, order_id="O1")]))
    assert collect_tuples(store.read(), "row_id", "times_seen") == [(1, 2)]


def test_unique_orders_are_loaded_and_read_without_shuffling_full_rows(
    spark, tmp_path, as_if_large
):
    # The synthetic statuses are long enough that shuffling full rows would show in the metrics.
    rng = random.Random(1)
    rows = [order(n, status=rng.randbytes(2000).hex()) for n in range(1, 1001)]
    store = CleanOrderStore(spark, str(tmp_path))

    def load_and_read():
        store.load(make_df(spark, rows[:500]))
        store.load(make_df(spark, [*rows[499:], order(0, order_id="O1")]))
        times_seen = {row.row_id: row.times_seen for row in store.read().collect()}
        assert times_seen == {0: 2, **dict.fromkeys(range(2, 1001), 1)}

    assert shuffled_bytes(spark, load_and_read) < 1_000_000


def test_rerun_includes_orders_added_since_last_run(spark, tmp_path):
    delete = dict(
        correction_id=1, row_id=2, issued_at=datetime(2025, 1, 1), change_type="delete"
    )
    all_orders = [order(1), order(2, unit_price=500), order(3, unit_price=70)]
    for raw_rows, corrections in ((all_orders[:1], []), (all_orders, [delete])):
        data_dir = write_tables(
            tmp_path, {"raw_orders": raw_rows, "order_corrections": corrections}
        )
        merged_df = loading.merge_corrections(spark, data_dir, f"{tmp_path}/out")
        restated_df = loading.restate_monthly_revenue(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert sorted(collect_tuples(merged_df, "row_id", "unit_price")) == [
        (1, 10),
        (3, 70),
    ]
    assert collect_tuples(restated_df) == [("2024-01", "North", 3, 2, 580, 80, -500)]


def test_corrections_are_order_independent_and_idempotent(
    spark, awkward, awkward_dir, tmp_path, monkeypatch
):
    newest_first = sorted(
        awkward["order_corrections"], key=lambda c: c["issued_at"], reverse=True
    )
    batches = [
        newest_first[:120],
        newest_first[120:250],
        newest_first[250:],
        newest_first[::2],
    ]
    store = CorrectedOrderStore(spark, str(tmp_path))
    store.add_orders(make_df(spark, awkward["raw_orders"]))

    fail_on_nth_call(monkeypatch, BatchTable, "merge", call=1)
    with pytest.raises(Stopped):
        store.apply(make_df(spark, batches[1], "order_corrections"))
    for batch in batches:
        store.add_orders(make_df(spark, awkward["raw_orders"]))
        store.apply(make_df(spark, batch, "order_corrections"))

    assert_matches_sql(store.read(), awkward_dir, loading_sql.MERGE_CORRECTIONS)
    valid_types = ("upsert", "delete")
    invalid_ids = {
        row["correction_id"]
        for row in newest_first
        if row["change_type"] not in valid_types
    }
    assert sorted(row.correction_id for row in store.quarantined().collect()) == sorted(
        invalid_ids
    )


def test_applying_change_set_to_old_export_yields_new_export(
    spark, awkward, awkward_dir, tmp_path
):
    raw_df = make_df(spark, awkward["raw_orders"])
    store = CorrectedOrderStore(spark, str(tmp_path))
    store.add_orders(raw_df)
    store.apply(make_df(spark, awkward["order_corrections"], "order_corrections"))
    old_df, new_df = (
        select_export_columns(clean_orders(df)) for df in (raw_df, store.read())
    )

    loading.clean_export_changes(spark, awkward_dir, str(tmp_path))
    changes_df = spark.read.parquet(f"{tmp_path}/clean_export_changes")
    assert {row.change_kind for row in changes_df.collect()} == {
        "added",
        "removed",
        "updated",
    }
    assert collect_sorted(apply_changes(old_df, changes_df)) == collect_sorted(new_df)


def test_restatement_moves_revenue_to_remaining_duplicate_and_drops_empty_group(
    spark, tmp_path
):
    duplicate = order(
        2, order_id="O1", order_date=date(2024, 2, 1), region="South", discount=0.5
    )
    raw_df = make_df(spark, [order(1), duplicate, order(3, region="West")])
    delete = dict(
        correction_id=1, row_id=1, issued_at=datetime(2025, 1, 1), change_type="delete"
    )
    corrections_df = make_df(spark, [delete], "order_corrections")

    store = RevenueSummaryStore(spark, str(tmp_path))
    store.restate(raw_df, corrections_df)
    files_before = list_parquet_files(tmp_path)
    store.restate(raw_df, corrections_df)

    assert list_parquet_files(tmp_path) == files_before
    assert sorted(collect_tuples(store.read())) == [
        ("2024-01", "West", 1, 10),
        ("2024-02", "South", 1, 5),
    ]
    assert sorted(collect_tuples(store.movements())) == [
        ("2024-01", "North", 1, 0, 10, 0, -10),
        ("2024-01", "West", 1, 1, 10, 10, 0),
        ("2024-02", "South", 0, 1, 0, 5, 5),
    ]


@pytest.fixture
def deliveries(spark, awkward):
    """Return two overlapping batches of file lines: a single file, then all files."""
    lines = awkward["order_file_lines"]
    first_batch = [line for line in lines if line["file_name"] == "a.csv"]
    return [make_df(spark, batch, "order_file_lines") for batch in (first_batch, lines)]


def test_no_file_is_loaded_twice(
    spark, deliveries, awkward, awkward_dir, tmp_path, monkeypatch
):
    store = OrderFileStore(spark, str(tmp_path))
    fail_on_nth_call(monkeypatch, BatchTable, "append", call=3)
    with pytest.raises(Stopped):
        store.load(deliveries[1])
    assert store.outcomes().isEmpty()

    for lines_df in (*deliveries, deliveries[1]):
        store.load(lines_df)
    assert_matches_sql(store.outcomes(), awkward_dir, loading_sql.INGEST_ORDER_FILES)
    source_lines = {tuple(line.values()) for line in awkward["order_file_lines"]}
    assert (
        set(collect_tuples(store.quarantined(), "line_id", "file_name", "line_text"))
        < source_lines
    )


def test_quality_gate_accepts_or_quarantines_whole_files_exactly_once(
    spark, deliveries, awkward_dir, tmp_path, monkeypatch
):
    gate = FileQualityGate(spark, str(tmp_path))
    fail_on_nth_call(monkeypatch, BatchTable, "append", call=2)
    with pytest.raises(Stopped):
        gate.inspect(deliveries[1])
    assert gate.admitted().isEmpty()

    for lines_df in (*deliveries, deliveries[1]):
        gate.inspect(lines_df)
    assert_matches_sql(gate.verdicts(), awkward_dir, loading_sql.FILE_QUALITY_GATE)
    results = gate.verdicts().filter("total_records > 0").collect()
    for records_df, status in ((gate.admitted(), "PASS"), (gate.held(), "FAIL")):
        expected = {
            row.file_name: row.total_records for row in results if row.status == status
        }
        assert (
            expected
            and dict(collect_tuples(records_df.groupBy("file_name").count()))
            == expected
        )


def test_ingests_directory_of_csv_files(spark, tmp_path):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    for name in ("first.csv", "second.csv"):
        # Synthetic file with a byte order mark and one deliberately truncated line.
        (input_dir / name).write_text(
            '\ufeffOrder_ID,x\nA,"cut\n\nB,,C1,Mouse,North,2,1.50,,\n'
        )
        loaded_df = loading.ingest_order_files(
            spark, "unused", f"{tmp_path}/out", str(input_dir)
        )
    assert sorted(
        collect_tuples(loaded_df, "file_name", "line_id", "outcome", "unit_price")
    ) == [
        ("first.csv", 2, "bad_shape", None),
        ("first.csv", 4, "loaded", 1.5),
        ("second.csv", 2, "bad_shape", None),
        ("second.csv", 4, "loaded", 1.5),
    ]


@pytest.mark.parametrize(
    "loader, load, stored",
    [
        (OrderFileStore, OrderFileStore.load, OrderFileStore.orders),
        (FileQualityGate, FileQualityGate.inspect, FileQualityGate.admitted),
    ],
)
def test_files_are_processed_once_and_rejected_if_modified(
    spark, tmp_path, monkeypatch, loader, load, stored
):
    def write_file(name, *order_ids):
        content = "".join(
            f"{order_id},,C1,Mouse,North,2,1.50,,\n" for order_id in order_ids
        ).encode()
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    def spy_read_file_lines(spark, folder, only):
        files_read.append(sorted(path.rpartition("/")[2] for path in only))
        return read_file_lines(spark, folder, only)

    files_read = []
    read_file_lines = order_files.read_file_lines
    monkeypatch.setattr(order_files, "read_file_lines", spy_read_file_lines)
    store = loader(spark, f"{tmp_path}/out")

    write_file("d1/orders.csv", "A")
    write_file("d1/packed [1].csv.gz", "B")
    write_file("d1/depot=2/orders.csv", "C")
    load(store, f"{tmp_path}/d1")

    write_file("d2/orders.csv", "D")
    write_file("d2/depot=2/orders.csv", "C")
    load(store, f"{tmp_path}/d2")
    load(store, f"{tmp_path}/d2")

    write_file("d1/orders.csv", "A", "grown")
    write_file("d1/later.txt", "E")
    with pytest.raises(ChangedFilesError, match="d1/orders.csv"):
        load(store, f"{tmp_path}/d1")

    assert files_read[2:] == [[], ["later.txt", "orders.csv"]]
    assert sorted(collect_tuples(stored(store), "order_id", "file_name")) == [
        ("A", "orders.csv"),
        ("B", "packed [1].csv.gz"),
        ("C", "depot=2/orders.csv"),
        ("D", "orders.csv"),
        ("E", "later.txt"),
    ]
