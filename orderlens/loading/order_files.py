"""Exactly-once ingestion of depot order files.

Files are identified by path and content. Both loaders track processed files in a log that is
written last and acts as the commit: a load that fails before then has no visible effect.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import sum_columns
from orderlens.functions.predicates import is_invalid, is_missing
from orderlens.quality.audit import AUDIT_COUNTS, PASS_SCORE, SCORE_TYPES, with_score
from orderlens.quality.rules import FAIL, PASS
from orderlens.schema import LONG, ORDER_TYPES, TEXT, TRANSACTION_KEY, schema_of
from orderlens.sources.batch_table import BatchTable
from orderlens.sources.csv_lines import (
    FILE_COLUMNS,
    LOADED,
    list_files,
    parse_order_lines,
    read_file_lines,
)
from orderlens.workspace import materialize, scratch_scope

_SOURCE = {"file_path": TEXT, "file_name": TEXT}
_FILE_ORDERS = schema_of(line_id=LONG, **_SOURCE, **ORDER_TYPES)
_BAD_LINES = schema_of(line_id=LONG, **_SOURCE, line_text=TEXT, outcome=TEXT)
_VERDICTS = schema_of(**_SOURCE, unreadable_lines=LONG, **SCORE_TYPES)
_HANDLED_FILES = schema_of(**_SOURCE, stamp=TEXT, checksum=TEXT)


class ChangedFilesError(RuntimeError):
    """Raised when the content of processed files has changed. Other files are still processed."""


class _ProcessedFileLog:
    """Tracks which files a loader has processed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = BatchTable(spark, path, _HANDLED_FILES)

    def next_batch(self) -> int:
        return self._files.next_batch()

    @contextmanager
    def new_lines(self, source: DataFrame | str) -> Iterator[DataFrame]:
        """Yield the lines of new files, and log the files as processed if the block succeeds.

        A file is skipped if it matches a processed file on content and on either path or name. A
        processed path with different content is rejected, since its existing orders would be
        either duplicated or left stale.
        """
        with scratch_scope(self._spark):
            processed_df = self._files.read()
            lines_df = self._unread_lines(source, processed_df)
            files_df = materialize(_compare_files(lines_df, processed_df))
            is_changed = F.col("known_path") & ~F.col("known_lines")
            is_new = ~F.col("known_path") & ~F.col("known_lines")
            yield lines_df.join(files_df.filter(is_new), "file_path", "semi").drop(
                "stamp"
            )

            entries_df = (
                files_df.filter(~is_changed)
                .select(*processed_df.columns)
                .subtract(processed_df)
            )
            self._files.append(self.next_batch(), entries_df)
            if (
                changed_files := files_df.filter(is_changed)
                .orderBy("file_path")
                .take(10)
            ):
                paths = ", ".join(row.file_path for row in changed_files)
                raise ChangedFilesError(
                    f"Refused files that changed after they were handled, such as {paths}."
                    " Restore them, and deliver new lines in a new file."
                )

    def _unread_lines(
        self, source: DataFrame | str, processed_df: DataFrame
    ) -> DataFrame:
        if not isinstance(source, str):
            return source.withColumns(
                {"file_path": F.col("file_name"), "stamp": F.lit("")}
            )
        unread_df = list_files(self._spark, source).join(
            processed_df, ["file_path", "stamp"], "anti"
        )
        # Safe to collect: Spark keeps the file listing of any folder it reads on the driver anyway.
        paths = [row.file_path for row in unread_df.collect()]
        return read_file_lines(self._spark, source, only=paths)


class OrderFileStore:
    """Stores typed orders from all loaded files and quarantines lines that fail to parse."""

    def __init__(self, spark: SparkSession, folder: str):
        self._orders = BatchTable(spark, f"{folder}/file_orders", _FILE_ORDERS)
        self._quarantine = BatchTable(spark, f"{folder}/quarantined_lines", _BAD_LINES)
        self._ledger = _ProcessedFileLog(spark, f"{folder}/loaded_files")

    def load(self, source: DataFrame | str) -> None:
        """Load new files from a folder of CSV files or a DataFrame of their lines."""
        batch_id = self._ledger.next_batch()
        is_malformed = F.col("outcome") != LOADED
        with self._ledger.new_lines(source) as lines_df:
            parsed_df = parse_order_lines(lines_df)
            parsed_df = materialize(
                parsed_df.withColumn(
                    "line_text", F.when(is_malformed, F.col("line_text"))
                )
            )
            self._orders.append(batch_id, parsed_df.filter(~is_malformed))
            self._quarantine.append(batch_id, parsed_df.filter(is_malformed))

    def orders(self) -> DataFrame:
        """Return the typed order table."""
        return self._orders.read(before=self._ledger.next_batch())

    def quarantined(self) -> DataFrame:
        """Return malformed lines with their file, original text and the reason as ``outcome``."""
        return self._quarantine.read(before=self._ledger.next_batch())

    def outcomes(self) -> DataFrame:
        """Return each loaded or quarantined line's ``outcome``, with order values if loaded."""
        loaded_df = self.orders().withColumn("outcome", F.lit(LOADED))
        lines_df = loaded_df.unionByName(self.quarantined(), allowMissingColumns=True)
        return lines_df.select("line_id", "file_name", "outcome", *ORDER_TYPES)


class FileQualityGate:
    """Audits each file independently and admits or holds all of its records."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float = PASS_SCORE):
        self._threshold = threshold
        self._admitted = BatchTable(spark, f"{folder}/admitted_orders", _FILE_ORDERS)
        self._held = BatchTable(spark, f"{folder}/held_orders", _FILE_ORDERS)
        self._verdicts = BatchTable(spark, f"{folder}/file_verdicts", _VERDICTS)
        self._ledger = _ProcessedFileLog(spark, f"{folder}/judged_files")

    def inspect(self, source: DataFrame | str) -> None:
        """Audit new files from a folder of CSV files or a DataFrame of their lines."""
        batch_id = self._ledger.next_batch()
        with self._ledger.new_lines(source) as lines_df:
            parsed_df = materialize(parse_order_lines(lines_df).drop("line_text"))
            audit_df = materialize(
                with_score(_audit_files(lines_df, parsed_df), self._threshold)
            )

            records_df = parsed_df.filter(F.col("outcome") == LOADED)
            for table, status in ((self._admitted, PASS), (self._held, FAIL)):
                files_df = audit_df.filter(F.col("status") == status)
                table.append(
                    batch_id, records_df.join(files_df, "file_path", "left_semi")
                )
            self._verdicts.append(batch_id, audit_df)

    def verdicts(self) -> DataFrame:
        """Return each file's audit counts, score and status. A file with no records fails."""
        return self._verdicts.read(before=self._ledger.next_batch()).drop("file_path")

    def admitted(self) -> DataFrame:
        """Return the records from files that passed the audit."""
        return self._admitted.read(before=self._ledger.next_batch())

    def held(self) -> DataFrame:
        """Return the records from files that failed the audit."""
        return self._held.read(before=self._ledger.next_batch())


def _compare_files(lines_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return each file's ``checksum`` and whether its path and content were already processed."""
    line_hash = F.xxhash64(F.coalesce("line_text", F.lit(""))).cast("decimal(28,0)")
    files_df = lines_df.groupBy(*FILE_COLUMNS).agg(
        F.sum(line_hash).cast(TEXT).alias("checksum")
    )
    join_keys_by_flag = {
        "known_path": ["file_path"],
        "same_file": ["file_path", "checksum"],
        "same_name": ["file_name", "checksum"],
    }
    for flag, join_keys in join_keys_by_flag.items():
        known_df = processed_df.select(*join_keys, F.lit(True).alias(flag)).distinct()
        files_df = files_df.join(known_df, join_keys, "left")
    return files_df.fillna(False).withColumn(
        "known_lines", F.col("same_file") | F.col("same_name")
    )


def _audit_files(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    is_record = F.col("outcome") == LOADED
    num_transactions = F.count_distinct(F.when(is_record, F.struct(*TRANSACTION_KEY)))
    counts_df = parsed_df.groupBy(*_SOURCE).agg(
        F.count_if(~is_record).alias("unreadable_lines"),
        F.count_if(is_record).alias("total_records"),
        F.count_if(is_record & is_missing()).alias("missing_rows"),
        F.count_if(is_invalid()).alias("invalid_rows"),
        (F.count_if(is_record) - num_transactions).alias("duplicate_rows"),
    )
    # Include files that contain only headers and empty lines, so they also get an audit result.
    return (
        counts_df.unionByName(
            lines_df.select(*_SOURCE).distinct(), allowMissingColumns=True
        )
        .groupBy(*_SOURCE)
        .agg(*sum_columns(["unreadable_lines", *AUDIT_COUNTS]))
    )
