"""Tests for the command-line interface."""

import pytest

from orderlens.cli import all_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in all_jobs())


def test_job_accepts_options_and_saves_result(spark, small_dir, tmp_path, capsys):
    assert (
        main(["top_customers", small_dir, "--k", "3", "--save", f"{tmp_path}/top"]) == 0
    )
    assert "share_label" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3


def test_fault_injection_is_configurable(spark, small_dir, tmp_path):
    options = ["--column", "quantity", "--values", "-7777", "7777", "--count", "40"]
    assert (
        main(["inject_values", small_dir, *options, "--save", f"{tmp_path}/spoilt"])
        == 0
    )
    corrupted_df = spark.read.parquet(f"{tmp_path}/spoilt")
    assert corrupted_df.filter("quantity_hit AND abs(quantity) = 7777").count() == 40

    options = [
        "--n",
        "100",
        "--fault-rates",
        "0.5",
        "0",
        "0",
        "0",
        "0",
        "--copy-rate",
        "0",
    ]
    assert (
        main(
            [
                "generate_dirty_orders",
                small_dir,
                *options,
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    generated_df = spark.read.parquet(f"{tmp_path}/generated_orders")
    assert (generated_df.count(), generated_df.dropna().count()) == (100, 50)


def test_failed_strict_audit_exits_nonzero_but_writes_report(
    spark, small_dir, tmp_path, capsys
):
    audit_args = [
        "quality_report",
        small_dir,
        "--output-dir",
        str(tmp_path),
        "--strict",
    ]
    assert main([*audit_args, "--threshold", "99"]) == 1
    assert "misses the threshold" in capsys.readouterr().err
    assert spark.read.parquet(f"{tmp_path}/quality_report").count() == 13
    assert main([*audit_args, "--threshold", "50"]) == 0
