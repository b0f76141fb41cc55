"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

from tests.support import assert_rows_equal
from tillworks.cli import main
from tillworks.plans import get_all_jobs


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(None, 1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert set(listed_jobs) == set(get_all_jobs())


def test_job_accepts_parameters_as_cli_options(spark, awkward_dir, tmp_path):
    main(["day_flags", awkward_dir, "--year", "2023", "--save", f"{tmp_path}/days"])
    days_df = spark.read.parquet(f"{tmp_path}/days")
    assert days_df.count() == 365
    assert_rows_equal(
        days_df.filter("lines > 0").select("calendar_day"), [(date(2023, 12, 31),)]
    )


def test_sql_command_exposes_tables_and_calendar_functions(
    spark, awkward_dir, tmp_path
):
    query = "SELECT line_order_id, is_holiday(date(order_datetime)) holiday FROM order_lines WHERE order_id > 'OR_90'"
    main(["sql", awkward_dir, query, "--save", f"{tmp_path}/answer"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/answer"), [("LN_402", True), ("LN_403", True)]
    )


def test_rows_option_limits_preview(spark, awkward_dir, capsys):
    main(["day_flags", awkward_dir, "--rows", "3"])
    output = capsys.readouterr().out
    assert output.count("|2024-") == 3 and "only showing top 3 rows" in output
