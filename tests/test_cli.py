"""Tests for running jobs from the command line."""

import pytest

from forewatch.cli import build_parser, main


def test_options_are_passed_to_job(spark, small_tables, tmp_path):
    main(
        [
            "series_preview",
            small_tables,
            "--count",
            "2",
            "--save",
            str(tmp_path / "rows"),
        ]
    )
    assert {
        row.pos for row in spark.read.parquet(str(tmp_path / "rows")).collect()
    } == {0, 1}


def test_strict_validation_fails_on_short_series(spark, awkward_tables):
    with pytest.raises(ValueError, match="shorter than 40 rows"):
        main(["series_validation", awkward_tables, "--strict"])


def test_parses_all_early_warning_options():
    command = "early_warning data --model lr --window 20 --horizon 5 --test-fraction .3 --threshold .4"
    args = build_parser().parse_args(command.split())
    options = (
        args.model,
        args.window,
        args.horizon,
        args.test_fraction,
        args.threshold,
    )
    assert options == ("lr", 20, 5, 0.3, 0.4)
