"""Tests for the command-line interface."""

import pytest

from tocsin.cli import build_parser, main


def test_job_parameters_become_typed_options():
    parse_args = build_parser().parse_args
    assert (
        parse_args(["near_repeat_counts", "data", "--radius-km", "2.5"]).radius_km
        == 2.5
    )
    assert (
        parse_args(["groups_in_same_attack", "data", "--event-id", "7"]).event_id == 7
    )
    assert parse_args(["markers_severity", "data", "--keep-zero"]).keep_zero is True
    args = parse_args(["cluster_warehouse_tables", "data", "--fact-columns", "a", "b"])
    assert (args.data_dir, args.fact_columns) == ("data", ["a", "b"])


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "most_lethal_attack_types" in capsys.readouterr().out


def test_result_is_printed_or_saved(spark, small_warehouse, tmp_path, capsys):
    command = ["avg_casualties_per_region", small_warehouse, "--region", "south"]
    main(command)
    assert "Cland" in capsys.readouterr().out
    main([*command, "--save", str(tmp_path / "result"), "--format", "json"])
    assert spark.read.json(str(tmp_path / "result")).first().country_txt == "Cland"
