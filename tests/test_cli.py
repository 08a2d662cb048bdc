"""Tests for the command-line interface."""

from datetime import datetime

from skyledger.cli import build_parser, main
from tests.harness import JOBS, collect_rows


def test_help_lists_every_job_with_description():
    help_text = " ".join(build_parser().format_help().split())
    assert all(name in help_text for name in JOBS)
    assert "Name the airport with the most departures." in help_text


def test_options_are_parsed_as_job_parameter_types():
    args = build_parser().parse_args(
        ["tickets_as_of", "somewhere", "--moment", "2025-02-03 04:05"]
    )
    assert args.moment == datetime(2025, 2, 3, 4, 5)


def test_result_is_printed_or_saved(tiny, tmp_path, capsys):
    main(["busiest_departure_airport", tiny.source])
    assert "Aton" in capsys.readouterr().out
    main(
        [
            "airline_flight_counts",
            tiny.source,
            "--more-than",
            "0",
            "--save",
            str(tmp_path / "counts"),
        ]
    )
    assert set(collect_rows(tiny.spark.read.parquet(str(tmp_path / "counts")))) == {
        ("Two, Ltd", 1, 1),
        ("Air One", 6, 2),
    }
