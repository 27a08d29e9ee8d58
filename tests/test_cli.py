"""Test the command-line interface."""

from datetime import date

import pytest

from shelfpulse import cli
from shelfpulse.jobs import JOBS
from tests.building import oid, view


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_derived_from_job_parameters():
    ranges = ["today..today", "1daysAgo..today"]
    argv = [
        "views_in_date_ranges",
        "in",
        "--date-ranges",
        *ranges,
        "--today",
        "2024-01-02",
    ]
    options = cli.build_parser().parse_args(argv)
    assert (options.date_ranges, options.today) == (ranges, date(2024, 1, 2))
    assert cli.build_parser().parse_args(["detail_page_views", "in"]).today is None


def test_exports_result_as_csv(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _cores: spark)
    data_dir = tables(
        page_views=[view("/c/net"), view("/collections/net")],
        lookups=[{"_id": oid(1), "kind": "collection", "abvName": "net"}],
    )
    export_args = ["--export", str(tmp_path / "out"), "--format", "csv"]
    cli.main(["collection_page_views", data_dir, "--merge-routes", *export_args])
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_text() == "collection,views\nnet,2\n"


def test_rejects_unknown_option():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["ratings_dataset", "in", "--top", "3"])
