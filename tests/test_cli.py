"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from hiremart import open_snapshot, write_postings
from hiremart.cli import JOBS, main
from hiremart.sources.feed import open_feed
from tests.comparison import assert_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in JOBS)


def test_job_without_input_prints_description(capsys):
    main(["top_skills"])
    assert "The skills named most often." in capsys.readouterr().out


def test_report_accepts_arguments_and_saves_output(spark, six, tmp_path):
    main(["top_skills", six, "--set", "k=1", "--save", f"{tmp_path}/top"])
    assert_rows(spark.read.parquet(f"{tmp_path}/top"), [("SQL", 4, 1)])


def test_validates_and_publishes_csv_feed(spark, awkward, tmp_path, capsys):
    feed_path = f"{tmp_path}/feed"
    output_path = f"{tmp_path}/out"
    write_postings(open_feed(spark, awkward), feed_path, "csv")
    main(
        [
            "quarantine_feed_rows",
            "--feed",
            feed_path,
            "--feed-format",
            "csv",
            "--output",
            output_path,
        ]
    )
    assert "missing_city" in capsys.readouterr().out
    snapshot = open_snapshot(spark, output_path)
    assert sum(snapshot.read(name).count() for name in snapshot.tables) == 400


def test_rejects_unknown_job_argument(capsys):
    with pytest.raises(SystemExit):
        main(["top_skills", "anywhere", "--set", "grain=month"])
    assert "grain" in capsys.readouterr().err
