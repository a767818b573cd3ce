"""Test the command-line interface."""

import pytest

from ticketlens import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())


def test_options_are_passed_to_job(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "list")
    options = ["--statuses", "Closed", "--priorities", "null", "--output", output_path]
    assert cli.main(["dashboard_ticket_list", "--data-dir", small_dir, *options]) == 0
    rows = spark.read.parquet(output_path).collect()
    assert {row.status for row in rows} == {5}
    assert {1, 2} <= {row.priority for row in rows}


def test_handled_error_logs_message_and_returns_nonzero_exit_code(tmp_path, caplog):
    assert cli.main(["reenrich_with_backup", "--data-dir", str(tmp_path)]) == 1
    assert "No json dataset" in caplog.text
