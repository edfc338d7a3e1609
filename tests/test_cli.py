"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from keyloom import cli
from keyloom.sources.stored import StoredTable
from tests.support import add_file, load, records


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_commands():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_options_are_derived_from_job_signature():
    path_args = "--org-source a --lkc-source b --target c --checkpoint d"
    parsed = cli.build_parser().parse_args(
        f"run-two-hop-join {path_args} --window 90s".split()
    )
    assert (parsed.window, parsed.lateness) == (
        timedelta(seconds=90),
        timedelta(hours=24),
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            f"run-two-hop-join {path_args} --window soon".split()
        )


def test_runs_job_and_prints_result(spark, tmp_path, capsys):
    source = add_file(tmp_path / "in", records((0, "k", "echo Echo")))
    path_args = (
        f"--source {source} --target {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
    )
    cli.main(f"run-word-count {path_args} --show 5".split())
    assert "|echo|2|" in capsys.readouterr().out.replace(" ", "")


def test_saves_query_result(spark, odd_dir, tmp_path):
    cli.main(
        f"swap-key-value --data-dir {odd_dir} --save-to {tmp_path} --show 0".split()
    )
    saved_df = StoredTable(spark, str(tmp_path), "msg_key string").read()
    assert saved_df.count() == len(load(odd_dir, "orgs"))
