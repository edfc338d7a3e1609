"""Tests for running corpus queries from the command line."""

import keyloom.llm
from keyloom import cli
from keyloom.sources.stored import StoredTable
from tests.support import load


def test_saves_corpus_query_result(spark, sample_dir, tmp_path):
    arguments = f"license-labels --data-dir {sample_dir} --save-to {tmp_path} --show 0"
    cli.main(arguments.split(), keyloom.llm)
    saved_df = StoredTable(spark, str(tmp_path), "labels string").read()
    assert saved_df.count() == len(load(sample_dir, "documents"))
    assert len(cli.discover_commands(keyloom.llm)) == 10
