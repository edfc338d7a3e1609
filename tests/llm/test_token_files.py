"""Tests that compare token files with per-document output from the reference tokenizer."""

import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyloom import settings
from keyloom.llm.queries import TOKENIZER_FILE, tokenized_documents
from keyloom.llm.storage import read_manifest
from keyloom.llm.token_files import (
    TokenShard,
    bundled_tokenizer_path,
    read_token_files,
    write_token_files,
)
from keyloom.llm.tokenizing import Encoder
from tests.llm.corpus import documents, edge_case_texts, generate_text
from tests.support import to_multiset, load

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f'.,_@[`{Aasz1é東😀 \u0085 　́«",
    "'ll",
    " the",
]


def load_reference_encoder(name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(bundled_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(Path(bundled_tokenizer_path(name)).read_text())
    reference_encode = load_reference_encoder(name)
    text_strategy = st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=30
    ).map("".join)

    @trials(database=None, deadline=None, max_examples=500)
    @given(st.lists(text_strategy | st.text(), min_size=1))
    @example(["white space at the end\n\n", "of a text  ", "stays whole"])
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["before", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_round_trip_with_doc_id_spanning_shards(spark, tmp_path, end_id, dtype):
    rows = [
        (7 if n % 2 else n, generate_text(n, 900)) for n in range(100)
    ] + edge_case_texts()
    first_dir = str(tmp_path / "a")
    second_dir = str(tmp_path / "b")
    encode = load_reference_encoder()
    layouts = {
        first_dir: documents(spark, rows),
        second_dir: documents(spark, rows[::-1], partitions=5),
    }
    for output_dir, df in layouts.items():
        write_token_files(
            df, output_dir, bundled_tokenizer_path(TOKENIZER_FILE), end_id=end_id
        )

    stored = read_token_files(spark, first_dir).orderBy("start").collect()
    assert to_multiset((r.doc_id, r.ids) for r in stored) == to_multiset(
        (i, encode(t) + [end_id]) for i, t in rows
    )
    assert [r.start for r in stored] == [0, *accumulate(r.n_tokens for r in stored)][
        :-1
    ]
    assert [r.doc_id for r in stored] == [
        None,
        None,
        *sorted(r.doc_id for r in stored[2:]),
    ]

    manifest = read_manifest(second_dir)
    shard_tokens = [
        np.fromfile(f"{second_dir}/{entry['name']}.bin", dtype) for entry in manifest
    ]
    assert manifest == read_manifest(first_dir)
    assert np.concatenate(shard_tokens).tolist() == list(
        chain(*(row.ids for row in stored))
    )
    shards = [TokenShard.open(second_dir, entry) for entry in manifest]
    assert sum(7 in shard.doc_ids for shard in shards) > 2
    assert shards[-1][len(shards[-1]) - 1].tolist() == stored[-1].ids


def assert_order_preserved(df, rows, output_dir):
    write_token_files(
        df,
        output_dir,
        bundled_tokenizer_path(TOKENIZER_FILE),
        end_id=2,
        keep_order=True,
    )
    stored = read_token_files(df.sparkSession, output_dir).orderBy("start").collect()
    encode = load_reference_encoder()
    assert [(r.doc_id, r.ids) for r in stored] == [
        (i, encode(text) + [2]) for i, text in rows
    ]
    assert [r.start for r in stored] == [0, *accumulate(r.n_tokens for r in stored)][
        :-1
    ]


def test_preserves_order_when_files_are_split_and_packed_into_tasks(spark, tmp_path):
    rows = [
        (n * 37 % 50, generate_text(n, 20 * n)) for n in range(60)
    ] + edge_case_texts()
    table = pa.table(list(zip(*rows)), ["doc_id", "text"])
    for start in range(0, len(rows), 10):
        pq.write_table(
            table[start : start + 10], tmp_path / f"part-{start:02d}", row_group_size=3
        )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 16_000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings.overridden(spark, split_conf):
        assert_order_preserved(
            spark.read.parquet(str(tmp_path)), rows, f"{tmp_path}/_tokens"
        )
    shard_names = [entry["name"] for entry in read_manifest(f"{tmp_path}/_tokens")]
    assert len(shard_names) > 8 and any(name.endswith("-0001") for name in shard_names)


def test_preserves_partition_order_for_in_memory_input(spark, tmp_path):
    df = spark.createDataFrame(edge_case_texts(), "doc_id long, text string")
    assert_order_preserved(
        df.selectExpr("*", "1 AS origin"), edge_case_texts(), str(tmp_path)
    )


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), bundled_tokenizer_path(TOKENIZER_FILE)
    write_token_files(*args, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args, end_id=2)


def test_sample_documents_match_reference_tokenizer(spark, sample_dir):
    expected = []
    start = 0
    encode = load_reference_encoder()
    for row in sorted(load(sample_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array(encode(row["text"]) + [2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(tokenized_documents(spark, sample_dir)) == to_multiset(expected)
