"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import pytest

import corpus_pipeline
from keyloom.plans.lineage import materialize
from tests.llm.corpus import documents, edge_case_texts, generate_text
from tests.support import to_multiset


def write_input_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "'own' AS rate", "'own' AS copy"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    # The toxic text is synthetic test data.
    rows = [
        (n, generate_text(n, 60) + " idiot" * (n % 10 == 9), "en", f"s{n % 3}")
        for n in range(200)
    ]
    rows += [
        (300, generate_text(1, 60).upper()),
        (301, generate_text(905, 60_000) + " more"),
        *edge_case_texts(),
    ]
    labels = [(n, 1, int(n % 10 == 9)) for n in range(100)]
    benchmark_items = [(0, generate_text(2, 20))]
    data_dir = write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, benchmark_items
    )
    stage_outputs = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, list(stage_outputs.values())[-1], data_dir)
        )
    return stage_outputs


def get_removed_doc_ids(results, from_stage, to_stage):
    removed = to_multiset(results[from_stage].select("doc_id")) - to_multiset(
        results[to_stage].select("doc_id")
    )
    return {doc_id for (doc_id,) in removed}


def test_each_filter_removes_only_expected_documents(results):
    assert get_removed_doc_ids(results, "input", "toxicity") == set(range(9, 200, 10))
    assert get_removed_doc_ids(results, "toxicity", "near_dedup") == {
        300,
        901,
        902,
        905,
        906,
        None,
    }
    assert get_removed_doc_ids(results, "near_dedup", "decontamination") == {2}


def test_stages_preserve_document_columns(results):
    *stage_dfs, _ = results.values()
    assert all(df.dtypes == results["input"].dtypes for df in stage_dfs)
    assert (
        to_multiset(results["mixing"]).keys()
        <= to_multiset(results["decontamination"]).keys()
    )


def test_token_files_contain_every_copy_in_shuffled_order(results):
    mixed_rows = (
        results["mixing"]
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .collect()
    )
    index_rows = results["token_files"].orderBy("start").collect()
    assert len(index_rows) == len(mixed_rows) > len({row.doc_id for row in mixed_rows})
    assert [row.doc_id for row in index_rows] == [row.doc_id for row in mixed_rows]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
