"""Tests for each stage of the corpus pipeline. The injected documents and the credential are synthetic."""

import shutil
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ringside.llm import bpe
from ringside.llm.corpus import END_ID, PACKING_TOKENIZER, read_table
from ringside.sources.scratch import stage
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support.compare import collect_rows, collect_sorted_tuples

JUNK, ORIGINAL, COPY, NEAR_COPY, LEAK = range(10**6, 10**6 + 5)


@pytest.fixture(scope="module")
def planted_dir(sample_dir, sample_rows, tmp_path_factory):
    rows = sample_rows("documents")
    high_quality_ids = {
        row["doc_id"] for row in sample_rows("labels") if row["quality"] == 1
    }
    first_lines = [
        row["text"].split("\n")[0] for row in rows if row["doc_id"] in high_quality_ids
    ]
    long_text = "\n".join(first_lines[:200])
    short_text = "\n".join(first_lines[200:210])
    injected_texts = {
        JUNK: short_text.replace(" ", "$$$ "),
        ORIGINAL: long_text,
        COPY: long_text,
        NEAR_COPY: f"{long_text} The end.",
        LEAK: f"{short_text} password=madeUpValue12345 here.",
    }
    rows += [
        rows[0] | {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected_texts.items()
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(rows), corpus_dir / "documents.parquet")
    shutil.copyfile(f"{sample_dir}/labels.parquet", corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def states(spark, planted_dir):
    """Return the documents keyed by ID, for the input and after each stage except the last."""
    stage_dfs = [read_table(spark, planted_dir, "documents")]
    for _, apply in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(stage(apply(spark, stage_dfs[-1], planted_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    return [{row["doc_id"]: row for row in collect_rows(df)} for df in stage_dfs]


def test_each_stage_drops_its_injected_documents_and_leaves_retained_rows_unchanged(
    states,
):
    assert [
        [doc_id for doc_id in sorted(state) if doc_id >= JUNK] for state in states[1:]
    ] == [
        [ORIGINAL, COPY, NEAR_COPY, LEAK],
        [COPY, NEAR_COPY, LEAK],
        [COPY, LEAK],
        [COPY, LEAK],
    ]
    assert all(
        row == states[0][doc_id]
        for state in states[1:4]
        for doc_id, row in state.items()
    )
    assert sorted(row["text"] for row in states[2].values()) == sorted(
        {row["text"] for row in states[1].values()}
    )


def test_high_quality_documents_pass_the_classifier(states, sample_rows):
    assert (
        np.mean(
            [
                row["doc_id"] in states[1]
                for row in sample_rows("labels")
                if row["quality"] == 1
            ]
        )
        > 0.99
    )


def test_redacts_secrets_without_dropping_documents(states):
    assert states[4].keys() == states[3].keys()
    assert states[4][LEAK]["text"].endswith(" password=[SECRET] here.")
    assert all(row["n_chars"] == len(row["text"]) for row in states[4].values())


def test_packed_pieces_decode_to_previous_stage_output(spark, planted_dir, states):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path(PACKING_TOKENIZER))
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in collect_sorted_tuples(
        corpus_pipeline.run(spark, planted_dir), "doc_id", "piece", "ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert {
        key: (tokenizer.decode(ids[:-1]), ids[-1]) for key, ids in tokens_by_doc.items()
    } == {key: (row["text"], END_ID) for key, row in states[4].items()}


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, documents, tmp_path, name, apply
):
    labels = {
        "doc_id": [2, 4, 5, 6, None],
        "quality": pa.array([1, 1, None, 1, 0], pa.int32()),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    edge_case_df, empty_df = (
        documents(rows).withColumn("n_chars", F.lit(None).cast("long"))
        for rows in (EDGE_CASE_ROWS, [])
    )
    result_df = apply(spark, edge_case_df, str(tmp_path))
    if name == "best_fit_packing":
        assert result_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == edge_case_df.dtypes
        assert len(result_df.collect()) == {
            "exact_dedup": 6,
            "simhash_near_dedup": 5,
        }.get(name, len(EDGE_CASE_ROWS))
    assert apply(spark, empty_df, str(tmp_path)).collect() == []
