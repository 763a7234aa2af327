"""Tests that each pipeline stage removes only the injected defects that it targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabcart.sources.tables import read_table
from cabcart.workspace import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, replace_random_words, prose
from tests.llm.test_quality import junk


@pytest.fixture
def data_folder(corpus, frame, tmp_path):
    def write_tables(rows, labels, items):
        tables = {
            "documents": corpus(rows).withColumn(
                "n_chars", F.length("text").cast("bigint")
            ),
            "labels": frame("doc_id bigint, quality int", labels),
            "benchmark": frame("item_id bigint, text string", items),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_defects(
    spark, data_folder, plain_ids, no_broadcast
):
    clean = {key: prose(100 + key, key) for key in range(100, 200)}
    low_quality = {key: junk(100, key) for key in range(200, 240)}
    item = prose(36, seed=1000)
    injected = {
        300: clean[100],
        301: replace_random_words(clean[199].split(" "), 1, seed=1),
        302: f"{prose(240, 302)}\n{clean[101]}",
        303: f"{prose(72, 303)}\n{item}\n{prose(72, 304)}",
    }
    labels = [(key, int(key in clean)) for key in [*clean, *low_quality]]
    sf_dir = data_folder(
        [*EDGE_CASE_ROWS, *(clean | low_quality | injected).items()],
        labels,
        [(1, item)],
    )

    docs = read_table(spark, sf_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), "stage")
        assert (
            docs.dtypes == input_docs.dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    filtered, deduplicated, trimmed, decontaminated = stage_outputs
    assert {*clean, *injected, 5, 8} <= set(filtered) and not {
        *low_quality,
        1,
        2,
        3,
        None,
    } & set(filtered)
    assert set(filtered) - set(deduplicated) == {300, 301}
    assert [key for key in deduplicated if trimmed[key] != deduplicated[key]] == [302]
    assert set(trimmed) - set(decontaminated) == {303}

    packed = dict.fromkeys(decontaminated, b"")
    for chunk in sorted(corpus_pipeline.run(spark, sf_dir).collect()):
        packed[chunk.doc_id] += chunk.ids
    assert packed == {
        key: np.array(plain_ids(text), "<u4").tobytes()
        for key, text in decontaminated.items()
    }


def test_empty_tables_produce_no_sequences(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([], [], [])).isEmpty()
