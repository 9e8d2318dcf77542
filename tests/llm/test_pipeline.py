"""Tests that each pipeline stage processes the full output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from linemill.storage.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text


def write_table(folder, name, rows, **column_types):
    schema = pa.schema(column_types)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_text(40, n), ("books", "web", None)[n % 3]) for n in range(60)
    ]
    # The insult is synthetic test data.
    toxic = [
        (100 + n, f"{generate_text(20, 100 + n)} nincompoop", "web") for n in range(20)
    ]
    duplicates = [
        (200, clean[0][1].replace(" ", "\n"), "web"),
        clean[1],
        (None, clean[2][1], None),
    ]
    edge_cases = [
        (300, f"{clean[3][1]} more", "web"),
        (301, None),
        (302, ""),
        (303, generate_text(2_000, 303)),
    ]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic]
    write_table(tmp_path, "labels", labels, doc_id=pa.int64(), toxic=pa.int32())

    docs_df = input_df = documents(spark, clean + toxic + duplicates + edge_cases)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        corpus.assert_extra_columns_preserved(docs_df, input_df)
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["toxicity"] == Counter(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert ids_by_stage["exact_dedup"] == Counter([*range(60), 300, 301, 303])
    assert ids_by_stage["near_dedup"] == Counter([*range(60), 301, 303])
    assert {ids_by_stage["mixing"][n] for n in range(0, 60, 3)} == {3}
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
    assert (
        Counter(row.doc_id for row in docs_df.filter("start = 0").collect())
        == ids_by_stage["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_table(
        tmp_path,
        "documents",
        [],
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
    )
    write_table(tmp_path, "labels", [], doc_id=pa.int64(), toxic=pa.int32())
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns[-2:] == ["sequence_id", "offset"]
    assert packed_df.count() == 0
