"""End-to-end pipeline tests on a small corpus with one case per stage. The email address is fictional."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from millrace.llm import packing
from millrace.llm.documents import DOCUMENTS
from millrace.sources.storage import read_table, write_table
from tests.llm.samples import EDGE_CASE_DOCS, INVALID_ID_DOCS, prose
from tests.support import collect_rows


def test_each_stage_consumes_previous_stage_output(spark, frame, tmp_path):
    texts = {
        1: prose(1),
        2: f"Home | News | Sport\n{prose(1)} ",
        3: prose(3, 2000),
        4: prose(3, 2000) + " Added.",
        5: prose(5) + " Write to ann@mail.test.",
        6: "spam " * 50,
        7: None,
    }
    write_table(
        frame([(*doc, "en", None, 0) for doc in texts.items()], DOCUMENTS.schema),
        str(tmp_path),
        "documents",
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        read_table(spark, f"{tmp_path}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [[row[0] for row in collect_rows(df)] for df in stage_dfs]
    assert doc_ids_by_stage == [[1, 2, 3, 4, 5], [2, 3, 4, 5], [2, 3, 5], [2, 3, 5]]
    expected = {2: prose(1) + " ", 3: texts[3], 5: prose(5) + " Write to [EMAIL]."}
    assert collect_rows(stage_dfs[-1]) == [
        (doc_id, text, "en", None, len(text)) for doc_id, text in expected.items()
    ]
    assert {doc_id for (doc_id,) in collect_rows(packed_df, "doc_id")} == set(expected)


def test_stored_chunks_assemble_into_training_sequences(spark, corpus, tmp_path):
    texts = [prose(1), prose(2, 6000), ""]
    docs_df = corpus(list(enumerate(texts)))
    chunks_df = write_table(
        corpus_pipeline.pack_sequences(spark, docs_df, ""), str(tmp_path), "packing"
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(chunks_df).collect()
    }
    actual = [[] for _ in texts]
    for chunk in chunks_df.orderBy("piece").collect():
        actual[chunk.doc_id] += sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert actual == [
        token_ids.tolist()
        for token_ids in packing.load_word_encoder().encode(pa.array(texts))
    ]


def test_every_stage_handles_edge_case_rows(spark, corpus):
    docs_df = corpus(
        [(*doc, None, None, None) for doc in EDGE_CASE_DOCS + INVALID_ID_DOCS],
        DOCUMENTS.schema,
    )
    *filtered_dfs, packed_df = (
        stage(spark, docs_df, "") for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes[:5] for df in filtered_dfs)
    assert [len(df.collect()) for df in filtered_dfs] == [11, 14, 14, 20]
    invalid_ids_by_stage = [
        [
            doc_id
            for (doc_id,) in collect_rows(df, "doc_id")
            if doc_id is None or doc_id >= 50
        ]
        for df in filtered_dfs
    ]
    all_ids = [50, 51, 51, 52, 52, None]
    deduplicated_ids = [50, 51, 52, 52]
    assert invalid_ids_by_stage == [
        all_ids,
        deduplicated_ids,
        deduplicated_ids,
        all_ids,
    ]
    assert collect_rows(filtered_dfs[-1], "doc_id", "text") == collect_rows(
        docs_df, "doc_id", "text"
    )
    assert packed_df.where("piece = 0").count() == 20


def test_empty_corpus(spark, frame, tmp_path):
    write_table(frame([], DOCUMENTS.schema), str(tmp_path), "documents")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
