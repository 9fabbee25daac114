"""End-to-end pipeline tests, from raw documents to packed sequences, on synthetic and sample data."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from listweave.llm.queries import BYTE_PAIR_FILE
from listweave.llm.tables import SCHEMAS, resolve_tokenizer_path
from listweave.workspace import materialize
from tests.llm.helpers import generate_text, read_sample_rows, table


def test_each_stage_processes_previous_stage_output(spark, sample_tables):
    clean_text = generate_text(200, 1)
    long_text = generate_text(20_000, 2)
    pii_prefix = generate_text(100, 3)
    noisy_text = generate_text(200, 4).upper().replace(" ", "!! ")
    texts = [
        clean_text,
        None,
        "",
        "spam " * 90,
        noisy_text,
        long_text,
        long_text + " end",
    ]
    texts.append(f"{pii_prefix} a@example.com")
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    extra_columns = dict.fromkeys(
        ["row", "kept", "score", "fingerprint", "length"], F.lit("mine")
    )
    documents_df = table(spark, rows + rows[:1], SCHEMAS["documents"]).withColumns(
        extra_columns
    )
    input_dtypes = documents_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, sample_tables), "stage")
        assert documents_df.dtypes == input_dtypes and set(
            documents_df.select(*extra_columns).first()
        ) == {"mine"}
        doc_ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert doc_ids_by_stage == [
        [0, 0, 4, 5, 6, 7],
        [0, 0, 5, 6, 7],
        [0, 5, 7],
        [0, 5, 7],
    ]
    assert documents_df.where("n_chars = length(text)").count() == 3

    chunks = sorted(
        corpus_pipeline.STAGES[-1][1](spark, documents_df, sample_tables).collect()
    )
    token_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_PAIR_FILE)))
    eos = tokenizer.decode([2])
    assert (
        tokenizer.decode(token_ids)
        == f"{clean_text}{eos}{long_text}{eos}{pii_prefix} [EMAIL]{eos}"
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, [], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_drops_low_quality_and_retains_high_quality_documents(
    spark, sample_tables, tmp_path
):
    corpus_pipeline.main([sample_tables, str(tmp_path)])
    packed_doc_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{tmp_path}/best_fit_packing").collect()
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_tables, "documents")
    }
    packed_texts = {texts[doc_id] for doc_id in packed_doc_ids}
    labels = read_sample_rows(sample_tables, "labels")
    assert len(packed_texts) == len(packed_doc_ids)
    low_quality, high_quality = (
        [texts[row["doc_id"]] for row in labels if row["quality"] == q] for q in (0, 1)
    )
    assert np.mean([text in packed_texts for text in low_quality]) < 0.05
    assert (
        np.mean(
            [text in packed_texts for text in high_quality if len(text.split()) >= 20]
        )
        > 0.97
    )
