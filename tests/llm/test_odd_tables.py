"""Tests for every operator on empty tables, nulls, duplicate rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from listweave.llm import queries
from listweave.llm.fingerprints import find_fingerprint_neighbours, with_fingerprint
from listweave.llm.licenses import scan_licenses
from listweave.llm.main_text import extract_main_text, train_block_labeller
from listweave.llm.near_duplicates import (
    group_near_duplicates,
    with_shingle_fingerprint,
)
from listweave.llm.packing import pack_chunks
from listweave.llm.personal_data import find_personal_data, train_span_model
from listweave.llm.piece_model import read_piece_model
from listweave.llm.quality_ranking import train_quality_model, score_quality
from listweave.llm.quality_rules import apply_quality_rules, with_text_metrics
from listweave.llm.sentence_pieces import decode_pieces, encode_pieces
from listweave.llm.tables import resolve_tokenizer_path
from listweave.llm.url_filter import apply_url_rules, build_blocked_host_rules
from tests.llm.helpers import generate_text, table

PIECE_MODEL = read_piece_model(resolve_tokenizer_path(queries.PIECE_MODEL_FILE))
DDL = "doc_id bigint, text string, source string"
ROWS = [
    (None, None, None),
    (None, "", "a"),
    (1, "http://casino.example/ a@example.com MIT License", "a"),
    (1, "http://casino.example/ a@example.com MIT License", "a"),
    (1, generate_text(30), None),
    (2, generate_text(40_000), "b"),
]
CONFLICTING_COLUMNS = (
    "_fields _FOUND _key _serial _winner _rank _shard _slots address col count first label run "
    "text_key value words row a.b"
).split()


def _train_and_score_quality(df):
    labels_df = table(df.sparkSession, [(1, 0), (2, 1)], "doc_id bigint, quality int")
    return score_quality(df, train_quality_model(df, labels_df))


OPERATORS = {
    "decoded": lambda df, _: decode_pieces(encode_pieces(df, PIECE_MODEL), PIECE_MODEL),
    "spans": lambda df, _: find_personal_data(df, train_span_model(df)),
    "verdict": lambda df, _: apply_url_rules(
        df, build_blocked_host_rules(df.sparkSession), "text"
    ),
    "score": lambda df, _: _train_and_score_quality(df),
    "sequence_id": lambda df, _: pack_chunks(df.withColumn("length", F.lit(3)), 8),
    "licenses": lambda df, _: scan_licenses(df),
    "fingerprint": lambda df, _: with_fingerprint(df),
    "is_first": lambda df, _: group_near_duplicates(with_shingle_fingerprint(df)),
    "kept": lambda df, _: apply_quality_rules(with_text_metrics(df)),
    "text": lambda df, labeller: extract_main_text(df, labeller, html="source"),
}


@pytest.mark.parametrize("output", OPERATORS)
def test_operator_populates_every_row_and_preserves_other_columns(
    spark, block_labeller, output
):
    extra_columns = {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, output)}
    input_df = table(spark, ROWS, DDL).withColumns(extra_columns).coalesce(2)
    result_df = OPERATORS[output](input_df, block_labeller)
    actual = result_df.toArrow().to_pylist()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert Counter(row["doc_id"] for row in actual) == Counter(row[0] for row in ROWS)
    assert all(row[name] == "mine" for row in actual for name in CONFLICTING_COLUMNS)
    assert all(row[output] not in (None, "mine") for row in actual)

    empty_result_df = OPERATORS[output](input_df.limit(0), block_labeller)
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


def test_empty_table_yields_no_chunks_or_neighbours_but_trains_labeller(spark):
    empty_df = table(spark, [], f"{DDL}, fingerprint bigint, html string")
    assert (
        queries.training_pieces(empty_df).collect()
        == find_fingerprint_neighbours(empty_df).collect()
        == []
    )
    assert train_block_labeller(empty_df, composed_pages=3)
