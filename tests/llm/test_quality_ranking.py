"""Tests for pairwise preference learning, the quantile threshold and held-out accuracy."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from listweave.llm.quality_ranking import (
    fit_bradley_terry,
    train_quality_model,
    score_quality,
)
from listweave.llm.queries import quality_scores
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered,
    generate_text,
    read_sample_rows,
    table,
)

# Inject noise into every fourth text to create low-quality examples.
TEXTS = [
    generate_text(80, n).replace(" ", "### " if n % 4 == 0 else " ") for n in range(100)
]
LABELS = [(n, int(n % 4 > 0)) for n in range(40)]
LABEL_DDL = "doc_id bigint, quality int"


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.7, 0.0])
    features = rng.normal(size=(500, 3)).astype(np.float32)
    left, right = rng.integers(500, size=(2, 20_000))
    left_wins = (
        rng.logistic(size=20_000) < (features[left] - features[right]) @ true_weights
    )
    fitted_weights = fit_bradley_terry(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_scores_unlabelled_documents_despite_invalid_and_duplicate_labels(spark):
    edge_case_labels = [(None, 1), (1, None), (1, 1), (50, 0), (50, 1), (999, 0)]
    model = train_quality_model(
        corpus(spark, TEXTS),
        table(spark, LABELS + edge_case_labels, LABEL_DDL),
        None,
        8,
    )
    scored_df = score_quality(corpus(spark, TEXTS + EDGE_CASE_TEXTS), model)
    scores = collect_ordered(scored_df, "score")
    assert [score >= 0.3 for score in scores[:100]] == [n % 4 > 0 for n in range(100)]
    assert all(0 <= score <= 1 for score in scores) and scores[100] == scores[101]


def test_rejects_requested_fraction_of_full_corpus(spark):
    model = train_quality_model(
        corpus(spark, TEXTS), table(spark, LABELS, LABEL_DDL), reject_share=0.6
    )
    accepted_count = (
        score_quality(corpus(spark, TEXTS), model).where("predicted = 1").count()
    )
    assert accepted_count == pytest.approx(40, abs=3)


def test_accepts_all_documents_when_no_preference_pairs_exist(spark):
    model = train_quality_model(
        corpus(spark, TEXTS), table(spark, [(1, 1), (2, 1)], LABEL_DDL)
    )
    assert set(
        collect_ordered(score_quality(corpus(spark, TEXTS), model), "predicted")
    ) == {1}


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    scores = sorted(quality_scores(spark, sample_tables).collect())
    scores_by_id = {row.doc_id: row for row in scores}
    labels = read_sample_rows(sample_tables, "labels")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    held_out = [label for label in labels if scores_by_id[label["doc_id"]].held_out]
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        predictions = [
            scores_by_id[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions) > 0

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    schema = pq.read_schema(f"{sample_tables}/labels.parquet")
    pq.write_table(pa.Table.from_pylist(labels, schema), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_tables}/documents.parquet", tmp_path)
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == scores
