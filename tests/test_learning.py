"""Evaluate the trained models on held-out data."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from listweave.cli import main
from listweave.plans.learning.match_model import (
    TRAINING_CUTOFF,
    fit_match_model,
    learned_match_probability,
    score_pairs,
)
from listweave.plans.learning.request_type import learned_request_type
from listweave.plans.learning.review_queue import active_review_queue, plan_reviews
from listweave.schemas import PAIR_KEY, TABLE_SCHEMAS
from tests.builders import make_df, collect_tuples
from tests.compare import expected_sql_rows


def _get_name_candidates(tables_dir):
    return {
        tuple(row[key] for key in PAIR_KEY)
        for row in expected_sql_rows(tables_dir, "name_pairs")
    }


@pytest.fixture
def evidence(spark):
    """Return synthetic pairs: 60 with the first feature set and 40 with the second."""
    rows = [("Entity", n, n, float(n < 60), float(n >= 60)) for n in range(100)]
    return make_df(
        spark,
        rows,
        "type string, uk_id bigint, ofac_id bigint, one double, other double",
    )


@pytest.fixture
def reviews(spark):
    """Return synthetic verdicts (80% positive) for 50 pairs that have the first feature."""
    rows = [(n, f" {n}", n, TRAINING_CUTOFF, n % 5 > 0) for n in range(50)]
    return make_df(spark, rows, TABLE_SCHEMAS["match_reviews"])


def test_match_model_predicts_held_out_verdicts_and_can_be_reloaded(
    spark, sample_tables, tmp_path
):
    scored = learned_match_probability(spark, sample_tables, str(tmp_path))
    held_out_verdicts = {
        (row["uk_id"], row["ofac_id"]): row["verdict"]
        for row in expected_sql_rows(sample_tables, "verdicts")
        if row["first_decided_at"] >= TRAINING_CUTOFF
    }
    rows = scored.collect()
    assert all(row.held_out == (row[1:3] in held_out_verdicts) for row in rows)

    predicted = np.array([row.match_probability for row in rows if row.held_out])
    confirmed = np.array([held_out_verdicts[row[1:3]] for row in rows if row.held_out])
    area_under_roc = (
        np.mean(np.sign(predicted[confirmed, None] - predicted[~confirmed]) + 1) / 2
    )
    assert len(confirmed) >= 100
    assert area_under_roc >= 0.9
    assert np.mean((predicted - confirmed) ** 2) <= 0.12

    main(["score", sample_tables, f"{tmp_path}/match_model", f"{tmp_path}/scores"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/scores")) == collect_tuples(
        scored.drop("held_out")
    )


def test_match_model_scores_every_pair_despite_missing_values(spark, awkward_tables):
    scored = learned_match_probability(spark, awkward_tables)
    valid = scored.where("match_probability BETWEEN 0 AND 1")
    assert collect_tuples(valid, *PAIR_KEY) == sorted(
        _get_name_candidates(awkward_tables)
    )


def test_newly_fitted_model_scores_in_session_with_observed_metrics(evidence, reviews):
    evidence.observe(Observation(), F.count("*")).collect()
    scored = score_pairs(fit_match_model(evidence, reviews), evidence)
    assert scored.where("uk_id = 55").first().match_probability == pytest.approx(
        0.8, abs=0.02
    )


def test_review_queue_prioritizes_features_without_labels(evidence, reviews):
    queue = plan_reviews(evidence, reviews, batches=3, batch_size=2).collect()
    assert len({row.uk_id for row in queue}) == 6
    assert all(row.uk_id >= 60 for row in queue)
    gains = [row.expected_gain for row in queue]
    assert gains == sorted(gains, reverse=True)


def test_batches_are_full_as_long_as_pairs_remain(evidence, reviews):
    queue = plan_reviews(evidence, reviews.limit(0), batches=6, batch_size=20).collect()
    assert [row[:2] for row in queue] == [
        (b, p) for b in range(1, 6) for p in range(1, 21)
    ]
    assert sorted(row.uk_id for row in queue) == list(range(100))


def test_active_learning_outperforms_random_sampling(spark):
    rng = np.random.default_rng(0)
    feature_rates = [1, 0.5, 0.5, 0.05, 0.05, 0.05, 0.05]
    true_weights = np.array([-1, 2, 1, -4, -4, 3, 3])
    features, held_out = (rng.random((2, 3000, 7)) < feature_rates).astype(float)

    def predict_proba(rows, weights):
        return 1 / (1 + np.exp(-rows @ weights))

    def sample_labels():
        return rng.random(len(features)) < predict_proba(features, true_weights)

    def compute_held_out_mse(selected_ids):
        train_features = features[[*range(40), *selected_ids]]
        labels = np.concatenate([initial_labels, sample_labels()[selected_ids]])
        weights = np.zeros(7)
        for _ in range(20):
            fitted = predict_proba(train_features, weights)
            hessian = (
                train_features.T * fitted * (1 - fitted)
            ) @ train_features + np.eye(7)
            weights += np.linalg.solve(
                hessian, train_features.T @ (labels - fitted) - weights
            )
        return np.mean(
            (predict_proba(held_out, weights) - predict_proba(held_out, true_weights))
            ** 2
        )

    initial_labels = sample_labels()[:40]
    feature_schema = ", ".join(f"f{n} double" for n in range(6))
    pairs = [("Entity", n, n, *row[1:]) for n, row in enumerate(features)]
    review_rows = [
        (n, str(n), n, TRAINING_CUTOFF, label) for n, label in enumerate(initial_labels)
    ]
    queue = plan_reviews(
        make_df(
            spark, pairs, f"type string, uk_id bigint, ofac_id bigint, {feature_schema}"
        ),
        make_df(spark, review_rows, TABLE_SCHEMAS["match_reviews"]),
        batches=3,
        batch_size=20,
    )
    queued_ids = [row.uk_id for row in queue.collect()]
    random_samples = (40 + rng.choice(2960, 60, replace=False) for _ in range(200))
    errors = np.mean(
        [
            (compute_held_out_mse(queued_ids), compute_held_out_mse(sample))
            for sample in random_samples
        ],
        axis=0,
    )
    assert errors[0] < 0.8 * errors[1]


def test_expected_gains_match_direct_information_matrix_inversion(evidence, reviews):
    scored = (
        score_pairs(fit_match_model(evidence, reviews), evidence)
        .orderBy("uk_id")
        .toPandas()
    )
    design_matrix = np.column_stack([np.ones(len(scored)), scored.one, scored.other])
    variance = (scored.match_probability * (1 - scored.match_probability)).to_numpy()
    fisher_information = np.einsum(
        "n,ni,nj->nij", variance, design_matrix, design_matrix
    )

    def compute_expected_loss(reviewed_ids):
        covariance = np.linalg.inv(
            np.eye(3) + fisher_information[reviewed_ids].sum(axis=0)
        )
        return np.trace(covariance @ fisher_information.mean(axis=0)) / 2

    reviewed_ids = list(range(50))
    for pair in plan_reviews(evidence, reviews, batches=3, batch_size=1).collect():
        current_loss = compute_expected_loss(reviewed_ids)
        gains = {
            n: current_loss - compute_expected_loss([*reviewed_ids, n])
            for n in range(100)
            if n not in reviewed_ids
        }
        assert pair.expected_gain == pytest.approx(gains[pair.uk_id])
        assert pair.expected_gain == pytest.approx(max(gains.values()))
        reviewed_ids.append(pair.uk_id)


def test_review_queue_contains_unique_undecided_candidates(spark, awkward_tables):
    queue = collect_tuples(
        active_review_queue(spark, awkward_tables, batches=2, batch_size=5), *PAIR_KEY
    )
    decided_pairs = {
        (row["uk_id"], row["ofac_id"])
        for row in expected_sql_rows(awkward_tables, "verdicts")
    }
    assert len(set(queue) & _get_name_candidates(awkward_tables)) == len(queue) == 10
    assert not {pair[1:] for pair in queue} & decided_pairs


def test_request_type_model_is_accurate_on_unseen_names(spark, sample_tables):
    types_by_name, seen_names = {}, set()
    for request in expected_sql_rows(sample_tables, "cleaned_requests"):
        if request["name"] and request["type"] in ("Entity", "Individual"):
            types_by_name.setdefault(request["name"], set()).add(request["type"])
        if request["requested_at"] < TRAINING_CUTOFF:
            seen_names.add(request["name"])

    held_out = learned_request_type(spark, sample_tables).where("held_out").collect()
    assert {row.name for row in held_out} == {
        n for n in types_by_name.keys() - seen_names if len(types_by_name[n]) == 1
    }
    assert (
        np.mean([row.predicted_type in types_by_name[row.name] for row in held_out])
        >= 0.9
    )


def test_every_requested_name_has_a_predicted_type(spark, awkward_tables):
    names = {
        row["name"] for row in expected_sql_rows(awkward_tables, "cleaned_requests")
    } - {None, ""}
    predicted = learned_request_type(spark, awkward_tables).dropna()
    assert collect_tuples(predicted, "name") == [(name,) for name in sorted(names)]
