"""Tests for text metrics against reference counts and for filtering hosts of different sizes."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from listweave.llm.quality_rules import (
    apply_quality_rules,
    filter_by_quality_rules,
    fit_beta_prior,
    with_text_metrics,
)
from listweave.llm.queries import quality_rule_verdicts
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered,
    generate_text,
    read_sample_rows,
    table,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DDL = "doc_id int, text string, source string"


def _compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "<b>\n"], k=size)) for size in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 8,
        "x " * 9,
        generate_text(30_000) + " " + generate_text(500),
    ]
    actual = sorted(
        with_text_metrics(corpus(spark, texts))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert [row[1:] for row in actual] == list(map(_compute_expected_metrics, texts))


def test_values_at_threshold_pass(spark):
    def make_words(count, prefix="w"):
        return " ".join(f"{prefix}{n}" for n in range(count))

    cases = {
        make_words(19): False,
        make_words(20): True,
        f"{make_words(15)} {make_words(70, 'x')} {make_words(15)}": True,
        f"{make_words(15)} {make_words(69, 'x')} {make_words(15)}": False,
        make_words(100) + "#" * 10: True,
        make_words(100) + "#" * 11: False,
        make_words(100) + "\nline" * 4: True,
        make_words(100) + "\nline" * 5: False,
        None: False,
    }
    documents_df = table(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(cases)], DDL
    )
    assert collect_ordered(
        apply_quality_rules(with_text_metrics(documents_df)), "kept"
    ) == list(cases.values())


def test_rejects_low_quality_host_only_with_enough_documents(spark):
    host_counts = {f"usual {n}": (18, 2) for n in range(30)}
    host_counts |= {"large": (40, 160), "small": (1, 4), None: (1, 50)}
    rows = [
        (0, text, host)
        for host, (n_passing, n_failing) in host_counts.items()
        for text in [generate_text(40)] * n_passing + ["too short"] * n_failing
    ]
    passing_df = apply_quality_rules(with_text_metrics(table(spark, rows, DDL))).where(
        "NOT failed"
    )
    assert dict(passing_df.select("source", "kept").collect()) == {
        h: h != "large" for h in host_counts
    }
    counts_df = (
        filter_by_quality_rules(table(spark, rows, DDL)).groupBy("source").count()
    )
    assert dict(counts_df.collect()) == {
        h: n_passing for h, (n_passing, _) in host_counts.items() if h != "large"
    }


def test_recovers_beta_prior_from_host_failure_counts(spark):
    rng = np.random.default_rng(0)
    document_counts = rng.integers(1, 60, size=5000)
    failure_counts = rng.binomial(document_counts, rng.beta(4, 16, size=5000))
    hosts_df = table(
        spark,
        zip(document_counts, failure_counts, strict=True),
        "documents bigint, failures bigint",
    )
    assert fit_beta_prior(hosts_df, (1, 1000)) == pytest.approx((0.2, 20), rel=0.15)


def test_report_metrics_match_reference(spark, sample_tables):
    actual = sorted(quality_rule_verdicts(spark, sample_tables).collect())
    for row, document in zip(
        actual, read_sample_rows(sample_tables, "documents"), strict=True
    ):
        assert row[1:6] == _compute_expected_metrics(document["text"])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
