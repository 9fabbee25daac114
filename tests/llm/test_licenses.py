"""Tests for license scanning: exact phrase matching and fuzzy matching of edited notices."""

import random
import re

from listweave.llm.license_templates import BASE_PHRASES, NOTICES, phrase
from listweave.llm.licenses import scan_licenses
from listweave.llm.queries import license_labels
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered,
    generate_text,
    read_sample_rows,
)


def _words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _places(text: str | None, templates) -> list[tuple[int, str]]:
    words = _words(text)
    phrases = [(t.text.split(), t.label) for t in templates]
    return sorted(
        (start, label)
        for start in range(len(words))
        for phrase_words, label in phrases
        if words[start : start + len(phrase_words)] == phrase_words
    )


def test_phrase_matches_equal_brute_force_search(spark):
    rng = random.Random(0)
    parts = [
        "MIT",
        "mit",
        "License,",
        "license",
        "apache-",
        "general\npublic",
        "public",
        "mité",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(parts, k=size)) for size in range(60)),
    ]
    templates = [
        *BASE_PHRASES,
        phrase("one", "apache"),
        phrase("echo", "mit mit mit mit"),
    ]
    actual = collect_ordered(
        scan_licenses(corpus(spark, texts * 2), templates), "licenses"
    )
    matches = [
        sorted((span["start"], span["label"]) for span in spans) for spans in actual
    ]
    assert matches == [_places(text, templates) for text in texts * 2]


def test_edited_notice_matches_as_one_span_and_fragments_do_not_match(spark):
    words = _words(NOTICES[0].text)
    edited = [
        *words[:15],
        "and",
        "also",
        *words[15:30],
        *words[33:50],
        "changed",
        *words[51:],
    ]
    fragments = [
        f"{' '.join(words[i : i + 8])} {generate_text(30)}"
        for i in range(0, len(words), 8)
    ]
    texts = [["before", *edited, "after"], words + words, words[:20], fragments]
    actual = collect_ordered(
        scan_licenses(corpus(spark, map(" ".join, texts))), "licenses"
    )
    bounds = [[(span["start"], span["end"]) for span in spans] for spans in actual]
    repeated_bounds = [(0, len(words)), (len(words), 2 * len(words))]
    assert bounds == [[(1, 1 + len(edited))], repeated_bounds, [], []]
    assert actual[0][0]["label"] == "mit" and actual[0][0]["score"] == (
        len(words) - 4
    ) / len(words)


def test_empty_template_list_returns_no_matches(spark):
    assert collect_ordered(
        scan_licenses(corpus(spark, ["mit license"]), []), "licenses"
    ) == [[]]


def test_report_contains_base_phrase_positions(spark, sample_tables):
    actual = sorted(license_labels(spark, sample_tables).collect())
    for row, document in zip(
        actual, read_sample_rows(sample_tables, "documents"), strict=True
    ):
        matches = _places(document["text"], BASE_PHRASES)
        starts = [start for start, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert row.n_words == len(_words(document["text"]))
        assert row[2:6] == (len(matches), starts[0], starts[-1], ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and bool(row.score) == bool(
            row.labels
        )
