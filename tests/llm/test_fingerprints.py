"""Check fingerprints against a reference SimHash, and both searches against all-pairs comparison."""

import random
from collections import Counter
from functools import reduce
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from listweave.llm.fingerprints import find_fingerprint_neighbours, with_fingerprint
from listweave.llm.hamming import FINGERPRINTS_PER_BAND
from listweave.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    shingle_fingerprint,
    build_spanning_edges,
)
from listweave.llm.queries import near_duplicate_groups
from tests.builders import session_with_limits
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered,
    generate_text,
    read_sample_rows,
    table,
)

ALL_BITS = 2**64 - 1
DDL = "doc_id bigint, fingerprint bigint"


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


def _reference_simhash(weights: dict[int, int]) -> int:
    sums = (
        sum(w if h >> bit & 1 else -w for h, w in weights.items()) for bit in range(64)
    )
    return _to_signed_int64(
        sum(1 << bit for bit, total in enumerate(sums) if total > 0)
    )


def _component_labels(fingerprints: list[int], max_bits: int) -> list[int]:
    labels: dict[int, int] = {}
    for root in range(len(fingerprints)):
        stack = [root] if labels.setdefault(root, root) == root else []
        while stack:
            current = fingerprints[stack.pop()]
            for candidate, fingerprint in enumerate(fingerprints):
                if (
                    candidate not in labels
                    and _distance(current, fingerprint) <= max_bits
                ):
                    labels[candidate] = root
                    stack.append(candidate)
    return [labels[index] for index in range(len(fingerprints))]


def _random_walk_fingerprints() -> list[int]:
    """Generate random walks with near-threshold steps, a dense cluster and boundary values."""
    rng, fingerprints = random.Random(1), [0, ALL_BITS, 2**63]
    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(10):
            flipped_bits = rng.sample(range(64), rng.randint(0, 6))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    fingerprints += [
        fingerprints[3] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for _ in range(80)
    ]
    return list(map(_to_signed_int64, fingerprints))


def test_fingerprint_matches_weighted_simhash(spark):
    def compute_expected(text):
        words = (text or "").lower().encode().split()
        terms = Counter(pairwise(words) if len(words) > 1 else [tuple(words)])
        hashes = (
            reduce(lambda seed, w: xxhash.xxh64_intdigest(w, seed), t, 42)
            for t in terms
        )
        return _reference_simhash(
            {h: n.bit_length() for h, n in zip(hashes, terms.values(), strict=True)}
        )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(400),
        "a b " * 40 + "c d e f g h",
        "tie of three",
    ]
    actual = collect_ordered(with_fingerprint(corpus(spark, texts)), "fingerprint")
    assert actual == list(map(compute_expected, texts))


@pytest.mark.parametrize(("radius", "key_blocks", "band"), [(3, 3, 256), (5, 1, 4)])
def test_neighbour_search_returns_each_neighbour_once(spark, radius, key_blocks, band):
    fingerprints = _random_walk_fingerprints()
    df = table(
        session_with_limits(spark, {FINGERPRINTS_PER_BAND: band}),
        enumerate([*fingerprints, None]),
        DDL,
    )
    neighbours_df = find_fingerprint_neighbours(df, radius, key_blocks)
    pairs_df = neighbours_df.select("fingerprint", F.explode("neighbours"))
    expected = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < _distance(a, b) <= radius
    }
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_shingle_fingerprint_weights_shingles_by_frequency():
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        generate_text(300),
        "A b c d e",
        "x " * 50 + "y z",
    ]:
        words = text.encode().lower().split()
        starts = range(max(len(words) - 3, 1) if words else 0)
        hashes = (
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts
        )
        assert shingle_fingerprint(text, 4) == _reference_simhash(Counter(hashes))


@pytest.mark.parametrize(("max_bits", "band"), [(4, 256), (4, 3), (1, 256), (5, 8)])
def test_groups_match_connected_components(spark, max_bits, band):
    fingerprints = _random_walk_fingerprints()
    df = table(
        session_with_limits(spark, {FINGERPRINTS_PER_BAND: band}),
        enumerate(fingerprints),
        DDL,
    )
    actual = collect_ordered(group_near_duplicates(df, max_bits), "component_id")
    assert actual == _component_labels(fingerprints, max_bits)


def test_spanning_edges_stay_sparse_for_dense_cluster(spark):
    fingerprints = {
        _to_signed_int64(1 << i | 1 << j) for i in range(64) for j in range(64)
    }
    assert (
        build_spanning_edges(table(spark, enumerate(fingerprints), DDL)).count()
        < len(fingerprints) ** 2 / 20
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(3000)
    other_text = generate_text(50, 1)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (5, None),
        (6, " "),
    ]
    rows += [(None, other_text), (None, other_text)]
    actual = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [(3, text + " more"), (5, None), (None, other_text)]
    )


def test_near_duplicate_groups_match_reference_on_sample_data(spark, sample_tables):
    documents = read_sample_rows(sample_tables, "documents")
    fingerprints = [
        shingle_fingerprint(document["text"] or "", 4) for document in documents
    ]
    expected = [
        (
            document["doc_id"],
            f"{fingerprint & ALL_BITS:016x}",
            documents[root]["doc_id"],
        )
        for document, fingerprint, root in zip(
            documents, fingerprints, _component_labels(fingerprints, 4)
        )
    ]
    assert (
        sorted(map(tuple, near_duplicate_groups(spark, sample_tables).collect()))
        == expected
    )
