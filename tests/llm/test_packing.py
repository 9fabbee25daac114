"""Tests comparing token IDs to the tokenizers library and packing to naive best-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listweave.llm.byte_pairs import BytePairEncoder, read_bpe_vocabulary
from listweave.llm.frames import MAX_BROADCAST_ROWS
from listweave.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_best_fit,
)
from listweave.llm.queries import BYTE_PAIR_FILE, packing_layout
from listweave.llm.tables import resolve_tokenizer_path
from tests.builders import session_with_limits
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    read_sample_rows,
    table,
)

VOCABULARY = read_bpe_vocabulary(resolve_tokenizer_path(BYTE_PAIR_FILE))
ENCODER = BytePairEncoder(VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_PAIR_FILE)))


def _encode_with_reference(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def _compute_best_fit_bin_sizes(lengths: list[int], capacity: int) -> list[int]:
    bin_sizes: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in bin_sizes if size + length <= capacity]:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def _get_contiguous_bin_sizes(slots) -> list[int]:
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    assert sorted(bin_sizes) == list(range(len(bin_sizes)))
    return sorted(bin_sizes.values())


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=4) | st.sampled_from([*"  \n\t\xa0\x1c'sa1", "<|endoftext|>"])
    )
)
def test_encoding_matches_reference_for_arbitrary_text(parts):
    assert ENCODER.encode("".join(parts)).tolist() == _encode_with_reference(
        "".join(parts)
    )


def test_encoding_matches_reference_for_long_repetitive_text():
    for text in (" " * 200_000 + "x", "ab" * 100_000, "\n" * 50_001 + "x"):
        assert ENCODER.encode(text).tolist() == _encode_with_reference(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_bpe_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


@settings(max_examples=500, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_packing_plan_matches_best_fit_decreasing(histogram):
    slots = [
        (
            s.first_sequence + n // s.per_sequence,
            s.offset + n % s.per_sequence * s.length,
            s.length,
        )
        for s in plan_best_fit(histogram, 24)
        for n in range(s.pieces)
    ]
    assert Counter(length for *_, length in slots) == histogram
    assert _get_contiguous_bin_sizes(slots) == _compute_best_fit_bin_sizes(
        list(Counter(histogram).elements()), 24
    )


def test_packing_plan_size_is_bounded_for_large_chunk_counts():
    histogram = {length: 10**11 // length for length in range(1, 1025)}
    assert len(plan_best_fit(histogram, 1024)) < 10_000


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_documents_round_trip_through_packed_sequences(spark, broadcast_rows):
    session = session_with_limits(spark, {MAX_BROADCAST_ROWS: broadcast_rows})
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(500),
        *["same length"] * 40,
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(corpus(session, texts), VOCABULARY, 16, end_id=2), 16
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(packed_df.collect()):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        assert chunk.length == 16 or chunk.piece == 0
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        tokens_by_doc[chunk.doc_id] += ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert list(tokens_by_doc.values()) == [
        [*_encode_with_reference(text), 2] for text in texts
    ]


def test_empty_chunks_get_no_slot_and_oversized_chunks_raise(spark):
    chunks_df = table(spark, [(0, None), (1, 0), (2, 5)], "id int, length int")
    slots = [row[2:] for row in sorted(pack_chunks(chunks_df, 8).collect())]
    assert slots == [(None, None), (None, None), (0, 0)]
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_chunks(chunks_df, 4)


def test_report_packs_all_sample_tokens(spark, sample_tables):
    expected = []
    for document in read_sample_rows(sample_tables, "documents"):
        ids = np.array([*_encode_with_reference(document["text"]), 2], "<u4")
        start = 0
        for chunk_index, chunk in enumerate(
            np.split(ids, range(len(ids) % 1024 or 1024, len(ids), 1024))
        ):
            expected.append(
                (document["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
            )
            start += len(chunk)
    actual = sorted(packing_layout(spark, sample_tables).collect())
    assert [row[:5] for row in actual] == expected
    bin_sizes = _get_contiguous_bin_sizes(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert bin_sizes == _compute_best_fit_bin_sizes(
        [row.length for row in actual], 1024
    )
