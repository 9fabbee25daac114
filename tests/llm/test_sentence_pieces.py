"""Tests comparing the backtracking encoder and the decoder to the SentencePiece library."""

import cProfile
import hashlib
import pstats
import random
from itertools import pairwise, product
from string import ascii_lowercase

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from listweave.llm.piece_model import BYTE, NORMAL, PieceModel, read_piece_model
from listweave.llm.queries import PIECE_MODEL_FILE, sentence_piece_round_trip
from listweave.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from listweave.llm.tables import resolve_tokenizer_path
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_ordered,
    generate_text,
    read_sample_rows,
    table,
)

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL_FILE)
MODEL = read_piece_model(MODEL_PATH)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(
    model_file=str(MODEL_PATH), add_bos=True, add_eos=True
)
ENCODER = PieceEncoder(MODEL)
DECODER = PieceDecoder(MODEL)


def _pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=1500, deadline=None, database=None)
@given(st.text() | st.text(" ▁aeinst-=.\n0é", max_size=80))
def test_encoding_matches_reference_for_arbitrary_text(text):
    assert ENCODER.encode(text) == _pack_token_ids(REFERENCE_TOKENIZER.encode(text))


def test_encoding_matches_reference_for_all_pieces_and_tied_merges():
    runs = [
        char * length + suffix
        for char in " -a="
        for length in range(70)
        for suffix in ("", "x")
    ]
    concatenated = [
        left + right
        for left, right in zip(MODEL.pieces, MODEL.pieces[::-1], strict=True)
    ]
    texts = [
        *MODEL.pieces,
        *concatenated,
        *runs,
        "ab" * 50_000,
        generate_text(20_000).replace(" ", ""),
    ]
    assert list(map(ENCODER.encode, texts)) == list(
        map(_pack_token_ids, REFERENCE_TOKENIZER.encode(texts))
    )


def test_batch_encoding_averages_under_one_python_call_per_unseen_word():
    rng = random.Random(0)
    words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(100_000)]
    texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ]
    with cProfile.Profile() as profile:
        actual = ENCODER(texts)
    assert actual == list(map(_pack_token_ids, REFERENCE_TOKENIZER.encode(texts)))
    assert pstats.Stats(profile).total_calls < len(words)


def test_batch_encoding_matches_reference():
    rng = random.Random(1)
    runs = [
        char * length + suffix
        for char in " -a="
        for length in range(200)
        for suffix in ("", "x")
    ]
    concatenated = ["".join(rng.choices(MODEL.pieces, k=3)) for _ in range(20_000)]
    mixed_scripts = [
        "".join(rng.choices(" ▁aest-.\n\0éя日龘😀🧿", k=30)) for _ in range(2_000)
    ]
    texts = [
        *MODEL.pieces,
        *runs,
        *concatenated,
        *mixed_scripts,
        "ab" * 50_000,
        *EDGE_CASE_TEXTS[1:],
        "",
    ]
    assert ENCODER(texts) == list(
        map(_pack_token_ids, REFERENCE_TOKENIZER.encode(texts))
    )
    assert ENCODER([]) == []


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_naive_bpe_with_ties_and_unreachable_pieces(seed):
    rng = random.Random(seed)
    candidate_pieces = [
        "".join(letters) for n in range(1, 5) for letters in product("abé", repeat=n)
    ]
    scores = {piece: rng.randrange(6) for piece in rng.sample(candidate_pieces, 70)}
    pieces = (*(f"<0x{byte:02X}>" for byte in range(256)), *scores)
    types = (BYTE,) * 256 + (NORMAL,) * len(scores)
    model = PieceModel(pieces, (0,) * 256 + tuple(scores.values()), types, 0, 0, "")

    def encode_naive_bpe(text: str) -> bytes:
        parts = list(" " + text)
        while (
            max(merge_scores := [scores.get(a + b, -1) for a, b in pairwise(parts)])
            >= 0
        ):
            merge_index = merge_scores.index(max(merge_scores))
            parts[merge_index] += parts.pop(merge_index + 1)
        ids = (
            [pieces.index(part)] if part in scores else list(part.encode())
            for part in parts
        )
        return b"".join(map(_pack_token_ids, ids))

    encoder = PieceEncoder(model, begin_and_end=False)
    texts = ["".join(rng.choices("abé", k=rng.randint(1, 30))) for _ in range(3_000)]
    assert encoder(texts) == list(map(encode_naive_bpe, texts))


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 2, 35, 28_705])
    )
)
def test_decoding_matches_reference_for_arbitrary_ids(ids):
    assert DECODER.decode(_pack_token_ids(ids)) == REFERENCE_TOKENIZER.decode(ids)


def test_edge_case_texts_round_trip(spark):
    decoded_df = decode_pieces(
        encode_pieces(corpus(spark, EDGE_CASE_TEXTS).coalesce(1), MODEL), MODEL
    )
    assert collect_ordered(decoded_df, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_null_ids_decode_to_empty_string_and_invalid_ids_to_null(spark):
    encoded_df = table(
        spark,
        enumerate([None, _pack_token_ids([32_000]), b"\1"]),
        "doc_id int, ids binary",
    )
    assert collect_ordered(decode_pieces(encoded_df, MODEL), "decoded") == [
        "",
        None,
        None,
    ]


def test_rejects_unsupported_model_type(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="merge type"):
        read_piece_model(tmp_path / "empty.model")


def test_report_digests_match_reference(spark, sample_tables):
    def build_expected_row(document):
        ids = REFERENCE_TOKENIZER.encode(document["text"] or "")
        digests = (
            hashlib.sha256(data)
            for data in (_pack_token_ids(ids), REFERENCE_TOKENIZER.decode(ids).encode())
        )
        return document["doc_id"], len(ids), *(digest.hexdigest() for digest in digests)

    actual = sorted(
        map(tuple, sentence_piece_round_trip(spark, sample_tables).collect())
    )
    assert actual == list(
        map(build_expected_row, read_sample_rows(sample_tables, "documents"))
    )
