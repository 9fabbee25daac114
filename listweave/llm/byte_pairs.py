"""Encode text with a byte-level BPE vocabulary in the tokenizers library's JSON format.

Token ids match those of the tokenizers library. They are computed with tiktoken, which is
several times faster on text with many rare words.
"""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

# The byte-level pre-tokenizer pattern, without its trailing-whitespace lookahead.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# The characters with Unicode's White_Space property.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SPACE_RUN = re.compile(f"{_SPACE}{_SPACE}+")


@dataclass(frozen=True)
class BytePairVocabulary:
    """Maps token bytes to ids (which are also their merge ranks), and special tokens to ids."""

    ranks: dict[bytes, int]
    special: dict[str, int]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes; non-printable bytes are encoded from U+0100 upwards."""
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in non_printable}
    return printable | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }


def read_bpe_vocabulary(path: Path | str) -> BytePairVocabulary:
    """Read a tokenizer file; raise ``ValueError`` unless it is a plain byte-level BPE."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    vocab = model["vocab"]
    added_tokens = config["added_tokens"]
    merge_ids = [
        vocab.get("".join(m).replace(" ", ""), -1) for m in model.get("merges", [])
    ]
    if (
        config.get("normalizer")
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or not merge_ids
        or merge_ids != sorted(merge_ids)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE with ids in merge order"
        )
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    char_to_byte = _build_char_to_byte_map()
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in vocab
        if token not in special_tokens
    }
    return BytePairVocabulary(ranks, special_tokens)


class BytePairEncoder:
    """Encodes text as token ids. Special tokens that appear in the text map to their own ids."""

    def __init__(self, vocabulary: BytePairVocabulary) -> None:
        self._special = tuple(vocabulary.special)
        self._encoding = tiktoken.Encoding(
            "byte-pairs",
            pat_str=_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens=vocabulary.special,
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for ``text``.

        The last character of a whitespace run belongs to the next segment. Splitting there emulates
        the pattern's lookahead, which would require a slower regex engine with a limited stack.
        """
        run_ends = (run.end() for run in _SPACE_RUN.finditer(text))
        split_offsets = [
            end - 1
            for end in run_ends
            if end < len(text) and not text.startswith(self._special, end)
        ]
        return np.concatenate(
            [
                self._encoding.encode_to_numpy(text[start:stop], allowed_special="all")
                for start, stop in pairwise([0, *split_offsets, len(text)])
            ]
        )
