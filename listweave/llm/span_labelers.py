"""Candidate PII span detection, with three noisy labeling functions that vote on each span.

The *regex* labeler validates the span's format or checksum, the *gazetteer* labeler looks up its
parts in word lists, and the *context* labeler checks the preceding words. A vote is 1 for PII,
-1 for not PII, and 0 to abstain.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from listweave.llm import gazetteers as known
from listweave.llm.base_spans import find_base_spans, extract_digits, is_card, is_phone

LABELERS = ("regex", "gazetteer", "context")
BASE_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile("[0-9]")
_SPELLED_AT = re.compile(r"[\[(](?i:at)[\])]")
_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_CAPITAL = re.compile("[A-ZÀ-ÖØ-Þ]")


class Candidate(NamedTuple):
    """A candidate span with its labeler votes and additional classifier features."""

    kind: str
    start: int
    end: int
    base: bool
    votes: tuple[int, ...]
    traits: tuple[str, ...]


class _KindSpec(NamedTuple):
    """A PII type's prefilter (``clue``), high-recall pattern (``finder``) and two labelers."""

    clue: re.Pattern[str]
    finder: re.Pattern[str]
    regex: Callable[[str], int]
    gazetteer: Callable[[str], int] = lambda span: 0


def _vote(positive: object, negative: object = False) -> int:
    return -1 if negative else int(bool(positive))


def _binary_vote(condition: object) -> int:
    return 1 if condition else -1


def _words(span: str) -> list[str]:
    return _LETTERS.findall(span.lower())


def _is_ip_address(span: str) -> bool:
    try:
        return bool(ipaddress.ip_address(span))
    except ValueError:
        return False


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _looks_like_secret(span: str) -> bool:
    """Check for interleaved mixed-case letters and digits; plain hex may be a harmless checksum."""
    return (
        len(re.findall("[a-z][A-Z]", span)) > 2 and len(re.findall("[0-9]+", span)) > 2
    )


def _name_vote(span: str) -> int:
    words = _words(span)
    has_known_name = words[0] in known.GIVEN_NAMES or words[-1] in known.FAMILY_NAMES
    is_non_person = (
        known.NON_PERSON_WORDS.intersection(words) or words[-1] in known.STREET_WORDS
    )
    return _vote(has_known_name, is_non_person)


KINDS = {
    "email": _KindSpec(
        _SPELLED_AT,
        re.compile(
            r"(?i)\b[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63}"
            r"(?:(?: ?[\[(]dot[\])] ?|\.)[a-z0-9-]{1,63}){1,8}"
        ),
        lambda span: _binary_vote(span[-2:].isalpha()),
        lambda span: _vote(
            known.MAIL_DOMAINS.intersection(_words(span)[-2:]),
            known.ROLE_MAILBOXES.intersection(_words(span)[:1]),
        ),
    ),
    "ip": _KindSpec(
        _DIGIT,
        re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{1,4}::?){2,7}[0-9a-f]{1,4}(?![\w:])"),
        lambda span: _binary_vote(_is_ip_address(span)),
        lambda span: _vote(False, span in known.WELL_KNOWN_IPS),
    ),
    "card": _KindSpec(
        _DIGIT,
        re.compile(r"\b(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"),
        lambda span: _binary_vote(is_card(span)),
        lambda span: _vote(span.startswith(known.CARD_PREFIXES), not is_card(span)),
    ),
    "phone": _KindSpec(
        _DIGIT,
        re.compile(
            r"(?<![\w.+-])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])"
            r"[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])"
        ),
        lambda span: _vote(
            re.match(r"[+(0]|\d{3}([.-])\d{3}\1\d{4}$", span), not is_phone(span)
        ),
        lambda span: _vote(
            False, extract_digits(span).startswith(known.TOLL_FREE_PREFIXES)
        ),
    ),
    "national_id": _KindSpec(
        _DIGIT,
        re.compile(
            r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{6}[A-D])(?![\w-])"
        ),
        lambda span: _binary_vote(
            not re.search(r"^(?:000|666|9|.?[DFIQUV]..)|-00-|0000$", span)
        ),
    ),
    "iban": _KindSpec(
        _DIGIT,
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        lambda span: _binary_vote(_is_iban(span)),
        lambda span: _vote(False, span[:2].lower() not in known.IBAN_COUNTRIES),
    ),
    "secret": _KindSpec(
        _DIGIT,
        re.compile(r"(?a)(?<![\w-])(?=[\w-]*[0-9])(?=[\w-]*[A-Za-z])[\w-]{20,}"),
        lambda span: _vote(_looks_like_secret(span), span.count("-") > 3),
        lambda span: _vote(span.lower().startswith(known.KEY_PREFIXES)),
    ),
    "birth_date": _KindSpec(
        _DIGIT,
        re.compile(
            r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}"
            r"|[0-9]{1,2} [A-Z][a-z]{2,8} [0-9]{4}|[A-Z][a-z]{2,8} [0-9]{1,2}, [0-9]{4})\b"
        ),
        lambda span: _vote(False, not re.search(r"\b(?:19|20)[0-9]{2}\b", span)),
    ),
    "address": _KindSpec(
        _DIGIT,
        re.compile(rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b"),
        lambda span: _vote(False, span.startswith("0")),
        lambda span: _binary_vote(known.STREET_WORDS.intersection(_words(span)[1:])),
    ),
    "name": _KindSpec(
        _CAPITAL,
        re.compile(rf"{_CAPITALISED}(?:(?: [A-Z]\.)? {_CAPITALISED}){{1,2}}\b"),
        lambda span: _vote(False, re.search(r"^\w\w\b|\b\w\w$", span)),
        _name_vote,
    ),
}
_PREFILTERS = (_DIGIT, _SPELLED_AT, _CAPITAL)


def _label_candidate(
    text: str, kind: str, start: int, end: int, is_base: bool
) -> Candidate:
    span = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    context_words = _words(left_context)[-_CONTEXT_WORDS:]
    context_vote = _vote(
        known.CONTEXT_KEYWORDS[kind].intersection(context_words),
        known.NEGATIVE_CONTEXT_KEYWORDS.intersection(context_words),
    )
    prev_char = left_context.rstrip(" \"'")[-1:]
    features = {
        f"length {min(len(span).bit_length(), 7)}": True,
        "assigned": prev_char in (":", "="),
        "opens sentence": prev_char in ("", ".", "!", "?", "\n"),
        "quoted": left_context.endswith(('"', "'")),
    }
    votes = (KINDS[kind].regex(span), KINDS[kind].gazetteer(span), context_vote)
    return Candidate(
        kind, start, end, is_base, votes, tuple(filter(features.get, features))
    )


def _skip_leading_keyword(kind: str, match: re.Match[str]) -> int:
    """Return the span's start offset after any leading context keyword, as in "Dear Jane Doe"."""
    first_word, sep, _ = match[0].partition(" ")
    return match.start() + (
        len(first_word) + 1
        if sep and first_word.lower() in known.CONTEXT_KEYWORDS[kind]
        else 0
    )


def candidates(text: str) -> Iterator[Candidate]:
    """Yield the text's base spans, then all other candidates, each with its labeler votes."""
    prefilter_hits = {
        regex.pattern: regex.search(text) is not None for regex in _PREFILTERS
    }
    base_spans = find_base_spans(text, prefilter_hits[_DIGIT.pattern])
    for kind, spans in base_spans.items():
        yield from (
            _label_candidate(text, kind, start, end, True) for start, end in spans
        )
    for kind, spec in KINDS.items():
        if prefilter_hits[spec.clue.pattern]:
            seen_spans = set(base_spans.get(kind, ()))
            for match in spec.finder.finditer(text):
                if match.span() not in seen_spans:
                    yield _label_candidate(
                        text,
                        kind,
                        _skip_leading_keyword(kind, match),
                        match.end(),
                        False,
                    )
