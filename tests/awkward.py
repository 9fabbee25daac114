"""Small random tables of edge cases for record matching.

All names, places and numbers here are synthetic, and much of the text is deliberately malformed.
Values come from small pools, so ties, transitive matches, duplicates and shared values are common.
"""

import json
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

from tests.builders import write_tables

Row = dict[str, Any]

SKEWED_NAME = "Orvan Teskil"
_WORDS = [
    "orvan",
    "teskil",
    "ashcraft",
    "tymczak",
    "brel",
    "ltd",
    "co.",
    "Жук",
    "šárka",
    "𠮷田",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "a",
    "ab",
    "ba",
    "abc",
    "x\ty",
    'q"\\',
    "a\nb",
    "�",
    "--",
    "12 3",
]
_COUNTRIES = [None, "", "Norland", " norlant", "NORLANDIA", "Sudia", "sudía", "ab"]
_ROADS = [f"{number} Mill Road,{gap} Eld" for number in range(25) for gap in ("", " ,")]
_STREETS = [None, "", ", , , ,", "Eld", *_ROADS]
_PLACES = [None, "", "Eld", "Eld, Norland", "(1) Eld (2) Varn, Sudia", " varn,,", ","]
_NATIONALITIES = [
    None,
    "",
    "Norland",
    "norlander",
    "(1) Sudian (2) Norlander",
    "Sudia, Norland",
    "Marsh",
]
_NUMBERS = [
    None,
    "",
    "000000",
    "n/a",
    *(f"AB{s}{n:05}" for n in range(1, 90) for s in ("", "-")),
]
_DATES = {
    "uk": [
        None,
        "",
        "1971",
        "05/03/1971",
        " 06/03/1971 ",
        "00/03/1971",
        "00/00/1971",
        "31/02/1972",
        "29/02/1972",
        "5/4/1972",
        "05/13/1970",
        "00/00/0000",
        "01/01/71",
        "31/12/1970 (?)",
    ],
    "ofac": [
        None,
        "",
        "unknown",
        "1971",
        "0000",
        "05 Mar 1971",
        "5 Mar 1971",
        "31 Feb 1972",
        "Mar 1971",
        "circa 1972",
        " Circa Feb 1971",
        "circa 20 Mar 1971",
        "1970 to 1972",
        "1972 to 1970",
        "unknown to 1971",
        "1971 to unknown",
        "circa 01 Jan 1969 to 1970",
        "Apr 1971 to Feb 1971",
    ],
}
_BAD_IDS = {"uk": [None, "", "x7", "7/B", "9" * 25, "7.0", "7\t"], "ofac": [None]}
_BAD_OBJECTS = ['{"id": 1, "aliases": "x"}', '{"id": 1.5}', '{"id": 2']
_BAD_LINES = ["", "  ", "null", "[]", "oops", "two\nlines", *_BAD_OBJECTS]
_START = datetime(2024, 2, 10, tzinfo=UTC)


class _TableGenerator:
    def __init__(self, seed: int, size: int) -> None:
        self._random = random.Random(seed)
        self._size = size

    def _pick(self, values: list[Any]) -> Any:
        return self._random.choice(values)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(self, factory: Callable[[], Any]) -> list[Any] | None:
        count = self._pick([None, 0, 1, 1, 1, 2, 3])
        if count is None:
            return None
        return [None if self._chance(0.05) else factory() for _ in range(count)]

    def _with_repeats(self, rows: list[Row]) -> list[Row]:
        with_duplicates = rows + self._random.sample(rows, len(rows) // 10)
        return self._random.sample(with_duplicates, len(with_duplicates))

    def _name(self) -> str | None:
        if self._chance(0.1):
            return self._pick(_EDGE_CASE_NAMES)
        words = self._random.sample(_WORDS, self._pick([1, 2, 2, 3]))
        name = (
            SKEWED_NAME
            if self._chance(0.2)
            else self._pick([" ", " ", "-", ", "]).join(words)
        )
        for _ in range(self._pick([0, 0, 0, 1, 2, 3])):
            pos = self._random.randrange(len(name) + 1)
            name = (
                name[:pos]
                + self._pick(["", "a", "h", "é"])
                + name[pos + self._pick([0, 1]) :]
            )
        return self._pick([name, name.upper(), f" {name}"])

    def _id(self, list_name: str) -> Any:
        if self._chance(0.04):
            return self._pick(_BAD_IDS[list_name])
        number = 7 if self._chance(0.06) else self._random.randrange(-3, self._size)
        id_variants = [f"{number}", f" {number}", f"{number:05} "]
        return self._pick(id_variants) if list_name == "uk" else number

    def _time(self) -> datetime:
        days = self._pick([0, 1, 14, 15, 30, 31])
        minutes = self._pick([0, 3, 10, 13, 59, 1439])
        return _START + timedelta(
            days=days, minutes=minutes, microseconds=self._pick([0, 0, 1])
        )

    def record(self, list_name: str) -> Row:
        def make_address() -> Row:
            postal_code = self._pick([None, "", "100", "101"])
            country = self._pick(_COUNTRIES)
            street = self._pick(_STREETS)
            return {"country": country, "postal_code": postal_code, "value": street}

        def make_alias() -> Row:
            return {"type": self._pick([None, "name"]), "value": self._name()}

        return {
            "id": self._id(list_name),
            "type": self._pick(["Entity", "Individual"] * 8 + [None, "Ship", "entity"]),
            "name": self._name(),
            "aliases": self._several(make_alias),
            "addresses": self._several(make_address),
            "id_numbers": self._several(
                lambda: {"comment": None, "value": self._pick(_NUMBERS)}
            ),
            "nationality": self._several(lambda: self._pick(_NATIONALITIES)),
            "place_of_birth": self._pick(_PLACES),
            "position": self._pick([None, "", " ,", "Clerk"]),
            "reported_dates_of_birth": self._several(
                lambda: self._pick(_DATES[list_name])
            ),
        }

    def records(self, list_name: str) -> list[Row]:
        rows = [self.record(list_name) for _ in range(self._size)]
        for number in range(self._size, self._size * 3 // 2):
            copy_id = str(number) if list_name == "uk" else number
            rows.append({**self._pick(rows[: self._size // 8]), "id": copy_id})
        return self._with_repeats(rows)

    def changes(self, list_name: str) -> list[Row]:
        return self._with_repeats(
            [
                {
                    "change_id": change_id,
                    "change_kind": self._pick(["add", "add", "amend", "remove"]),
                    "published_at": self._time(),
                    "received_at": self._time(),
                    **self.record(list_name),
                }
                for change_id in range(self._size)
            ]
        )

    def requests(self) -> list[Row]:
        return self._with_repeats(
            [
                {
                    "request_id": request_id,
                    "requester_id": self._pick([1, 1, 2, 3]),
                    "requested_at": (requested_at := self._time()),
                    "received_at": requested_at
                    + timedelta(seconds=self._pick([5, 5, 3600, 3601])),
                    "type": self._pick(["Entity", "Individual", None] * 3 + ["Ship"]),
                    "name": self._name(),
                    "date_of_birth": self._pick(_DATES["uk"]),
                    "country": self._pick(_COUNTRIES),
                }
                for request_id in range(3 * self._size)
            ]
        )

    def reviews(self) -> list[Row]:
        return [
            {
                "review_id": review_id,
                "uk_id": self._id("uk") or "",
                "ofac_id": self._id("ofac") or 0,
                "reviewed_at": self._time(),
                "confirmed": self._pick([True, False, None]),
            }
            for review_id in range(self._size**2 // 4)
        ]

    def lines(self) -> list[Row]:
        rows = []
        for index in range(3 * self._size):
            list_name = self._pick(["uk", "ofac"])
            text = json.dumps(self.record(list_name), ensure_ascii=self._chance(0.5))
            rows.append(
                {
                    "line_id": 3 * index,
                    "list_name": list_name,
                    "file_name": self._pick(["a.jsonl.gz", "b c+d%20=é.jsonl.gz", ""]),
                    "line_text": self._pick(_BAD_LINES) if self._chance(0.1) else text,
                }
            )
        return self._random.sample(rows, len(rows))


def write_edge_case_tables(tables_dir: Path, seed: int, size: int = 80) -> str:
    """Write a full set of tables with about ``size`` ids per list, and return their directory."""
    generator = _TableGenerator(seed, size)
    country_codes = {"norland": "NO", "norlander": "NO", "sudia": "SU", "sudian": "SU"}
    return write_tables(
        tables_dir,
        uk_list=generator.records("uk"),
        ofac_list=generator.records("ofac"),
        uk_changes=generator.changes("uk"),
        ofac_changes=generator.changes("ofac"),
        screening_requests=generator.requests(),
        match_reviews=generator.reviews(),
        list_lines=generator.lines(),
        country_names=[
            {"spelling": spelling, "country_code": code, "spelling_kind": "name"}
            for spelling, code in country_codes.items()
        ],
    )
