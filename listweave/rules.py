"""Thresholds and options for record matching."""

from dataclasses import dataclass
from enum import Enum


class BirthTest(Enum):
    """Condition that two individuals' birth date ranges must meet to remain a candidate pair."""

    ENDPOINT = "endpoint"
    """The start or end date of the UK range falls within the OFAC range."""

    OVERLAP = "overlap"
    """The ranges overlap by at least a day, including when the UK range contains the OFAC range."""


@dataclass(frozen=True)
class CircaPadding:
    """Padding applied to both bounds of an approximate ("circa") date, by date precision."""

    days_around_day: int = 15
    months_around_month: int = 2
    months_around_year: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.days_around_day, self.months_around_month, self.months_around_year)
            < 0
        ):
            raise ValueError("circa paddings cannot be negative")


@dataclass(frozen=True)
class MatchRules:
    """Thresholds and options shared by matching and screening.

    Attributes:
        max_name_edits: Maximum edit distance for two names to match.
        max_country_edits: Maximum edit distance for two address countries to match.
        missing_distance: Default distance when an address field is missing on either side.
        characters_per_edit: If set, allow one edit per this many characters in the longer name,
            which prevents false positives between short abbreviations.
        strict_aliases: Drop all names, including the primary name, if the alias list is null.
        birth_test: How birth date ranges are compared between the lists.
        circa: Padding for approximate birth dates.
    """

    max_name_edits: int = 2
    max_country_edits: int = 2
    missing_distance: int = 1
    characters_per_edit: int | None = None
    strict_aliases: bool = False
    birth_test: BirthTest = BirthTest.ENDPOINT
    circa: CircaPadding = CircaPadding()

    def __post_init__(self) -> None:
        if min(self.max_name_edits, self.max_country_edits, self.missing_distance) < 0:
            raise ValueError("edit limits and the missing distance cannot be negative")


DEFAULT_RULES = MatchRules()
