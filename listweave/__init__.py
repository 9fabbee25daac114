"""Record linkage and name screening for sanctions watchlists, on Spark."""

from listweave.operators.edit_join import EditIndex
from listweave.operators.linkage import Linkage
from listweave.operators.screening import Screen
from listweave.rules import BirthTest, CircaPadding, MatchRules
from listweave.sources.lists import combine_lists

__all__ = [
    "BirthTest",
    "CircaPadding",
    "EditIndex",
    "Linkage",
    "MatchRules",
    "Screen",
    "combine_lists",
]
