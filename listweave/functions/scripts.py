"""Transliterate cleaned Cyrillic and accented names to unaccented Latin letters."""

import unicodedata
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from listweave.functions.text import ColumnOrName

# Russian, then Ukrainian and Serbian letters. Where the two romanization schemes differ, the first
# spelling is English-style (based on BGN/PCGN) and the second is scholarly, without diacritics.
_CYRILLIC = (
    "а=a б=b в=v г=g д=d е=e ё=e ж=zh/z з=z и=i й=y/j к=k л=l м=m н=n о=o п=p р=r с=s т=t у=u ф=f "
    "х=kh/h ц=ts/c ч=ch/c ш=sh/s щ=shch/sc ъ= ы=y ь= э=e ю=yu/ju я=ya/ja "
    "ґ=g є=ye/je і=i ї=yi/ji ђ=dj ј=j љ=lj њ=nj ћ=c џ=dzh/dz"
)

# Latin letters with no Unicode decomposition into a base letter and a diacritic.
_SPECIAL_LATIN = "ß=ss æ=ae ð=d ø=o þ=th đ=d ħ=h ı=i ł=l œ=oe"

# Latin letters with no Cyrillic equivalent, mapped to their round-trip transliterations.
_LATIN_WITHOUT_CYRILLIC_EQUIVALENT = "q=k w=v x=ks/h"

_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_TRANSLITERATION_VARIANTS = (0, -1)


def _build_transliteration_map(variant: int) -> dict[str, str]:
    mapping = {}
    for letter in (chr(code) for block in _LATIN_BLOCKS for code in block):
        base = unicodedata.normalize("NFD", letter)[0]
        if base.isascii() and base.islower():
            mapping[letter] = base
    for (
        entry
    ) in f"{_CYRILLIC} {_SPECIAL_LATIN} {_LATIN_WITHOUT_CYRILLIC_EQUIVALENT}".split():
        letter, spellings = entry.split("=")
        mapping[letter] = spellings.split("/")[variant]
    return mapping


def _apply_transliteration(name: Column, mapping: dict[str, str]) -> Column:
    char_map = {letter: latin for letter, latin in mapping.items() if len(latin) == 1}
    replacements = [
        (letter, latin) for letter, latin in mapping.items() if letter not in char_map
    ]
    translated = F.translate(name, "".join(char_map), "".join(char_map.values()))
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)), replacements, translated
    )


def latin_forms(name: ColumnOrName) -> Column:
    """Return an array of a cleaned name's transliterations, one per romanization scheme."""
    without_marks = F.regexp_replace(name, r"\p{M}", "")
    return F.array(
        *(
            _apply_transliteration(without_marks, _build_transliteration_map(variant))
            for variant in _TRANSLITERATION_VARIANTS
        )
    )


def script_of(name: ColumnOrName) -> Column:
    """Classify a name as ``cyrillic`` or ``accented`` if it has such a letter, else ``plain``."""
    return (
        F.when(F.rlike(name, F.lit(r"\p{IsCyrillic}")), "cyrillic")
        .when(F.rlike(name, F.lit(r"[\p{IsLatin}\p{M}&&[^a-zA-Z]]")), "accented")
        .otherwise("plain")
    )
