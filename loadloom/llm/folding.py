"""Normalize obfuscated words by folding case, homoglyphs and leetspeak.

Accents are preserved because they distinguish words in most languages.
"""

import re
import unicodedata

# Maps lowercase Cyrillic and Greek letters to the Latin letters they resemble in either case.
HOMOGLYPHS = dict(
    zip("авекмнорстухѕіј" + "αβεικνορτυχ", "abekmhopctyxsij" + "abeikvoptux")
)
# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = dict(zip("0134578@$", "oieastbas"))

_LEET_EXEMPT_PATTERN = re.compile(r"[0-9$@](?<![\w$@].)(?:[0-9$@]*+(?!\w)|(?<=@))")


class _FoldingTable(dict):
    """Lazily populated translation table that maps code points to their folded form."""

    def __missing__(self, code_point: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(code_point)).casefold()
        self[code_point] = folded = "".join(map(_fold_character, normalized))
        return folded


_FOLDING_TABLE = _FoldingTable()


def normalize_words(text: str) -> list[str]:
    """Split text into normalized words.

    Invisible characters do not split a word. Standalone numbers and the leading @ of a mention are
    dropped rather than decoded as leetspeak.
    """
    return (
        _LEET_EXEMPT_PATTERN.sub(" ", unicodedata.normalize("NFC", text))
        .translate(_FOLDING_TABLE)
        .split()
    )


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Mn", "Cf"):
        return ""
    replacement = HOMOGLYPHS.get(character) or LEET_SUBSTITUTIONS.get(character)
    return replacement or (character if category[0] in "LMN" else " ")
