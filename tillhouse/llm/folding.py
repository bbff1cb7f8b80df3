"""Normalise text to a canonical form so that obfuscated spellings match the original word."""

import re
import unicodedata
from collections.abc import Callable

# Cyrillic, Greek, small-capital and stroked homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑᴀɑ",
    "b": "вВβΒʙЬь",
    "c": "сСϲϹᴄ",
    "d": "ԁԀᴅđĐ",
    "e": "еЕεΕᴇєЄ",
    "f": "ꜰ",
    "g": "ɡɢ",
    "h": "нНһҺΗʜħĦ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏӀʟłŁ",
    "m": "мМΜᴍ",
    "n": "пПηΝɴ",
    "o": "оОοΟᴏøØ",
    "p": "рРρΡᴘ",
    "q": "ԛԚ",
    "r": "гГʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υμᴜ",
    "v": "νѵѴᴠ",
    "w": "ԝԜωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak digit substitutions. "1" can mean "i" or "l", so all three normalise to "i".
DIGIT_LETTERS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "l": "i",
}
# Symbols treated as letters inside a word and as punctuation elsewhere. "$" may also start a word.
SYMBOL_LETTERS = {"@": "a", "$": "s", "!": "i"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Unicode categories for combining marks and format characters.
_INVISIBLE_CATEGORIES = ("Mn", "Me", "Mc", "Cf")
_SYMBOLS_BEFORE_LETTER = re.compile(r"[@$!][@$!]?(?=\w)")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]):
        self.rule = rule

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self.rule(chr(code_point))
        return self[code_point]


def _normalise_character(character: str) -> str:
    normalised = unicodedata.normalize(
        "NFKC", _HOMOGLYPH_TO_LATIN.get(character, character)
    )
    lowercased = "".join(
        _HOMOGLYPH_TO_LATIN.get(char, char) for char in normalised
    ).lower()
    visible_chars = [
        _HOMOGLYPH_TO_LATIN.get(char, char)
        for char in lowercased
        if unicodedata.category(char) not in _INVISIBLE_CATEGORIES
    ]
    return "".join(
        DIGIT_LETTERS.get(char, char) if char.isalnum() else " "
        for char in visible_chars
    )


def _strip_accents(letter: str) -> str:
    base, *marks = unicodedata.normalize("NFD", letter)
    return (
        _normalise_character(base)
        if marks and all(map(unicodedata.combining, marks))
        else letter
    )


_SKELETONS = _LazyTranslationTable(_normalise_character)
_BASE_LETTERS = _LazyTranslationTable(_strip_accents)


def normalise_words(text: str) -> list[str]:
    """Split text into lowercase words, removing invisible characters and replacing homoglyphs and leetspeak."""
    return (
        _SYMBOLS_BEFORE_LETTER.sub(_replace_symbols, unicodedata.normalize("NFC", text))
        .translate(_SKELETONS)
        .split()
    )


def accent_variants(words: list[str]) -> set[str]:
    """Return the normalised words joined and padded with single spaces, with and without accents.

    Stripping accents preserves character positions. Both variants must be checked because an
    accent can obfuscate a word or, in many languages, change its meaning.
    """
    padded_text = f" {' '.join(words)} "
    return {padded_text, padded_text.translate(_BASE_LETTERS)}


def _replace_symbols(symbols: re.Match) -> str:
    is_inside_word = symbols.string[symbols.start() - 1 : symbols.start()].isalnum()
    return (
        "".join(map(SYMBOL_LETTERS.get, symbols[0]))
        if is_inside_word or symbols[0] == "$"
        else symbols[0]
    )
