"""Substitution alphabets for any script, used to replace a letter with one that has the same Unicode properties."""

import unicodedata
from functools import cache

import regex

# Scripts written without spaces between words. A value in any other script ends where one of these begins.
UNSPACED_SCRIPTS = r"[\p{scx=Han}\p{scx=Hiragana}\p{scx=Katakana}\p{Hangul}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}--\p{Inherited}]"

# Unicode groups related letters together, so each alphabet is drawn from one block of this many code points.
BLOCK_SIZE = 128


def folded(character: str) -> str:
    """Return the lowercase character if the case mapping round-trips, otherwise the character unchanged."""
    lower = character.lower()
    return lower if len(lower) == 1 and lower.upper() == character else character


@cache
def alphabet_of(character: str) -> str:
    """Return the substitutes for a case-folded letter, mark or digit, or an empty string for any other character."""
    if unicodedata.category(character)[0] not in "LMN":
        return ""
    block_start = ord(character) // BLOCK_SIZE * BLOCK_SIZE
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + BLOCK_SIZE))
        if _character_properties(candidate) == _character_properties(character)
    )


@cache
def _character_properties(character: str) -> tuple:
    upper = character.upper()
    has_uppercase = (
        upper != character and len(upper) == 1 and folded(upper) == character
    )
    is_unspaced = regex.match(UNSPACED_SCRIPTS, character, regex.V1) is not None
    return (
        unicodedata.category(character),
        folded(character) == character,
        has_uppercase,
        is_unspaced,
    )
