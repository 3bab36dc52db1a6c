"""Build a trigram index over texts and derive Boolean trigram queries from regular expressions.

A text can match a regex only if it satisfies the derived query (Cox, "Regular Expression Matching with a Trigram
Index", 2012). Trigrams are lowercase printable ASCII, so one index serves both case-sensitive and case-insensitive rules.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from recoup.llm.columns import sanitize_text

# A subexpression is expanded into exact strings as long as it matches at most this many.
MAX_EXACT_STRINGS = 32
MAX_CLASS_SIZE = 8

# Texts are indexed in overlapping chunks of this many characters to keep intermediate rows small.
TEXT_CHUNK_SIZE = 1024

# Syntax interpreted differently by the JVM, which runs the regexes, and Python's parser, which analyses them:
# nested and intersected character classes, the flags u, x and d, and octal escapes.
UNSUPPORTED_SYNTAX = re.compile(
    r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-z]*[uxd]|\\0|\\\d{3}"
)

ExactStrings = frozenset[str]


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


# The query for a regex with no required trigrams: every text is a candidate.
MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return the query a text must satisfy to match ``pattern``, or ``MATCH_ALL`` if none can be derived."""
    if UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_index(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build postings per ``trigram`` and ``block`` of 64 consecutive keys, with ``bits`` a bitmap of matching keys.

    Persist the index to reuse it across scans. When evaluated lazily, only the postings a scan needs are shuffled.
    """
    block, bit = posting_slot(docs, key)
    normalised = lower(regexp_replace(sanitize_text(text), r"[^\x20-\x7e]+", "\n"))
    chunks = regexp_extract_all(
        normalised,
        lit(f"(?s)(?=(.{{3,{TEXT_CHUNK_SIZE + 2}}})).{{1,{TEXT_CHUNK_SIZE}}}"),
        1,
    )
    return (
        docs.select(
            block.alias("block"), bit.alias("bit"), explode(chunks).alias("stretch")
        )
        .selectExpr("block", "bit", "binary(stretch) AS bytes")
        .selectExpr("*", "explode(sequence(1, length(bytes) - 2)) AS start")
        .groupBy(expr("string(substring(bytes, start, 3)) AS trigram"), "block")
        .agg(bit_or("bit").alias("bits"))
    )


def posting_slot(docs: DataFrame, key: str) -> tuple[Column, Column]:
    """Return a row's block and bit mask. Rows that share a slot, such as null keys, become candidates together."""
    is_integral = isinstance(docs.select(key).schema[0].dataType, IntegralType)
    numeric_key = (
        coalesce(col(key).cast("long"), lit(0)) if is_integral else xxhash64(key)
    )
    return shiftright(numeric_key, 6), call_function(
        "shiftleft", lit(1).cast("long"), pmod(numeric_key, 64).cast("int")
    )


def find_candidates(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``block`` that has a candidate, with ``bits`` holding one bitmap of candidate keys per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))

    def build_bitmap(part: str | TrigramQuery) -> Column:
        if isinstance(part, str):
            return bit_or(when(col("trigram") == part, col("bits")).otherwise(0))
        return reduce(
            Column.bitwiseAND if part.needs_all else Column.bitwiseOR,
            map(build_bitmap, part.parts),
        )

    by_block = index.filter(col("trigram").isin(query_trigrams)).groupBy("block")
    return by_block.agg(array(*map(build_bitmap, queries)).alias("bits")).filter(
        "exists(bits, x -> x != 0)"
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> ExactStrings | TrigramQuery:
    """Concatenate adjacent nodes into exact strings for as long as possible, since trigrams span node boundaries."""
    segments: list[ExactStrings | TrigramQuery] = []
    current = ExactStrings({""})
    for node in nodes:
        part = _analyse_node(*node)
        if isinstance(part, TrigramQuery):
            segments, current = [*segments, current, part], ExactStrings({""})
        elif len(current) * len(part) > MAX_EXACT_STRINGS:
            segments, current = [*segments, current], part
        else:
            current = ExactStrings(
                prefix + suffix for prefix in current for suffix in part
            )
    return (
        _combine_queries(True, map(_as_query, [*segments, current]))
        if segments
        else current
    )


def _analyse_node(opcode: object, value: object) -> ExactStrings | TrigramQuery:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, value)])
        case syntax.IN:
            return _analyse_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return ExactStrings({""})
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.ATOMIC_GROUP:
            return _analyse_sequence(value)
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation(
                    [_analyse_sequence(body), ExactStrings({""})]
                )
            return _as_query(_analyse_sequence([*body] * min(min_repeats, 3)))
    return MATCH_ALL


def _analyse_char_class(members: list[tuple]) -> ExactStrings | TrigramQuery:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    ]
    if any(low < 0x20 or high > 0x7E for low, high in ranges):
        return MATCH_ALL
    characters = ExactStrings(
        chr(code).lower() for low, high in ranges for code in range(low, high + 1)
    )
    return characters if len(characters) <= MAX_CLASS_SIZE else MATCH_ALL


def _analyse_alternation(
    branches: list[ExactStrings | TrigramQuery],
) -> ExactStrings | TrigramQuery:
    if any(isinstance(branch, TrigramQuery) for branch in branches):
        return _combine_queries(False, map(_as_query, branches))
    return ExactStrings().union(*branches)


def _as_query(part: ExactStrings | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    clauses = {
        frozenset(literal[start : start + 3] for start in range(len(literal) - 2))
        for literal in part
    }
    return _combine_queries(
        False,
        (
            TrigramQuery(True, clause)
            for clause in clauses
            if not any(other < clause for other in clauses)
        ),
    )


def _combine_queries(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = set(queries)
    if MATCH_ALL in parts and not needs_all:
        return MATCH_ALL
    parts.discard(MATCH_ALL)
    return parts.pop() if len(parts) == 1 else TrigramQuery(needs_all, frozenset(parts))
