"""Detect and mask credentials in text using only Spark SQL functions.

Each rule's trigram query is evaluated against the postings of a trigram index, and its regex runs only on the
resulting candidates. A rule with no required trigrams runs on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from recoup.llm.balanced import lookup
from recoup.llm.columns import scratch_name, sanitize_text
from recoup.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    posting_slot,
    build_trigram_index,
    build_trigram_query,
)
from recoup.runtime import materialize


@dataclass(frozen=True)
class Rule:
    """A secret detection rule.

    A match of the Java regex ``pattern`` is a secret if capture group ``group`` has at least ``min_length``
    characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
GENERAL_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----[A-Za-z0-9+/=\r\n]*",
    ),
    Rule("github_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", group=1, min_length=6),
)

RULES = (*GENERAL_RULES, *FORMAT_RULES)

# Rules used for masking. The hex rule skips all-digit strings, such as card numbers, leaving them to pseudonymisation.
MASKED_RULES = (
    *(rule for rule in RULES if rule.kind != "hex"),
    Rule("hex", r"(?<![0-9a-f])(?=[0-9]*+[a-f])[0-9a-f]{16,}"),
)
MASK = "[REDACTED]"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    index: DataFrame | None = None,
) -> DataFrame:
    """Add or replace a ``secrets`` column holding an array of (``kind``, ``start``, ``end``) structs.

    Offsets are in code points of the full text, with an exclusive end. Each rule's matches are leftmost and
    non-overlapping. The array is sorted by start, with ties broken by the order of ``rules``, and is empty for a null
    or empty text. Null and duplicate IDs cause extra regex checks but do not affect the result. Duplicate rows are
    preserved, and empty input gives empty output. ``index`` is an optional precomputed ``build_trigram_index`` result
    for the same texts.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    block_col = scratch_name("block")
    bitmaps_col = scratch_name("bits")
    sanitized_col = scratch_name("text")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    doc_block, doc_bit = posting_slot(docs, id_col)
    df = docs.withColumn(block_col, doc_block)
    if queries:
        postings = (
            build_trigram_index(docs, id_col, text_col) if index is None else index
        )
        candidates = materialize(
            find_candidates(postings, list(queries.values())).toDF(
                block_col, bitmaps_col
            )
        )
        df = lookup(
            df,
            candidates,
            block_col,
            [id_col],
            table_bytes=candidates.count() * 8 * (len(queries) + 6),
        )
    is_candidate = {
        rule: col(bitmaps_col)[i].bitwiseAND(doc_bit) != 0
        for i, rule in enumerate(queries)
    }

    length_cols = {rule: scratch_name("lengths") for rule in rules}
    verified = df.withColumn(sanitized_col, sanitize_text(text_col)).withColumns(
        {
            name: when(
                is_candidate.get(rule, lit(True)),
                _match_lengths(col(sanitized_col), rule.pattern, 0),
            )
            for rule, name in length_cols.items()
        }
    )
    spans = (
        _match_spans(col(sanitized_col), col(name), rule, i)
        for i, (rule, name) in enumerate(length_cols.items())
    )
    secrets = transform(
        sort_array(flatten(array_compact(array(*spans)))),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return verified.withColumn("secrets", secrets).drop(
        block_col, bitmaps_col, sanitized_col, *length_cols.values()
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = MASKED_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    mask: str = MASK,
) -> DataFrame:
    """Replace each span found by ``find_secrets`` with ``mask``, merging overlapping and adjacent spans.

    Texts without secrets, including null texts, are unchanged. All other columns and duplicate rows are preserved.
    """
    row_col = scratch_name("row")
    chars_col = scratch_name("characters")
    scanned = find_secrets(
        docs.select(id_col, text_col, struct("*").dropFields(text_col).alias(row_col)),
        rules,
        id_col,
        text_col,
    )
    has_secrets = size("secrets") > 0
    with_chars = scanned.withColumn(
        chars_col, when(has_secrets, split(sanitize_text(text_col), ""))
    )

    # With starts and ends sorted independently, the text between the nth end and the next start is outside all spans.
    gap_starts = array_prepend(sort_array("secrets.end"), lit(0).cast("long"))
    gap_ends = array_append(sort_array("secrets.start"), size(chars_col).cast("long"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice(chars_col, start + 1, greatest(start, end) - start),
    )
    unmasked_parts = F.filter(
        gaps, lambda gap, i: (size(gap) > 0) | (i == 0) | (i == size("secrets"))
    )
    masked = array_join(
        transform(unmasked_parts, lambda gap: array_join(gap, "")), mask
    )
    new_text = when(has_secrets, masked).otherwise(col(text_col).cast("string"))
    return with_chars.select(
        *(
            (new_text if name == text_col else col(row_col)[name]).alias(name)
            for name in docs.columns
        )
    )


def _match_lengths(text: Column, pattern: str, group: int) -> Column:
    return transform(
        regexp_extract_all(text, lit(pattern), group), lambda match: F.length(match)
    )


def _match_spans(text: Column, lengths: Column, rule: Rule, rule_index: int) -> Column:
    """Return the spans for one rule, or null if its pattern does not match.

    Spark does not expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """
    gaps = F.slice(split(text, rule.pattern, -1), 1, size(lengths))
    ends = _prefix_sums(
        zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length),
        size(lengths),
    )
    group_lengths = (
        _match_lengths(text, rule.pattern, rule.group) if rule.group else lengths
    )
    matches = arrays_zip(ends, lengths, group_lengths).cast(
        "array<struct<end: long, length: long, judged: long>>"
    )
    spans = transform(
        F.filter(matches, lambda match: match["judged"] >= rule.min_length),
        lambda match: struct(
            (match["end"] - match["length"]).alias("start"),
            lit(rule_index).alias("turn"),
            lit(rule.kind).alias("kind"),
            match["end"].alias("end"),
        ),
    )
    return when(size(lengths) > 0, spans)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array would be quadratic in the match count."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, scan_step)
