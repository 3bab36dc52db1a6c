"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al. 2022).

Each character is assigned a class and encoded as a symbol that combines this class with the previous one. The symbol
alone determines whether a token, line or character starts at a position, so one wavelet matrix supports all units:
summing the ranks of a unit's start symbols gives its boundary count, and binary search finds both split points.

Python only computes the two split points. Spark slices and concatenates the texts, with no shuffle.
"""

import re
from dataclasses import astuple, dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    split,
    struct,
    substr,
    substring,
    when,
)

from recoup.llm.columns import (
    apply_arrow_udf,
    flatten_bytes,
    lengths_to_offsets,
    scratch_name,
    sanitize_text,
)
from recoup.llm.wavelet import WaveletMatrix

# NOTHING is the class that precedes a text's first character. A character's first byte determines its class.
VISIBLE, BLANK, LINE_FEED, NOTHING = range(4)
CLASS_BITS = 2
BYTE_CLASSES = np.full(256, VISIBLE, np.uint8)
BYTE_CLASSES[list(b" \t\v\f\r")] = BLANK
BYTE_CLASSES[list(b"\n")] = LINE_FEED

# Whether a unit starts between two character classes. A token is a word with its leading whitespace, or the trailing
# whitespace of a text. A line includes its line feed.
UNIT_BOUNDARY_RULES = {
    "token": lambda prev, curr: prev == NOTHING
    or (prev == VISIBLE and curr != VISIBLE),
    "line": lambda prev, curr: prev in (NOTHING, LINE_FEED),
    "character": lambda prev, curr: True,
}


@dataclass(frozen=True)
class Sentinels:
    """The marker that precedes each segment. Markers must not overlap, or a text could not be restored exactly."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        for (i, left), (j, right) in product(enumerate(astuple(self)), repeat=2):
            overlaps = any(
                right.startswith(left[start:]) for start in range(1, len(left))
            )
            if overlaps or (i != j and left in right):
                raise ValueError(f"the sentinels {left!r} and {right!r} can overlap")


DEFAULT_SENTINELS = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "token",
    percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    sentinels: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Add ``n`` (the text's unit count), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    About ``percent`` of the texts are split at two of their n + 1 boundaries, which may coincide. Of those,
    ``suffix_first_percent`` get the form ``spm`` (suffix, prefix, middle) and the others ``psm``. The rest are
    ``plain``: unchanged, with null lengths. Empty texts and texts that contain a sentinel are always ``plain``.

    All random values derive from the SHA-256 of ``seed:key``, so retries are deterministic. A null key is hashed as an
    empty string, and rows with the same key get the same random values. Null text is treated as empty, and long texts
    can be split anywhere along their full length. Existing columns with the output names are replaced; other columns
    and duplicate rows are preserved, and empty input gives an empty result.
    """
    if unit not in UNIT_BOUNDARY_RULES or not (
        0 <= percent <= 100 and 0 <= suffix_first_percent <= 100
    ):
        raise ValueError(
            f"unit must be one of {list(UNIT_BOUNDARY_RULES)}, and percentages from 0 to 100"
        )
    text_col, hash_col, splits_col, form_col = map(
        scratch_name, ("text", "draws", "cuts", "form")
    )
    full_text = col(text_col)
    form = col(form_col)
    splits = col(splits_col)
    first_rand, second_rand, fim_rand, form_rand = (
        conv(substring(hash_col, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)
    )

    seeded_key = concat(lit(f"{seed:d}:"), coalesce(col(key).cast("string"), lit("")))
    compute_splits = partial(_compute_split_points, starters=_unit_start_symbols(unit))
    is_plain = (
        (full_text == "")
        | (fim_rand % 100 >= percent)
        | full_text.rlike(_sentinel_pattern(sentinels))
    )
    with_splits = docs.withColumns(
        {text_col: sanitize_text(text), hash_col: sha2(seeded_key, 256)}
    ).withColumns(
        {
            splits_col: apply_arrow_udf(
                struct(full_text, first_rand, second_rand),
                "n long, low long, high long",
                compute_splits,
            ),
            form_col: when(is_plain, "plain")
            .when(form_rand % 100 < suffix_first_percent, "spm")
            .otherwise("psm"),
        }
    )

    prefix = concat(lit(sentinels.prefix), F.left(full_text, splits["low"]))
    middle = concat(
        lit(sentinels.middle),
        substr(full_text, splits["low"] + 1, splits["high"] - splits["low"]),
    )
    suffix = concat(lit(sentinels.suffix), substr(full_text, splits["high"] + 1))
    psm = concat(prefix, suffix, middle)
    spm = concat(suffix, prefix, middle)
    output_columns = {
        "n": splits["n"],
        "form": form,
        "prefix_chars": when(form != "plain", splits["low"]),
        "middle_chars": when(form != "plain", splits["high"] - splits["low"]),
        "output": when(form == "psm", psm)
        .when(form == "spm", spm)
        .otherwise(full_text),
    }
    return with_splits.withColumns(output_columns).drop(
        text_col, hash_col, splits_col, form_col
    )


def restore_text(
    output: str = "output", form: str = "form", sentinels: Sentinels = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the original text from the output and form columns of ``fill_in_middle``."""
    first, second, middle = (
        split(output, _sentinel_pattern(sentinels))[index] for index in (1, 2, 3)
    )
    from_psm = concat(first, middle, second)
    from_spm = concat(second, middle, first)
    return (
        when(col(form) == "psm", from_psm)
        .when(col(form) == "spm", from_spm)
        .otherwise(col(output))
    )


def _sentinel_pattern(sentinels: Sentinels) -> str:
    return "|".join(map(re.escape, astuple(sentinels)))


def _unit_start_symbols(unit: str) -> np.ndarray:
    class_pairs = product(range(NOTHING + 1), range(NOTHING))
    return np.array(
        [
            prev << CLASS_BITS | curr
            for prev, curr in class_pairs
            if UNIT_BOUNDARY_RULES[unit](prev, curr)
        ]
    )


def _compute_split_points(rows: pa.StructArray, starters: np.ndarray) -> tuple:
    """Return each text's unit count and two split offsets in code points, given two random values per text."""
    texts, *random_values = rows.flatten()
    data = flatten_bytes(texts)[0]
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    classes = BYTE_CLASSES.take(data.compress(data >> 6 != 0b10))
    prev_classes = np.insert(classes, 0, NOTHING)
    prev_classes[offsets] = NOTHING
    matrix = WaveletMatrix(prev_classes[:-1] << CLASS_BITS | classes, 2 * CLASS_BITS)

    counts = np.diff(matrix.rank(starters, offsets))
    starts = offsets[:-1]
    stops = offsets[1:]
    boundaries = np.sort(
        [values.to_numpy() % (counts + 1) for values in random_values], axis=0
    )
    return counts, *(
        matrix.select(starters, ranks, starts, stops) - starts for ranks in boundaries
    )
