"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

A value that passes its format's validation is encoded as an integer, run through a keyed Feistel permutation until it
is valid again (cycle walking), and written back with its original separators. Card numbers therefore still pass the
Luhn check, and dates remain valid. A value gets the same pseudonym in every document, however it is formatted, with no
lookup table and no shuffle. Anyone with the key can reverse the mapping.
"""

import ipaddress
import math
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from recoup.llm.columns import apply_arrow_udf, scratch_name, sanitize_text
from recoup.llm.feistel import FeistelPermutation
from recoup.llm.letters import UNSPACED_SCRIPTS, alphabet_of, folded

T = TypeVar("T")

MIN_KEY_BYTES = 16

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()
MONTH_PATTERN = "|".join([*MONTHS, *(name[:3] for name in MONTHS)])
YEAR_PATTERN = r"(?:19|20)\d\d"

# IPv4 octets, grouped by number of digits.
OCTETS_BY_WIDTH = {
    width: [str(number) for number in range(256) if len(str(number)) == width]
    for width in (1, 2, 3)
}

# Replace only this many trailing phone digits, so the country code is kept and the national format maps consistently.
NATIONAL_DIGITS = 10

# Longer email local parts and domains are permuted in chunks of this many characters to keep the cost linear.
LETTER_CHUNK_SIZE = 64

# Country codes by IBAN length, as registered under ISO 13616.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# A slice of a value, and the strings allowed at that position.
Field = tuple[slice, Sequence[str]]


@dataclass(frozen=True)
class Cipher:
    """A format-preserving cipher. ``direction`` is 1 to pseudonymise and -1 to reverse it."""

    key: bytes
    direction: int

    def walk(
        self,
        tweak: str,
        number: int,
        domain_size: int,
        decode: Callable[[int], T],
        is_valid: Callable,
    ) -> T:
        """Cycle-walk to the next valid value. This terminates because the original is valid and on the same cycle."""
        permutation = FeistelPermutation(self.key, tweak, domain_size)
        while True:
            number = permutation.shift(number, self.direction)
            if is_valid(value := decode(number)):
                return value

    def permute(
        self, tweak: str, value: str, fields: Sequence[Field], is_valid: Callable = bool
    ) -> str:
        """Permute the fields of ``value`` together, as the digits of one mixed-radix number."""
        number = 0
        for span, choices in fields:
            number = number * len(choices) + choices.index(value[span])

        def decode(number: int) -> str:
            characters = list(value)
            for span, choices in reversed(fields):
                number, index = divmod(number, len(choices))
                characters[span] = choices[index]
            return "".join(characters)

        return self.walk(
            tweak,
            number,
            math.prod(len(choices) for _, choices in fields),
            decode,
            is_valid,
        )


@dataclass(frozen=True)
class PiiFormat:
    """One ``kind`` of PII, with its regex pattern, a validator to reject false positives, and a replacement function."""

    kind: str
    pattern: str
    is_valid: Callable[[str], object]
    replace: Callable[[Cipher, str], str]


def _character_fields(value: str, *alphabets: str) -> list[Field]:
    return [
        (slice(i, i + 1), alphabet)
        for i, character in enumerate(value)
        for alphabet in alphabets
        if character in alphabet
    ]


def _digit_fields(value: str) -> list[Field]:
    return _character_fields(value, string.digits)


def _replace_email(cipher: Cipher, value: str) -> str:
    """Permute the local part and domain separately, so shared domains stay shared. Preserve the TLD and letter case."""
    lower = "".join(map(folded, value))
    local_part, domain, tld = re.fullmatch(r"([^@]+)(@.+)(\.[^.]+)", lower).groups()
    replaced = (
        _replace_letters(cipher, "name", local_part)
        + _replace_letters(cipher, "domain", domain)
        + tld
    )
    return "".join(
        new if old == old_lower else new.upper()
        for old, old_lower, new in zip(value, lower, replaced, strict=True)
    )


def _replace_letters(cipher: Cipher, tweak: str, text: str) -> str:
    def replace_chunk(chunk: str) -> str:
        return cipher.permute(
            tweak, chunk, _character_fields(chunk, *set(map(alphabet_of, chunk)))
        )

    return "".join(
        replace_chunk(text[start : start + LETTER_CHUNK_SIZE])
        for start in range(0, len(text), LETTER_CHUNK_SIZE)
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int(
            "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
        )
        % 97
        == 1
    )


def _replace_iban(cipher: Cipher, value: str) -> str:
    return cipher.permute("iban", value, _digit_fields(value), _is_iban)


def _passes_luhn(value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _replace_card(cipher: Cipher, value: str) -> str:
    """Permute a card number, preserving the first digit, which identifies the card network."""
    return cipher.permute("card", value, _digit_fields(value)[1:], _passes_luhn)


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _replace_ssn(cipher: Cipher, value: str) -> str:
    return cipher.permute("ssn", value, _digit_fields(value), _is_ssn)


def _is_phone(value: str) -> bool:
    return 8 <= len(_digit_fields(value)) <= 15 and value.count("(") == value.count(")")


def _replace_phone(cipher: Cipher, value: str) -> str:
    return cipher.permute(
        "phone", value, _digit_fields(value)[value.startswith("+") :][-NATIONAL_DIGITS:]
    )


def _is_ip_address(value: str) -> bool:
    """Validate an IP address. IPv6 requires at least three groups, since ``a::b`` is more often source code."""
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return len(re.findall(r"\w+", value)) >= 3


def _replace_ipv4(cipher: Cipher, value: str) -> str:
    fields = [
        (slice(*octet.span()), OCTETS_BY_WIDTH[len(octet[0])])
        for octet in re.finditer(r"\d+", value)
    ]
    return cipher.permute("ipv4", value, fields)


def _replace_ipv6(cipher: Cipher, value: str) -> str:
    """Permute an IPv6 address, skipping zeros that can be omitted so that every notation encodes the same number."""
    fields = []
    for group in re.finditer("[^0:][^:]*", value):
        for i in range(*group.span()):
            alphabets = (string.digits[i == group.start() :], "abcdef", "ABCDEF")
            fields += [
                (slice(i, i + 1), alphabet)
                for alphabet in alphabets
                if value[i] in alphabet
            ]
    return cipher.permute("ipv6", value, fields)


def _parse_date(value: str) -> tuple[date, str] | None:
    """Return the date and its field order, or None if invalid. Ambiguous dates with slashes are parsed month first."""
    parts = re.findall(r"\w+", value)
    month_first = "/" in value or parts[0].isalpha()
    for order in (
        ("ymd",)
        if re.match(YEAR_PATTERN, value)
        else ("mdy", "dmy") if month_first else ("dmy", "mdy")
    ):
        year, month, day = (parts[order.index(field)] for field in "ymd")
        try:
            month = (
                int(month)
                if month.isdigit()
                else [name[:3] for name in MONTHS].index(month[:3]) + 1
            )
            return date(int(year), month, int(day)), order
        except ValueError:
            continue
    return None


def _date_format_traits(dt: date) -> tuple[bool, ...]:
    """Return the traits that determine whether zero padding, day/month order and month abbreviation can be inferred."""
    return dt.day > 9, dt.day > 12, dt.month > 9, dt.month == 5


def _replace_date(cipher: Cipher, value: str) -> str:
    """Cycle-walk to a date with the same ``_date_format_traits`` and format it alike, so the format round-trips too."""
    old_date, order = _parse_date(value)
    new_date = cipher.walk(
        "date",
        (old_date - FIRST_DATE).days,
        (LAST_DATE - FIRST_DATE).days + 1,
        lambda days: FIRST_DATE + timedelta(days),
        lambda candidate: _date_format_traits(candidate)
        == _date_format_traits(old_date),
    )
    field_values = (
        {"y": new_date.year, "m": new_date.month, "d": new_date.day}[field]
        for field in order
    )

    def format_field(match: re.Match) -> str:
        number, width = next(field_values), len(match[0])
        return (
            str(number).zfill(width)
            if match[0].isdigit()
            else MONTHS[number - 1][: 3 if width == 3 else None]
        )

    return re.sub(r"\w+", format_field, value)


# A match must not start or end inside a word, a decimal number or a longer dotted number.
START_BOUNDARY = r"(?<!\w)(?<!\d\.)"
END_BOUNDARY = r"(?!\w|\.\d)"

# Emails may be in any script and of any length. The local part is a maximal run of characters, so each run is tried once.
LETTER_PATTERN = r"[\p{L}\p{M}]"
LOCAL_PART_CHAR_CLASSES = (
    rf"[{LETTER_PATTERN}\p{{N}}_.%+\---{UNSPACED_SCRIPTS}]",
    rf"[[{LETTER_PATTERN}&&{UNSPACED_SCRIPTS}]\p{{N}}_.%+\-]",
)
NAME = "|".join(
    f"(?<!{char_class}){char_class}++" for char_class in LOCAL_PART_CHAR_CLASSES
)
DOMAIN_PATTERN = rf"(?:[{LETTER_PATTERN}\p{{N}}\-]++\.)+(?:[{LETTER_PATTERN}--{UNSPACED_SCRIPTS}]{{2,}}|[{LETTER_PATTERN}&&{UNSPACED_SCRIPTS}]{{2,}})"
EMAIL_FORMAT = PiiFormat(
    "email",
    rf"(?:\G{LOCAL_PART_CHAR_CLASSES[0]}++|{NAME})@{DOMAIN_PATTERN}",
    bool,
    _replace_email,
)
EMAIL_REGEX = regex.compile(EMAIL_FORMAT.pattern, regex.V1)

# The country-specific length determines where an IBAN ends when it is followed by an amount or a currency.
COUNTRY_IBAN_PATTERN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
GENERIC_IBAN_PATTERN = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"
CARD_PATTERN = r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})"
SSN_PATTERN = r"\d{3}-\d\d-\d{4}"
NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
INTERNATIONAL_PHONE_PATTERN = r"\+[1-9](?:\)?[ .-]?\(?\d){7,14}"
IPV4_PATTERN = r"\d{1,3}(?:\.\d{1,3}){3}"
IPV6_PATTERN = r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"
YEAR_FIRST_DATE_PATTERN = rf"{YEAR_PATTERN}(?:-\d\d-|/\d\d?/|\.\d\d\.)\d\d?"
YEAR_LAST_DATE_PATTERN = rf"(?:\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)|(?:{MONTH_PATTERN}) \d\d?,? |\d\d? (?:{MONTH_PATTERN}) ){YEAR_PATTERN}"

# Formats searched for in the text between emails. If several match at one position, the first valid one is used.
PII_FORMATS = (
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{COUNTRY_IBAN_PATTERN}){END_BOUNDARY}",
        _is_iban,
        _replace_iban,
    ),
    PiiFormat("iban", GENERIC_IBAN_PATTERN + END_BOUNDARY, _is_iban, _replace_iban),
    PiiFormat("card", CARD_PATTERN + END_BOUNDARY, _passes_luhn, _replace_card),
    PiiFormat("ssn", SSN_PATTERN + END_BOUNDARY, _is_ssn, _replace_ssn),
    PiiFormat(
        "phone",
        f"(?:{NORTH_AMERICAN_PHONE_PATTERN}|{INTERNATIONAL_PHONE_PATTERN}){END_BOUNDARY}",
        _is_phone,
        _replace_phone,
    ),
    PiiFormat("ip", IPV4_PATTERN + END_BOUNDARY, _is_ip_address, _replace_ipv4),
    PiiFormat("ip", IPV6_PATTERN + END_BOUNDARY, _is_ip_address, _replace_ipv6),
    PiiFormat(
        "date",
        rf"(?:{YEAR_FIRST_DATE_PATTERN}|{YEAR_LAST_DATE_PATTERN})(?:(?=T\d)|{END_BOUNDARY})",
        _parse_date,
        _replace_date,
    ),
)
PII_MATCHERS = [
    (re.compile(pii_format.pattern, re.ASCII), pii_format) for pii_format in PII_FORMATS
]
PII_CANDIDATE_REGEX = re.compile(
    f"{START_BOUNDARY}(?:{'|'.join(pii_format.pattern for pii_format in PII_FORMATS)})",
    re.ASCII,
)

# Every format contains a match for this pattern, so texts without one can be skipped.
PII_PREFILTER_PATTERN = "[0-9@]|:[0-9A-Fa-f]*:"


def pseudonymise(
    docs: DataFrame, key: bytes, text: str = "text", spans: str | None = "personal_data"
) -> DataFrame:
    """Replace all PII in ``text``, and list each value's ``kind``, ``start`` and ``end`` in the ``spans`` column.

    The kinds are email, iban, card, ssn, phone, ip and date. Offsets are in code points of the output text, whose length
    changes only where a month name is spelled out. In emails, a letter of any script maps to one from the same alphabet.
    When matches overlap, an email takes precedence, then the leftmost match. Null texts stay null and have no spans. All
    other text and columns, duplicate rows and empty input pass through unchanged, except that an existing ``spans``
    column is overwritten. Pass ``spans=None`` to omit that column.
    """
    return _apply_cipher(docs, Cipher(key, 1), text, spans)


def depseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Reverse ``pseudonymise`` using the same key."""
    return _apply_cipher(docs, Cipher(key, -1), text, None)


def replace_pii(text: str, cipher: Cipher) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII replaced, and the kind, start and end of each replacement."""
    parts, spans, position, end = [], [], 0, 0
    for pii_format, match in _find_pii(text):
        parts += [text[position : match.start()], pii_format.replace(cipher, match[0])]
        start = end + len(parts[-2])
        position = match.end()
        end = start + len(parts[-1])
        spans.append((pii_format.kind, start, end))
    return "".join([*parts, text[position:]]), spans


def _find_pii(text: str) -> Iterator[tuple[PiiFormat, re.Match]]:
    position = 0
    for email_match in EMAIL_REGEX.finditer(text) if "@" in text else ():
        yield from _find_non_email_pii(text, position, email_match.start())
        yield EMAIL_FORMAT, email_match
        position = email_match.end()
    yield from _find_non_email_pii(text, position, len(text))


def _find_non_email_pii(
    text: str, position: int, stop: int
) -> Iterator[tuple[PiiFormat, re.Match]]:
    while candidate := PII_CANDIDATE_REGEX.search(text, position, stop):
        position = candidate.start() + 1
        for matcher, pii_format in PII_MATCHERS:
            if (
                match := matcher.match(text, candidate.start(), stop)
            ) and pii_format.is_valid(match[0]):
                yield pii_format, match
                position = match.end()
                break


def _apply_cipher(
    docs: DataFrame, cipher: Cipher, text: str, spans: str | None
) -> DataFrame:
    if len(cipher.key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")

    def rewrite_batch(texts: pa.Array) -> tuple:
        """Replace PII in a batch, returning null for texts without any so they are not sent back to Spark."""
        prefiltered = pc.if_else(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN), texts, ""
        )
        results = [
            replace_pii(doc_text, cipher) for doc_text in prefiltered.to_pylist()
        ]
        return [new_text if doc_spans else None for new_text, doc_spans in results], [
            doc_spans for _, doc_spans in results
        ]

    temp_col = scratch_name("rewritten")
    result_schema = (
        "changed string, spans array<struct<kind: string, start: long, end: long>>"
    )
    rewritten = docs.withColumn(
        temp_col, apply_arrow_udf(sanitize_text(text), result_schema, rewrite_batch)
    )
    columns: dict[str, Column] = {
        text: coalesce(rewritten[temp_col]["changed"], col(text).cast("string"))
    }
    if spans:
        columns[spans] = rewritten[temp_col]["spans"]
    return rewritten.withColumns(columns).drop(temp_col)
