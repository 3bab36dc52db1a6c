import hashlib
import ipaddress
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.llm.feistel import FeistelPermutation
from recoup.llm.pseudonyms import Cipher, pseudonymise, depseudonymise, replace_pii
from recoup.llm.queries import pseudonymised_documents
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    stored_rows,
    collect_tuples,
)

# The key and all PII in this module are fake test data.
KEY = b"a key that only tests use"
VALUES = {
    "email": ["Jo.Doe+x7@mail.example.com", "a@b.co"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "ssn": ["123-45-6789"],
    "phone": [
        "+1 (202) 555-0143",
        "202.555.0143",
        "202 555 0143",
        "+44 20 7946 0958",
        "+49 (30) 901820",
    ],
    "ip": ["192.0.2.255", "1.2.3.4", "2001:db8::ff00:42", "dead:beef::cafe"],
    "date": [
        "2020-02-29",
        "31.12.1999",
        "1/2/2003",
        "25/03/2020",
        "Mar 5, 1970",
        "12 Sep 2001",
    ],
}
EXAMPLES = [(kind, value) for kind, values in VALUES.items() for value in values]


def pseudonymize_text(text: str, key: bytes = KEY) -> str:
    return replace_pii(text, Cipher(key, 1))[0]


def shape(value: str) -> str:
    return re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def is_valid_card_number(digits: str) -> bool:
    luhn_digits = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
    )
    return digits[0] in "23456" and sum(map(int, luhn_digits)) % 10 == 0


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_permutes_any_range(size):
    permutation = FeistelPermutation(KEY, "test", size)
    encrypted = [permutation.encrypt(number) for number in range(size)]
    assert (
        sorted(encrypted)
        == list(map(permutation.decrypt, encrypted))
        == list(range(size))
    )
    assert size == 1 or all(
        permutation.shift(number, 1) != number for number in range(size)
    )


@pytest.mark.parametrize(("kind", "value"), EXAMPLES)
def test_pseudonym_is_distinct_valid_and_format_preserving(kind, value):
    text = f"é😀 {value}."
    expected_spans = [(kind, 3, 3 + len(value))]
    replaced, spans = replace_pii(text, Cipher(KEY, 1))
    assert spans == expected_spans and shape(replaced) == shape(text)
    assert len({text, replaced, pseudonymize_text(text, KEY.upper())}) == 3
    assert replace_pii(replaced, Cipher(KEY, -1)) == (text, expected_spans)


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymize_text("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_text("4111111111111111")
    assert re.sub(
        r"\D", "", pseudonymize_text("+1 (202) 555-0143")
    ) == "1" + pseudonymize_text("202-555-0143").replace("-", "")
    assert pseudonymize_text("JO@Example.com").lower() == pseudonymize_text(
        "jo@example.com"
    )


@settings(deadline=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(original):
    pseudonym = date.fromisoformat(pseudonymize_text(original.isoformat()))
    assert (
        original
        != pseudonym
        == datetime.strptime(
            pseudonymize_text(f"{original:%d.%m.%Y}"), "%d.%m.%Y"
        ).date()
    )
    formats = [
        "{0.month}/{0.day}/{0.year}",
        "{0:%m/%d/%Y}",
        "{0.day} {0:%b %Y}",
        "{0:%B} {0.day}, {0.year}",
    ]
    formats += ["{0.day}/{0.month}/{0.year}"] * (original.day > 12)
    text = " or ".join(fmt.format(original) for fmt in formats * 2)
    replaced, spans = replace_pii(text, Cipher(KEY, 1))
    assert [replaced[start:end] for _, start, end in spans] == [
        fmt.format(pseudonym) for fmt in formats * 2
    ]
    assert replace_pii(replaced, Cipher(KEY, -1))[0] == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 0, 1, 0x10, 0xDB8, 0xFF00]) | st.integers(0, 0xFFFF),
        min_size=5,
        max_size=5,
    )
)
def test_ipv6_pseudonym_is_consistent_across_formats(groups):
    address = ipaddress.ip_address(
        ":".join(f"{group:x}" for group in (0x2001, 0xDB8, *groups, 0x42))
    )
    [pseudonym] = {
        ipaddress.ip_address(pseudonymize_text(text))
        for text in (address.compressed, address.exploded.upper())
    }
    assert pseudonym != address


@pytest.mark.parametrize(
    "address",
    [
        "josé.garcía@example.com",
        "jo@münchen.de",
        "jose\u0301e\u0301@example.com",
        "Иван.ΣΊΣ@пример.рф",
        "李小龙@例子.中国",
    ],
)
def test_internationalized_email_is_fully_replaced(address):
    replaced, spans = replace_pii(f"à <{address}>", Cipher(KEY, 1))
    assert spans == [("email", 3, 3 + len(address))]
    assert not any(part in replaced for part in re.split("[.@]", address)[:-1])
    assert replace_pii(replaced, Cipher(KEY, -1)) == (f"à <{address}>", spans)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.characters(categories=["L", "M", "N"]), min_size=1, max_size=5),
        min_size=2,
        max_size=2,
    )
)
def test_arbitrary_unicode_email_round_trips(parts):
    replaced, spans = replace_pii(text := "{}@{}.com".format(*parts), Cipher(KEY, 1))
    assert len(spans) == 1 and replace_pii(replaced, Cipher(KEY, -1)) == (text, spans)


def test_email_match_has_no_length_limit_and_excludes_adjacent_cjk_text():
    for length in (65, 100_000):
        replaced, spans = replace_pii(
            f"{'n' * length}@example.com {'a.' * length} {'@b' * length}",
            Cipher(KEY, 1),
        )
        assert spans == [("email", 0, length + 12)] and "n" * 10 not in replaced
    assert (
        pseudonymize_text("请写信给jo@example.com谢谢")
        == f"请写信给{pseudonymize_text('jo@example.com')}谢谢"
    )


def test_pseudonym_is_next_value_in_reference_feistel_order():
    values = [
        f"{a}.{b}.{c}.{d}"
        for a in range(10)
        for b in range(10)
        for c in range(10)
        for d in range(10)
    ]
    seed = hashlib.sha3_256(
        hashlib.sha3_256(KEY).digest() + b"%x:ipv4" % len(values)
    ).digest()
    modulus = math.isqrt(len(values))

    def encrypt(number):
        halves = [number // modulus, number % modulus]
        for round_index in range(10):
            round_output = int(
                hashlib.shake_256(
                    seed + b"%d:%x" % (round_index, halves[-1])
                ).hexdigest(16),
                16,
            )
            halves.append((halves[-2] + round_output) % modulus)
        return halves[-2:]

    permuted = [values[number] for number in sorted(range(len(values)), key=encrypt)]
    assert [pseudonymize_text(value) for value in permuted[-50:]] == [
        *permuted[-49:],
        permuted[0],
    ]


def test_values_resembling_pii_are_unchanged():
    text = "4111111111111112 2021-02-30 300.1.2.3 1.2.3.4.5 000-12-3456 DE00370400440532013000 3.4111111111111111"
    text += (
        " version 2.0 at 12:30:45, a::b, 1700000000000, x4111111111111111, @home, +1 23"
    )
    assert replace_pii(text, Cipher(KEY, 1)) == (text, [])


def test_adjacent_values_are_detected_separately():
    _, spans = replace_pii(
        "2000 4111 1111 1111 1111 +1 (202) 555-0143 4111111111111111 192.0.2.1",
        Cipher(KEY, 1),
    )
    assert [kind for kind, _, _ in spans] == ["card", "phone", "card", "ip"]


# Fake account numbers used only for testing.
@pytest.mark.parametrize(
    "account",
    [
        "ES91 2100 0418 4502 0005 1332",
        "BE68539007547034",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ],
)
@pytest.mark.parametrize("after", ["", " 100 EUR", " 2021", " SEPA"])
def test_iban_match_excludes_trailing_text(account, after):
    replaced, spans = replace_pii(account + after, Cipher(KEY, 1))
    assert (
        spans == [("iban", 0, len(account))]
        and account not in replaced
        and replaced == pseudonymize_text(account) + after
    )
    assert replace_pii(replaced, Cipher(KEY, -1)) == (account + after, spans)


def test_edge_case_rows_round_trip(spark):
    pii_rows = [
        (doc_id, f"{EDGE_CASE_ROWS[4][1][: 9000 * doc_id]} {value}")
        for doc_id, (_, value) in enumerate(EXAMPLES)
    ]
    docs = documents(spark, EDGE_CASE_ROWS + pii_rows).selectExpr(
        "*", "1 AS personal_data"
    )
    replaced_df = pseudonymise(docs, KEY)
    assert replaced_df.columns == docs.columns
    expected = [
        *((*row, 0) for row in EDGE_CASE_ROWS),
        *((doc_id, pseudonymize_text(text), 1) for doc_id, text in pii_rows),
    ]
    assert collect_tuples(
        replaced_df.selectExpr("doc_id", "text", "size(personal_data)")
    ) == sort_rows(expected)
    assert collect_tuples(
        depseudonymise(replaced_df, KEY), "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS + pii_rows)
    assert collect_tuples(pseudonymise(documents(spark, []), KEY)) == []


def test_rejects_short_or_missing_key(spark, tables_dir, monkeypatch):
    with pytest.raises(ValueError, match="at least 16"):
        pseudonymise(documents(spark, []), b"short")
    monkeypatch.delenv("RECOUP_PSEUDONYM_KEY", raising=False)
    with pytest.raises(ValueError, match="set RECOUP_PSEUDONYM_KEY"):
        pseudonymised_documents(spark, tables_dir)


def test_replaces_only_pii_in_stored_documents(spark, tables_dir, pseudonym_key):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    original_texts = {
        row["doc_id"]: row["text"] for row in stored_rows(tables_dir, "documents")
    }
    actual = pseudonymised_documents(spark, tables_dir).collect()
    assert len(actual) == len(original_texts) and any(row.n_replaced for row in actual)
    for row in actual:
        values = pii_pattern.findall(original_texts[row.doc_id])
        is_pii = [
            not value.isdigit() or is_valid_card_number(value) for value in values
        ]
        assert (
            row.n_replaced == sum(is_pii)
            and [value not in row.text for value in values] == is_pii
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(
            original_texts[row.doc_id]
        )
