"""Tests that pseudonymization is format-preserving, consistent for equal values and reversible with the key."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv6Address

import pytest

from linkpace.llm.jobs import pseudonymous_documents, read_table
from linkpace.llm.pii import FeistelCipher, pseudonymize
from tests.llm.samples import make_docs_df, with_extra_columns
from tests.support import assert_rows

# The key and all PII below are synthetic test data.
KEY = b"test key"
VALID = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "international_phone",
    "192.0.2.17": "ipv4",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "29-02-1984": "date",
    "02-29-1984": "date",
    "1984/02/29": "date",
    "Ada.L-99@mail.example.com": "email",
}
INVALID = "4111111111111112 DE88370400440532013000 666-45-6789 192.0.2.256 1983-02-29 1.2.3.4.5 v2.0 12345 a@b 3.14159"


def run_pseudonymize(spark, texts, key=KEY, restore=False):
    return (
        pseudonymize(make_docs_df(spark, enumerate(texts)), key, restore)
        .orderBy("doc_id")
        .collect()
    )


def get_char_pattern(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def passes_luhn(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_permutation_without_fixed_points(size):
    permuted = [
        FeistelCipher(KEY).advance(number, size, "tweak", 1) for number in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert size == 1 or all(
        encrypted != original for original, encrypted in enumerate(permuted)
    )


def test_pseudonyms_are_format_preserving_valid_and_reversible(spark):
    texts = [f"é see ({value}). Ends with {value}." for value in VALID]
    rows = run_pseudonymize(spark, texts)
    for (value, kind), text, row in zip(VALID.items(), texts, rows):
        assert value not in row.text and get_char_pattern(row.text) == get_char_pattern(
            text
        )
        assert [(span.kind, text[span.start : span.end]) for span in row.replaced] == [
            (kind, value)
        ] * 2
    assert [
        row.text
        for row in run_pseudonymize(spark, [row.text for row in rows], restore=True)
    ] == texts
    assert not {row.text for row in run_pseudonymize(spark, texts, b"another key")} & {
        row.text for row in rows
    }


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    pseudonyms = dict(
        zip(
            [*VALID, "again"],
            (
                row.text
                for row in run_pseudonymize(
                    spark, [*VALID, "ADA.l-99@MAIL.example.com"]
                )
            ),
        )
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202-555-0143"
    ].replace("-", "")
    day = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert (
        pseudonyms["again"].lower() == pseudonyms["Ada.L-99@mail.example.com"].lower()
    )


def test_day_first_and_month_first_date_pseudonyms_do_not_collide(spark):
    days = [date(1984, 1, 1) + timedelta(n) for n in range(366)]
    texts = sorted(
        {day.strftime(fmt) for day in days for fmt in ("%m/%d/%Y", "%d/%m/%Y")}
    )
    pseudonyms = [row.text for row in run_pseudonymize(spark, texts)]
    assert len(set(pseudonyms)) == len(texts) and all(
        a != b for a, b in zip(texts, pseudonyms)
    )
    assert [
        row.text for row in run_pseudonymize(spark, pseudonyms, restore=True)
    ] == texts


def test_date_pseudonyms_are_consistent_across_textual_and_numeric_formats(spark):
    formats = ["%Y-%m-%d", "%B %d, %Y", "%d %B %Y", "%b %d %Y", "%d %b %Y"]
    texts = [date(1984, 2, 29).strftime(fmt) for fmt in formats]
    ignored_text = "February 30, 1984 or May 1984"
    *pseudonyms, ignored_output = (
        row.text for row in run_pseudonymize(spark, [*texts, ignored_text])
    )
    (day,) = {
        datetime.strptime(text, fmt).date() for text, fmt in zip(pseudonyms, formats)
    }
    assert day != date(1984, 2, 29) and ignored_output == ignored_text
    assert [
        row.text for row in run_pseudonymize(spark, pseudonyms[:3], restore=True)
    ] == texts[:3]


def test_ipv6_pseudonyms_are_consistent_across_compressed_and_expanded_forms(spark):
    texts = [
        "2001:db8::8a2e:370:7",
        "2001:0db8:0000:0000:0000:8a2e:0370:0007",
        "2001:DB8:0:0:0:8A2E:370:7",
    ]
    ignored_text = "2024:12:30 face::add 2001:db8::1::2 2001::0"
    *pseudonyms, ignored_output = (
        row.text for row in run_pseudonymize(spark, [*texts, ignored_text])
    )
    (address,) = set(map(IPv6Address, pseudonyms))
    assert address != IPv6Address(texts[0]) and ignored_output == ignored_text
    assert [re.sub(r"\w", "x", text) for text in pseudonyms] == [
        re.sub(r"\w", "x", text) for text in texts
    ]
    assert [
        row.text for row in run_pseudonymize(spark, pseudonyms, restore=True)
    ] == texts


def test_handles_ipv6_address_with_trailing_zero_groups(spark):
    compressed, expanded = (
        row.text
        for row in run_pseudonymize(spark, ["2001:db8:85::", "2001:db8:85:0:0:0:0:0"])
    )
    assert compressed.endswith("::") and IPv6Address(compressed) == IPv6Address(
        expanded
    ) != IPv6Address("2001:db8:85::")


def test_leaves_invalid_values_unchanged(spark):
    assert [(row.text, row.replaced) for row in run_pseudonymize(spark, [INVALID])] == [
        (INVALID, [])
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "7" * 100_000 + " " + "a." * 100_000 + " 123-45-6789"
    docs_df = with_extra_columns(
        make_docs_df(spark, [(None, None), (1, ""), (2, long_text), (2, long_text)]),
        "replaced",
        "kind",
    )
    result_df = pseudonymize(docs_df, KEY).selectExpr(
        "doc_id", "length(text)", "size(replaced)", "kind"
    )
    assert_rows(
        result_df,
        [
            (None, None, 0, "mine"),
            (1, 0, 0, "mine"),
            *[(2, len(long_text), 1, "mine")] * 2,
        ],
    )
    assert pseudonymize(make_docs_df(spark, []), KEY).isEmpty()


def test_job_replaces_all_pii_and_preserves_other_text(spark, small_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    original_texts = {
        doc.doc_id: doc.text
        for doc in read_table(spark, small_dir, "documents").collect()
    }
    rows = pseudonymous_documents(spark, small_dir).collect()
    assert len(rows) == len(original_texts) and sum(row.n_replaced for row in rows) > 20
    for row in rows:
        pii_values = [
            value
            for value in pii_pattern.findall(original_texts[row.doc_id])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub(
            "", original_texts[row.doc_id]
        )
