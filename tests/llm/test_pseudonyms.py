"""Test that pseudonyms are valid, consistent and reversible. All PII here is synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest

from connrate.llm.inputs import PSEUDONYM_SECRET_CONF
from connrate.llm.jobs import pseudonymized_texts
from connrate.llm.kernels.feistel import KeyedShift
from connrate.llm.kernels.personal_formats import replace_personal_data
from connrate.llm.pseudonyms import pseudonymize, depseudonymize
from connrate.session import configured
from tests.llm.support import assert_extra_columns_preserved, documents, make_text
from tests.support import get_test_data_dir, collect_tuples

KEY = b"made-up key"

PII_VALUES = {
    "email": ["Jo.Doe+7@mail.example.com", "5551234567@example.org"],
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "phone": ["+1 (212) 555-0147", "212.555.0147", "+12125550147", "+44 20 7946 0958"],
    "ssn": ["078-05-1120"],
    "ipv4": ["192.0.2.17", "10.200.0.1"],
    "ipv6": [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0:0:0000:8A2E:0370:7334",
        "fe80::1ff:fe23:4567",
    ],
    "date": ["1984-02-29", "2/29/1984", "29.02.1984", "29/2/1984", "1984/02/29"],
}


def pseudonymize_text(text, key=KEY, step=1):
    return replace_personal_data(text, KeyedShift(key, step))[0]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize(
    ("kind", "value"), [(k, v) for k, values in PII_VALUES.items() for v in values]
)
def test_pseudonymization_preserves_format_and_is_reversible(kind, value):
    text = f"Voilà: {value}."
    replaced, spans = replace_personal_data(text, KeyedShift(KEY, 1))
    assert spans == [(kind, 7, 7 + len(value))]
    assert replaced != text and shape(replaced) == shape(text)
    assert pseudonymize_text(replaced, step=-1) == text
    assert pseudonymize_text(text, b"another key") != replaced


@pytest.mark.parametrize(
    "name", ["josé", "Müller", "ÉLODIE", "weiß", "Łukasz", "Νίκος", "Ольга"]
)
def test_non_ascii_email_local_part_is_fully_replaced(name):
    text = f"An {name}@example.com!"
    replaced, spans = replace_personal_data(text, KeyedShift(KEY, 1))
    assert spans == [("email", 3, len(text) - 1)]
    assert name[:3] not in replaced and pseudonymize_text(replaced, step=-1) == text
    for old, new in zip(text, replaced, strict=True):
        assert (old.isascii(), old.isupper()) == (new.isascii(), new.isupper())


def test_pseudonyms_pass_format_validation():
    assert passes_luhn(pseudonymize_text("4111111111111111"))
    iban = pseudonymize_text("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(ip_address(pseudonymize_text(f"250.{n}.255.9")) for n in range(256))
    days = [
        date.fromordinal(date(1984, 1, 1).toordinal() + n).isoformat()
        for n in range(366)
    ]
    assert len({date.fromisoformat(pseudonymize_text(day)) for day in days}) == 366


def test_pseudonyms_are_consistent_across_formats():
    assert (
        len(
            {extract_digits(pseudonymize_text(card)) for card in PII_VALUES["card"][:2]}
        )
        == 1
    )
    assert (
        len(
            {
                extract_digits(pseudonymize_text(phone))[-10:]
                for phone in PII_VALUES["phone"][:3]
            }
        )
        == 1
    )
    assert pseudonymize_text("JO@EXAMPLE.COM").lower() == pseudonymize_text(
        "jo@example.com"
    )
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d/%m/%Y", "%Y/%m/%d"]
    date_cases = zip(PII_VALUES["date"], date_formats, strict=True)
    assert (
        len({datetime.strptime(pseudonymize_text(day), fmt) for day, fmt in date_cases})
        == 1
    )


def test_adjacent_values_are_all_replaced():
    values = [samples[0] for samples in PII_VALUES.values()]
    for first in values:
        for second in values:
            assert (
                pseudonymize_text(f"{first} {second}")
                == f"{pseudonymize_text(first)} {pseudonymize_text(second)}"
            )


def test_compressed_and_expanded_ipv6_map_to_same_address():
    assert (
        len(
            {
                ip_address(pseudonymize_text(address))
                for address in PII_VALUES["ipv6"][:2]
            }
        )
        == 1
    )


def test_dates_with_month_names_remain_valid_consistent_and_distinct():
    days = [date.fromordinal(date(1984, 1, 1).toordinal() + n) for n in range(366)]
    date_pairs = set()
    for day in days:
        for fmt in ("%B %d, %Y", "%d %B %Y", "%b. %d %Y", "%d-%b-%Y"):
            for text in (day.strftime(fmt), day.strftime(fmt).upper()):
                replaced = pseudonymize_text(text)
                assert replaced != text and shape(replaced) == shape(text)
                assert pseudonymize_text(replaced, step=-1) == text
                date_pairs.add((day, datetime.strptime(replaced, fmt)))
    assert (
        len(date_pairs) == len({pseudonym for _, pseudonym in date_pairs}) == len(days)
    )


def test_ordinal_suffix_matches_pseudonymized_day():
    ordinals = "1st 2nd 3rd 4th 5th 6th 7th 8th 9th".split()
    for text in (f"{ordinal} of June 1984" for ordinal in ordinals):
        assert (
            pseudonymize_text(text).split()[0] in ordinals
            and pseudonymize_text(pseudonymize_text(text), step=-1) == text
        )


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("order 1234 ", "4111 1111 1111 1111", ""),
        ("", "BE68 5390 0754 7034", " 2024"),
        ("XY12 ", "BE68 5390 0754 7034", " PAID 17"),
        ("Gate 12, ", "5 March 1984", ""),
    ],
)
def test_invalid_longer_match_does_not_shadow_valid_value(before, value, after):
    assert pseudonymize_text(value) != value
    assert (
        pseudonymize_text(before + value + after)
        == before + pseudonymize_text(value) + after
    )


def test_invalid_values_are_unchanged():
    text = "4111111111111112 1985-02-29 300.1.2.3 666-12-3456 DE00370400440532013000 1.2.3.4.5 v2.0"
    text += " x[1::2] 2024:12:31 2001:db8::1::2 June 31, 1984, Article 5, 1984, 12 items 2001"
    assert replace_personal_data(text, KeyedShift(KEY, 1)) == (text, [])


def test_edge_case_rows_round_trip(spark):
    card = PII_VALUES["card"][0]
    texts = [None, "", make_text(1), card, card, f"{make_text(2, 100_000)} {card}"]
    pseudonymized_df = pseudonymize(
        documents(spark, [(None, text) for text in texts]), KEY, spans_as="spans"
    )
    rows = pseudonymized_df.collect()
    assert [row.text for row in rows] == [
        t and t.replace(card, pseudonymize_text(card)) for t in texts
    ]
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 1, 1]
    assert [
        row.text for row in depseudonymize(pseudonymized_df, KEY).collect()
    ] == texts
    assert_extra_columns_preserved(pseudonymized_df, "spans")
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_job_replaces_all_pii_using_session_key(spark):
    data_dir = get_test_data_dir("sf0.01")
    texts = dict(
        collect_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
        )
    )
    with configured(spark, {PSEUDONYM_SECRET_CONF: KEY.decode()}):
        rows = pseudonymized_texts(spark, data_dir).collect()
    pii_pattern = re.compile(
        r"(?<!\S)\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}\b"
    )
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        matches = pii_pattern.findall(texts[row.doc_id])
        values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert pseudonymize_text(row.text, step=-1) == texts[row.doc_id]
