"""Tests for format-preserving pseudonymization. All numbers, addresses and keys are synthetic."""

import ipaddress
import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crashsift.llm import jobs
from crashsift.llm.feistel import bounded_field, permute
from crashsift.llm.pseudonyms import pseudonymize
from crashsift.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, sort_rows

KEY = "a key for the tests"

VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (415) 555-0132": "phone",
    "415-555-0132": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "social_security",
    "192.0.2.17": "ip_address",
    "Ann.Lée7@mail.example.org": "email",
    "ann.lée7@mail.example.org": "email",
    "2016-02-29": "date",
    "02/29/2016": "date",
    "29.02.2016": "date",
    "February 29, 2016": "date",
    "29 February 2016": "date",
}
INVALID_IDENTIFIERS = (
    "2015-02-29",
    "1850-01-01",
    "000-12-3456",
    "666-12-3456",
    "1.2.3.256",
    "1.2.3.4.5",
    "2016:10:15",
    "2001:db8:1:2:3::4:5:6",
    "2001:db8:1:2:3:4:5:6:7",
    "Feb 30, 2016",
    "2001 2002 2003 2005",
    "1700000000001",
    "3.1415926535897932",
    "id4111111111111111",
    "version 2.0 of 1999 costs 1,250.00 @ home",
)


def luhn_remainder(number: str) -> int:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def results(spark) -> dict:
    texts = [
        *VALID_IDENTIFIERS,
        *INVALID_IDENTIFIERS,
        f"Ask ({', '.join(VALID_IDENTIFIERS)}) at 2016-02-29T10:15, not 1.2.3.256.",
    ]
    rows = pseudonymize(corpus(spark, enumerate(texts)), KEY).collect()
    return {texts[row.doc_id]: row for row in rows}


def test_feistel_network_is_an_invertible_permutation(spark):
    def build_fields(values):
        ranges = ((0, 7), (10, 9), (1, 4))
        return F.array(
            *(bounded_field(values[i], *limits) for i, limits in enumerate(ranges))
        )

    def permute_column(column, key=KEY, **options):
        return permute(
            build_fields(F.col(column)), F.lit(key), F.lit("tweak"), **options
        )

    domain_df = spark.range(7 * 9 * 4).selectExpr(
        "array(id % 7, 10 + id % 9, 1 + id % 4) AS plain"
    )
    rows = domain_df.withColumns(
        {"secret": permute_column("plain"), "other": permute_column("plain", "other")}
    )
    rows = rows.withColumn("back", permute_column("secret", inverse=True)).collect()
    assert sorted(row.secret for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.secret in (row.plain, row.other) for row in rows) < 10


def test_replaces_only_valid_identifiers(results):
    for text, kind in VALID_IDENTIFIERS.items():
        assert results[text].pseudonyms == [(kind, results[text].text)]
        assert results[text].text != text
    for text in INVALID_IDENTIFIERS:
        assert (results[text].text, results[text].n_replaced) == (text, 0)


def test_pseudonyms_preserve_format_and_validity(results):
    def to_format_mask(text: str) -> str:
        return re.sub(
            "[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d|[à-þ]", "9", text))
        )

    for text, kind in VALID_IDENTIFIERS.items():
        pseudonym = results[text].text
        assert to_format_mask(pseudonym) == to_format_mask(text) or "February" in text
        if kind in ("card", "account"):
            assert (pseudonym[0], luhn_remainder(pseudonym)) == (
                text[0],
                luhn_remainder(text),
            )
        if kind == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    assert ipaddress.ip_address(results["192.0.2.17"].text)
    assert results["ann.lée7@mail.example.org"].text.endswith(".org")


def test_pseudonyms_are_consistent_across_documents_and_formats(results):
    pseudonyms = {text: row.text for text, row in results.items()}
    joined = ", ".join(pseudonyms[text] for text in VALID_IDENTIFIERS)
    assert (
        list(pseudonyms.values())[-1]
        == f"Ask ({joined}) at {pseudonyms['2016-02-29']}T10:15, not 1.2.3.256."
    )
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert (
        extract_digits(pseudonyms["+1 (415) 555-0132"])
        == f"1{extract_digits(pseudonyms['415-555-0132'])}"
    )
    assert (
        pseudonyms["Ann.Lée7@mail.example.org"].lower()
        == pseudonyms["ann.lée7@mail.example.org"]
    )
    date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y")
    parsed_dates = {
        datetime.strptime(pseudonyms[date(2016, 2, 29).strftime(fmt)], fmt)
        for fmt in date_formats
    }
    assert len(parsed_dates) == 1


def test_pseudonyms_are_unique_and_reversible_with_key(spark):
    texts = [
        f"{date(1900, 1, 1) + timedelta(days=73_048 * n // 199)}" for n in range(200)
    ]
    texts += [f"10.0.{n}.{255 - n}" for n in range(256)]
    texts += [f"{n:03}-01-0001" for n in (*range(600, 666), *range(667, 700))]
    texts += [f"4111111111111{n:03}" for n in range(100)] + [
        f"{text}!" for text in VALID_IDENTIFIERS
    ]
    rows = (
        pseudonymize(corpus(spark, enumerate(texts)), KEY).orderBy("doc_id").collect()
    )
    assert (
        len({row.text for row in rows})
        == sum(row.n_replaced for row in rows)
        == len(texts)
    )
    restored_df = pseudonymize(
        corpus(spark, enumerate(row.text for row in rows)), KEY, inverse=True
    )
    assert [row.text for row in restored_df.orderBy("doc_id").collect()] == texts


def pseudonymize_texts(spark, texts: list[str], **options) -> list[str]:
    pseudonymized_df = pseudonymize(
        corpus(spark, enumerate(texts)), KEY, **options
    ).select("doc_id", "text")
    return [text for _, text in sorted(pseudonymized_df.collect())]


def test_non_latin_email_pseudonyms_preserve_unicode_script(spark):
    def get_script_and_case(text: str) -> list[tuple]:
        return [(unicodedata.name(char).split()[0], char.isupper()) for char in text]

    names = [
        "Иван.Семёнов",
        "Σοφια",
        "יונתן",
        "فاطمة",
        "अनीता",
        "สมชาย",
        "たなかユキ",
        "王小明",
        "김민수",
    ]
    texts = [f"{name}@пример.рф" for name in names]
    pseudonyms = pseudonymize_texts(spark, texts)
    for name, original, pseudonym in zip(names, texts, pseudonyms):
        assert (
            name not in pseudonym
            and "пример" not in pseudonym
            and pseudonym.endswith(".рф")
        )
        assert get_script_and_case(pseudonym) == get_script_and_case(original)
    assert pseudonymize_texts(spark, pseudonyms, inverse=True) == texts


def test_ipv6_pseudonyms_are_valid_unique_and_consistent_across_formats(spark):
    texts = [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0000:0000:0000:8A2E:0370:7334",
        "2001:db8::",
    ]
    texts += [f"2001:db8::{n:x}" for n in range(1, 300)]
    pseudonyms = pseudonymize_texts(spark, texts)
    addresses = list(map(ipaddress.ip_address, pseudonyms))
    assert addresses[0] == addresses[1] and len(set(addresses)) == len(texts) - 1
    assert all(address in ipaddress.ip_network("2000::/3") for address in addresses)
    assert all(
        new != old and len(new) == len(old) for old, new in zip(texts, pseudonyms)
    )
    assert pseudonymize_texts(spark, pseudonyms, inverse=True) == texts


def test_abbreviated_date_formats_map_to_same_date(spark):
    date_formats = {
        "2016-03-25": "%Y-%m-%d",
        "25/3/2016": "%d/%m/%Y",
        "25.3.2016": "%d.%m.%Y",
        "Mar 25, 2016": "%b %d, %Y",
        "25 Mar 2016": "%d %b %Y",
    }
    (parsed_date,) = set(
        map(
            datetime.strptime,
            pseudonymize_texts(spark, list(date_formats)),
            date_formats.values(),
        )
    )
    assert parsed_date != datetime(2016, 3, 25)


def test_handles_edge_case_rows_long_texts_and_selected_kinds(spark, results):
    long_text = "word " * 300_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "192.0.2.17"),
        *[(1, f"{long_text}2016-02-29")] * 2,
    ]
    pseudonymized_df = pseudonymize(corpus(spark, rows), KEY, ["date"])
    date_pseudonym = results["2016-02-29"].text
    expected = [
        (doc_id, text and text.replace("2016-02-29", date_pseudonym))
        for doc_id, text in rows
    ]
    assert sort_rows(pseudonymized_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert pseudonymized_df.select("found", "`a.b`").distinct().collect() == [
        ("extra", "extra")
    ]
    assert pseudonymize(corpus(spark, []), KEY, ["email"]).collect() == []


@pytest.mark.parametrize(
    ("key", "kinds"), [("", ["date"]), (KEY, []), (KEY, ["shoe_size"])]
)
def test_rejects_empty_key_or_invalid_kinds(spark, key, kinds):
    with pytest.raises(ValueError):
        pseudonymize(corpus(spark, []), key, kinds)


def test_replaces_all_pii_in_sample_data(spark, sample_data):
    pii_pattern = r"\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\w+\.\d+@[\w.]+"
    docs_df = read_table(spark, sample_data / "sf0.01", "documents")
    original_texts = dict(docs_df.select("doc_id", "text").collect())
    for row in jobs.pseudonymized_documents(spark, sample_data / "sf0.01").collect():
        pii_values = re.findall(pii_pattern, original_texts[row.doc_id])
        assert row.n_replaced == len(pii_values)
        assert not any(value in row.text for value in pii_values)
        assert pii_values or row.text == original_texts[row.doc_id]
