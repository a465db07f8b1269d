"""Test that PII surrogates preserve type, format and referential integrity. All personal data here is synthetic."""

import re
from ipaddress import IPv6Address

import pytest

from cupel.llm import queries
from cupel.llm.names import GIVEN_NAMES
from cupel.llm.pii import pseudonymize_pii
from cupel.session import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows_of

PII_TEXTS = {
    "mail": "😀 Write to Kim.Lee7@mail.example.org or kim.lee7@mail.example.org, not ann@mail.example.org.",
    "phone": "+1 (212) 555-0142 10.20.130.4 or 212.555.0142; abroad +44 20 7946 0958",
    "card": "4111 1111 1111 1111 = 4111111111111111, 9807915762804490, 078-05-1120, GB82 WEST 1234 5698 7654 32",
    "latin": "Maria Schmidt met Dr. John O'Hara. Later Schmidt thanked John.",
    "again": "Ms. Schmidt has the number (212) 555-0142",
    "other scripts": "Анна Петрова и Иван Смирнов, Ελένη Παπαδοπούλου",
    "full names": "Mrs. Xanthippe Quill, Mr. Orrin Dr. Vance and Juan de la Brisa. Quill left.",
    "ipv6": "[2001:db8::8a2e:7]:80 is 2001:0DB8:0000:0000:0000:0000:8A2E:0007, not fe80::1.",
    "streets": "221B Old Quince Street (221B Old Quince St.); 8, rue de la Brume; Calle Nublada, 14; Birnenstraße 5a",
    "no house": "Birnenstraße 212-555-0142",
    "heading": "Peter The Great. The end.",
    "long": f"{LONG_TEXT} ann@mail.example.org",
}
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1),
    "Version 2.0. Pi is 3.14159265358979323, see 1.2.3.4.5 and 999.1.1.1",
    "Maria said so",
]
CLEAN_TEXTS += [
    "At 2024:12:30:45, face::add in 2001:db8::/32",
    "3 The Road fans, 12 Angry Men and a street",
]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def passes_luhn(number: str) -> bool:
    digits = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(number.replace(" ", "")[::-1])
    ]
    return sum(digit // 10 + digit % 10 for digit in digits) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark) -> list:
    result = pseudonymize_pii(
        with_conflicting_columns(documents(spark, [*PII_TEXTS.values(), *CLEAN_TEXTS])),
        "first key",
    )
    assert "Python" not in get_physical_plan(result)
    return sorted(result.collect())


@pytest.fixture(scope="module")
def surrogates(replaced) -> dict[str, list[str]]:
    entity_values = (
        [row.text[start:end] for _, start, end in row.entities] for row in replaced
    )
    return dict(zip(PII_TEXTS, entity_values, strict=False))


def test_clean_texts_and_other_columns_are_unchanged(replaced):
    assert [(row.text, row.entities) for row in replaced[len(PII_TEXTS) :]] == [
        (text, []) for text in CLEAN_TEXTS
    ]
    assert {
        row[name]
        for row in replaced
        for name in CONFLICTING_COLUMNS
        if name != "entities"
    } == {"mine"}


def test_replaces_values_and_preserves_format(replaced):
    for row, original in zip(replaced[:3], PII_TEXTS.values(), strict=False):
        assert shape(row.text) == shape(original)
        assert all(
            original[start:end] not in row.text for _, start, end in row.entities
        )
    assert [[entity.kind for entity in row.entities] for row in replaced[:3]] == [
        ["email"] * 3,
        ["phone", "ipv4", "phone", "phone"],
        ["card"] * 3 + ["national_id", "iban"],
    ]


def test_surrogates_are_consistent_across_formats_and_documents(surrogates):
    capitalised, lowercase, other = surrogates["mail"]
    assert capitalised.lower() == lowercase != other == surrogates["long"][
        0
    ] and lowercase.endswith(".org")
    full, _, dotted, international = (
        re.sub(r"\D", "", number) for number in surrogates["phone"]
    )
    assert full == "1" + dotted == "1" + re.sub(
        r"\D", "", surrogates["again"][1]
    ) and international.startswith("44")
    _, surname, given_name, _, surname_only, given_name_only = surrogates["latin"]
    assert (
        surname == surname_only == surrogates["again"][0] != "Schmidt"
        and given_name == given_name_only
    )


def test_numeric_surrogates_preserve_validity(surrogates):
    spaced, compact, other, _, iban = surrogates["card"]
    assert (
        spaced.replace(" ", "") == compact
        and compact[0] == "4"
        and passes_luhn(compact)
    )
    assert passes_luhn(other) == passes_luhn("9807915762804490")
    assert (
        int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", "")))
        % 97
        == 1
    )
    assert all(int(octet) < 256 for octet in surrogates["phone"][1].split("."))


def test_stop_word_is_not_detected_as_surname(replaced, surrogates):
    (name,) = surrogates["heading"]
    assert (
        replaced[list(PII_TEXTS).index("heading")].text == f"{name} The Great. The end."
    )


def test_replaces_full_names_and_preserves_titles_and_particles(replaced, surrogates):
    names = surrogates["full names"]
    row = replaced[list(PII_TEXTS).index("full names")]
    assert row.text == "Mrs. {} {}, Mr. {} Dr. {} and {} de la {}. {} left.".format(
        *names
    )
    assert names[1] == names[-1] and set(names).isdisjoint(
        re.findall(r"\w+", PII_TEXTS["full names"])
    )


def test_ipv6_surrogate_preserves_range_and_matches_across_notations(surrogates):
    compressed, exploded, link_local = surrogates["ipv6"]
    assert (
        IPv6Address(compressed)
        == IPv6Address(exploded)
        != IPv6Address("2001:db8::8a2e:7")
    )
    assert (
        re.fullmatch(r"2001:\w{3}::\w{4}:\w", compressed)
        and exploded == IPv6Address(compressed).exploded.upper()
    )
    assert re.fullmatch("fe80::[2-9a-f]", link_local)


def test_street_address_surrogate_preserves_only_format(surrogates):
    full, abbreviated, french, spanish, german = surrogates["streets"]
    assert (
        shape(full) == shape("221B Old Quince Street")
        and full == abbreviated + "reet"
        and "Quince" not in full
    )
    assert re.fullmatch("[1-9], rue de la (?!Brume)[A-Z][a-z]{4}", french)
    assert re.fullmatch("Calle (?!Nublada)[A-Z][a-z]{6}, [1-9][0-9]", spanish)
    assert re.fullmatch("(?!Birnen)[A-Z][a-z]{5}straße [1-9]a", german)
    assert list(map(shape, surrogates["no house"])) == ["999-999-9999"]


def test_name_surrogates_preserve_gender_and_script(surrogates):
    female, _, male, *_ = surrogates["latin"]
    assert female in set(GIVEN_NAMES["latin", "female"]) - {"Maria"}
    assert male in set(GIVEN_NAMES["latin", "male"]) - {"John"}
    female, female_surname, male, male_surname, greek, greek_surname = surrogates[
        "other scripts"
    ]
    assert female in GIVEN_NAMES["cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]{3}ова", female_surname
    )
    assert male in GIVEN_NAMES["cyrillic", "male"] and re.fullmatch(
        "[А-Я][а-я]{4}ов", male_surname
    )
    assert greek in GIVEN_NAMES["greek", "female"] and re.fullmatch(
        "[Α-Ω][α-ω]+ου", greek_surname
    )


def test_surrogates_depend_on_key_and_allow_duplicate_or_null_ids(spark, surrogates):
    rows = [
        (1, "ann@mail.example.org"),
        (1, "ann@mail.example.org"),
        (1, "nothing"),
        (None, "ann@mail.example.org"),
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string")
    same_key_rows, other_key_rows = (
        sorted(rows_of(pseudonymize_pii(docs, key), "text"))
        for key in ("first key", "second key")
    )
    assert (
        same_key_rows
        == sorted([(surrogates["long"][0],)] * 3 + [("nothing",)])
        != other_key_rows
    )


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    addresses = [f"{name}@{host}.org" for name in "aeiou" for host in "aeiou"] + [
        f"{n}@{n}.org" for n in range(10)
    ]
    addresses += [f"fe80::{n:x}" for n in range(16)]
    actual = {
        text
        for (text,) in rows_of(
            pseudonymize_pii(documents(spark, addresses), "key"), "text"
        )
    }
    assert len(actual) == len(addresses) and actual.isdisjoint(addresses)
    assert all(
        re.fullmatch(r"\w+@\w\.org", address) or IPv6Address(address).is_link_local
        for address in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize_pii(documents(spark, []), "key").collect() == []


def test_replaces_only_pii_in_sample_corpus(spark, sample_snapshot):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    before = dict(
        rows_of(
            queries.read_table(spark, sample_snapshot, "documents"), "doc_id", "text"
        )
    )
    after = dict(
        rows_of(queries.pii_surrogates(spark, sample_snapshot), "doc_id", "text")
    )
    assert before != after
    for doc_id, text in before.items():
        assert re.split(pii_pattern, after[doc_id]) == re.split(pii_pattern, text)
        assert not any(
            value in after[doc_id] for value in re.findall(pii_pattern, text)
        )
