"""Surrogates keep formats, coreference and distinctness.  All persons and numbers here are invented."""

from __future__ import annotations

import re

from claimforge.llm.pii_surrogates import GIVEN_NAMES, TITLES, assign_surrogates, find_entities, replace_personal_data, surrogate
from tests.llm.rows import ODD_TEXTS, by_id, documents, prose

LETTER = (
    "Ms Anna Lindqvist (anna.lindqvist@mail.example.com, +1 (974) 555-3436) met Mr Peter Osborne. Later Ms Lindqvist paid "
    "with 4111 1111 1111 1111 from 192.168.10.7; token = \"04dbebab91ab85687d33eeaaf9ac699e\"."
)


def test_formats_and_coreference(spark):
    docs = documents(spark, [LETTER, "MR OSBORNE", "Mr Osborne wrote to Anna.Lindqvist@mail.example.com. Господин Павлов"] + ODD_TEXTS)
    got = by_id(replace_personal_data(docs, "key"))
    text = got[0].text
    found = re.fullmatch(
        r"Ms (\w+) ([A-Z][a-z]+) \(([a-z]+\.[a-z]+@[a-z]+\.[a-z]+\.com), \+1 \(\d{3}\) \d{3}-\d{4}\) met Mr (\w+) ([A-Z][a-z]+)\. "
        r"Later Ms (\w+) paid with ((?:\d{4} ){3}\d{4}) from (?:\d+\.){3}\d+; token = \"[0-9a-f]{32}\"\.", text,
    )
    assert found, text
    given, surname, mail, _, other, again, card = found.groups()
    assert given in GIVEN_NAMES["latin", "f"].split() and surname == again != other
    digits = [int(d) for d in card.replace(" ", "")]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    for private in ("Anna", "Lindqvist", "lindqvist", "Osborne", "974", "4111", "192.168", "04dbebab"):
        assert private not in text
    assert other in got[2].text and mail in got[2].text.lower()
    assert re.search(r"Господин [А-Я][а-я]+$", got[2].text) and "Павлов" not in got[2].text
    for i, odd in enumerate(ODD_TEXTS):
        assert (got[i + 3].text, got[i + 3].n_replaced) == (odd, 0)


def test_distinct_entities_stay_distinct(spark):
    names = [a + b for a in "bcdfghklmnp" for b in "aeiou"]
    entities = spark.createDataFrame([("surname", n) for n in names] + [("ip", f"10.0.0.{i}") for i in range(200)], "kind string, value string")
    rows = assign_surrogates(entities, "key").collect()
    assert len(rows) == len({(r.kind, r.surrogate) for r in rows}) == len(names) + 200
    assert not {(r.kind, r.surrogate) for r in rows} & {(r.kind, r.value) for r in rows}


def test_given_names_are_exchanged_one_to_one():
    for (script, gender), names in GIVEN_NAMES.items():
        out = {surrogate(f"given-{script}-{gender}", n, 0, b"k") for n in names.split()}
        assert out == set(names.split())
    assert set(TITLES.values()) == {"m", "f"}


def test_plain_text_has_no_entities():
    assert not list(find_entities(prose(1, 500) + " In 1999 it rose by 3.5 to 1,000,000 on 2024-01-05 at 10:30."))


def test_numbers_keep_separators_and_country_codes(spark):
    numbers = ["123-45-6789", "+49 171 2345678", "+351 912 345 678", "+1 (974) 555-3436"]
    got = by_id(replace_personal_data(documents(spark, numbers), "key"))
    for i, wanted in enumerate([r"\d{3}-\d\d-\d{4}", r"\+49 \d{3} \d{7}", r"\+351 \d{3} \d{3} \d{3}", r"\+1 \(\d{3}\) \d{3}-\d{4}"]):
        assert re.fullmatch(wanted, got[i].text) and got[i].text != numbers[i]


def found_in(text):
    return [text[e.start : e.end] for e in find_entities(text)]


def test_titles_without_gender_and_more_given_names():
    assert found_in("We met Dr. Osborne, Prof Lindqvist and Frau Dr. Anna Berg.") == ["Osborne", "Lindqvist", "Anna", "Berg"]
    assert found_in("Then Kevin Miller and Екатерина Павлова left.") == ["Kevin", "Miller", "Екатерина", "Павлова"]


def test_national_phone_numbers(spark):
    numbers = ["06 12 34 56 78", "06.12.34.56.78", "020 7946 0958", "(030) 1234567", "0171/2345678", "0612345678", "555 123 4567"]
    for number in numbers:
        assert found_in(f"Call {number}.") == [number]
    assert not found_in("On 01.02.2024 10:30, 05-12-2023 11 12 and 2024-01-05 10 20 it was 0.123456789 of 1 000 000 000.")
    assert re.fullmatch(r"0\d( \d\d){4}", by_id(replace_personal_data(documents(spark, numbers[:1]), "key"))[0].text)


def test_secrets_without_quotes_and_with_quoted_keys():
    # The secrets are made up for the test.
    assert found_in("password=correcthorse and PASSWORD: hunter22.") == ["correcthorse", "hunter22"]
    assert found_in("{\"password\": \"correct-horse\", 'api_key': 'x1y2z3w4'} /?token=ab12cd34&page=") == ["correct-horse", "x1y2z3w4", "ab12cd34"]
    assert not found_in("The secret: persistence. login(password=password, token=self.token); token = read_token()")


def test_assignment_ends_where_most_values_are_taken(spark):
    numbers = [("phone", f"+1{i}") for i in range(0, 10_000)][1_000:] + [("ssn", f"{i}") for i in range(10, 100)]
    rows = assign_surrogates(spark.createDataFrame(numbers, "kind string, value string"), "key").collect()
    assert {(r.kind, r.value) for r in rows} == set(numbers)
    assert len({(r.kind, r.surrogate) for r in rows}) == len(numbers)
    assert not {(r.kind, r.surrogate) for r in rows} & set(numbers)


def test_grown_surrogates_keep_their_kind():
    for kind, value, form in (("ip", "10.0.0.1", r"(\d+\.){3}\d+:\d+"), ("phone", "+4930123456", r"\+49\d{9}"), ("card", "4111111111111111", r"\d{17}")):
        assert re.fullmatch(form, surrogate(kind, value, 4, b"k"))


def test_short_numbers_and_things_with_given_names_stay():
    assert not found_in("The index rose +12345 points in the Grace Period near Victoria Station, +1 234 in all.")
    assert found_in("Grace Miller called +49 30 12345.") == ["Grace", "Miller", "+49 30 12345"]
