"""People and telephone numbers in many written forms.  All names and numbers are made up for the tests."""

import re

import pytest

from strata.llm import queries, surrogates
from text_tables import documents


@pytest.fixture(scope="module")
def replaced(spark, documents):
    def run(*texts):
        rows = surrogates.replace_personal_data(documents(*enumerate(texts)), "key").collect()
        return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    return run


def test_surnames_alone_follow_the_full_name(replaced):
    one, other, titled = replaced("Anna McDonald met Zoe Miller; later Miller rang +44 20 7946 0958", "Miller is a mill worker's name.",
                                  "Frau Müller kam. Dr. Xanthe Quill and Mr. Miller left; Quill wrote.")
    first, second, again, phone = re.fullmatch(r"(\w+ \w+) met (\w+ \w+); later (\w+) rang (\+44 \d\d \d{4} \d{4})", one).groups()
    assert first != second and second.split()[1] == again and phone != "+44 20 7946 0958"
    assert {first.split()[0], second.split()[0]} <= set(surrogates.GIVEN["latin", "f"])
    assert not re.search("McDonald|Miller|Zoe", one)
    assert other == "Miller is a mill worker's name."  # nobody of that name was introduced there
    a, b, c, d = re.fullmatch(r"Frau (\w+) kam\. Dr\. \w+ (\w+) and Mr\. (\w+) left; (\w+) wrote\.", titled).groups()
    assert b == d and c == again and len({a, b, c}) == 3 and "Xanthe" not in titled


def test_people_with_one_surname_stay_apart(replaced):
    names = [f"{given} Smith" for given in surrogates.GIVEN["latin", "f"]]
    text, = replaced("; ".join(names))
    got = text.split("; ")
    assert len(set(got)) == len(names) and len({name.split()[1] for name in got}) == 1


def test_numbers_keep_their_country_and_grouping(replaced):
    forms = ["017-555-7713", "+1 017-555-7713", "+44 20 7946 0958", "020 7946 0958", "06 12 34 56 78", "030 1234567", "612 34 56 78"]
    got = replaced(*forms)
    assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) and a != b for a, b in zip(got, forms))
    assert got[1] == "+1 " + got[0] and got[2].startswith("+44 ")
    assert re.sub(r"\D", "", got[2])[2:] == re.sub(r"\D", "", got[3])[1:]
    plain = ["on 01.02.2024 at 12 30", "1 234 567 people", "version 0123-456", None, ""]
    assert replaced(*plain) == plain


def test_no_key_no_replacement(spark):
    with pytest.raises(ValueError, match="strata.surrogate.key"):
        queries.documents_without_personal_data(spark, "unused")
