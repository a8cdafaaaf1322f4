"""Personal data against plain regular expressions and checks in Python.

All addresses, numbers and names here are made up for the test.
"""

import random
import re

import pytest

from aerobook.llm.personal_data import find_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def by_plain_patterns(text):
    found = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return found


def spans(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, found_0 int")
    return {r.doc_id: r.spans for r in find_personal_data(docs).collect()}


def test_plain_forms_equal_brute_force(spark):
    rng = random.Random(5)
    pieces = ["a@b.cc", "@", ".", "_", "-", " ", "+", "+49 30 1234567", "4111 1111 1111 1111", "4111-1111-1111-1112", "é\U0001F600",
              "1.2.3.4", "256.1.1.1", "007.0.0.255", "5500000000000004", "(", ")", "12", "x.y", "+1", "\n", "a@b", "0" * 13]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 30))) for _ in range(1500)]
    texts += [None, "", "a@b.c" * 3000, "1.2.3.4 " * 5000, "+1" + "(" * 100000, "a@b" + ".c" * 20000, "1 " * 300_000]
    got = spans(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.begin, s.end) for s in got[i] if s.certain] == by_plain_patterns(text), text[:200]


@pytest.mark.parametrize("text, found", [
    ("IBAN DE89 3704 0044 0532 0130 00.", ["DE89 3704 0044 0532 0130 00"]),
    ("IBAN DE89 3704 0044 0532 0130 01.", []),                    # wrong check digits
    ("cards 1 4111 1111 1111 1111 2", ["4111 1111 1111 1111"]),    # inside a longer run of digits
    ("call (555) 010-4477 now", ["(555) 010-4477"]),
    ("order no. 555 010 4477", []),                               # a word that speaks against a phone number
    ("a total of 555 010 4477 units", []),
])
def test_checksums_and_nearby_words(spark, text, found):
    assert [text[s.begin:s.end] for s in spans(spark, [text])[0]] == found


def test_long_run_without_matches(spark):
    assert spans(spark, ["x" * 3_000_000 + " a@b.cc"])[0][0].begin == 3_000_001


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
