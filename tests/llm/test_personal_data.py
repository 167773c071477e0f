"""Personal data against plain regular expressions. All addresses, numbers and
credentials here are made up for the test."""

import random
import re

from brewscope.llm import personal_data as p

BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def _luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _plain(text):
    out = []
    for k, (kind, pattern) in enumerate(BASE):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and _luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((m.start(), k, m.end()))
    return sorted(out)


TEXTS = [
    None, "", "plain words only", "é 𝒳 ab.c@mail.example.com, x", "a@b.com_x@d.ef a@b@c.de @x.y a@b", "1.2.3.4.5.6.7.8 256.1.1.1 007.1.1.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (212) 555-0100 4111111111111111", "+49 30 1234567+49 30 7654321 +1",
    "1.1.1.1" + " 1" * 3000, "9" * 20000, "x" * 20000 + "@", "1 " * 9000, "+1 2.3.4.5 6.7.8.9 1",
]


def test_fixed_kinds_match_plain_expressions(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("a1.@+- (5é") for _ in range(200)) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]
    got = p.find_spans(spark.createDataFrame(rows, "doc_id long, text string, start string")).collect()
    assert len(got) == len(rows)
    for r in got:
        fixed = [(s.start, s.kind_no, s.end) for s in r.spans if s.kind_no < p.FIXED]
        assert fixed == _plain(texts[r.doc_id]), texts[r.doc_id]


def test_credentials_are_redacted_and_prose_is_not(spark):
    key = "AKIA" + "Q7X2M9PLR4TZK8WB"
    rows = [
        (1, f"the key {key} was here. 4111111111111111", 0),
        (2, 'token = "0641917ea4e9feb9cda83477b57ac2654884f485" end', 0),
        (3, "password=b7db7aa4a5fcc78305 end", 0),
        (4, "On 2024-10-31 version 3.0.1 of utf8decoder2 came out: see chapter-12, page 1234567890", 88),
        (5, None, None),
        (6, "mail ab@cd.example now, +1 (212) 555-0100", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    out = {r.doc_id: r for r in p.redact(docs).collect()}
    assert out[1].text == "the key <SECRET> was here. <CARD>"
    assert out[2].text == 'token = "<SECRET>" end'
    assert out[3].text == "password=<SECRET> end"
    assert out[4].text == rows[3][1] and out[4].n_chars == 88
    assert out[5].text is None
    assert out[6].text == "mail <EMAIL> now, <PHONE>" and out[6].n_chars == len(out[6].text)
    assert p.redact(docs).columns == docs.columns
    assert p.redact(docs.limit(0)).count() == p.find_spans(docs.limit(0)).count() == 0


def test_printed_numbers_and_told_passwords_are_redacted(spark):
    # All numbers and passwords are made up for the test.
    texts = {
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to <SECRET> today",
        "his social security number 123 45 6789 was seen": "his social security number <SECRET> was seen",
        "well, my password is hunter2.": "well, my password is <SECRET>.",
        "call (212) 555-0100 now": "call <SECRET> now",
        "the password is required, and 12 500 000 people came in 2019 2020 2021": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in p.redact(docs).collect()} == {i: new or old for i, (old, new) in enumerate(texts.items())}


def test_hashes_stay_and_whole_addresses_go(spark):
    # Made up for the test, like the column names that the spans use as well.
    texts = {
        "fixed in commit 3f786850e387550fdab836ed7e6dc881de23001b today": None,
        "the row 123e4567-e89b-42d3-a456-556642440000 was read": None,
        "came from 2001:db8:85a3:8d3:1319:8a2e:370:7348 at noon": "came from <SECRET> at noon",
        "came from 2001:db8::7348 at noon": "came from <SECRET> at noon",
        "at 12:30:45 it rained": None,
    }
    rows = [(t, "x", "y", 2**60 + i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, text_key string, found_spans string, doc_id long")
    out = p.redact(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {2**60 + i: new or old for i, (old, new) in enumerate(texts.items())}
