from __future__ import annotations

import random
import re

from salesmart.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in twice) % 10 == 0


def _holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _expected(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _holds(k, m[0])]


def test_base_spans_match_the_plain_patterns(spark):
    """All identifiers here are made up for the test."""
    rng = random.Random(6)
    parts = ["a@b.c", "_d@e.f", "..x@y@z.co", "1.2.3.4", "5.6.7.8.9", "256.1.1.1", "0010.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+49.30..12", "é漢😀", " ", "\n", "-", ".", "7", "@", "+", "word"]
    texts = [None, "", "4111111111111111", "+1 (017) 555-7713 ", "9" * 4_000, "a" * 4_000 + "@", "1 " * 30_000, "a@" + "b." * 20_000 + "c", "1." * 9_000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(400)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.base] == _expected(texts[r.doc_id]), texts[r.doc_id]


def test_contexts_of_seeds_find_other_identifiers(spark):
    """Made-up contact lines: one context mostly has phone numbers, the other all sorts of numbers."""
    texts = [f"Please call us at +1 (212) 555-{1000 + i} today" for i in range(12)]
    texts += ["Please call us at 0212/5559876 today", "They came in about 20125 days"]
    texts += [f"They came in about {i}0000 days" for i in range(10)] + ["They came in about +1 (212) 555-7777 days"]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    start = texts[12].index("0212")
    assert [tuple(s) for s in got[12].learned] == [("phone", start, start + 12)]
    assert all(not r.learned for i, r in got.items() if i != 12)


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
