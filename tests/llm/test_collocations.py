from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from salesmart.llm.collocations import find_collocations, with_score

SCHEMA = "lang string, text string, rank string"


def _expected(rows, least, top):
    """The same by counting every phrase in plain Python."""
    counts, totals = Counter(), Counter()
    for lang, text, _ in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    held = {(lang, p[i : i + k]) for (lang, p), n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if counts[lang, p[i : i + k]] == n}
    found = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in held:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return sorted((lang, k, p.decode(), -a, l, r, totals[lang], -s) for lang, all_ in found.items() for k, (s, a, p, l, r) in enumerate(sorted(all_)[:top], 1))


def _rows():
    """Made-up texts: random words with planted phrases, odd separators, repeated rows and odd rows."""
    rng = random.Random(5)
    vocabulary = ["Ab", "cd", "é", "e-f", "\x00g", "über", "h i", "“j”", *(f"w{i}" for i in range(60))]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 80)):
            words += rng.choice([[rng.choice(vocabulary)], ["new", "york", "city"], ["new", "york", "city", "hall", "Park", "gate"], ["of", "the"]])
        rows.append((rng.choice(["aa", "bb", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "?!", " ."]) for w in words), "clash"))
    return [*rows, *rows[:20], ("aa", None, None), (None, "", None), ("cc", "x", None), ("und", "of the", None), ("aa", "z " * 30_000, None)]


def test_equal_to_counting_everything(spark):
    rows = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top, sample in ((10, 2000, 0.2), (4, 25, 0.0)):  # without a sample every frequent phrase is a failure of the border
        expected = _expected(rows, least, top)
        assert len({lang for lang, *_ in expected}) == 3
        assert sorted(map(tuple, find_collocations(documents, least, top, sample).collect())) == expected


def test_scores_are_exact(spark):
    a, n, l, r = 10**12, 10**13, 10**13 - 7, 10**12 + 3
    assert with_score(spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")).first().score == 1000 * a * n // (l * r)


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
