"""Phrases against counts of all word runs in plain Python. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pitchside.llm import collocations
from pitchside.llm.session import prepare

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, longest, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= covered * n[p[i:i + k]]}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = ["the", "The", "a", "of", "New", "York", "zoë", "\x01", "a\x01", "München", "日本", "x" * 300]
    fixed = ["new  york city", "as soon as possible", "of the\tof the of the", "a\x01 a b"]

    def text(size):
        return "".join(pick.choice(words + fixed) + pick.choice([" "] * 12 + [", ", ".", "\n", "\x0b", "  "])
                       for _ in range(size))

    made = [(pick.choice(["en", "en", "de", None]), text(pick.randint(0, 60))) for _ in range(150)]
    # A very long text is a shard of its own, and the same text many times is one hot group.
    return made + [("en", None), (None, ""), ("fr", " . "), ("de", text(30_000))] + [("en", made[0][1])] * 200


@pytest.mark.parametrize("longest, least, covered, top", [(4, 30, 80, 2000), (3, 5, 50, 7), (2, 2, 80, 2000)])
def test_phrases_equal_plain_counts(spark, rows, longest, least, covered, top, monkeypatch):
    prepare(spark)
    # Columns that the operator uses inside must not disturb it.
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "lang string, text string, n long, words string").repartition(5)
    found = collocations.mine_phrases(docs, longest, least, covered, top)
    assert sorted(map(tuple, found.collect())) == expected(rows, longest, least, covered, top)


def test_no_texts(spark):
    prepare(spark)
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
