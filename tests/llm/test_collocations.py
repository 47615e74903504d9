"""Phrase collocations against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from quarry.llm.collocations import collocations


def by_hand(rows, longest, least, percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        frequent = [p for p, a in f.items() if a >= least and " " in p]
        for phrase in frequent:
            words, a = phrase.split(" "), f[phrase]
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            if not any(100 * f[q] >= percent * a for q in frequent if len(q) > len(phrase) and f" {phrase} " in f" {q} "):
                found.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_equals_a_plain_count(spark):
    # Invented texts from few words, so that many phrases repeat; \x0b and a non-breaking space test the splitting.
    draw = np.random.default_rng(3)
    pool = ["new", "York", "the", "ÉTÉ", "été", "of", "a b", "x", "it's", "city", "Straße", "Z"]
    marks = [" ", " ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "! "]
    rows = [(None, None), ("en", ""), ("en", " . ,\t"), ("de", "alone")]
    for i in range(400):
        text = "".join(pool[min(int(draw.exponential(3)), 11)] + marks[draw.integers(12)] for _ in range(draw.integers(1, 60)))
        rows.append((["en", "de", None][i % 3], text + " new york city" * (i % 4)))
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, phrase int, n string")
    for longest, top in ((3, 2000), (4, 15), (2, 2000)):
        got = sorted(map(tuple, collocations(docs.repartition(5), longest=longest, top=top).collect()))
        assert got == by_hand(rows, longest, 10, 50, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
