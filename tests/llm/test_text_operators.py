"""Small helpers against plain Python: words, alignment, phrases, lines."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.near_duplicates import edit_distance_within
from quarry.llm.phrases import fingerprint, likeness, parse_phrases
from quarry.llm.words import hash_shingles, hash_words


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=14), st.lists(st.integers(0, 3), max_size=14), st.integers(0, 12))
def test_banded_distance_equals_full_table(a, b, limit):
    distance = plain_distance(a, b)
    assert edit_distance_within(a, b, limit) == (distance if distance <= limit else None)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB1 .\né", max_size=30)), min_size=1, max_size=6))
def test_words_are_split_like_the_pattern(texts):
    expected = [re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (t or "").lower()) for t in texts]
    words = hash_words(pa.array(texts, pa.string()))
    assert np.diff(words.offsets).tolist() == [len(e) for e in expected]
    flat = [w for e in expected for w in e]
    assert len(set(zip(flat, words.hashes.tolist(), strict=True))) == len(set(flat)) == len(set(words.hashes.tolist()))
    shingles = hash_shingles(words, 2)
    assert np.diff(shingles.offsets).tolist() == [max(len(e) - 1, min(len(e), 1)) for e in expected]


def test_phrases_rebuild_the_text():
    assert parse_phrases("") == set()
    assert parse_phrases("aababc") == {"a", "ab", "abc"}


def test_equal_texts_have_equal_fingerprints(spark):
    texts = ["one two three " * 9, "one two three " * 9, "", None, "one two three " * 9 + "four", "x"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", fingerprint("text").alias("p"))
    prints = {r["id"]: r["p"] for r in df.collect()}
    assert prints[0] == prints[1] and prints[2] == prints[3] == []
    pair = df.alias("a").join(df.alias("b"), how="cross").selectExpr("a.id i", "b.id j", "a.p p", "b.p q")
    alike = {(r["i"], r["j"]): r["v"] for r in pair.select("i", "j", likeness(pair["p"], pair["q"]).alias("v")).collect()}
    assert alike[0, 1] == alike[2, 3] == 1 and alike[0, 2] == alike[0, 5] == 0 and 0.6 < alike[0, 4] < 1


def test_repeated_lines_stay_in_the_newest_document_only(spark):
    long, other = "A line that many documents hold", "another line with enough characters"
    texts = {
        1: f"{long}\nfirst\n\t{long.upper()} ",
        2: f"{long}\n{other}",
        3: None,
        4: f"short\n{long}\nend\n",
        5: other,
        None: long,
        6: "É" * 19 + "\n" + "",
    }
    df = spark.createDataFrame([(k, v, "kept") for k, v in texts.items()], "doc_id long, text string, gone string")
    rows = {r["doc_id"]: r for r in drop_repeated_lines(df).collect()}
    assert rows[1]["text"] == "first" and (rows[1]["n_lines"], rows[1]["n_dropped"]) == (3, 2)
    assert rows[2]["text"] == other and rows[5]["text"] == other
    assert rows[3]["text"] == "" and rows[3]["n_lines"] == 1
    assert rows[4]["text"] == texts[4] and rows[None]["text"] == long and rows[6]["text"] == texts[6]
    assert {r["gone"] for r in rows.values()} == {"kept"}


def test_repeated_lines_equal_a_plain_count(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: (r["text"] or "").split("\n") for r in docs.collect()}
    upper = {i: i + 32 for i in range(65, 91)}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(upper)
    holders: dict[str, set[int]] = {}
    for i, lines in texts.items():
        for line in lines:
            holders.setdefault(key(line), set()).add(i)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    want = {i: "\n".join(x for x in lines if gone.get(key(x), i) == i) for i, lines in texts.items()}
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {i: digest(t) for i, t in got.items()} == {i: digest(t) for i, t in want.items()}
