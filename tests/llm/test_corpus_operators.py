"""Operators over whole tables: planted cases, odd rows and empty tables."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import jobs
from quarry.llm.decontamination import drop_contaminated, find_benchmark_items
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import SHINGLE_WORDS, drop_near_duplicates, near_duplicate_groups, order_sketches
from quarry.llm.quality import features, quality_scores, text_features, train_quality
from quarry.llm.samples import labelled_documents
from quarry.llm.scratch import TEXTS_AT_ONCE, stored_texts
from quarry.llm.sharding import assign_shards, shard_plan
from quarry.llm.token_files import document_lengths
from quarry.llm.toxicity import toxicity_scores, train_toxicity
from quarry.llm.url_rules import judge_urls
from quarry.llm.words import hash_shingles, hash_words

SCHEMA = "doc_id long, text string, source string, a long, links string"


def words(seed: int, n: int) -> list[str]:
    """Invented words."""
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 300)
    edited = base.copy()
    edited[40], edited[200] = "changed", "also changed"
    rows = [
        (1, " ".join(base)),
        (2, " ".join(edited)),
        (3, " ".join(base)),
        (4, " ".join(words(2, 300) + base[100:130] + words(3, 3000))),
        (5, None),
        (6, ""),
        (7, "two words"),
        (8, "Two, words!"),
        (8, "Two, words!"),
        (None, "no id"),
        (9, " ".join(reversed(base))),
    ]
    return spark.createDataFrame([(i, t, None if i == 4 else f"s{(i or 0) % 2}", 0, "x") for i, t in rows], SCHEMA)


def test_near_duplicates(docs):
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    groups = {r["doc_id"]: r["group_id"] for r in rows}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, None: None, 9: 9}
    assert sorted(r["doc_id"] or 0 for r in drop_near_duplicates(docs).collect()) == [0, 1, 4, 5, 7, 9]


def test_near_duplicates_among_documents_with_one_passage(spark):
    # Invented texts: all hold the same 60 words, and documents i and i + 1000 differ in 16 of 100.
    passage, draw, rows = words(10, 60), np.random.default_rng(11), []
    for i in range(80):
        text = words(100 + i, 40)
        text[20:20] = passage
        edited = text.copy()
        for at in draw.choice(100, 16, replace=False):
            edited[at] = f"x{i}n{at}"
        rows += [(i, " ".join(text)), (i + 1000, " ".join(edited))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {r["doc_id"]: r["group_id"] for r in found}
    sketches = order_sketches(hash_shingles(hash_words(pa.array([text for _, text in rows])), SHINGLE_WORDS))
    sharing = [i for i in range(80) if (sketches[2 * i] == sketches[2 * i + 1]).any()]
    assert len(sharing) > 60
    assert [i for i in sharing if groups[i] != groups[i + 1000]] == []
    assert all(group % 1000 == i % 1000 for i, group in groups.items())


@pytest.mark.parametrize("common", [0.0, 0.5])
def test_near_duplicates_at_the_limit_are_found(spark, common):
    # Invented texts: documents i and i + 1000 differ in a fifth of their words, half of which all texts may share.
    draw, passage, rows, sizes = np.random.default_rng(5), words(12, 1000), [], (6, 8, 12, 30, 60, 100, 300, 1000)
    for i in range(25 * len(sizes)):
        n = sizes[i % len(sizes)]
        text = passage[: int(common * n)] + words(1000 + i, n - int(common * n))
        edited = text.copy()
        for at in draw.choice(n, n // 5, replace=False):
            edited[at] = f"x{i}n{at}"
        rows += [(i, " ".join(text)), (i + 1000, " ".join(edited))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {r["doc_id"]: r["group_id"] for r in found}
    for k, n in enumerate(sizes):
        same = [groups[i] == groups[i + 1000] for i in range(k, 25 * len(sizes), len(sizes))]
        assert np.mean(same) >= 0.84, n  # 0.9 and more is expected; 25 pairs leave room for chance
    assert np.mean([groups[i] == groups[i + 1000] for i in range(25 * len(sizes))]) >= 0.94
    assert all(group % 1000 == i % 1000 for i, group in groups.items())


def test_each_row_is_judged_by_its_own_text(spark):
    # Invented rows: two texts share an id, three rows have none.
    rows = [(1, "one two three"), (1, "four five six"), (None, "one two three"), (None, "seven eight"), (None, "seven eight")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "four five six"), (1, "one two three"), (None, "seven eight")]


def test_python_gets_few_whole_texts_at_a_time(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    rows = stored_texts(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "rows long")).collect()
    assert sum(r["rows"] for r in rows) == 5000
    assert max(r["rows"] for r in rows) <= TEXTS_AT_ONCE
    assert spark.conf.get(name) == before


def test_hashing_long_texts_takes_little_memory():
    texts = pa.array([" ".join(words(1, 1000)) * 100] * 8)
    hash_words(texts[:1])
    tracemalloc.start()
    found = hash_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak - found.hashes.nbytes < 7 * texts.nbytes


def test_benchmark_items_inside_long_documents(spark, docs):
    base = words(1, 300)
    items = [
        (10, " ".join(base[100:130])),
        (11, " ".join(base[100:128]).upper() + ", another end."),
        (12, "three short words"),
        (13, None),
        (14, " ".join(words(9, 40))),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(d, i) for d in (1, 2, 3, 4) for i in (10, 11)}
    assert sorted(r["doc_id"] or 0 for r in drop_contaminated(docs, benchmark).collect()) == [0, 5, 6, 7, 8, 8, 9]


def test_shards_number_their_rows_and_grow_into_the_new_one(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    plan = shard_plan(docs, 8).toPandas()
    assert set(plan["size"]) == {3} and plan["shard"].value_counts().between(500, 750).all()
    for _, part in plan.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    moved = plan[plan["shard"] != plan["grown_shard"]]
    assert set(moved["grown_shard"]) == {8} and 400 < len(moved) < 720
    uneven = assign_shards(docs, [1.0, 0.0, 3.0]).groupBy("shard").count().collect()
    assert {r["shard"] for r in uneven} == {0, 2} and 3300 < max(r["count"] for r in uneven) < 4200


def test_mixture_keeps_every_document_and_meets_its_targets(spark):
    rows = [(i, "a b c d", "large" if i % 10 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    twice = mix_sources(docs, max_repeats=2.0).toPandas()
    assert twice["doc_id"].nunique() == 20_000
    assert twice["source"].value_counts().to_dict() == pytest.approx({"large": 18_000, "small": 4_000}, rel=0.02)
    head = twice[twice["mix_order"] < 0.25]["source"].value_counts(normalize=True)
    assert head["small"] == pytest.approx(4 / 22, abs=0.03)
    even = mix_sources(docs, min_entropy=0.999, budget=60_000).toPandas()
    assert even["source"].value_counts(normalize=True)["small"] == pytest.approx(0.48, abs=0.03)
    assert len(even) * 5 == pytest.approx(60_000, rel=0.03)


def test_urls(spark):
    urls = {
        "https://WWW.Example.net/en/1?x=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://notexample.net#/en/": ("notexample.net", "", None, "allow"),
        "http://a.spam-farm.org/fr/": ("a.spam-farm.org", "/fr/", "org/fr/", "allow"),
        "http://a.spam-farm.org/FR/": ("a.spam-farm.org", "/FR/", None, "block"),
        "http://spammer.org/": ("spammer.org", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, list(urls)[0])], "page_id long, url string")
    rows = judge_urls(pages, jobs.SITE_RULES + jobs.DEFAULT_PATTERNS).collect()
    assert len(rows) == len(urls) + 1
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == dict(enumerate(urls.values()))


def test_token_files_are_stitched_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    want = {}
    for name in ("a.bin", "b.bin", "c.bin"):
        lengths = rng.integers(0, 40, 50).tolist()
        stream = [t for n in lengths for t in [*rng.integers(1, 9, n).tolist(), 0]]
        if name == "b.bin":  # the last document lacks its separator
            stream, lengths = [*stream, 5, 5], [*lengths, 2]
        np.array(stream if name != "c.bin" else [], dtype="<u2").tofile(tmp_path / name)
        want[name] = lengths if name != "c.bin" else []
    rows = document_lengths(spark, str(tmp_path), separator=0, block_tokens=16).collect()
    got = {name: [r["tokens"] for r in sorted(rows, key=lambda r: r["place"]) if r["file"].endswith(name)] for name in want}
    assert got == want
    assert [r["file"][-5:] for r in rows if not r["ended"]] == ["b.bin"]


def _labelled(spark, folder, column):
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    unseen = jobs.held_out(F.col("doc_id"))
    return docs, labelled_documents(docs, labels.where(~unseen), column), labels.where(unseen).select("doc_id", column)


def test_quality_is_learned_from_every_labelled_document(spark):
    # Made-up texts: more good documents than any sample of a few thousand holds, one in 50 unlike the others.
    texts = ["plain words, in order" if i % 50 else "7 7 7 7 7!" for i in range(7000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.range(7000).select(F.col("id").alias("doc_id"), (F.col("id") >= 100).cast("int").alias("quality"))
    model = train_quality(labelled_documents(docs, labels, "quality"))
    assert np.allclose(model.mean, features(pa.array(texts)).mean(0))


def test_toxicity_is_learned_from_every_piece_of_the_documents(spark):
    # Made-up texts: each of the four pieces has a toxic word of its own.
    words = ["zorbat", "quimple", "vexnod", "gruntal"]
    label = (F.col("id") % 3 == 0).cast("int")
    word = F.get(F.array(*map(F.lit, words)), F.pmod(F.xxhash64("id"), F.lit(4)).cast("int"))
    text = F.concat_ws(" ", F.lit("some plain text number"), F.col("id").cast("string"), F.when(label == 1, word))
    model = train_toxicity(spark.range(1200).select("id", text.alias("text"), label.alias("label")), piece_documents=300)
    unseen = [(i, f"some plain text number x{i} {word}") for i, word in enumerate([*words, "", "more"])]
    scores = toxicity_scores(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()
    assert [r["score"] >= 0.5 for r in sorted(scores)] == [True] * 4 + [False] * 2


def test_texts_stay_in_place_when_labels_join_them(spark, docs):
    labels = spark.range(5).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        plan = labelled_documents(docs, labels, "quality")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_scores_from_stored_features_equal_those_from_texts(spark):
    # Made-up texts, one of them null.
    texts = [None if i == 3 else "plain words, in order" if i % 2 else f"{i} 7 7 7!" for i in range(40)]
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    described = text_features(docs, "doc_id", "label")
    model = train_quality(docs)
    assert np.allclose(train_quality(described).weights, model.weights)
    assert sorted(quality_scores(described, model).collect()) == sorted(quality_scores(docs, model).collect())


def test_quality_and_toxicity_on_held_out_documents(spark, data_dir):
    folder = data_dir("sf0.1")
    docs, sample, unseen = _labelled(spark, folder, "quality")
    rows = quality_scores(docs, train_quality(sample)).join(unseen, "doc_id").toPandas()
    assert ((rows["score"] >= 0.3) == rows["quality"]).mean() > 0.97
    docs, sample, unseen = _labelled(spark, folder, "toxic")
    rows = toxicity_scores(docs, train_toxicity(sample)).join(unseen, "doc_id").toPandas()
    assert ((rows["score"] >= 0.5) == rows["toxic"]).mean() > 0.93
    assert (rows[rows["toxic"] == 1]["score"] >= 0.5).mean() > 0.8


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_groups(none).count() == 0
    assert find_benchmark_items(docs, items).count() == 0 and drop_contaminated(none, items).count() == 0
    assert shard_plan(none).count() == 0 and mix_sources(none, max_repeats=2.0).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for column, train, score in (("toxic", train_toxicity, toxicity_scores), ("quality", train_quality, quality_scores)):
        assert score(docs, train(labelled_documents(docs, labels, column))).count() == docs.count()
