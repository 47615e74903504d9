"""Near-duplicate documents by order min-hashing and banded alignment.

Each document is sketched by several random orders of its five-word shingles.
A repeated shingle is labelled with its occurrence number, so it counts as
often as it stands in the text.  From each order the two smallest shingles
are kept in the order in which the text has them (Marçais, DeBlasio, Pandey
and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).  Two
documents share such a pair the likelier, the fewer edits lead from one to the
other; shuffled text does not match.  A single edit can change every five-word
shingle of a short text, so texts of up to 80 words are sketched by two-word
shingles; those of 64 to 80 words have both kinds and meet either side.

Documents of similar length that share a pair form a set, and each is compared
with the set's first document.  They count as near duplicates when an alignment
of their words, banded to the largest distance allowed, gives a similarity
``1 - edits / length of the longer text`` of ``similarity`` or more.  Groups are
the connected components of these links.

Sets that still hold several groups, as when unrelated documents quote one
passage, are sketched once more from the shingles that fewest groups share:
quoted passages drop out, and what is left tells which documents belong
together.  Again each member is compared with its set's first document only, so
the work grows with the members of a set and not with their pairs.

Min-hashing finds a pair with a probability that rises with its similarity.  Of
pairs at the limit of 0.8 with edits scattered over the whole text at least
nine in ten are found, of pairs above 0.85 nearly all.  Time for one alignment
grows with the square of the length: about a second for 60,000 words.

Equal texts are one text from the start.  A null text counts as an empty one.
Rows without an id get a null group and take no part.  Rows that repeat an id
count as one document with the first of their texts.  An empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import broadcast_if_small, stored, stored_texts
from quarry.llm.words import Words, hash_shingles, hash_words, in_pieces, mixed
from quarry.operators.graph import connected_components

SHINGLE_WORDS = 5
SKETCHES = 96
#: Texts of up to so many words are sketched by shingles of ``SHORT_SHINGLE_WORDS``, those of ``LONG_FROM`` or more by the usual ones.
SHORT_UPTO, LONG_FROM, SHORT_SHINGLE_WORDS = 80, 64, 2
#: Shingles of a text that are compared with other groups', how many of the rarest are sketched, and by how many orders.
COMPARED, RAREST, RARE_SKETCHES = 128, 24, 16

_PLACE_BITS = np.uint64(28)
_PLACE = np.uint64((1 << 28) - 1)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_CHUNK = 1 << 16


def _occurrences(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Shingle hashes that also tell the first, second, ... occurrence within one text apart."""
    keys = values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    at = np.arange(len(keys))
    begins = np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1]), at, 0))
    out = np.empty_like(values)
    out[order] = values[order] + (at - begins).astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    return mixed(out)


def order_sketches(shingles: Words, sketches: int = SKETCHES) -> np.ndarray:
    """One row of ``sketches`` values per text that has a shingle, in the order of the texts."""
    counts = np.diff(shingles.offsets)
    filled = np.flatnonzero(counts)
    factors = mixed(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(filled), sketches), dtype=np.uint64)
    done = 0
    while done < len(filled):
        first = shingles.offsets[filled[done]]
        upto = max(done + 1, int(np.searchsorted(shingles.offsets[filled + 1], first + _CHUNK, side="right")))
        upto = min(upto, len(filled))
        some = filled[done:upto]
        length = counts[some]
        starts = np.concatenate([[0], np.cumsum(length)[:-1]])
        owner = np.repeat(np.arange(len(some)), length)
        place = (np.arange(len(owner)) - starts[owner]).astype(np.uint64) & _PLACE
        values = _occurrences(shingles.hashes[first : first + len(owner)], owner)
        for k, factor in enumerate(factors):
            ranked = ((values * factor) & ~_PLACE) | place
            one = np.minimum.reduceat(ranked, starts)
            ranked[starts + (one & _PLACE).astype(np.int64)] = _LAST
            two = np.minimum.reduceat(ranked, starts)
            ahead = (one & _PLACE) < (two & _PLACE)
            former, latter = np.where(ahead, one, two), np.where(ahead, two, one)
            out[done:upto, k] = mixed(
                (former >> _PLACE_BITS) * np.uint64(0x9FB21C651E98DF25) + (latter >> _PLACE_BITS) + factor
            )
        done = upto
    return out


def edit_distance_within(a: Sequence, b: Sequence, limit: int) -> int | None:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; None if more than ``limit``.

    Bit-parallel dynamic programming in which each column holds only the cells
    at most ``limit`` off the diagonal.
    """
    if abs(len(a) - len(b)) > limit:
        return None
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    spots: dict = {}
    for i, symbol in enumerate(a):
        spots[symbol] = spots.get(symbol, 0) | (1 << i)
    low, high = 0, min(len(a), limit)  # the column holds rows low + 1 to high
    up, down, score = (1 << high) - 1, 0, high  # steps of +1 and -1 between its cells; the lowest cell's value
    for j, symbol in enumerate(b, 1):
        if high < len(a):
            up |= 1 << (high - low)
            high += 1
            score += 1
        if j - limit - 1 > low:
            low += 1
            up >>= 1
            down >>= 1
        full = (1 << (high - low)) - 1
        same = (spots.get(symbol, 0) >> low) & full
        level = ((((same & up) + up) ^ up) | same | down) & full
        right = down | (full & ~(level | up))
        left = level & up
        last = 1 << (high - low - 1)
        score += bool(right & last) - bool(left & last)
        right = (right << 1) | 1
        up = ((left << 1) | (full & ~(level | right))) & full
        down = right & level & full
    return score if score <= limit else None


def _kinds(words: Words) -> Iterator[Words]:
    """The usual shingles of the texts that are long enough, then the short shingles of the short ones."""
    length = np.diff(words.offsets)
    for size, chosen in ((SHINGLE_WORDS, length >= LONG_FROM), (SHORT_SHINGLE_WORDS, length <= SHORT_UPTO)):
        shingles = hash_shingles(words, size)
        number = np.where(chosen, np.diff(shingles.offsets), 0)
        kept = np.repeat(chosen, np.diff(shingles.offsets))
        yield Words(shingles.hashes[kept], np.concatenate([[0], np.cumsum(number)]))


def _sketch(batches: Iterator[pa.RecordBatch], sketches: int) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches, "text"):
        words = hash_words(batch.column("text"))
        rows, values = [], []
        for shingles in _kinds(words):
            rows.append(np.flatnonzero(np.diff(shingles.offsets)))
            values.append(order_sketches(shingles, sketches))
        row, value = np.concatenate(rows), np.concatenate(values)
        order = np.argsort(row, kind="stable")
        ends = np.cumsum(np.append(0, np.bincount(row, minlength=batch.num_rows)) * sketches).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(value[order].reshape(-1).view(np.int64)))
        length = pa.array(np.diff(words.offsets).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copy_key"), length, lists], ["id", "copy_key", "words", "sketch"]
        )


def _aligned(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(in_pieces(batches, "text_a"), "text_b"):
        sides = []
        for name in ("text_a", "text_b"):
            words = hash_words(batch.column(name))
            sides.append([words.hashes[i:j] for i, j in zip(words.offsets[:-1], words.offsets[1:], strict=True)])
        near = []
        for a, b in zip(*sides, strict=True):
            longest = max(len(a), len(b))
            limit = int(longest * (1 - similarity) + 1e-9)
            # Words of one text that the other lacks must each be edited.
            apart = abs(len(a) - len(b)) > limit or max((~np.isin(a, b)).sum(), (~np.isin(b, a)).sum()) > limit
            near.append(not apart and edit_distance_within(a.tolist(), b.tolist(), limit) is not None)
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _compared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles with the smallest hashes of each text, up to ``COMPARED`` of either kind, and their places."""
    for batch in in_pieces(batches, "text"):
        for kind, shingles in enumerate(_kinds(hash_words(batch.column("text")))):
            number = np.diff(shingles.offsets)
            owner = np.repeat(np.arange(len(number)), number)
            values = _occurrences(shingles.hashes, owner)
            order = np.lexsort((values, owner))
            kept = order[np.arange(len(owner)) - shingles.offsets[:-1][owner] < COMPARED]
            rows = pa.array(owner[kept])
            columns = [batch.column(name).take(rows) for name in ("id", "part", "words")]
            place = (kept - shingles.offsets[:-1][owner[kept]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.full(len(kept), kind, dtype=np.int32)), pa.array(place), pa.array(values[kept].view(np.int64))],
                ["id", "part", "words", "kind", "place", "shingle"],
            )


def _rare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("shingles")
        hashes = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        values = order_sketches(Words(hashes, ends), RARE_SKETCHES)
        bounds = np.arange(0, values.size + 1, RARE_SKETCHES, dtype=np.int32)
        sketch = pa.ListArray.from_arrays(bounds, pa.array(values.reshape(-1).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("words"), sketch], ["id", "words", "sketch"])


def rare_sketches(texts: DataFrame) -> DataFrame:
    """``(id, words, sketch)`` of ``texts`` (``id, part, words, text``), from the shingles that fewest other parts have.

    Shingles that no other part has can't join anything and are left out.
    """
    shingles = stored_texts(
        texts.select("id", "part", "words", "text").mapInArrow(
            _compared_shingles, "id long, part long, words int, kind int, place int, shingle long"
        )
    )
    parts = shingles.groupBy("shingle", "part").agg(F.lit(1).alias("one")).groupBy("shingle").agg(F.count("one").alias("parts"))
    ranked = shingles.join(parts.where("parts > 1"), "shingle").groupBy("id", "words", "kind").agg(
        F.sort_array(F.collect_list(F.struct("parts", "shingle", "place"))).alias("all")  # at most COMPARED
    )
    in_text = F.array_sort(F.transform(F.slice("all", 1, RAREST), lambda x: F.struct(x["place"], x["shingle"])))
    rarest = ranked.select("id", "words", F.transform(in_text, lambda x: x["shingle"]).alias("shingles"))
    return rarest.mapInArrow(_rare_sketches, "id long, words int, sketch array<long>")


def _near(pairs: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose texts in ``known`` align."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    compared = stored(known.join(broadcast_if_small(wanted), "id").dropDuplicates(["id"]))
    both = pairs.join(compared.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        compared.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return stored_texts(
        both.select("a", "b", "text_a", "text_b").mapInArrow(
            lambda batches: _aligned(batches, similarity), "a long, b long"
        )
    )


def similar_sets(sketched: DataFrame, similarity: float) -> DataFrame:
    """``(key, id, words)``: the members of each set of at least two documents with one sketch value and similar length.

    Near texts differ in length by a factor of ``similarity`` at most, so they
    lie in one span of lengths or in neighbouring ones.  Each document joins its own span and the next.
    """
    values = sketched.select("id", "words", F.explode("sketch").alias("value"))
    several = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    span = F.floor(F.log(F.greatest("words", F.lit(1))) / -math.log(min(similarity, 0.99)))
    return values.join(several, "value", "left_semi").select(
        F.explode(F.array(F.xxhash64("value", span), F.xxhash64("value", span + 1))).alias("key"), "id", "words"
    )


def candidate_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of ids, a < b: each member of a set with the set's first document."""
    first = sets.groupBy("key").agg(F.min(F.struct("id", "words")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near_length = F.least("words", "first.words") >= F.greatest("words", "first.words") * similarity - 1e-6
    pairs = sets.join(first, "key").where((F.col("first.id") < F.col("id")) & near_length)
    return pairs.select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()


def _undecided(sets: DataFrame, texts: DataFrame, parts: DataFrame) -> DataFrame:
    """``(id, part, words)`` of ``texts`` in parts that share a set of more than two documents with another part."""
    part = F.coalesce("part", "id").alias("part")
    by_part = sets.join(parts, "id", "left").groupBy("key", part).agg(F.count(F.lit(1)).alias("n"))
    several = by_part.groupBy("key").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts")).where("n > 2 AND parts > 1")
    open_parts = by_part.join(several, "key", "left_semi").select("part").distinct()
    return texts.join(parts, "id", "left").select("id", part, "words").join(open_parts, "part", "left_semi").select("id", "part", "words")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = 0.8,
    sketches: int = SKETCHES,
) -> DataFrame:
    """One row per document: its id, ``group_id`` (the group's smallest id) and ``links``.

    ``links`` counts the different near texts found for the document's text.
    The id column must be of a whole-number type.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    known = texts.where("id IS NOT NULL")
    sketched = stored_texts(
        known.select("id", F.md5("text").alias("copy_key"), "text").mapInArrow(
            lambda batches: _sketch(batches, sketches), "id long, copy_key string, words int, sketch array<long>"
        )
    )
    copies = sketched.groupBy("copy_key").agg(F.min("id").alias("text_id"))
    owners = sketched.select("id", "copy_key").join(copies, "copy_key").groupBy("id").agg(F.min("text_id").alias("text_id"))
    single = sketched.join(copies.select(F.col("text_id").alias("id"), "copy_key"), ["id", "copy_key"])
    single = single.select("id", "words", "sketch").dropDuplicates(["id"])
    single = stored(single)
    sets = stored(similar_sets(single, similarity))
    first_links = _near(stored(candidate_pairs(sets, similarity)), known, similarity)
    parts = stored(connected_components(first_links, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("part")))

    undecided = stored(_undecided(sets, single, parts))
    texts_left = known.join(broadcast_if_small(undecided), "id").dropDuplicates(["id"])
    part_of = undecided.select("id", "part")
    again = candidate_pairs(stored(similar_sets(stored(rare_sketches(texts_left)), similarity)), similarity)
    apart = again.join(part_of.toDF("a", "part_a"), "a").join(part_of.toDF("b", "part_b"), "b").where("part_a <> part_b")
    more_links = _near(stored(apart.select("a", "b").join(first_links, ["a", "b"], "left_anti")), known, similarity)
    bridges = more_links.join(part_of.toDF("a", "part_a"), "a").join(part_of.toDF("b", "part_b"), "b")
    joined = connected_components(bridges, "part_a", "part_b").select(F.col("node").alias("part"), "component")
    groups = (
        parts.union(part_of).distinct().join(joined, "part", "left")
        .select(F.col("id").alias("text_id"), F.coalesce("component", "part").alias("near_id"))
    )
    links = first_links.union(more_links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("text_id")).groupBy("text_id").agg(F.count(F.lit(1)).alias("links"))
    grouped = (
        owners.join(groups, "text_id", "left")
        .join(degrees, "text_id", "left")
        .select("id", F.coalesce("near_id", "text_id").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    return texts.select("id").join(grouped, "id", "left").select(F.col("id").alias(id_column), "group_id", "links")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Every row is judged by its own text, also where rows lack an id or share one.
    """
    key = F.xxhash64(id_column, F.col(id_column).isNull(), F.md5(F.coalesce(text_column, F.lit(""))))
    keyed = docs.select(F.col(id_column).alias("own_id"), key.alias("row_key"), F.col(text_column).alias("text"))
    groups = near_duplicate_groups(keyed, "row_key", "text", **options).select("row_key", "group_id").distinct()
    first = F.min_by("row_key", F.struct(F.col("own_id").isNull(), "own_id", "row_key")).alias("kept_key")
    kept = stored(keyed.select("own_id", "row_key").join(groups, "row_key").groupBy("group_id").agg(first).select("kept_key"))
    marked = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    return marked.join(kept, marked["row_key"] == kept["kept_key"], "left_semi").dropDuplicates(["row_key"]).select("row.*")
