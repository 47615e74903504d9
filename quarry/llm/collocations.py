"""Words that stand together more often than their own counts explain, from sorted streams of phrase counts.

Phrases are counted level by level: words, then pairs, then triples.  A phrase
cannot be frequent unless both phrases inside it that are one word shorter are,
so each level only counts phrases whose parts were frequent.  The parts are looked up in a bit
map of fixed size; it may let a rare phrase through, which is then counted like
any other, and never holds a frequent one back (Park, Chen and Yu, "An effective
hash-based algorithm for mining association rules", 1995).

Each candidate is cut in two at every place.  Ordered by the part before the cut
the candidates run beside the stream of counts to get the left count, and ordered
by the part after it to get the right count; ordered by all but their last or
first word they tell shorter phrases how often they are part of a longer one.
These are sort-merge joins of two ordered streams, as in lmplz (Heafield and
others, "Scalable modified Kneser-Ney language model estimation", 2013).

ASCII letters are compared in lower case.  A text is split into pieces at
``. , ; : ! ?`` and line ends, and a piece into words at blanks and tabs; no
phrase reaches over the end of a piece.  A null text has no words, a null group
is the group ``und``, repeated rows count as often as they occur, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.scratch import stored
from quarry.llm.words import hash_strings, in_pieces, text_bytes

#: Phrases with so many occurrences in one block are summed over a task's blocks before they are sent on.
OFTEN = 8
#: Bits of the map of frequent phrases: 8 MB, however many phrases there are.
MAP_BITS = 1 << 26
BLOCK_BYTES = 4 << 20

_TAB, _BLANK = pa.scalar("\t", pa.large_string()), pa.scalar(" ", pa.large_string())
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of a text column, the piece that each stands in, and the row of its text."""
    data, bounds = text_bytes(texts)
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[bounds[:-1]] = True
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | starts[1:-1]
    where = np.flatnonzero(first)
    piece = np.cumsum(_ENDS_PIECE[data] | starts[:-1])[where]
    letters = _LOWER[data[inside]]
    ends = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(where), pa.py_buffer(ends), pa.py_buffer(letters))
    return words, piece, np.searchsorted(bounds, where, side="right") - 1


def _slots(groups: pa.Array, phrases: pa.Array) -> np.ndarray:
    keys = pc.binary_join_element_wise(groups.cast(pa.large_string()), phrases.cast(pa.large_string()), _TAB)
    return (hash_strings(keys) % np.uint64(MAP_BITS)).astype(np.int64) if len(keys) else np.zeros(0, dtype=np.int64)


def _counted(batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The phrases of ``length`` words in each block of texts, with their counts in it.

    For words also the number of all words, as the count of a null phrase.
    """

    def known(groups: pa.Array, phrases: pa.Array) -> np.ndarray:
        slots = _slots(groups, phrases)
        return (frequent[slots >> 3] >> (slots & 7)) & 1 == 1

    for batch in in_pieces(batches, "text", BLOCK_BYTES):
        words, piece, row = split_words(batch.column("text"))
        if not len(words):
            continue
        spelt, group = words.dictionary_encode(), batch.column("group").dictionary_encode()
        of_row = group.indices.to_numpy(zero_copy_only=False)[row].astype(np.int64)
        size = len(spelt.dictionary)
        kinds, word = np.unique(of_row * size + spelt.indices.to_numpy(zero_copy_only=False), return_inverse=True)
        groups, single = group.dictionary.take(pa.array(kinds // size)), spelt.dictionary.take(pa.array(kinds % size))
        # ``phrase[i]`` is the phrase that begins with the word at ``place[i]``.
        place, phrase, phrases, phrase_groups = np.arange(len(word)), word, single, groups
        for k in range(2, length + 1):
            alive = known(phrase_groups, phrases)[phrase]
            place, phrase = place[alive], phrase[alive]
            # The next word must begin a frequent phrase too, and stand in the same piece.
            follows = np.flatnonzero((np.diff(place) == 1) & (piece[place[:-1]] == piece[place[1:]]))
            last = word[place[follows] + k - 1]
            pairs, found = np.unique(phrase[follows] * len(kinds) + last, return_inverse=True)
            before = pa.array(pairs // len(kinds))
            phrases = pc.binary_join_element_wise(phrases.take(before), single.take(pa.array(pairs % len(kinds))), _BLANK)
            phrase_groups = phrase_groups.take(before)
            place, phrase = place[follows], found
        n = np.bincount(phrase, minlength=len(phrases))
        columns = [phrase_groups.cast(pa.string()), phrases.cast(pa.string()), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, ["group", "phrase", "n"])
        if length == 1:
            total = np.bincount(of_row, minlength=len(group.dictionary))
            columns = [group.dictionary.cast(pa.string()), pa.nulls(len(total), pa.string()), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["group", "phrase", "n"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts, the common phrases once for the whole task.

    Most phrases are rare, and a hash table of all would only cost memory here.
    """

    def sum_up() -> pa.Table:
        total = pa.Table.from_batches(common).group_by(["group", "phrase"]).aggregate([("n", "sum")])
        return total.select(["group", "phrase", "n_sum"]).rename_columns(["group", "phrase", "n"])

    common, rows = [], 0
    for batch in batches:
        often = pc.greater_equal(batch.column("n"), OFTEN)
        yield batch.filter(pc.invert(often))
        common.append(batch.filter(often))
        rows += common[-1].num_rows
        if rows > 500_000:
            common = sum_up().combine_chunks().to_batches()
            rows = 0
    if common:
        yield from sum_up().to_batches()


def _mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = np.unique(_slots(batch.column("group"), batch.column("phrase")))
        cells, begin = np.unique(slots >> 6, return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (slots & 63).astype(np.uint64), begin) if len(cells) else slots
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(bits.view(np.int64))], ["cell", "bits"])


def _add_to_map(frequent: np.ndarray, phrases: DataFrame) -> None:
    """Mark ``phrases`` in the bit map; at most one small row per 64 bits of it reaches the driver."""
    rows = phrases.where("phrase IS NOT NULL").select("group", "phrase").mapInArrow(_mapped, "cell long, bits long")
    cells = rows.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    frequent.view(np.int64)[cells["cell"].to_numpy()] |= cells["bits"].to_numpy()


def phrase_counts(docs: DataFrame, longest: int, min_count: int, text_column: str, group_column: str) -> list[DataFrame]:
    """For each length from 1 to ``longest`` words, ``(group, phrase, n)`` of the phrases that occur ``min_count`` times.

    Words also have a row with a null phrase for each group: the number of all its words.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("group"), F.col(text_column).alias("text")
    )
    frequent, levels = np.zeros(MAP_BITS // 8, dtype=np.uint8), []
    for length in range(1, longest + 1):
        shared = spark.sparkContext.broadcast(frequent)
        blocks = texts.mapInArrow(
            lambda batches, k=length, bits=shared: _summed(_counted(batches, k, bits.value)), "group string, phrase string, n long"
        )
        counts = blocks.repartition("group", "phrase").groupBy("group", "phrase").agg(F.sum("n").alias("n"))
        levels.append(stored(counts.where((F.col("n") >= min_count) | F.col("phrase").isNull())))
        if length < longest:
            frequent = frequent.copy()
            _add_to_map(frequent, levels[-1])
    return levels


def collocations(
    docs: DataFrame,
    longest: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    text_column: str = "text",
    group_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each group: ``group, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts where it
    is cut, and ``n`` the group's number of words.  The score is
    ``floor(1000000 * a * a / (l * r))`` at the cut where that is least.  A phrase is left
    out if one longer frequent phrase holds ``covered_percent`` of its occurrences or more.
    Counts must stay below 10**15.
    """
    levels = phrase_counts(docs, longest, min_count, text_column, group_column)
    counts = reduce(DataFrame.union, levels).where("phrase IS NOT NULL")
    totals = levels[0].where("phrase IS NULL").select("group", F.col("n").alias("total"))

    cuts = reduce(
        DataFrame.union,
        [
            level.select("group", "phrase", F.col("n").alias("a"), F.lit(k).alias("cut"), F.substring_index("phrase", " ", k).alias("left"))
            for length, level in enumerate(levels[1:], 2)
            for k in range(1, length)
        ],
    ).withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    left = counts.select("group", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("group", F.col("phrase").alias("right"), F.col("n").alias("r"))
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    scored = (
        cuts.join(left.hint("merge"), ["group", "left"])
        .join(right.hint("merge"), ["group", "right"])
        .withColumn("above", a * a * F.lit(1_000_000).cast("decimal(7,0)"))
        .withColumn("below", l * r)
        .withColumn("score", F.expr("above div below"))
        .groupBy("group", "phrase")
        .agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))
        .select("group", "phrase", "best.*")
    )
    inner = [F.expr("substring(phrase, char_length(substring_index(phrase, ' ', 1)) + 2)")]
    inner.append(F.expr("substring(phrase, 1, char_length(phrase) - char_length(substring_index(phrase, ' ', -1)) - 1)"))
    longer = reduce(
        DataFrame.union, [level.select("group", part.alias("phrase"), "n") for level in levels[2:] for part in inner], counts.limit(0)
    )
    extended = longer.groupBy("group", "phrase").agg(F.max("n").alias("longest"))
    best = W.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(extended.hint("merge"), ["group", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longest") < covered_percent * F.col("a"), F.lit(True)))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(totals, "group")
        .select(F.col("group").alias(group_column), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
