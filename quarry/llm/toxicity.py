"""Toxic documents found by a small convolutional network over hashed words.

A word's embedding is the sum of three learned vectors: one for the word and
one each for its first four and six bytes, so that forms of one stem share
what was learned.  Filters one, two and three words wide run over the whole
text, each keeps its largest answer, and a logistic unit weighs these.

All labelled documents are learned from.  They are dealt to pieces of a few
thousand.  The first piece teaches a common network; then every piece goes on
from it by itself, and Spark takes the mean of what they learned, several times
over.  Words that a piece does not hold stay out of its share of the mean.

Languages are unevenly hard, so the threshold is set for each language on every
fourth labelled document, which training did not see.  The fewer of them a language has, the
closer its threshold stays to that of all languages.  The
language is guessed from function words of the text itself.  The score is
shifted so that its threshold is 0.5 in every language.

A null text counts as an empty one; all texts without words get one score.
Texts are read to their end, however long.  An empty table gives no rows, and
without labels of both kinds every document gets one score.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scratch import stored_texts
from quarry.llm.words import Words, hash_words, in_pieces

#: Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "de": ("der", "die", "und", "das", "ist", "nicht", "mit", "von", "zu", "ein"),
    "en": ("the", "and", "of", "to", "is", "that", "it", "was", "for", "with"),
    "es": ("el", "los", "las", "y", "del", "con", "por", "una", "para", "se"),
    "fr": ("le", "les", "et", "des", "est", "une", "du", "dans", "pour", "qui"),
}

PREFIXES = (4, 6)
BUCKETS = 1 << 15
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
_PIECE = 1 << 14


class ToxicityModel(NamedTuple):
    tables: np.ndarray  # embedding of each bucket, for words and each prefix
    filters: np.ndarray  # dimensions x (filters of each place of each width)
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray  # for each language, then for texts of no known language


def _buckets(words: Words) -> np.ndarray:
    """The buckets of each word and its prefixes, one column each."""
    return np.column_stack([(h >> np.uint64(49)).astype(np.int32) for h in (words.hashes, *words.prefixes)])


def _languages(words: Words) -> np.ndarray:
    """The language with most function words in each text; one past the last where there are none."""
    known = hash_words(pa.array([" ".join(v) for v in FUNCTION_WORDS.values()]))
    counts = [np.diff(words.offsets) * 0]
    for a, b in zip(known.offsets[:-1], known.offsets[1:], strict=True):
        seen = np.concatenate([[0], np.cumsum(np.isin(words.hashes, known.hashes[a:b]))])
        counts.append(seen[words.offsets[1:]] - seen[words.offsets[:-1]])
    counts = np.column_stack(counts[1:])
    return np.where(counts.max(1) > 0, counts.argmax(1), len(FUNCTION_WORDS))


def _pooled(model: ToxicityModel, buckets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's largest answer of every filter, and the word at which it begins (-1: none above zero)."""
    n, width = len(offsets) - 1, max(WIDTHS)
    best = np.zeros((n, len(WIDTHS) * FILTERS), dtype=np.float32)
    where = np.full(best.shape, -1)
    for text in range(n):
        for begin in range(offsets[text], offsets[text + 1], _PIECE):
            own = min(_PIECE, offsets[text + 1] - begin)
            rows = buckets[begin : min(begin + own + width - 1, offsets[text + 1])]
            answers = sum(model.tables[k][rows[:, k]] for k in range(rows.shape[1])) @ model.filters
            column = 0
            for k, size in enumerate(WIDTHS):
                span = slice(k * FILTERS, (k + 1) * FILTERS)
                total = np.repeat(model.bias[None, span], own, axis=0)
                for place in range(size):
                    part = answers[place : place + own, column : column + FILTERS]
                    total[: len(part)] += part
                    column += FILTERS
                at = total.argmax(0)
                top = total[at, np.arange(FILTERS)]
                more = top > best[text, span]
                best[text, span][more] = top[more]
                where[text, span][more] = at[more] + begin
    return best, where


_PIECE_COLUMNS = {"piece": "long", "label": "binary", "language": "binary", "buckets": "binary", "sizes": "binary"}
_UNITS = len(WIDTHS) * FILTERS
_SHAPES = ((1 + len(PREFIXES), BUCKETS, DIMENSIONS), (DIMENSIONS, FILTERS * sum(WIDTHS)), (_UNITS,), (_UNITS,), (1,))
_ENDS = np.cumsum([0, *map(math.prod, _SHAPES)])


def _arrays(flat: np.ndarray) -> list[np.ndarray]:
    """The network's tables, filters, bias, weights and offset, as views of one array."""
    return [flat.reshape(-1)[a:b].reshape(shape) for a, b, shape in zip(_ENDS[:-1], _ENDS[1:], _SHAPES, strict=True)]


def _network(flat: np.ndarray) -> ToxicityModel:
    *arrays, offset = _arrays(flat)
    return ToxicityModel(*arrays, float(offset[0]), np.zeros(len(FUNCTION_WORDS) + 1))


def _encoded(piece: pa.Table) -> pa.Table:
    """One row with the labels, languages and word buckets of all documents of a piece."""
    piece = piece.sort_by([("place", "ascending"), ("text", "ascending")])
    languages, buckets, sizes = [], [], []
    for part in in_pieces(piece.to_batches(), "text"):
        words = hash_words(part.column("text"), PREFIXES)
        languages.append(_languages(words).astype(np.int8))
        buckets.append(_buckets(words).astype(np.uint16))
        sizes.append(np.diff(words.offsets).astype(np.int64))
    arrays = [np.asarray(piece["label"]).astype(np.int8), *map(np.concatenate, (languages, buckets, sizes))]
    return pa.table([piece["piece"][:1], *[pa.array([x.tobytes()], pa.binary()) for x in arrays]], list(_PIECE_COLUMNS))


class _Documents(NamedTuple):
    label: np.ndarray
    language: np.ndarray
    buckets: np.ndarray
    offsets: np.ndarray

    def words(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of some documents' words, and where each document begins."""
        texts = [self.buckets[self.offsets[i] : self.offsets[i + 1]] for i in some]
        return np.concatenate([self.buckets[:0], *texts]), np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[_Documents]:
    for batch in batches:
        for row in range(batch.num_rows):
            label, language, buckets, sizes = (batch.column(name)[row].as_py() for name in list(_PIECE_COLUMNS)[1:])
            yield _Documents(
                np.frombuffer(label, np.int8),
                np.frombuffer(language, np.int8),
                np.frombuffer(buckets, np.uint16).reshape(-1, 1 + len(PREFIXES)),
                np.concatenate([[0], np.cumsum(np.frombuffer(sizes, np.int64))]),
            )


def train_toxicity(
    labelled: DataFrame,
    rounds: int = 12,
    means: int = 3,
    batch: int = 32,
    rate: float = 0.01,
    seed: int = 0,
    piece_documents: int = 6000,
    piece_chars: int = 60_000_000,
) -> ToxicityModel:
    """Fit on all documents ``(id, text, label)``; every fourth one only sets the thresholds.

    The first piece is gone through ``rounds`` times, then all pieces ``means`` times, if there are more.
    """
    rng = np.random.default_rng(seed)
    # Values, and squares of past steps, in rows as long as a word's vector.
    state = np.zeros((2, -(-_ENDS[-1] // DIMENSIONS), DIMENSIONS), dtype=np.float32)
    state[1] = 1e-6
    tables, filters, _, weights, _ = _arrays(state[0])
    tables[:] = rng.normal(0, 0.1, tables.shape)
    filters[:] = rng.normal(0, 0.5, filters.shape)
    weights[:] = rng.normal(0, 0.3, _UNITS)
    number, chars, toxic = labelled.agg(F.count("*"), F.sum(F.char_length("text")), F.sum("label")).first()
    if not 0 < (toxic or 0) < number:
        weights[:] = 0
        return _network(state[0])

    count = max(-(-number // piece_documents), -(-chars // piece_chars), 1)
    place = F.xxhash64("id")
    dealt = labelled.select(F.pmod(place, F.lit(count)).cast("long").alias("piece"), place.alias("place"), "text", "label")
    schema = ", ".join(f"{name} {kind}" for name, kind in _PIECE_COLUMNS.items())
    pieces = stored_texts(dealt.groupBy("piece").applyInArrow(_encoded, schema), "piece").select(*_PIECE_COLUMNS)
    first = pieces.agg(F.min("piece")).first()[0]
    _learn(pieces.where(F.col("piece") == first), state, rng, rounds, batch, rate)
    for _ in range(means if count > 1 else 0):
        _learn(pieces, state, rng.spawn(1)[0], 1, batch, rate)
    return _network(state[0])._replace(thresholds=_thresholds(pieces, _network(state[0])))


def _learn(pieces: DataFrame, state: np.ndarray, rng: np.random.Generator, rounds: int, batch: int, rate: float) -> None:
    """Let every piece go on from ``state`` and put the mean of the outcomes there, row by row, over the pieces that changed the row."""
    shared = pieces.sparkSession.sparkContext.broadcast((state, rng))  # some 10 MB, whatever the tables hold
    names = [f"v{i}" for i in range(2 * DIMENSIONS)]

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, own_rng = shared.value
        for documents in _decoded(batches):
            after = before.copy()
            _descend(after, documents, copy.deepcopy(own_rng), rounds, batch, rate)
            rows = np.flatnonzero((after != before).any(axis=(0, 2)))
            values = np.concatenate([after[0, rows], after[1, rows]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, values.T.copy())], ["row", *names])

    outcomes = pieces.mapInArrow(learned, ", ".join(["row long", *[f"{name} float" for name in names]]))
    mean = outcomes.groupBy("row").agg(*[F.avg(name).alias(name) for name in names]).toArrow()  # no more rows than the network has
    values = np.column_stack([np.asarray(mean[name]) for name in names])
    state[0, np.asarray(mean["row"])] = values[:, :DIMENSIONS]
    state[1, np.asarray(mean["row"])] = values[:, DIMENSIONS:]


def _descend(state: np.ndarray, documents: _Documents, rng: np.random.Generator, rounds: int, batch: int, rate: float) -> None:
    """Go through three quarters of the documents ``rounds`` times, changing ``state`` step by step."""
    parameters, squares = _arrays(state[0]), _arrays(state[1])
    y = documents.label.astype(np.float64)
    fitted = np.flatnonzero(np.arange(len(y)) % 4 != 3)

    def step(k: int, rows, gradient: np.ndarray) -> None:
        squares[k][rows] += gradient**2
        parameters[k][rows] -= 5 * rate * gradient / np.sqrt(squares[k][rows])

    model = _network(state[0])
    for _ in range(rounds):
        for some in np.array_split(rng.permutation(fitted), max(1, len(fitted) // batch)):
            rows, ends = documents.words(some)
            best, where = _pooled(model, rows, ends)
            logit = best @ parameters[3] + parameters[4][0]
            error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[some]) / len(some)).astype(np.float32)
            back = error[:, None] * parameters[3] * (where >= 0)
            filters, touched, moved = np.zeros_like(model.filters), [], []
            column = 0
            for k, size in enumerate(WIDTHS):
                span = slice(k * FILTERS, (k + 1) * FILTERS)
                for place in range(size):
                    at = where[:, span] + place
                    text, which = np.nonzero((where[:, span] >= 0) & (at < ends[1:, None]))
                    word, strength = at[text, which], back[:, span][text, which]
                    vectors = sum(model.tables[t][rows[word, t]] for t in range(rows.shape[1]))
                    np.add.at(filters.T, column + which, strength[:, None] * vectors)
                    touched.append(word)
                    moved.append(strength[:, None] * model.filters.T[column + which])
                    column += FILTERS
            word, moved = np.concatenate(touched), np.concatenate(moved)
            for t in range(rows.shape[1]):
                ids, place = np.unique(rows[word, t], return_inverse=True)
                total = np.zeros((len(ids), DIMENSIONS), dtype=np.float32)
                np.add.at(total, place, moved)
                step(0, (t, ids), total)
            step(1, slice(None), filters)
            step(2, slice(None), back.sum(0))
            step(3, slice(None), error @ best)
            step(4, slice(None), error.sum(keepdims=True))


def _thresholds(pieces: DataFrame, model: ToxicityModel) -> np.ndarray:
    """The threshold of each language, then of texts of no known language."""
    shared = pieces.sparkSession.sparkContext.broadcast(tuple(model))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = ToxicityModel(*shared.value)
        for documents in _decoded(batches):
            some = np.arange(3, len(documents.label), 4)
            logit = _pooled(net, *documents.words(some))[0] @ net.weights + net.offset
            columns = [documents.language[some].astype(np.int64), np.clip(logit, -30, 30).astype(np.float64), documents.label[some].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["language", "logit", "label"])

    rows = pieces.mapInArrow(judged, "language long, logit double, label long")
    # At most 60,001 levels of each language; the lowest and highest answers of a level keep the gaps between them exact.
    levels = rows.groupBy(F.round(F.col("logit") * 1000).alias("level"), "language").agg(
        F.min("logit").alias("low"), F.max("logit").alias("high"), F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    table = np.array(sorted(map(tuple, levels.select("low", "high", "toxic", "clean", "language").collect())), dtype=float).reshape(-1, 5)
    everywhere = _threshold(table, 0.0, weight=3)
    return np.array([_threshold(table[table[:, 4] == k], everywhere) for k in range(len(FUNCTION_WORDS) + 1)])


def _threshold(levels: np.ndarray, common: float, weight: int = 20) -> float:
    """The middle of the gap with the fewest errors, drawn towards ``common`` as if ``weight`` toxic and clean documents lay there.

    ``levels`` holds the lowest and highest answer of each level and the numbers of its toxic and clean documents.
    Errors are shares of the toxic and of the clean documents, so their mixture does not matter; clean documents are
    many, so their share counts three times.
    """
    low, high, toxic, clean = levels.T[:4]
    known = min(toxic.sum(), clean.sum())
    if not known:
        return common
    missed = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    accused = 1 - np.concatenate([[0], np.cumsum(clean)]) / clean.sum()
    cuts = np.concatenate([[low[0] - 1], (low[1:] + high[:-1]) / 2, [high[-1] + 1]])
    errors = missed + 3 * accused
    best = float(np.median(cuts[errors == errors.min()]))
    return (known * best + weight * common) / (known + weight)


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, 0 to 1; 0.5 or more means toxic.  Only the text itself is sent to Python."""
    shared = spark.sparkContext.broadcast(tuple(model))  # a few MB, whatever the tables hold

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net = ToxicityModel(*shared.value)
        for texts in batches:
            scores = [np.zeros(0)]
            for piece in in_pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
                words = hash_words(piece.column(0), PREFIXES)
                logit = _pooled(net, _buckets(words), words.offsets)[0] @ net.weights + net.offset
                scores.append(1 / (1 + np.exp(np.clip(net.thresholds[_languages(words)] - logit, -30, 30))))
            yield pa.array(np.concatenate(scores).astype(np.float64))

    scored.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scored, "double")(text)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every row; 0.5 or more means toxic."""
    return docs.select(id_column, toxicity_score(docs.sparkSession, model, F.col(text_column)).alias("score"))
