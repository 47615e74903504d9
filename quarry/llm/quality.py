"""Document quality by pairwise ranking.

A document's worth is a weighted sum of features of its whole text: how its
characters divide among letters, digits and each punctuation mark, and how
often words and phrases repeat.  The weights come from preference pairs of a
good and a bad document: by the Bradley-Terry model the good one wins with the
probability ``1 / (1 + exp(bad - good))``, and the logistic loss over all pairs
of labelled documents is lowered step by step.  Documents of nearly equal worth
lose nearly alike, so each step needs only their number and feature sums, which
Spark adds up.  The threshold is the worth that parts the good documents from
the bad ones best, and the score is a logistic curve that has ``cut`` there.

A null text counts as an empty one; empty texts get the score that their
features give.  Repeated rows get equal scores.  Texts are read to their end,
however long, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import stored
from quarry.llm.words import hash_shingles, hash_words, text_bytes

#: Classes of bytes: every ASCII punctuation mark by itself, then the groups below.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[_MARKS] = np.arange(1, len(_MARKS) + 1)
for _i, _group in enumerate((range(48, 58), range(65, 91), range(97, 123), (32,), (10,), range(128, 256)), len(_MARKS) + 1):
    _CLASS[list(_group)] = _i
_CLASSES = int(_CLASS.max()) + 1
_FEATURES = _CLASSES + 5
_NAMES = [f"x{i}" for i in range(_FEATURES)]


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float
    cut: float


def _repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of each text's hashes that occurred earlier in the text."""
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, owner))
    again = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1]))
    return np.bincount(owner[order], weights=again, minlength=len(counts))[: len(counts)] / np.maximum(counts, 1)


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text."""
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    seen = np.zeros((n, _CLASSES))
    at = 0
    while at < n:  # some texts at a time, to bound the memory
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (1 << 21), side="right")) - 1)
        owner = np.repeat(np.arange(upto - at), sizes[at:upto])
        cells = owner * _CLASSES + _CLASS[data[bounds[at] : bounds[upto]]]
        seen[at:upto] = np.bincount(cells, minlength=(upto - at) * _CLASSES).reshape(-1, _CLASSES)
        at = upto
    words = hash_words(texts)
    phrases = hash_shingles(words, 3)
    number = np.diff(words.offsets)
    twice = np.append(words.hashes[1:] == words.hashes[:-1], False)
    pairs = np.concatenate([[0], np.cumsum(twice)])
    return np.column_stack(
        [
            np.sqrt(seen / np.maximum(sizes, 1)[:, None]),
            np.log1p(number),
            np.log1p(sizes / np.maximum(number, 1)),
            _repeats(words.hashes, words.offsets),
            np.sqrt(_repeats(phrases.hashes, phrases.offsets)),
            np.sqrt((pairs[words.offsets[1:]] - pairs[words.offsets[:-1]]) / np.maximum(number, 1)),
        ]
    )


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For label 0 and label 1, the summed products of all features with each other, a leading 1 included."""
    total = np.zeros((2, _FEATURES + 1, _FEATURES + 1))
    for batch in batches:
        label, x = np.asarray(batch.column(0)), np.column_stack([np.ones(batch.num_rows), *map(np.asarray, batch.columns[1:])])
        for k in (0, 1):
            total[k] += x[label == k].T @ x[label == k]
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["products"])


def text_features(docs: DataFrame, *keep: str, text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, and the features of its text: a few hundred bytes, however long the text."""
    rows = docs.select(text_column, *keep)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, features(batch.column(0)).T)], [*keep, *_NAMES])

    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[1:]]
    return rows.mapInArrow(described, ", ".join([*kept, *[f"{name} double" for name in _NAMES]]))


def train_quality(labelled: DataFrame, cut: float = 0.3, steps: int = 12) -> QualityModel:
    """Fit on all documents ``(text, label)``; without both labels every document scores 0.5.

    In place of the text, rows may have the columns of ``text_features``.
    """
    rows = labelled if _NAMES[0] in labelled.columns else text_features(labelled, "label")
    rows = stored(rows.select("label", *_NAMES))
    shape = (2, _FEATURES + 1, _FEATURES + 1)
    products = sum((np.frombuffer(r[0]).reshape(shape) for r in rows.mapInArrow(_products, "products binary").collect()), np.zeros(shape))
    number = products[:, 0, 0]
    if not number.all():
        return QualityModel(np.zeros(_FEATURES), np.ones(_FEATURES), np.zeros(_FEATURES), 0.0, 0.5)
    mean = products.sum(0)[0, 1:] / number.sum()
    spread = np.sqrt(np.maximum(np.diag(products.sum(0))[1:] / number.sum() - mean**2, 0)) + 1e-3
    means = products[:, 0, 1:] / number[:, None]
    apart = (means[1] - means[0]) / spread
    within = sum(products[k, 1:, 1:] / number[k] - np.outer(means[k], means[k]) for k in (0, 1)) / np.outer(spread, spread)
    # The loss curves at most a quarter as much as the squares of the differences, so no step goes too far.
    curve = (within + np.outer(apart, apart)) / 4 + 1e-3 * np.eye(_FEATURES)
    w = np.linalg.solve(curve, apart / 2)
    for _ in range(steps):
        worth, count, sums = _levels(rows, mean, spread, w)
        lost = 1 / (1 + np.exp(np.clip(worth[1][:, None] - worth[0][None, :], -30, 30)))
        good = (lost @ count[0] / number[0]) @ ((sums[1] - count[1][:, None] * mean) / spread) / number[1]
        bad = (count[1] @ lost / number[1]) @ ((sums[0] - count[0][:, None] * mean) / spread) / number[0]
        w = w + np.linalg.solve(curve, good - bad - 1e-3 * w)
    worth, count, _ = _levels(rows, mean, spread, w)
    # The middle of all thresholds with the smallest shares of good documents below and bad ones above.
    levels = np.unique(np.concatenate(worth))
    below = [np.append(0, np.cumsum(count[k]))[np.searchsorted(worth[k], levels)] / number[k] for k in (0, 1)]
    wrong = below[1] + 1 - below[0]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    threshold = (levels[max(best[0] - 1, 0)] + levels[best[-1]]) / 2
    return QualityModel(mean, spread, w, float(threshold), cut)


def _worth(mean: np.ndarray, spread: np.ndarray, w: np.ndarray) -> Column:
    return sum((F.col(name) * float(v) for name, v in zip(_NAMES, w / spread, strict=True)), F.lit(-float(mean @ (w / spread))))


def _within_30(value: Column) -> Column:
    return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), value))


def _levels(rows: DataFrame, mean: np.ndarray, spread: np.ndarray, w: np.ndarray) -> tuple[list, list, list]:
    """For label 0 and label 1: the levels of worth, 32 to a unit, with their documents' number and feature sums."""
    level = F.round(_within_30(_worth(mean, spread, w)) * 32)
    found = rows.groupBy("label", level.alias("level")).agg(F.count("*"), *[F.sum(name) for name in _NAMES])
    table = np.array(sorted(tuple(r) for r in found.collect()), dtype=float)  # at most 1,921 levels of each label
    parts = [table[table[:, 0] == k] for k in (0, 1)]
    return [p[:, 1] / 32 for p in parts], [p[:, 2] for p in parts], [p[:, 3:] for p in parts]


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every row, the score from 0 to 1; rows may have the columns of ``text_features`` in place of the text."""
    rows = docs if _NAMES[0] in docs.columns else text_features(docs, id_column, text_column=text_column)
    below = _within_30(F.lit(model.threshold) - _worth(model.mean, model.spread, model.weights))
    return rows.select(id_column, (1 / (1 + F.exp(below - float(np.log(model.cut / (1 - model.cut)))))).alias("score"))
