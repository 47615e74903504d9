"""Words and word shingles of whole Arrow text columns as numpy hashes.

Used inside Spark tasks: an Arrow column of texts goes in, flat arrays with
one 64-bit hash per word come out, without a Python loop over words.  A word
is a run of ASCII letters and digits and of non-ASCII characters, compared in
lower case.  Hashes depend on the text alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashing takes some twenty times as much memory as a block has text.
BLOCK_BYTES = 1 << 18
_LONGEST_RUN = 1 << 26

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[ord("0") : ord("9") + 1] = True
_IN_WORD[ord("A") : ord("Z") + 1] = True
_IN_WORD[ord("a") : ord("z") + 1] = True
_IN_WORD[128:] = True

_PLACES = 1024
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_PLACES, 0x9E3779B97F4A7C15, dtype=np.uint64))


class Words(NamedTuple):
    """Flat word hashes; text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    prefixes: tuple[np.ndarray, ...] = ()


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def in_pieces(batches: Iterable[pa.RecordBatch], column: str | int, max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, dealt so that a piece has ``max_bytes`` of text in ``column`` or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts and ends; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, prefixes: tuple[int, ...] = (), longest: int = _PLACES) -> Words:
    """Hash every word of every text; also the first ``n`` bytes of each word for ``n`` in ``prefixes``.

    A run longer than ``longest`` bytes counts as several words.  The bytes are
    taken in blocks cut between words, so memory stays near the size of the
    texts however long a single text is.
    """
    data, bounds = text_bytes(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[bounds[:-1]] = True
    hashes, firsts, short = [], [], [[] for _ in prefixes]
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and _IN_WORD[data[end]] and _IN_WORD[data[end - 1]] and not starts_text[end] and end - at < _LONGEST_RUN:
            end += 1
        block = data[at:end]
        inside = _IN_WORD[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | starts_text[at + 1 : end]
        where = np.flatnonzero(first)
        if len(where):
            letters = block[inside]
            runs = np.flatnonzero(first[inside])
            place = np.arange(len(letters)) - np.repeat(runs, np.diff(np.append(runs, len(letters))))
            if longest < _PLACES or place.max() >= _PLACES:
                cut = place % longest == 0
                runs = np.flatnonzero(cut)
                where = np.flatnonzero(inside)[runs]
                place %= longest
            value = _POWERS[place] * (letters.astype(np.uint64) + np.uint64(1))
            hashes.append(mixed(np.add.reduceat(value, runs)))
            for n, out in zip(prefixes, short, strict=True):
                out.append(mixed(np.add.reduceat(np.where(place < n, value, np.uint64(0)), runs) + np.uint64(n)))
            firsts.append(where + at)
        at = end
    if not hashes:
        none = np.zeros(0, dtype=np.uint64)
        return Words(none, np.zeros(len(bounds), dtype=np.int64), tuple(none for _ in prefixes))
    return Words(
        np.concatenate(hashes),
        np.searchsorted(np.concatenate(firsts), bounds, side="left"),
        tuple(np.concatenate(x) for x in short),
    )


def hash_shingles(words: Words, size: int = 5) -> Words:
    """Hash every run of ``size`` consecutive words; a text with fewer words gives one shingle of all of them."""
    h, offsets = words.hashes, words.offsets
    counts = np.diff(offsets)
    odd = np.uint64(0xC2B2AE3D27D4EB4F)
    rolled = np.zeros(len(h), dtype=np.uint64)
    for k in range(min(size, len(h))):
        rolled[: len(h) - k] = rolled[: len(h) - k] * odd + h[k:]
    number = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(number)])
    pick = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], number)
    out = rolled[pick]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(0)
        with np.errstate(over="ignore"):
            for x in h[offsets[i] : offsets[i + 1]]:
                value = value * odd + x
        out[ends[i]] = value + np.uint64(counts[i])
    return Words(mixed(out), ends)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """One hash per non-empty string."""
    data, bounds = text_bytes(texts)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    return mixed(np.add.reduceat(_POWERS[place % _PLACES] * (data.astype(np.uint64) + np.uint64(1)), bounds[:-1]))
