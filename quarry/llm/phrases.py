"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed the way the LZ78 compressor does it: each phrase is the
shortest run of characters that is not yet in the text's dictionary.  Texts
that would compress well together share many phrases.  The fingerprint keeps
the phrases with the smallest hashes, and the likeness of two fingerprints
estimates the share of phrases that the two texts have in common (Raff and
Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard
distance", 2017).

Equal texts have equal fingerprints.  A null text counts as an empty one, whose
fingerprint is empty; two empty fingerprints have likeness 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quarry.llm.words import hash_strings

SIZE = 64
HASHED_AT_ONCE = 1 << 15


def parse_phrases(text: str) -> set[str]:
    """The dictionary of ``text`` once it is parsed; what is left at the end counts as a phrase."""
    seen: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    if phrase:
        seen.add(phrase)
    return seen


def smallest_hashes(texts: Iterable[str | None], size: int = SIZE) -> Iterator[np.ndarray]:
    """For each text the ``size`` smallest 32-bit phrase hashes in order, fewer for short texts.

    The phrases of many texts are hashed at a time, as most texts have few.
    """
    phrases: list[str] = []
    ends = [0]

    def smallest() -> Iterator[np.ndarray]:
        hashes = np.zeros(0, dtype=np.int64)
        if phrases:
            hashes = (hash_strings(pa.array(phrases, pa.large_string())) >> np.uint64(32)).astype(np.int64)
        for begin, end in pairwise(ends):
            own = hashes[begin:end]
            if len(own) > 4 * size:
                own = np.partition(own, 2 * size)[: 2 * size]
            yield np.unique(own)[:size]

    for text in texts:
        phrases.extend(parse_phrases(text or ""))
        ends.append(len(phrases))
        if len(phrases) >= HASHED_AT_ONCE:
            yield from smallest()
            phrases, ends = [], [0]
    yield from smallest()


@F.pandas_udf(ArrayType(LongType()))
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text column."""
    for texts in batches:
        yield pd.Series(list(smallest_hashes(texts)), dtype=object)


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """How alike two fingerprints are, 0 to 1; exact for texts with at most ``size`` phrases between them."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    both = F.array_intersect(F.array_intersect(union, a), b)
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(F.size(both) / F.size(union))


def as_text(print_: Column) -> Column:
    """A fingerprint as one string: its hashes as decimal numbers with blanks between."""
    return F.array_join(print_.cast("array<string>"), " ")
