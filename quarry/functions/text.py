"""Text normalisation helpers that Spark has no built-in function for.

Each is an Arrow-batched pandas UDF around a few lines of standard-library
Python, meant to run on already-aggregated, distinct values rather than on
every raw row.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship these helpers to Python workers by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_RUN = re.compile(r"\s+")
_ESCAPE_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")


def city_key_text(value: str | None) -> str | None:
    """NFC form, trimmed, inner white space collapsed, upper-cased; None when nothing is left."""
    if value is None:
        return None
    text = _WHITESPACE_RUN.sub(" ", unicodedata.normalize("NFC", value).strip()).upper()
    return text or None


def _decode_escape_run(match: re.Match[str]) -> str:
    raw, text, at = match.group(0), "", 0
    data = unquote_to_bytes(raw)
    while True:
        try:
            return text + data[at:].decode("utf-8")
        except UnicodeDecodeError as error:
            # An escape is three characters long; only those of the bad bytes stay.
            bad, after = at + error.start, at + error.end
            text += data[at:bad].decode("utf-8") + raw[3 * bad : 3 * after]
            at = after


def decode_query_value(value: str | None) -> str | None:
    """Query-string value with '+' as space and UTF-8 percent escapes decoded.

    Escapes of bytes that are not valid UTF-8, and a '%' not followed by two
    hex digits, stay as written.
    """
    if value is None:
        return None
    return _ESCAPE_RUN.sub(_decode_escape_run, value.replace("+", " "))


@pandas_udf(StringType())
def _city_key_udf(values: pd.Series) -> pd.Series:
    return values.map(city_key_text, na_action="ignore")


@pandas_udf(StringType())
def _decode_query_udf(values: pd.Series) -> pd.Series:
    return values.map(decode_query_value, na_action="ignore")


# Marked non-deterministic so that Catalyst never copies a filter on their result below an
# aggregation or across a join: they are meant to run once per distinct value, where they are placed.
_city_key_placed = _city_key_udf.asNondeterministic()
_decode_query_placed = _decode_query_udf.asNondeterministic()


def city_key(city: Column | str) -> Column:
    """Spelling-insensitive city key (see ``city_key_text``)."""
    return _city_key_placed(F.col(city) if isinstance(city, str) else city)


def spelling_key(text: Column | str) -> Column:
    """The same key as ``city_key`` for any text, with plain ASCII text handled without Python.

    For use on raw rows: only texts with other characters reach the Python worker.
    """
    t = F.col(text) if isinstance(text, str) else text
    plain = F.octet_length(t) == F.char_length(t)
    key = F.upper(F.trim(F.regexp_replace(t, r"[\s\x1c-\x1f]+", " ")))
    return F.when(plain, F.nullif(key, F.lit(""))).otherwise(city_key(F.when(~plain, t)))


def decode_query(text: Column | str) -> Column:
    """Decoded query-string value (see ``decode_query_value``)."""
    return _decode_query_placed(F.col(text) if isinstance(text, str) else text)
