"""Column expressions that convert raw loan-extract text into typed values.

The extracts deliver every field as text.  These helpers turn that text into
numbers and dates with explicit patterns and ``try_*`` conversions, so a bad
value becomes NULL whether or not the session runs in ANSI mode, and nothing
is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dollar amount of each loan band: the range text of a band label and the middle of that range.
DEFAULT_BANDS: dict[str, float] = {
    "$5-10 million": 7500000.0,
    "$2-5 million": 3500000.0,
    "$1-2 million": 1500000.0,
    "$350,000-1 million": 675000.0,
    "$150,000-350,000": 250000.0,
}

# Lower and upper dollar bound of each band, keyed like DEFAULT_BANDS.
BAND_BOUNDS: dict[str, tuple[float, float]] = {
    "$5-10 million": (5000000.0, 10000000.0),
    "$2-5 million": (2000000.0, 5000000.0),
    "$1-2 million": (1000000.0, 2000000.0),
    "$350,000-1 million": (350000.0, 1000000.0),
    "$150,000-350,000": (150000.0, 350000.0),
}

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# A whole number: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_double(text: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def cast_int(text: Column | str) -> Column:
    """Trimmed text as an int when it is a signed run of digits within int range, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def band_range(label: Column | str) -> Column:
    """The range text of a band label (one lower-case letter, a space, the range); else NULL."""
    lab = _col(label)
    return F.when(lab.rlike(r"^[a-z] "), F.substring(lab, 3, 1 << 30))


def _band_lookup(values: Mapping[str, object]) -> Column:
    pairs: list[Column] = []
    for key, value in values.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def band_midpoint(label: Column | str, bands: Mapping[str, float] = DEFAULT_BANDS) -> Column:
    """Dollar amount of a loan-range label.

    A band label maps to the middle of its range whatever its letter; a plain
    number maps to itself; anything else, including NULL, maps to NULL.
    """
    lookup = _band_lookup({k: float(v) for k, v in bands.items()})
    return F.coalesce(F.try_element_at(lookup, band_range(label)), cast_double(label))


def loose_band_midpoint(label: Column | str, bands: Mapping[str, float] = DEFAULT_BANDS) -> Column:
    """``band_midpoint`` of a trimmed label whose letter may be upper-case or missing together with its space."""
    t = F.trim(_col(label))
    lookup = _band_lookup({k: float(v) for k, v in bands.items()})
    return F.coalesce(F.try_element_at(lookup, F.regexp_replace(t, r"^[A-Za-z] ", "")), cast_double(t))


def band_letter_index(label: Column | str, bands: Mapping[str, float] = DEFAULT_BANDS) -> Column:
    """Position (0-based) of the label's band in ``bands``; NULL when the label is no band."""
    lookup = _band_lookup({k: i for i, k in enumerate(bands)})
    return F.try_element_at(lookup, band_range(label))


def band_bound(label: Column | str, which: int) -> Column:
    """Lower (``which=0``) or upper (``which=1``) dollar bound of a band label; NULL otherwise."""
    lookup = _band_lookup({k: v[which] for k, v in BAND_BOUNDS.items()})
    return F.try_element_at(lookup, band_range(label))


def approval_date(text: Column | str) -> Column:
    """Approval date from ``M/d/yyyy`` (one- or two-digit month and day) or ``yyyy-MM-dd``.

    Text in neither form, impossible calendar dates and NULL give NULL.
    """
    t = _col(text)
    us = F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(t, "M/d/yyyy"))
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
    return F.coalesce(us, iso)


def normalize_state(text: Column | str) -> Column:
    """State code trimmed and upper-cased; NULL when NULL or empty after trimming."""
    t = F.upper(F.trim(_col(text)))
    return F.when(t != "", t)


def zip3(text: Column | str) -> Column:
    """First three digits of a five-digit postal code, alone or followed by '-' and more."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{5}(?:\z|-)"), F.substring(t, 1, 3))


def zip5(text: Column | str) -> Column:
    """Five-digit postal code, without what follows a '-'; one to four digits alone get leading zeros."""
    t = _col(text)
    whole = F.when(t.rlike(r"^[0-9]{5}(?:\z|-)"), F.substring(t, 1, 5))
    return F.coalesce(whole, F.when(t.rlike(r"^[0-9]{1,4}\z"), F.lpad(t, 5, "0")))


def naics_sector(text: Column | str) -> Column:
    """Two-digit industry sector of a six-digit NAICS code; NULL for any other text."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{6}\z"), F.substring(t, 1, 2))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))
