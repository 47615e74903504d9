"""Column expressions that pull fields out of raw web-server access-log lines.

Every function takes and returns a ``Column`` built from JVM-side Spark
functions only, so the whole line parser stays inside whole-stage code
generation.  Absent fields come back as the empty string, matching how the
log table stores them, unless the docstring says NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time text of a log line: dd/MMM/yyyy:HH:mm:ss, a space, a sign and four offset digits.
DATE_PATTERN = r"(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})"
# Parse format for DATE_PATTERN; the offset letter turns local time into an instant.
DATE_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_ip(line: Column | str = "value") -> Column:
    """Client address: the text before the first space (the whole line if none)."""
    return F.substring_index(_col(line), " ", 1)


def log_date(line: Column | str = "value") -> Column:
    """The first ``dd/MMM/yyyy:HH:mm:ss ±hhmm`` text of the line, without brackets; '' if none."""
    return F.regexp_extract(_col(line), DATE_PATTERN, 1)


def log_url(line: Column | str = "value") -> Column:
    """The seventh token of the line split on single spaces; '' when there are fewer.

    Doubled spaces produce empty tokens, so a line with a doubled space after
    the client shifts every later field by one.  The split stops after the
    eighth piece, so a long query string is not cut into tokens.
    """
    return F.coalesce(F.get(F.split(_col(line), " ", 8), 6), F.lit(""))


def url_path(url: Column | str) -> Column:
    """The request target up to its first '?' or '#'."""
    return F.regexp_extract(_col(url), r"^([^?#]*)", 1)


def log_product_raw(url: Column | str) -> Column:
    """Product name as written in the target: after the first '/product/', up to '/', '?', '#'."""
    before_query = F.substring_index(_col(url), "?", 1)
    return F.regexp_extract(before_query, r"/product/([^/?#]*)", 1)


def decode_spaces(text: Column | str) -> Column:
    """Turn every '%20' into a space; '+' and all other escapes stay as written."""
    return F.replace(_col(text), F.lit("%20"), F.lit(" "))


def log_product(url: Column | str) -> Column:
    """Decoded product name of a request target; '' when it names no product."""
    return decode_spaces(log_product_raw(url))


def product_rest(url: Column | str) -> Column:
    """Text of the path after '/product/<name>'; NULL when the path names no product.

    '' marks a product view and '/add_to_cart' an add-to-cart request.
    """
    path = url_path(url)
    return F.when(
        log_product_raw(url) != "",
        F.regexp_extract(path, r"(?s)/product/[^/#]*(.*)", 1),
    )


def search_query(url: Column | str) -> Column:
    """The first ``q`` parameter of a search request, as written; NULL for other requests."""
    query = F.regexp_extract(_col(url), r"^[^?]*\?([^#]*)", 1)
    searches = (F.substring_index(_col(url), "?", 1) == "/search") & query.rlike(r"(?:^|&)q=")
    return F.when(searches, F.regexp_extract(query, r"(?:^|&)q=([^&]*)", 1))


def event_time(date_text: Column | str) -> Column:
    """UTC instant of a log time text; NULL for '' or text that is no real time."""
    return F.try_to_timestamp(_col(date_text), F.lit(DATE_FORMAT))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_trunc(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding the instant."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def _request_parts(line: Column | str) -> Column:
    # [text before the first quote, the quoted request, everything after its closing quote];
    # fewer than three pieces when the line has fewer than two quotes.
    return F.split(_col(line), '"', 3)


def request_text(line: Column | str = "value") -> Column:
    """Text between the first '"' and the next one; NULL for lines with fewer than two."""
    parts = _request_parts(line)
    return F.when(F.size(parts) >= 3, F.get(parts, 1))


def request_method(line: Column | str = "value") -> Column:
    """The request up to its first space, case as written; NULL without a quoted request."""
    return F.substring_index(request_text(line), " ", 1)


def _after_request(line: Column | str) -> Column:
    return F.get(_request_parts(line), 2)


def log_status(line: Column | str = "value") -> Column:
    """The three-digit status after the quoted request and a space; NULL otherwise."""
    token = F.regexp_extract(_after_request(line), r"^ ([^ ]*)", 1)
    return F.when(token.rlike(r"^[0-9]{3}\z"), token)


def log_bytes(line: Column | str = "value") -> Column:
    """Bytes sent: the token after the status when all ASCII digits, else 0."""
    token = F.regexp_extract(_after_request(line), r"^ [^ ]* ([^ ]*)", 1)
    return F.coalesce(
        F.when(token.rlike(r"^[0-9]+\z"), token.try_cast("bigint")), F.lit(0).cast("bigint")
    )


def quoted_field(line: Column | str, index: int) -> Column:
    """Text between quote number ``2*index-1`` and ``2*index``, for lines with six or more quotes.

    ``index`` 2 is the referrer and 3 the user agent of a combined-format line.
    """
    parts = F.split(_col(line), '"', 7)
    return F.when(F.size(parts) >= 7, F.get(parts, 2 * index - 1))


def log_referrer(line: Column | str = "value") -> Column:
    """The referrer of a combined-format line; NULL for lines with fewer than six quotes."""
    return quoted_field(line, 2)


def log_agent(line: Column | str = "value") -> Column:
    """The user agent of a combined-format line; NULL for lines with fewer than six quotes."""
    return quoted_field(line, 3)


def referrer_host(referrer: Column | str) -> Column:
    """Lower-cased host of a referrer URL; NULL for '-', no '://' or an empty host."""
    ref = _col(referrer)
    host = F.lower(F.regexp_extract(ref, r"://([^/:?#]*)", 1))
    return F.when(F.instr(ref, "://") > 0, F.when(host != "", host))


def referrer_path(referrer: Column | str) -> Column:
    """Path of a referrer URL: after the host up to '?', '#' or end; '/' when empty."""
    path = F.regexp_extract(_col(referrer), r"://[^/:?#]*([^?#]*)", 1)
    return F.when(path == "", F.lit("/")).otherwise(path)


# A well-formed line: client, ident and user, a bracketed time, a quoted request with an
# upper-case method and an HTTP protocol, a status, a size, and optionally referrer and agent.
WELL_FORMED_PATTERN = (
    r'^[^ ]+ [^ ]+ [^ ]+ \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] '
    r'"[A-Z]+ [^ "]+ HTTP/[^ "]*" \d{3} (?:\d+|-)(?: "[^"]*" "[^"]*")?\z'
)


def is_well_formed(line: Column | str = "value") -> Column:
    """True when the whole line follows the common or combined log format."""
    return F.coalesce(_col(line).rlike(WELL_FORMED_PATTERN), F.lit(False))
