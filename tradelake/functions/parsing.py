"""Column expressions that read the raw text fields of the documents.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# An integer millisecond count inside an extended-JSON ``$numberLong``.
MILLIS_PATTERN = r"^\s*[+-]?\d+\s*$"

# The ISO form of an extended-JSON ``$date``: y-m-dTh:m:s.F with a 1-6 digit
# fraction and a literal Z; offsets, missing fractions and longer fractions are
# not accepted.
ISO_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}Z$"

# Both valid forms as they are usually written, with the ISO text before its Z or the milliseconds in a group.
# Milliseconds of at most 13 digits need no check of their range.
USUAL_ISO = r'^\{[ \t]*"\$date"[ \t]*:[ \t]*"(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6})Z"[ \t]*\}\z'
USUAL_MILLIS = r'^\{[ \t]*"\$date"[ \t]*:[ \t]*\{[ \t]*"\$numberLong"[ \t]*:[ \t]*"([+-]?\d{1,13})"[ \t]*\}[ \t]*\}\z'

# Milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999



def _epoch() -> Column:
    # A typed literal: a Python datetime would pass through the session time zone.
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number(text) -> Column:
    """The double value of a decimal number text; NULL for empty or other text."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), F.trim(t).try_cast("double"))


def extended_json_timestamp(raw) -> Column:
    """Parse extended-JSON date text to a UTC ``timestamp_ntz``; NULL when invalid.

    Valid forms are ``{"$date": {"$numberLong": <ms>}}`` with the milliseconds in
    years 1-9999, and ``{"$date": "<ISO with 1-6 digit fraction>Z"}`` naming a
    real calendar day. Both are read as UTC. Patterns read both forms as they are
    usually written. Only other texts go through the much slower JSON parser, in a
    function of their own, since Spark might otherwise parse parts of every text.
    """
    # Each pattern stands once, since Spark would match it again wherever it is repeated.
    iso, millis = F.regexp_extract(raw, USUAL_ISO, 1), F.regexp_extract(raw, USUAL_MILLIS, 1)
    parsed = F.get(F.transform(F.array(raw), _parsed_timestamp), F.lit(0))
    from_millis = F.timestamp_add("MILLISECOND", millis.try_cast("bigint"), _epoch())
    return F.coalesce(iso.try_cast("timestamp_ntz"), from_millis, parsed)


def _from_millis(millis: Column) -> Column:
    return F.when(millis.between(MIN_MILLIS, MAX_MILLIS), F.timestamp_add("MILLISECOND", millis, _epoch()))


def _parsed_timestamp(r: Column) -> Column:
    date_value = F.get_json_object(r, "$['$date']")
    millis_text = F.get_json_object(r, "$['$date']['$numberLong']")
    from_millis = _from_millis(F.when(millis_text.rlike(MILLIS_PATTERN), F.trim(millis_text).try_cast("bigint")))
    iso = F.when(
        millis_text.isNull() & date_value.rlike(ISO_PATTERN),
        F.substring(date_value, 1, F.length(date_value) - 1).try_cast("timestamp_ntz"),
    )
    return F.coalesce(from_millis, iso)


def json_limit(raw) -> Column:
    """The credit limit from its raw JSON text.

    An absent field (NULL text) defaults to 0, the JSON literal ``null`` stays
    NULL, a number or a quoted string holding a number gives its value, and
    anything else is NULL.
    """
    r = _col(raw)
    trimmed = F.trim(r)
    quoted = F.regexp_extract(trimmed, r'^"(.*)"$', 1)
    return (
        F.when(r.isNull(), F.lit(0.0))
        .when(trimmed == "null", F.lit(None).cast("double"))
        .when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
        .when(
            trimmed.startswith('"') & quoted.rlike(NUMBER_PATTERN),
            F.trim(quoted).try_cast("double"),
        )
    )


def date_key(ts) -> Column:
    """yyyyMMdd integer key of a timestamp or date."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")
