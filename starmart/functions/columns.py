"""Column expressions used to clean and derive order fields.

Every function returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation; no Python UDF is involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import MISSING_TOKENS, NOT_DEFINED, NOT_INFORMED

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
HEX32 = r"^[0-9a-f]{32}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _sql_list(values: Iterable[str]) -> str:
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


_TOKEN_LIST = _sql_list(MISSING_TOKENS)


def null_tokens(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens exactly.

    Given a column name, the test is built as one SQL expression, which is
    much cheaper to construct than one literal column per token."""
    if isinstance(col, str):
        listed = _TOKEN_LIST if tokens is MISSING_TOKENS else _sql_list(tokens)
        name = "`" + col.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(~col.isin(*tokens), col)


def fill_label(col: Column | str, label: str = NOT_INFORMED) -> Column:
    """Replace NULL by a label ('Not informed', 'Not defined')."""
    return F.coalesce(_c(col), F.lit(label))


def category_label(col: Column | str) -> Column:
    """Product category with missing tokens and NULL as 'Not informed'."""
    return fill_label(null_tokens(col), NOT_INFORMED)


def score_number(col: Column | str) -> Column:
    """A score stored as text ('4', '4.0', 'nan') read as a number truncated
    toward zero; NULL for NULL, missing tokens and text that is no number."""
    return null_tokens(col).try_cast("decimal(38,10)").try_cast("int")


def fill_sentinel(col: Column | str, value: int = -1) -> Column:
    """Replace NULL by a sentinel integer (-1 for score and installments)."""
    return F.coalesce(_c(col), F.lit(value))


def parse_timestamp(col: Column | str) -> Column:
    """Wall-clock 'YYYY-MM-DD HH:MM:SS' text as TIMESTAMP_NTZ; NULL when the
    text is NULL or not a valid time in exactly that form."""
    c = _c(col)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_timestamp_strict(col: Column | str, what: str = "timestamp") -> Column:
    """As ``parse_timestamp`` but raises on non-NULL text that does not parse,
    naming the value."""
    c = _c(col)
    parsed = parse_timestamp(c)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c)).cast("timestamp_ntz")) \
        .otherwise(parsed)


def time_of_day(ts: Column | str) -> Column:
    """'HH:mm:ss' of a TIMESTAMP_NTZ, taken from its text form so no time
    zone can shift it."""
    return F.substring(_c(ts).cast("string"), 12, 8)


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday ('Monday'), formatted from the date part."""
    return F.date_format(F.to_date(_c(ts)), "EEEE")


def month_name(ts: Column | str) -> Column:
    """Full English month ('October'), formatted from the date part."""
    return F.date_format(F.to_date(_c(ts)), "MMMM")


def canonical_uuid(col: Column | str) -> Column:
    """Canonical lowercase 8-4-4-4-12 UUID text, or NULL when the value is not
    32 hex digits after removing an optional 'urn:uuid:' prefix (any case),
    surrounding braces and all hyphens."""
    c = _c(col)
    stripped = F.regexp_replace(c, r"(?i)^urn:uuid:", "")
    stripped = F.regexp_replace(stripped, r"^\{(.*)\}$", "$1")
    hexes = F.lower(F.regexp_replace(stripped, "-", ""))
    return F.when(hexes.rlike(HEX32), hyphenate(hexes))


def hyphenate(hex32: Column) -> Column:
    """Insert hyphens into 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))


def packed_id(text: Column | str) -> Column:
    """Any text as bytes, one to one, in which UUIDs take 16 bytes, and 32 hex digits
    17: ids are random, so compression does not make them smaller.  NULL stays NULL."""
    c = _c(text)
    return F.when(c.rlike(r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"), F.unhex(F.replace(c, F.lit("-"), F.lit("")))) \
        .when(c.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(F.concat(c, F.lit("00")))) \
        .otherwise(F.concat(F.unhex(F.lit("00" * 18)), c.cast("binary")))


def packed_uuid(canonical: Column | str) -> Column:
    """``packed_id`` of what is canonical UUID text or NULL, without looking at it."""
    return F.unhex(F.replace(_c(canonical), F.lit("-"), F.lit("")))


def unpacked_id(packed: Column | str) -> Column:
    """The text that ``packed_id`` made bytes of."""
    b = _c(packed)
    return F.when(F.length(b) == 16, hyphenate(F.lower(F.hex(b)))) \
        .when(F.length(b) == 17, F.substring(F.lower(F.hex(b)), 1, 32)) \
        .otherwise(F.substring(b, F.lit(19), F.length(b)).cast("string"))


def packed(df: DataFrame, *ids: str) -> DataFrame:
    """``df`` with the named ids packed, for rows that are about to be moved."""
    return df.withColumns({c: packed_id(c) for c in ids})


def unpacked(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: unpacked_id(c) for c in ids})


def canonical_uuid_strict(col: Column | str, what: str) -> Column:
    """``canonical_uuid`` that raises on a non-NULL malformed id, naming it."""
    c = _c(col)
    canon = canonical_uuid(c)
    return F.when(c.isNotNull() & canon.isNull(),
                  F.raise_error(F.concat(F.lit(f"malformed {what}: "), c)).cast("string")) \
        .otherwise(canon)


def surrogate_key(table: str, natural: Column | str) -> Column:
    """Deterministic UUID-shaped key for a dimension member: the MD5 of the
    table name and the natural value, so task retries, reruns and separate
    runs agree.  A NULL natural value gets its own key."""
    c = _c(natural).cast("string")
    text = F.concat(F.lit(table + "|"),
                    F.coalesce(F.concat(F.lit("v:"), c), F.lit("null")))
    return hyphenate(F.md5(text))


def order_value(n_items: Column | str, price: Column | str, freight: Column | str) -> Column:
    """Derived order value: highest item number × (first line's price +
    freight).  It is neither the amount paid nor the sum of the lines: lines
    of 22 and 11 give 44.  NULL when any part is NULL; kept exact in decimal."""
    return _c(n_items).cast("decimal(10,0)") * (_c(price) + _c(freight))


def payment_label(types: Column | str) -> Column:
    """Aggregate: distinct non-NULL payment types sorted by code point and
    joined with ', '; NULL when there is none (filled with 'Not defined' by
    ``fill_label``)."""
    joined = F.array_join(F.array_sort(F.collect_set(_c(types))), ", ")
    return F.nullif(joined, F.lit(""))


def payment_method(label: Column | str) -> Column:
    return fill_label(label, NOT_DEFINED)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Microseconds between two wall-clock TIMESTAMP_NTZ values, computed
    without any time zone (a clock change never adds or removes an hour)."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days between two TIMESTAMP_NTZ values."""
    return micros_between(later, earlier) / F.lit(86_400_000_000.0)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours between two TIMESTAMP_NTZ values."""
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)
