"""Column expressions shared by the metric operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen. None of the helpers depends on the session time zone: instants are built
from epoch microseconds and UTC days are computed from ``unix_micros``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


# --------------------------------------------------------------------------- instants

def to_instant(value) -> _dt.datetime:
    """Parse an ``as_of`` value (text, date or datetime) as a UTC datetime."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc)
    text = str(value).strip().replace("T", " ").rstrip("Z")
    parsed = _dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=_dt.timezone.utc)


def to_date(value) -> _dt.date:
    """A ``date`` from text, a date or a datetime (its UTC date)."""
    if isinstance(value, _dt.datetime):
        return to_instant(value).date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip()[:10])


def epoch_micros(value) -> int:
    delta = to_instant(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_lit(value) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def date_lit(value) -> Column:
    return F.lit(to_date(value))


def utc_today(as_of) -> _dt.date:
    return to_instant(as_of).date()


def day_start(as_of) -> _dt.datetime:
    """Midnight UTC of the day containing ``as_of``."""
    d = utc_today(as_of)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def week_monday(d: _dt.date) -> _dt.date:
    return d - _dt.timedelta(days=d.weekday())


# --------------------------------------------------------------------------- day keys

def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def monday_of(d: Column | str) -> Column:
    """The Monday of the Monday-to-Sunday week containing date ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_sub(c, (F.dayofweek(c) + F.lit(5)) % F.lit(7))


def sunday_on_or_before(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


# --------------------------------------------------------------------------- ratios

def _idiv(n: Column, m: Column) -> Column:
    """Exact integer division of non-negative longs (below 2**53)."""
    return ((n - n % m) / m).cast("long")


def ratio(a, b, places: int) -> Column:
    """``a / b`` rounded half away from zero to ``places`` decimals, NULL when ``b`` is 0.

    Computed in integers as ``(2 * 10^d * |a| + b) div (2 * b)`` with the sign of
    ``a`` restored, so ties are decided exactly instead of on a binary double.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    a = a.cast("long")
    b = b.cast("long")
    scale = 10 ** places
    num = F.lit(2 * scale) * F.abs(a) + b
    den = F.lit(2) * b
    q = _idiv(num, den)
    signed = F.when(a < 0, -q).otherwise(q)
    return F.when(b > 0, signed.cast("double") / F.lit(float(scale))).cast("double")


def pct(a, b, places: int) -> Column:
    """``100 * a / b`` rounded half away from zero; NULL when ``b`` is 0."""
    a = F.col(a) if isinstance(a, str) else a
    return ratio(a.cast("long") * F.lit(100), b, places)


def round_decimal(text: Column, places: int) -> Column:
    """Read text as an exact decimal and round half away from zero.

    NaN, infinities and anything unparsable give NULL.
    """
    return F.round(text.try_cast(T.DecimalType(38, 18)), places)


# --------------------------------------------------------------------------- JSON

def json_field(col: Column | str, key: str) -> Column:
    """Text of a top-level key of a JSON object column.

    NULL when the text is NULL, is not a complete JSON object, lacks the key or
    holds JSON null there. Escaped and raw characters decode alike.
    """
    return json_fields(col, [key]).getField(key)


def json_fields(col: Column | str, keys: list[str]) -> Column:
    """Struct of several top-level text fields parsed in one pass; NULL unless the text is one JSON object.

    The text is read as the only element of an array, so that anything after the object
    makes it invalid, as single quotes and NaN do.
    """
    c = F.col(col) if isinstance(col, str) else col
    schema = T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in keys]))
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), schema,
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def provider_of(raw: Column | str) -> Column:
    """Sign-in provider stored in an identity's metadata, NULL when there is none."""
    return json_field(raw, "provider")


def iso_text(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and ``Z`` for a timestamp column."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    within = micros - F.floor(micros / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    h = F.floor(within / F.lit(MICROS_PER_HOUR))
    m = F.floor((within % F.lit(MICROS_PER_HOUR)) / F.lit(60_000_000))
    s = F.floor((within % F.lit(60_000_000)) / F.lit(1_000_000))
    ms = F.floor((within % F.lit(1_000_000)) / F.lit(1000))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
                    F.lpad(h.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(m.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(s.cast("string"), 2, "0"), F.lit("."),
                    F.lpad(ms.cast("string"), 3, "0"), F.lit("Z"))


def iso_instant(value) -> str:
    t = to_instant(value).astimezone(_dt.timezone.utc)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"
