"""Scalar column functions: field cleaning, parsing, bounds, bands and text formats.

Every function takes and returns ``Column`` objects so that Catalyst can fold
them into whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading decimal number of a text field, as a lenient number reader takes it:
# optional sign, digits with an optional fraction (or a bare fraction) and an
# optional exponent. "28.5C" reads as 28.5; "hot", "n/a" and "NaN" read as nothing.
MEASURE_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

# The four datetime styles found in exports and uploads.
_STYLE_PLAIN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_STYLE_ZONED = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})$"
_STYLE_SLASHED = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"

# Temperature bands, strictly above each lower bound, hottest first.
TEMPERATURE_BANDS = [(35.0, "Hot"), (30.0, "Warm"), (25.0, "Mild"), (20.0, "Cool")]
TEMPERATURE_BAND_ELSE = "Cold"
# Rainfall bands in mm, strictly above each lower bound, wettest first.
RAINFALL_BANDS = [(20.0, "Heavy"), (10.0, "Moderate"), (5.0, "Light"), (1.0, "Very Light")]
RAINFALL_BAND_ELSE = "None"
# Confidence badges on the whole percent: at least 90 High, at least 75 Medium.
CONFIDENCE_BADGES = [(90, "High"), (75, "Medium")]
CONFIDENCE_BADGE_ELSE = "Low"
CONFIDENCE_BADGE_MISSING = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Whitespace removed around a field by ``clean_field``.
_WHITESPACE = " \t\n\r\f\u000b"


def clean_field(c: Column | str) -> Column:
    """Remove every double quote, then trim surrounding whitespace (literal, no regex)."""
    return F.btrim(F.replace(_col(c), F.lit('"'), F.lit("")), F.lit(_WHITESPACE))


def parse_measure(c: Column | str) -> Column:
    """The leading decimal number of a text field as a double, else null."""
    head = F.regexp_extract(_col(c), MEASURE_PATTERN, 1)
    return F.when(head != "", head.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_datetime(c: Column | str, offsets: str = "utc") -> Column:
    """Parse one of four datetime styles to ``timestamp_ntz``; anything else is null.

    Styles: ``2026-03-05 06:00:00``, ``2026-03-05T06:00:00Z``,
    ``2026-03-05T06:00:00+08:00`` and ``03/05/2026 06:00`` (month first).
    The style is checked with an anchored pattern, then the wall time goes
    through ``try_cast`` to ``timestamp_ntz``, which rejects impossible
    calendar values. ``offsets='utc'`` shifts zoned stamps to UTC wall time;
    ``offsets='keep'`` drops the suffix and keeps the written wall time. The
    result does not depend on the session time zone.
    """
    if offsets not in ("utc", "keep"):
        raise ValueError("offsets must be 'utc' or 'keep'")
    s = _col(c)
    plain = s.try_cast("timestamp_ntz")
    zoned_wall = F.substring(s, 1, 19).try_cast("timestamp_ntz")
    suffix = F.substring(s, 20, 6)
    offset_minutes = F.when(suffix == "Z", F.lit(0)).otherwise(
        F.when(F.substring(suffix, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(suffix, 2, 2).cast("int") * 60 + F.substring(suffix, 5, 2).cast("int"))
    )
    zoned = F.timestamp_add("MINUTE", -offset_minutes, zoned_wall) if offsets == "utc" else zoned_wall
    slashed = F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 1, 2), F.lit("-"),
                       F.substring(s, 4, 2), F.lit(" "), F.substring(s, 12, 5), F.lit(":00")).try_cast("timestamp_ntz")
    return (
        F.when(s.rlike(_STYLE_PLAIN), plain)
        .when(s.rlike(_STYLE_ZONED), zoned)
        .when(s.rlike(_STYLE_SLASHED), slashed)
    )


def default_missing(value: Column | str, text: Column | str | None = None, mode: str = "zero") -> Column:
    """Missing-value policy for a parsed measure.

    ``mode='zero'``: an empty source field (``text == ''``) becomes 0.
    ``mode='null'``: a stored 0 means "was empty" and becomes null.
    """
    v = _col(value)
    if mode == "zero":
        if text is None:
            return F.coalesce(v, F.lit(0.0))
        return F.when(_col(text) == "", F.lit(0.0)).otherwise(v)
    if mode == "null":
        return F.when(v != 0, v)
    raise ValueError("mode must be 'zero' or 'null'")


def clamp(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value to [lo, hi]; null stays null (``least``/``greatest`` skip nulls)."""
    c = _col(c)
    out = c
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    return F.when(c.isNotNull(), out)


def _band(c: Column, bands: list[tuple[float, str]], otherwise: str) -> Column:
    expr = None
    for bound, label in bands:
        expr = (F.when(c > F.lit(bound), F.lit(label)) if expr is None
                else expr.when(c > F.lit(bound), F.lit(label)))
    return expr.otherwise(F.lit(otherwise))


def temperature_band(c: Column | str) -> Column:
    """Hot, Warm, Mild, Cool or Cold, by strict lower bounds 35, 30, 25 and 20 °C."""
    return _band(_col(c), TEMPERATURE_BANDS, TEMPERATURE_BAND_ELSE)


def rainfall_band(c: Column | str) -> Column:
    """Heavy, Moderate, Light, Very Light or None, by strict lower bounds 20, 10, 5 and 1 mm."""
    return _band(_col(c), RAINFALL_BANDS, RAINFALL_BAND_ELSE)


def confidence_badge(c: Column | str) -> Column:
    """N/A for null or 0; otherwise the percent rounded half up, then High, Medium or Low."""
    c = _col(c)
    pct = F.floor(c * 100 + F.lit(0.5))
    expr = F.when(c.isNull() | (c == 0), F.lit(CONFIDENCE_BADGE_MISSING))
    for bound, label in CONFIDENCE_BADGES:
        expr = expr.when(pct >= bound, F.lit(label))
    return expr.otherwise(F.lit(CONFIDENCE_BADGE_ELSE))


def format_fixed(c: Column | str, decimals: int = 1) -> Column:
    """Fixed-point text rounded on the exact binary value, ties away from zero.

    ``format_string`` rounds the shortest decimal text half up, which is wrong
    for values such as 1.45 (binary 1.4499...). ``format_number`` rounds the
    exact binary value half-even, which is wrong only on exact binary ties.
    A tie ``m / (2 * 10**decimals)`` is exact in binary only when it is a
    multiple of ``2**-(decimals + 1)``; multiplying by that power of two is
    exact, so those values go to ``format_string``.
    """
    c = _col(c)
    scaled = c * F.lit(float(2 ** (decimals + 1)))
    exact_tie = scaled == F.floor(scaled)
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(exact_tie, F.format_string(f"%.{decimals}f", c))
            .otherwise(F.call_function("format_number", c, F.lit(pattern))))


def with_unit(c: Column | str, unit: str, decimals: int = 1) -> Column:
    """Fixed-point text followed by a unit such as ``°C``, ``mm`` or ``%``."""
    return F.concat(format_fixed(c, decimals), F.lit(unit))


def format_date_iso(c: Column | str) -> Column:
    """``2026-05-01``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def format_date_long(c: Column | str) -> Column:
    """``May 1, 2026``: English short month, unpadded day, comma, year."""
    return F.date_format(_col(c), "MMM d, yyyy")


def report_slug(c: Column | str) -> Column:
    """``report_`` + the name lower-cased with each space replaced by ``_``."""
    return F.concat(F.lit("report_"), F.replace(F.lower(_col(c)), F.lit(" "), F.lit("_")))


def seasonal_term(t: Column | str, period: float = 30.0, amplitude: float = 2.0) -> Column:
    """``amplitude * sin(2 pi t / period)``."""
    return F.lit(amplitude) * F.sin(F.lit(2.0) * F.pi() * _col(t) / F.lit(period))
