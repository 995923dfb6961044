"""Column expressions shared by the jobs. All of them stay inside the JVM."""

from pluvia.functions.scalar import (
    MEASURE_PATTERN,
    clamp,
    clean_field,
    confidence_badge,
    default_missing,
    format_date_long,
    format_date_iso,
    format_fixed,
    nan_to_null,
    parse_datetime,
    parse_measure,
    rainfall_band,
    report_slug,
    seasonal_term,
    temperature_band,
    with_unit,
)

__all__ = [
    "MEASURE_PATTERN",
    "clamp",
    "clean_field",
    "confidence_badge",
    "default_missing",
    "format_date_long",
    "format_date_iso",
    "format_fixed",
    "nan_to_null",
    "parse_datetime",
    "parse_measure",
    "rainfall_band",
    "report_slug",
    "seasonal_term",
    "temperature_band",
    "with_unit",
]
