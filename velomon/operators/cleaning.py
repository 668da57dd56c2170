"""Missing-value handling. NaN in a double column counts as missing; the
empty string does not."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_missing(df: DataFrame, how: str = "any", subset: list[str] | None = None) -> DataFrame:
    """Drop rows with any (``how='any'``) or all (``'all'``) listed values missing."""
    return df.na.drop(how=how, subset=subset)


def fill_missing(df: DataFrame, value, subset: list[str] | None = None) -> DataFrame:
    """Fill null (and NaN, for numbers) with ``value`` in columns of its type."""
    return df.na.fill(value, subset=subset)


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Fill missing values with a default per column."""
    return df.na.fill(defaults)


def replace_values(df: DataFrame, mapping: dict, subset: list[str]) -> DataFrame:
    """Replace exact values; nulls stay null."""
    return df.na.replace(mapping, subset=subset)


def fill_unknown_names(df: DataFrame, column: str = "name", marker: str = "UNKNOWN") -> DataFrame:
    """Null and exactly-empty text become ``marker``; every other value stays."""
    return replace_values(fill_missing(df, marker, [column]), {"": marker}, [column])
