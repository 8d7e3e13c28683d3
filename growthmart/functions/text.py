"""Cleaning and normalization of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

# Placeholders that staff enter for missing values, and the "unknown" label that reports show instead.
MISSING_VALUE_MARKERS = ("", "-")
UNKNOWN = "Tidak Diketahui"

_UNCASED = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"
_INITCAP_UNSUPPORTED = r"[^A-Za-z ][A-Za-z]|\P{ASCII}"


def null_if_missing(text: Column) -> Column:
    """Replace an empty string or a single dash with null. Does not trim; ``' -'`` and ``'Al-Fatih'`` are unchanged."""
    return when(~text.isin(*MISSING_VALUE_MARKERS), text)


def fill_unknown(text: Column) -> Column:
    """Replace null with the `UNKNOWN` label."""
    return coalesce(text, lit(UNKNOWN))


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case, e.g. ``m.nu'ala`` becomes ``M.Nu'Ala``.

    ``initcap`` only treats spaces as word boundaries. Where needed, a temporary space is inserted after
    each non-letter character and removed after the call.
    """
    padded = regexp_replace(text, _UNCASED, "$1 ")
    title_cased = regexp_replace(initcap(padded), f"{_UNCASED} ", "$1")
    return when(text.rlike(_INITCAP_UNSUPPORTED), title_cased).otherwise(initcap(text))


def space_slashes(text: Column) -> Column:
    """Ensure each slash has a space on both sides, as in ``Agus / Dewi``. Extra spaces are preserved."""
    return regexp_replace(text, " ?/ ?", " / ")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text for comparison. Returns null if the result is empty or a single dash."""
    return null_if_missing(lower(trim(text)))
