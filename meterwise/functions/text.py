"""Postcode and region code helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwise.functions.calendar import _col


def clean_postcode(postcode: Column | str) -> Column:
    """Postcode trimmed and upper-cased."""
    return F.upper(F.trim(_col(postcode)))


def outcode(postcode: Column | str) -> Column:
    """Outward code: the cleaned postcode's text before its first space."""
    return F.substring_index(clean_postcode(postcode), " ", 1)


def region_of_group(group_id: Column | str) -> Column:
    """Region letter of a supply group id such as '_C' (one leading '_' removed)."""
    return F.regexp_replace(_col(group_id), "^_", "")
