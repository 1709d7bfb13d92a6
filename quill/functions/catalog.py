"""Flattening of the catalogue's nested columns.

``categories`` is ``array<array<string>>`` (category paths, top level first),
``salesRank`` is ``map<string,int>`` in stored order and ``related`` is
``map<string,array<string>>``.  Every accessor is index-safe, so NULL, empty lists and
missing keys give NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALSO_VIEWED = "also_viewed"


def top_category(categories: Column) -> Column:
    """First name of the first category path; NULL for NULL/empty input or an empty name."""
    first_name = F.get(F.get(categories, 0), 0)
    return F.nullif(first_name, F.lit(""))


def first_rank_entry(sales_rank: Column) -> Column:
    """First ``(key, value)`` entry of the sales-rank map in stored order (need not be
    the lowest rank); NULL for a NULL or empty map."""
    return F.get(F.map_entries(sales_rank), 0)


def best_sales_category(sales_rank: Column) -> Column:
    return first_rank_entry(sales_rank).getField("key")


def best_sales_rank(sales_rank: Column) -> Column:
    return first_rank_entry(sales_rank).getField("value")


def related_list(related: Column, key: str = ALSO_VIEWED) -> Column:
    """The list stored under ``key``; NULL when the map is NULL or lacks the key."""
    return F.try_element_at(related, F.lit(key))


def related_count(related: Column, key: str = ALSO_VIEWED) -> Column:
    """Length of that list: NULL when missing, 0 when empty, duplicates counted."""
    return F.array_size(related_list(related, key))


def title_tokens(title: Column) -> Column:
    """Lower-case and split at every single space, keeping empty tokens and punctuation."""
    return F.split(F.lower(title), " ", -1)
