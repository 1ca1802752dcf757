"""Column expressions for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    exists,
    get,
    lit,
    nullif,
    reverse,
    size,
    transform,
    when,
)


def array_except_keep_duplicates(values: Column, excluded: Column) -> Column:
    """Return the values not in ``excluded``, in order. Unlike ``array_except``, keep duplicates."""
    return F.filter(values, lambda x: ~array_contains(excluded, x))


def has_repeats(values: Column) -> Column:
    """Return whether an array contains duplicate elements."""
    return size(array_distinct(values)) < size(values)


def deduplicate_by_id(items: Column) -> Column:
    """Deduplicate an array of structs by ``id``, keeping the last occurrence."""

    def keep_last(reversed_ids: Column) -> Column:
        def is_last(item: Column, index: Column) -> Column:
            return (
                array_position(reversed_ids, item["id"]) == size(reversed_ids) - index
            )

        return F.filter(items, is_last)

    # Bind the reversed ids to a lambda variable so they are evaluated once, not once per item.
    deduplicated = transform(array(reverse(items["id"])), keep_last)[0]
    return when(has_repeats(items["id"]), deduplicated).otherwise(items)


def has_name_in_language(names: Column, lang: Column) -> Column:
    """Return whether an array of (lang, text) structs has an exact match for ``lang``."""
    return exists(names, lambda name: name["lang"].eqNullSafe(lang))


def get_localized_label(names: Column, lang: Column) -> Column:
    """Return the text of the first name in ``lang``, falling back to the first non-empty name.

    An empty name in the requested language returns null: the publisher has blanked that label, so
    it must not fall back to another language.
    """
    preferred = get(F.filter(names, lambda name: name["lang"] == lang), 0)
    fallback = get(F.filter(names, lambda name: name["text"] != ""), 0)
    return nullif(coalesce(preferred["text"], fallback["text"]), lit(""))
