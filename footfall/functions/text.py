"""String helpers for id lists, keywords and the serving store's keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat_ws,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
)

from footfall.functions.numbers import as_column


def parse_id_list(text: Column | str) -> Column:
    """Split comma-separated ids and drop empty ones, keeping order, duplicates and whitespace."""
    return array_remove(split(text, ","), "")


def parse_distinct_ids(text: Column | str) -> Column:
    """Return the distinct ids in a comma-separated list, sorted by code point."""
    return sort_array(array_distinct(parse_id_list(text)))


def normalise_keyword(text: Column | str) -> Column:
    """Lowercase and trim a keyword and collapse repeated spaces. Blank keywords become null."""
    return nullif(lower(trim(regexp_replace(text, " {2,}", " "))), lit(""))


def composite_key(*parts: Column | str, separator: str = ":") -> Column:
    """Concatenate values into a string key. For output only: jobs group by the separate columns."""
    return concat_ws(separator, *(as_column(part).cast("string") for part in parts))


def count_map(key_col: str, count_col: str, order: str) -> Column:
    """Aggregate into a map from ``key_col`` (as a string) to ``count_col``, sorted by ``order``.

    The group is collected into a single value, so its keys must be unique and bounded in number.
    """
    entry = struct(col(key_col).cast("string"), col(count_col))
    sorted_entries = sort_array(collect_list(struct(col(order), entry.alias("entry"))))
    return map_from_entries(sorted_entries["entry"])
