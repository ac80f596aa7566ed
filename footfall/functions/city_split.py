"""City breakdown: the click counts and percentages of a group's top two cities and the remainder.

The input is pre-aggregated per city, so its size is bounded by the city table regardless of the
group's click volume. The DataFrame and SQL APIs share the same SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import collect_list, expr, struct

# Format of one breakdown entry (name, clicks, percentage) and the label for the remaining cities.
ENTRY_FORMAT = "%s点击数：%s,占比：%s%%"
OTHER_CITIES_LABEL = "其他"
MAX_LISTED_CITIES = 2


def _total(counts: str) -> str:
    return f"aggregate({counts}, 0L, (so_far, one) -> so_far + one.clicks)"


def _build_summary_sql(counts: str) -> str:
    total = _total(counts)
    names = (
        f"array_distinct(array_compact(transform({counts}, city -> city.city_name)))"
    )
    city_total = _total(f"filter({counts}, city -> city.city_name = name)")
    ranked = f"sort_array(transform({names}, name -> named_struct('lead', -{city_total}, 'id', name)))"
    top_cities = f"""transform(slice({ranked}, 1, {MAX_LISTED_CITIES}),
                           city -> named_struct('name', city.id, 'clicks', -city.lead))"""
    others = f"named_struct('name', '{OTHER_CITIES_LABEL}', 'clicks', {total} - {_total(top_cities)})"
    percentage = (
        f"((2000 * entry.clicks + {total}) div (2 * greatest({total}, 1))) / 10D"
    )
    entry_text = (
        f"format_string('{ENTRY_FORMAT}', entry.name, entry.clicks, {percentage})"
    )
    return f"array_join(transform(concat({top_cities}, array({others})), entry -> {entry_text}), ',')"


def city_counts() -> Column:
    """Collect a group's ``(city_name, clicks)`` structs for :func:`format_city_breakdown`."""
    return collect_list(struct("city_name", "clicks"))


def format_city_breakdown(counts_col: str) -> Column:
    """Format an array of city counts. Duplicate names are summed; null names count as other."""
    return expr(_build_summary_sql(f"`{counts_col}`"))


def register_city_count(spark: SparkSession) -> None:
    """Register the city breakdown as two temporary SQL functions.

    ``city_count(collect_list(city_name), count(*))`` needs only one aggregation, but collects all
    of a group's names in memory; the count is optional if no name is null.
    ``weighted_city_count(collect_list(struct(city_name, clicks)))`` takes clicks pre-aggregated
    per city and scales to groups of any size.
    """
    create_function = "CREATE OR REPLACE TEMPORARY FUNCTION"
    spark.sql(
        f"""{create_function} weighted_city_count(counts ARRAY<STRUCT<city_name: STRING, clicks: BIGINT>>)
        RETURNS STRING RETURN {_build_summary_sql("counts")}"""
    )
    name_counts = """transform(array_distinct(names), town -> named_struct(
        'city_name', town, 'clicks', bigint(size(names) - size(array_remove(names, town)))))"""
    null_count = "named_struct('city_name', string(NULL), 'clicks', coalesce(total - size(names), 0))"
    spark.sql(
        f"""{create_function} city_count(names ARRAY<STRING>, total BIGINT DEFAULT NULL) RETURNS STRING
        RETURN transform(
            array(array_append({name_counts}, {null_count})), counts -> {_build_summary_sql("counts")}
        )[0]"""
    )
