"""Report filter conditions that analysts submit for the batch reports as lenient JSON."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

# Mappings from Conditions attributes to JSON field names.
BOUND_FIELDS = {
    "start_date": "startDate",
    "end_date": "endDate",
    "start_age": "startAge",
    "end_age": "endAge",
}
LIST_FIELDS = {
    "page_flow": "targetPageFlow",
    "professionals": "professionals",
    "genders": "gender",
    "cities": "city",
    "keywords": "keywords",
    "categories": "categoryIds",
}

_AGE_UPPER_BOUND = 2**31


@dataclass(frozen=True)
class Conditions:
    """Filters for a report. Bounds are inclusive; a null or empty bound or list is unset."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | str | None = None
    end_age: int | str | None = None
    page_flow: tuple[int | str, ...] = ()
    professionals: tuple[str, ...] = ()
    genders: tuple[str, ...] = ()
    cities: tuple[int | str, ...] = ()
    keywords: tuple[str, ...] = ()
    categories: tuple[int | str, ...] = ()

    @classmethod
    def from_fields(cls, fields: Row) -> Conditions:
        """Build conditions from the ``fields`` struct added by :func:`parse_conditions`."""
        bounds = {name: fields[field] or None for name, field in BOUND_FIELDS.items()}
        lists = {
            name: tuple(fields[field].split(","))
            for name, field in LIST_FIELDS.items()
            if fields[field]
        }
        return cls(**bounds, **lists)

    @classmethod
    def from_json(cls, spark: SparkSession, text: str) -> Conditions:
        """Parse JSON conditions, allowing unquoted field names. Raises ValueError if invalid."""
        parsed = parse_conditions(
            spark.range(1, numPartitions=1).withColumn("params", lit(text))
        )
        row = parsed.first()
        if row.problem:
            raise ValueError(f"unusable conditions ({row.problem}): {text!r}")
        return cls.from_fields(row.fields)

    def covers_date(self) -> Column:
        """Return a predicate for actions whose ``date`` string is within the date range."""
        return _between("date", self.start_date or None, self.end_date or None)

    def covers_age(self) -> Column:
        """Return a predicate for users whose ``age`` is within the age range."""
        low, high = (
            None if bound in (None, "") else min(int(bound), _AGE_UPPER_BOUND)
            for bound in (self.start_age, self.end_age)
        )
        return _between("age", low, high)

    def flow_jumps(self) -> list[str]:
        """Return the distinct transitions between consecutive pages of the flow, as ``a-b``."""
        pairs = (
            f"{a}-{b}"
            for a, b in pairwise(self.page_flow)
            if _is_page_id(a) and _is_page_id(b)
        )
        return list(dict.fromkeys(pairs))


# Conditions used by the standard reports.
STANDARD_CONDITIONS = Conditions(
    "2018-11-01", "2018-12-28", 20, 50, (1, 2, 3, 4, 5, 6, 7)
)


def _is_page_id(value: int | str) -> bool:
    return re.fullmatch(r"-?[0-9]+", str(value)) is not None


def _between(col_name: str, low: int | str | None, high: int | str | None) -> Column:
    meets_lower_bound = lit(True) if low is None else col(col_name) >= low
    meets_upper_bound = lit(True) if high is None else col(col_name) <= high
    return meets_lower_bound & meets_upper_bound


def parse_conditions(df: DataFrame) -> DataFrame:
    """Parse ``params`` into a ``fields`` struct and record any validation error in ``problem``."""
    names = [*BOUND_FIELDS.values(), *LIST_FIELDS.values(), "_malformed"]
    options = {
        "allowUnquotedFieldNames": "true",
        "allowSingleQuotes": "false",
        "columnNameOfCorruptRecord": "_malformed",
    }
    parsed = F.from_json(
        "params", ", ".join(f"{name} string" for name in names), options
    )
    fields = col("fields")
    is_object = (
        col("params").rlike(r"(?s)\A\s*\{.*\}\s*\z") & fields["_malformed"].isNull()
    )
    has_invalid_age = concat_ws("", fields["startAge"], fields["endAge"]).rlike(
        "[^0-9]"
    )
    error = when(is_object, when(has_invalid_age, "bad_age")).otherwise(
        "not_a_json_object"
    )
    return df.withColumn("fields", parsed).withColumn("problem", error)
