"""Strict JSON parsers for order metadata and dispatch sector lists."""

from collections.abc import Callable, Sequence
from datetime import date
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


class _JsonType(NamedTuple):
    """A ``from_json`` schema, with a template to embed a sentinel and a getter to read it back."""

    schema: str
    template: str
    content: Callable[[Column], Column]


_ANY_TYPE = _JsonType("string", '"%d"', lambda value: value)
_METADATA_TYPE = _JsonType(
    "struct<delivery_date: string>",
    '{"delivery_date":"%d"}',
    lambda value: value["delivery_date"],
)
_ARRAY_TYPE = _JsonType("array<string>", '["%d"]', lambda value: F.get(value, 0))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _parse_strict_json(text: Column, json_type: _JsonType) -> Column:
    """Parse all of ``text`` into a struct with a ``value`` field, or return null if it is invalid.

    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in
    an array and followed by a sentinel that must also be parsed. The sentinel is a hash of the
    text, so the input can't forge it.
    """
    sentinel = F.xxhash64(text).cast("string")
    prefix, suffix = map(F.lit, f",{json_type.template}]".split("%d"))
    wrapped = F.concat(F.lit("["), text, prefix, sentinel, suffix)

    def unwrap_if_valid(pair: Column) -> Column:
        has_sentinel = json_type.content(F.get(pair, 1)) == sentinel
        return F.when(has_sentinel, F.struct(F.get(pair, 0).alias("value")))

    return _evaluate_once(
        F.from_json(wrapped, f"array<{json_type.schema}>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def match_delivery_date(metadata: Column, dates: Sequence[date]) -> Column:
    """Return the metadata's top-level ``delivery_date`` if it is in ``dates``, otherwise null."""
    date_strings = [day.strftime("%Y%m%d") for day in dates]
    # Skip parsing unless the text contains the dates' common prefix or a Unicode-escaped digit.
    may_match = metadata.contains(commonprefix(date_strings)) | metadata.contains(
        "\\u003"
    )
    raw_date = _parse_strict_json(metadata, _METADATA_TYPE)["value"]["delivery_date"]
    date_lookup = F.map_from_arrays(F.lit(date_strings), F.lit(list(dates)))
    return F.when(may_match, F.try_element_at(date_lookup, raw_date))


def with_delivery_date(orders: DataFrame) -> DataFrame:
    """Replace ``metadata`` with the requested ``delivery_date`` and its parse ``state``.

    The state is 'no_metadata', 'invalid_json', 'absent', 'dated' or 'unreadable'. Only 'dated'
    orders have a non-null date.
    """
    metadata = F.col("metadata")
    parsed = F.col("parsed")
    raw_date = parsed["value"]["delivery_date"]
    date_parts = [raw_date.substr(1, 4), raw_date.substr(5, 2), raw_date.substr(7, 2)]
    iso_date = F.when(
        raw_date.rlike(_COMPACT_DATE_PATTERN), F.concat_ws("-", *date_parts)
    )
    state = (
        F.when(metadata.isNull(), "no_metadata")
        .when(
            parsed.isNull() & _parse_strict_json(metadata, _ANY_TYPE).isNull(),
            "invalid_json",
        )
        .when(raw_date.isNull(), "absent")
        .when(F.col("delivery_date").isNotNull(), "dated")
        .otherwise("unreadable")
    )
    # The explode is an optimizer barrier: the JSON is parsed once, not per downstream filter.
    return (
        orders.withColumn(
            "parsed", F.explode(F.array(_parse_strict_json(metadata, _METADATA_TYPE)))
        )
        .withColumn("delivery_date", iso_date.try_cast("date"))
        .withColumn("state", state)
        .drop("metadata", "parsed")
    )


def _try_cast_id(element: Column) -> Column:
    return F.when(element.rlike(r"\A-?[0-9]+\z"), element.try_cast("bigint"))


def parse_sector_ids(sector_list: Column) -> Column:
    """Parse a JSON array of sector ids, or return null if the text isn't a JSON array.

    Elements that are neither integers nor strings of digits become null and keep their position.
    """
    # Elements are parsed as strings, which would make the string "-4" look like the integer -4.
    sanitized = F.replace(sector_list, F.lit('"-'), F.lit('"minus'))
    return F.transform(
        _parse_strict_json(sanitized, _ARRAY_TYPE)["value"], _try_cast_id
    )


def parse_main_sector_id(sector_list: Column) -> Column:
    """Return the first element of a JSON array as a sector id, or null."""
    return F.get(parse_sector_ids(sector_list), 0)
