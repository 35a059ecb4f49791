"""Feature maps stored as flat JSON objects, so that new sensors can be added without a schema change."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millgauge.functions.numeric import PLAIN_DECIMAL_PATTERN

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a ``map<string,variant>``, or return null unless ``text`` is one complete object.

    For duplicate keys, the last value is kept. Project the result into its own column before looking up
    multiple keys, so that the text is parsed only once.
    """
    # Spark ignores content after the first JSON value. Detect it by appending a sentinel that the input cannot forge.
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"'), sentinel, F.lit('":0}]'))
    parsed = F.from_json(
        wrapped_json, "array<map<string,variant>>", _STRICT_JSON_OPTIONS
    )

    def extract_if_complete(json_maps: Column) -> Column:
        return F.when(
            F.map_contains_key(F.get(json_maps, 1), sentinel),
            _deduplicate_keys(json_maps[0]),
        )

    return F.transform(F.array(parsed), extract_if_complete)[0]


def _deduplicate_keys(json_map: Column) -> Column:
    keys = F.map_keys(json_map)
    last_entries = F.filter(
        F.map_entries(json_map),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == F.size(json_map) - index,
    )
    return F.when(
        F.size(F.array_distinct(keys)) == F.size(json_map), json_map
    ).otherwise(F.map_from_entries(last_entries))


def variant_to_double(value: Column) -> Column:
    """Cast a JSON number or a plain decimal string to double; return null for anything else."""
    is_string_or_boolean = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(
        ~is_string_or_boolean
        | value.cast("string").rlike(rf"\A{PLAIN_DECIMAL_PATTERN}\z"),
        value.try_cast("double"),
    )


def get_numeric_field(json_map: Column, key: str) -> Column:
    """Return the value for ``key`` as a double, or null if it is missing or not numeric."""
    return variant_to_double(F.try_element_at(json_map, F.lit(key)))


def text_at(json_map: Column, key: str) -> Column:
    """Return the value for ``key``, or null if it is missing or not a JSON string."""
    value = F.try_element_at(json_map, F.lit(key))
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize ``fields`` as a JSON object, including keys with null values."""
    return F.to_json(
        F.struct(*(value.alias(key) for key, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
