"""Column expressions for the type-tagged properties of a journal page, ``{"type": T, T: payload}``.

Decoders take the property parsed as a variant, which preserves JSON types. A payload of the wrong
type or shape, such as a number sent as a string, decodes to null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported property types, and placeholders for values that cannot be decoded.
SUPPORTED_TYPES = (
    "date",
    "number",
    "multi_select",
    "select",
    "string",
    "formula",
    "title",
    "checkbox",
)
EMPTY_TITLE = "error"
UNSUPPORTED = "unsupported"
UNKNOWN_TYPE = "unknown"


def _variant_at(document: Column, path: str) -> Column:
    return F.try_variant_get(document, path, "variant")


def text_at(document: Column, path: str = "$") -> Column:
    """Return the JSON string at ``path``, or null if the value is not a string."""
    value = _variant_at(document, path)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _number_at(document: Column, path: str = "$") -> Column:
    return F.to_json(_variant_at(document, path)).try_cast("double")


def _boolean_at(document: Column, path: str = "$") -> Column:
    value = _variant_at(document, path)
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def _title(document: Column) -> Column:
    is_empty = (
        F.array_size(F.try_variant_get(document, "$.title", "array<variant>")) == 0
    )
    return F.when(is_empty, EMPTY_TITLE).otherwise(
        text_at(document, "$.title[0].text.content")
    )


def _multi_select_names(document: Column) -> Column:
    options = F.try_variant_get(document, "$.multi_select", "array<variant>")
    return F.transform(options, lambda option: text_at(option, "$.name"))


_PLAIN_DECODERS: dict[str, Callable[[Column], Column]] = {
    "date": lambda document: text_at(document, "$.date.start"),
    "select": lambda document: text_at(document, "$.select.name"),
    "string": lambda document: text_at(document, "$.string"),
    "title": _title,
    "number": lambda document: _number_at(document, "$.number"),
    "checkbox": lambda document: _boolean_at(document, "$.checkbox"),
    "multi_select": _multi_select_names,
}
# The :func:`typed_values` output column for each property type. Unlisted types use ``text_value``.
_VALUE_COLUMNS = {
    "number": "number_value",
    "checkbox": "bool_value",
    "multi_select": "list_value",
}


def property_type(document: Column) -> Column:
    """Return the property's type tag, falling back to its only key (as in pages encoded here), then ``unknown``."""
    keys = F.map_keys(document.try_cast("map<string,variant>"))
    return F.coalesce(
        text_at(document, "$.type"),
        F.when(F.array_size(keys) == 1, F.get(keys, 0)),
        F.lit(UNKNOWN_TYPE),
    )


def plain_value(document: Column, expected_type: str) -> Column:
    """Decode a property of a supported non-formula type, or return null on a type mismatch."""
    return F.when(
        property_type(document) == expected_type,
        _PLAIN_DECODERS[expected_type](document),
    )


def typed_values(raw_json: Column, document: Column, type_tag: Column) -> list[Column]:
    """Return ``text_value``, ``number_value``, ``bool_value`` and ``list_value``. At most one is non-null.

    A formula decodes to the result named by its inner type tag. Object and array results are extracted
    from ``raw_json``, because variants do not preserve field order.
    """
    result_type = text_at(document, "$.formula.type")
    result = F.try_element_at(
        F.try_variant_get(document, "$.formula", "map<string,variant>"), result_type
    )
    result_text = F.try_element_at(
        F.from_json(raw_json, "formula map<string,string>")["formula"], result_type
    )

    def decode_by_type(formula_value: Column, *plain_types: str) -> Column:
        value = F.when(type_tag == "formula", formula_value)
        for type_name in plain_types:
            value = value.when(
                type_tag == type_name, _PLAIN_DECODERS[type_name](document)
            )
        return value

    formula_text = F.when(
        F.schema_of_variant(result).rlike("^(STRING|OBJECT|ARRAY)"), result_text
    )
    text_value = decode_by_type(formula_text, "select", "date", "string", "title")
    return [
        text_value.when(~type_tag.isin(*SUPPORTED_TYPES), UNSUPPORTED).alias(
            "text_value"
        ),
        decode_by_type(_number_at(result), "number").alias("number_value"),
        decode_by_type(_boolean_at(result), "checkbox").alias("bool_value"),
        decode_by_type(F.lit(None), "multi_select").alias("list_value"),
    ]


def decode_properties(properties: Column | str) -> Column:
    """Decode a page's map of JSON strings into structs of ``type`` and :func:`typed_values`, parsing each once."""

    def parse_property(_: Column, raw_json: Column) -> Column:
        return F.struct(
            raw_json.alias("text"), F.try_parse_json(raw_json).alias("document")
        )

    def with_type(_: Column, prop: Column) -> Column:
        return prop.withField("type", property_type(prop["document"]))

    def with_values(_: Column, prop: Column) -> Column:
        return F.struct(
            prop["type"].alias("type"),
            *typed_values(prop["text"], prop["document"], prop["type"])
        )

    return F.transform_values(
        F.transform_values(F.transform_values(properties, parse_property), with_type),
        with_values,
    )


def decoded_value(prop: Column, expected_type: str) -> Column:
    """Return the value of a :func:`decode_properties` entry, or null on a type mismatch. Formulas yield strings."""
    value = prop[_VALUE_COLUMNS.get(expected_type, "text_value")]
    if expected_type == "formula":
        value = F.coalesce(
            value,
            prop["number_value"].cast("string"),
            prop["bool_value"].cast("string"),
        )
    return F.when(prop["type"] == expected_type, value)


def _nest_in_structs(value: Column, *names: str) -> Column:
    """Nest a value in single-field structs, outermost name first."""
    for name in reversed(names):
        value = F.struct(value.alias(name))
    return value


_ENCODERS: dict[str, Callable[[Column], Column]] = {
    "title": lambda value: _nest_in_structs(
        F.array(_nest_in_structs(value, "text", "content")), "title"
    ),
    "select": lambda value: _nest_in_structs(value, "select", "name"),
    "number": lambda value: _nest_in_structs(value, "number"),
    "date": lambda value: _nest_in_structs(value, "date", "start"),
}


def encode_property(value: Column, type_name: str) -> Column:
    """Encode ``value`` as a struct that serializes to a title, select, number or date property."""
    return _ENCODERS[type_name](value)
