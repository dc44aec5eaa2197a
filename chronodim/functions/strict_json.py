"""Strict JSON parsing.

``from_json`` coerces types, accepts duplicate keys and cannot distinguish a missing field from a
null one. These expressions use Spark's variant type instead, which can detect all three cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DataType

from chronodim.functions.columns import quote

# Per column type: the required variant type of its JSON value, and an optional format regex.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_JSON_FORMS = {
    "string": ("STRING", None),
    "boolean": ("BOOLEAN", None),
    "int": ("BIGINT", None),
    "bigint": ("BIGINT", None),
    "date": ("STRING", _DATE),
    "timestamp_ntz": ("STRING", _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"),
}


def json_object(json_col: str) -> Column:
    """Parse ``json_col`` as a variant; null unless it is exactly one object with unique keys.

    Nested objects are checked too: a duplicate key at any depth indicates a faulty producer.

    The parser ignores content after the first value, so the text is wrapped in an array with its
    own hash as a sentinel. The hash is the second element only if there is no trailing content.
    """
    json_col = quote(json_col)
    return expr(f"""transform(
            array(try_parse_json(concat('[', {json_col}, ',"', md5({json_col}), '"]'))),
            pair -> CASE WHEN {json_col} RLIKE r'^\\s*[{{]'
                          AND try_variant_get(pair, '$[1]', 'string') = md5({json_col})
                         THEN try_variant_get(pair, '$[0]') END
        )[0]""")


def field_names(variant_col: str) -> Column:
    """Return the top-level field names of a variant object."""
    return expr(f"json_object_keys(to_json({quote(variant_col)}))")


def field_kind(variant_col: str, name: str) -> Column:
    """Return a field's variant type, such as ``STRING``: ``VOID`` if null, null if missing."""
    return expr(
        f"schema_of_variant(try_variant_get({quote(variant_col)}, {_path(name)}))"
    )


def typed_field(variant_col: str, name: str, data_type: DataType) -> Column:
    """Extract a field as ``data_type``, or return null if that would require coercion."""
    type_name = data_type.simpleString()
    if type_name not in _JSON_FORMS:
        raise ValueError(
            f"no strict JSON form for {type_name}; supported: {', '.join(_JSON_FORMS)}"
        )

    def read_as(target_type: str) -> Column:
        return expr(
            f"try_variant_get({quote(variant_col)}, {_path(name)}, '{target_type}')"
        )

    variant_type, pattern = _JSON_FORMS[type_name]
    is_valid = field_kind(variant_col, name) == variant_type
    if pattern:
        is_valid &= read_as("string").rlike(rf"\A{pattern}\z")
    return when(is_valid, read_as(type_name))


def _path(name: str) -> str:
    return repr(f'$["{name}"]')
