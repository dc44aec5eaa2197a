"""Hash expressions over a row's tracked columns or the whole row."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from chronodim.functions.columns import quote
from chronodim.functions.compare import comparable_sql
from chronodim.spec import HashEncoding

# Preserve null fields and microsecond precision, regardless of the session time zone.
_LOSSLESS_JSON_OPTIONS = """map('ignoreNullFields', 'false', 'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',
    'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""

# Types whose values are equal if and only if their JSON is. Floats do not qualify: 0.0 equals -0.0.
_CANONICAL_STRING_TYPES = (
    r"boolean|(tiny|small|big)?int|decimal\(.*\)|date|timestamp(_ntz)?|string|binary"
)


def hashdiff(
    columns: Sequence[str],
    encoding: HashEncoding = "plain",
    schema: StructType | None = None,
) -> Column:
    """Return the lowercase hex MD5 of the pipe-delimited columns, in the given order.

    ``plain`` encodes null as the empty string and does not escape the delimiter. It matches the
    hashes most warehouses store, but cannot distinguish null from ``''``, or ``('a|', 'b')`` from
    ``('a', '|b')``. ``safe`` prefixes each value with its length in bytes, encodes null as ``N``
    and nested values as JSON, so different values never share an encoding. Given the ``schema``,
    it also ignores map entry order.
    """
    fields = (
        (
            _encode_plain(c)
            if encoding == "plain"
            else _encode_length_prefixed(comparable_sql(c, schema))
        )
        for c in columns
    )
    return expr(f"md5(concat_ws('|', {', '.join(fields)}))")


def fingerprint(struct_col: str, schema: StructType) -> list[Column]:
    """Return compact grouping keys for a struct column with the given ``schema``.

    String, binary, exact numeric, boolean, date and timestamp fields are encoded unambiguously and
    hashed into a single 32-byte SHA-256. Fields of other types are returned unchanged.
    """
    hash_inputs, passthrough_cols = [], []
    for field in schema:
        field_sql = f"{quote(struct_col)}.{quote(field.name)}"
        type_name = field.dataType.simpleString()
        if not re.fullmatch(_CANONICAL_STRING_TYPES, type_name):
            passthrough_cols.append(expr(field_sql))
        else:
            # Cast strings to binary, or all invalid UTF-8 would serialise to the same JSON.
            hash_inputs.append(
                f"binary({field_sql})" if type_name == "string" else field_sql
            )
    encoded = f"to_json(struct({', '.join(hash_inputs)}), {_LOSSLESS_JSON_OPTIONS})"
    return [expr(f"unhex(sha2({encoded}, 256))"), *passthrough_cols]


def _encode_plain(name: str) -> str:
    return f"coalesce(CAST({quote(name)} AS STRING), '')"


def _encode_length_prefixed(value: str) -> str:
    text = f"""if(typeof({value}) RLIKE '^(array|map|struct)<',
        to_json(array({value}), {_LOSSLESS_JSON_OPTIONS}), CAST({value} AS STRING))"""
    return f"if({value} IS NULL, 'N', concat(octet_length({text}), ':', {text}))"
