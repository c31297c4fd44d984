"""Parse JSON of any length while preserving each scalar's original representation.

The vendor distinguishes cents from dollars by writing ``12``, ``12.0`` or ``"12"``. Spark's parser
would treat all three alike and round long decimals, and its variant type has size limits. Before
parsing, ``marked`` therefore encodes every scalar as a string with a type marker: the number
``12.0`` becomes ``"12.0|"`` and the string ``"12"`` becomes ``"|12"``. The other functions operate
on these marked values.

Field aliases are read by iterating over an array. A separate expression per alias would push
Spark's generated code past the JVM's compilation size limit.

Spark's parser has two non-configurable limits: nesting depth and field name length.
``exceeds_limits`` distinguishes input that exceeds them from malformed JSON.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once
from storegauge.functions.text import to_exact, expand_scientific_notation

FieldReader = Callable[[Column], Column]

# One less than the parser's own limit, because a body is wrapped in an array for parsing.
MAX_NESTING_DEPTH = 999
MAX_FIELD_NAME_LENGTH = 50_000

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_NEXT_SCALAR = rf'\G((?:[^"0-9-]++|"{_STRING_BODY}"\s*+:)*+)'
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def marked(json: Column) -> Column:
    """Add type markers to the scalars. The result is valid JSON if and only if the input is."""
    scalar_pattern = rf'(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*+:))'
    return F.regexp_replace(json, _UP_TO_NEXT_SCALAR + scalar_pattern, '$1"$3|$2"')


def parse_marked_json(json: Column, schema: str) -> Column:
    """Parse marked JSON with ``schema``, or return null. A ``string`` field accepts any value."""
    return F.from_json(json, schema, _STRICT_PARSER_OPTIONS)


def exceeds_limits(json: Column) -> Column:
    """Return whether the text exceeds the parser's nesting depth or field name length limit."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.when(depth > MAX_NESTING_DEPTH, depth).otherwise(depth + delta)

    def is_too_long(name: Column) -> Column:
        code_units = F.octet_length(F.encode(F.make_valid_utf8(name), "UTF-16BE")) / 2
        return code_units > MAX_FIELD_NAME_LENGTH

    brackets = F.regexp_replace(json, rf'"{_STRING_BODY}"?|[^"\[\]{{}}]++', "")
    names = F.regexp_extract_all(
        json, F.lit(rf'"({_STRING_BODY})"\s*+:|"{_STRING_BODY}"?'), 1
    )
    depth = F.aggregate(F.split(brackets, ""), F.lit(0), update_depth)
    return (depth > MAX_NESTING_DEPTH) | F.exists(names, is_too_long)


def members(value: Column, *names: str) -> Column:
    """Extract the named members of an object into a struct in one pass; null for non-objects."""
    schema = ", ".join(f"`{name}` string" for name in names)
    return parse_marked_json(F.when(value.startswith("{"), value), schema)


def get_member(value: Column, path: str) -> Column:
    """Return the value at a dotted path in an object."""
    for name in path.split("."):
        value = members(value, name)[name]
    return value


def with_json_fields(df: DataFrame, record: Column) -> DataFrame:
    """Parse an object into the columns used by ``read_fields``. The last duplicate key wins."""
    fields = parse_marked_json(
        F.when(record.startswith("{"), record), "map<string,string>"
    )
    return computed_once(
        computed_once(df, fields=fields),
        field_names=F.expr("reverse(map_keys(fields))"),
        field_values=F.expr("reverse(map_values(fields))"),
    )


def read_fields(reader: FieldReader, *names: str) -> Column:
    """Apply ``reader`` to the named fields and return the non-null results as an array."""
    values_sql = ", ".join(map(_field_value_sql, names))
    return F.array_compact(
        F.transform(F.expr(f"array_compact(array({values_sql}))"), reader)
    )


def coalesce_fields(reader: FieldReader, *names: str) -> Column:
    """Return the first non-null result of applying ``reader`` to a field's aliases."""
    return F.get(read_fields(reader, *names), 0)


def get_text_field(path: str) -> Column:
    """Return the field at a dotted path as text, or null if it is missing."""
    name, _, subpath = path.partition(".")
    matches = read_fields(
        lambda value: get_member(value, subpath) if subpath else value, name
    )
    return F.get(F.transform(matches, as_text), 0)


def is_quoted(value: Column) -> Column:
    return value.startswith("|")


def as_text(value: Column) -> Column:
    """Return the contents of a string, or the original JSON text of any other value."""
    return F.when(is_quoted(value), F.substr(value, F.lit(2))).otherwise(
        _unmark_value(value)
    )


def as_json(value: Column) -> Column:
    """Serialize any value, including null, as JSON text."""
    quoted = F.regexp_replace(
        F.to_json(F.array(F.substr(value, F.lit(2)))), r"\A\[|\]\z", ""
    )
    return F.when(is_quoted(value), quoted).otherwise(
        F.coalesce(_unmark_value(value), F.lit("null"))
    )


def as_plain_number(value: Column) -> Column:
    """Read a JSON number in plain decimal notation for ``to_exact``. Other types yield no number."""
    return F.when(
        ~is_quoted(value), expand_scientific_notation(F.btrim(value, F.lit("|")))
    )


def number(data_type: str = "double") -> FieldReader:
    """Return a reader that casts JSON numbers, including zero, to ``data_type``; strings are null."""
    if data_type == "double":
        return lambda value: F.when(
            ~is_quoted(value), F.btrim(value, F.lit("|")).try_cast(data_type)
        )
    return lambda value: F.coalesce(
        _as_integer(value), to_exact(as_plain_number(value))
    ).try_cast(data_type)


def nonzero_integer(value: Column) -> Column:
    """Read a JSON integer, treating zero as null."""
    return F.nullifzero(_as_integer(value))


def _as_integer(value: Column) -> Column:
    is_integer = ~is_quoted(value) & ~value.contains(".")
    return F.when(is_integer, F.btrim(value, F.lit("|")).try_cast("bigint"))


def _field_value_sql(name: str) -> str:
    return f"get(field_values, int(array_position(field_names, '{name}')) - 1)"


def _unmark_value(value: Column) -> Column:
    scalar_pattern = rf'(?:(")\|({_STRING_BODY}")|"([^|]++)\|")'
    unmarked = F.regexp_replace(value, _UP_TO_NEXT_SCALAR + scalar_pattern, "$1$2$3$4")
    return F.when(value.endswith("|"), F.btrim(value, F.lit("|"))).otherwise(unmarked)
