"""Strict JSON decoding that never fails a job, and the matching encoding.

The dialect is standard JSON plus unquoted ``NaN``, ``Infinity`` and ``-Infinity``. Nesting depth, field names and
numbers have no size limit: input that exceeds Spark's parser limits is validated separately and shortened first.

Fields are extracted as *tokens*, strings that preserve the JSON type information ``from_json`` would discard:

* a string is a double quote followed by its unescaped text;
* an object or array is its opening bracket, and any other value is its JSON text;
* a missing field is SQL null, whereas a JSON null is the string ``null``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    left,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

from dewline.functions.columns import to_column, bind_once, record

Tokens = Mapping[str, Column]

# Spark traverses a VARIANT recursively, so a record nested much deeper could overflow the stack and kill its executor.
_MAX_NESTING_DEPTH = 400
# Maximum depth of any extracted field.
_RETAINED_DEPTH = 2
# Safe length limits for Spark's parser, in characters.
_MAX_NUMBER_LENGTH = 800
_MAX_NAME_LENGTH = 25_000
_HASHED_NAME_PREFIX = "shortened name "

_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    **dict.fromkeys(["maxNestingDepth", "maxStringLen"], str(2**31 - 1)),
}
# The closing quote is optional so that an unterminated string is not rescanned from each quote inside it.
_STRING_LITERAL = r'(?s)"(?:[^"\\]++|\\.)*+"?'
_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
# Matches a string (with its trailing colon if it is a field name), an unquoted value, or the delimiters between them.
_LEXEME = rf'{_STRING_LITERAL}(?:[ \t\r\n]*+:)?|[-+.\w]++|[^-+.\w"]++'
_UP_TO_BRACKET = rf'(?:{_STRING_LITERAL}|[^"\[\]{{}}]++)*+[\[\]{{}}]?'
_SURROGATE = r"u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_THROUGH_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|\\{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(to_column(value).cast("string"))


def parse_json_document(text: Column) -> Column:
    """Parse text into a VARIANT, returning null unless it contains exactly one JSON value.

    If nesting exceeds ``_MAX_NESTING_DEPTH``, containers below the second level are emptied. Field names longer than
    ``_MAX_NAME_LENGTH`` are replaced with a hash; use ``restore_field_name`` to recover them.
    """

    def apply_parser_limits(json_text: Column) -> Column:
        may_exceed_limits = octet_length(json_text) > min(
            2 * _MAX_NESTING_DEPTH, _MAX_NUMBER_LENGTH
        )
        return when(
            may_exceed_limits,
            bind_once(_shorten_lexemes(json_text), _limit_nesting_depth),
        ).otherwise(json_text)

    return bind_once(
        bind_once(_replace_lone_surrogates(text), apply_parser_limits),
        _parse_wrapped_json,
    )


def restore_field_name(name: Column, text: Column) -> Column:
    """Return the original name of a field that ``parse_json_document(text)`` may have hashed."""
    oversized_names = transform(
        _extract_lexemes(_replace_lone_surrogates(text)), _extract_oversized_name
    )
    original_name = get(
        F.filter(
            oversized_names, lambda candidate: _hash_field_name(candidate) == name
        ),
        0,
    )
    return coalesce(when(name.startswith(_HASHED_NAME_PREFIX), original_name), name)


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogates with "?". Spark does the same, but fails later if that makes field names collide."""
    return regexp_replace(text, _THROUGH_LONE_SURROGATE, "$1?")


def _parse_wrapped_json(text: Column) -> Column:
    # Spark ignores anything after the first value, so parse "[text,sentinel]" to detect trailing content.
    # The sentinel is the hash of the input, so the input cannot close the array early and still pass.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))

    def unwrap(items: Column) -> Column:
        sentinel_matches = (size(items) == 2) & (
            get(items, 1).try_cast("string") == sentinel
        )
        return when(sentinel_matches & ~_has_unsupported_infinity(text), get(items, 0))

    return bind_once(from_json(wrapped, "array<variant>", _PARSER_OPTIONS), unwrap)


def _has_unsupported_infinity(text: Column) -> Column:
    """Check for unquoted ``+INF``, ``-INF`` or ``+Infinity``, which Spark accepts but this dialect does not."""
    return text.contains("I") & regexp_replace(text, _STRING_LITERAL, "").rlike(
        r"[+-]INF|\+Infinity"
    )


def _extract_lexemes(text: Column) -> Column:
    return regexp_extract_all(text, lit(_LEXEME), 0)


def _extract_oversized_name(lexeme: Column) -> Column:
    """Unescape a valid field name that exceeds the parser's length limit. Return null for any other lexeme."""
    json_array = concat(lit("["), left(lexeme, length(lexeme) - 1), lit("]"))
    name = get(from_json(json_array, "array<string>", _PARSER_OPTIONS), 0)
    oversized_name = bind_once(name, lambda x: when(length(x) > _MAX_NAME_LENGTH, x))
    return when(
        (octet_length(lexeme) > _MAX_NAME_LENGTH)
        & lexeme.startswith('"')
        & lexeme.endswith(":"),
        oversized_name,
    )


def _hash_field_name(name: Column) -> Column:
    return concat(lit(_HASHED_NAME_PREFIX), sha2(name, 256))


def _shorten_lexemes(text: Column) -> Column:
    def shorten(lexeme: Column) -> Column:
        number = when(lexeme.rlike(_NUMBER), lexeme.cast("double").cast("string"))
        name = concat(
            lit('"'), _hash_field_name(_extract_oversized_name(lexeme)), lit('":')
        )
        return coalesce(
            when(octet_length(lexeme) > _MAX_NUMBER_LENGTH, coalesce(number, name)),
            lexeme,
        )

    return array_join(transform(_extract_lexemes(text), shorten), "")


def _limit_nesting_depth(text: Column) -> Column:
    """Truncate overly nested JSON to its outer levels, or to null if malformed. Return other text unchanged."""
    segments = regexp_extract_all(text, lit(_UP_TO_BRACKET), 0)

    def update_depth(depth: Column, segment: Column) -> Column:
        bracket = segment.substr(-1, 1)
        return depth + when(bracket.isin("[", "{"), 1).when(
            bracket.isin("]", "}"), -1
        ).otherwise(0)

    def update_depth_until_exceeded(depth: Column, segment: Column) -> Column:
        return when(depth > _MAX_NESTING_DEPTH, depth).otherwise(
            update_depth(depth, segment)
        )

    def append_outer_segment(state: Column, segment: Column) -> Column:
        depth = update_depth(state["depth"], segment)
        retained_text = when(state["depth"] <= _RETAINED_DEPTH, segment).when(
            depth == _RETAINED_DEPTH, segment.substr(-1, 1)
        )
        return record(
            depth=depth,
            text=coalesce(concat(state["text"], retained_text), state["text"]),
        )

    # The parser validates fields that are not in the schema, but skips them without recursing.
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"skipped":'), text, lit(',"seal":'), sentinel.cast("string"), lit("}")
    )
    is_valid = (
        from_json(wrapped, "seal bigint", _PARSER_OPTIONS)["seal"] == sentinel
    ) & ~_has_unsupported_infinity(text)
    outer_levels = aggregate(
        segments, record(depth=lit(0), text=lit("")), append_outer_segment
    )["text"]
    return when(
        aggregate(segments, lit(0), update_depth_until_exceeded) <= _MAX_NESTING_DEPTH,
        text,
    ).when(is_valid, outer_levels)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a VARIANT: object, array, string, number, boolean or null."""
    return create_map(
        *[lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair]
    )[_variant_kind(value)]


def _variant_kind(value: Column) -> Column:
    # Avoid schema_of_variant for objects and arrays, where inferring the full nested schema is slow.
    return (
        when(value.try_cast("struct<any:variant>").isNotNull(), "OBJECT")
        .when(value.try_cast("array<variant>").isNotNull(), "ARRAY")
        .otherwise(substring_index(schema_of_variant(value), "(", 1))
    )


def to_json_text(value: Column) -> Column:
    """Serialize a VARIANT to JSON. Unlike ``to_json``, leave a top-level NaN or infinity unquoted."""
    return when(_variant_kind(value) == "DOUBLE", value.cast("string")).otherwise(
        to_json(value)
    )


def object_entries(document: Column, path: str = "$") -> Column:
    """Return the (key, value) pairs of the object at ``path`` in a VARIANT, or null for any other JSON type."""
    return map_entries(try_variant_get(document, path, "map<string,variant>"))


def extract_json_fields(
    value: str, paths: Sequence[str], func: Callable[[Tokens], Column]
) -> Column:
    """Parse the binary column ``value`` once and apply ``func`` to the tokens at the dotted ``paths``.

    Tokens are keyed by the last component of their path. The extra ``document`` token is null unless the bytes are
    valid UTF-8 containing exactly one JSON value, and satisfies ``is_object`` if that value is an object.
    """
    first_char = regexp_extract(col(value).cast("string"), r"\S", 0)

    def extract_tokens(document: Column) -> Column:
        values = array(
            *[try_variant_get(document, f"$.{path}", "variant") for path in paths]
        )
        return when(
            document.isNotNull(),
            concat(array(first_char), transform(values, _variant_to_token)),
        )

    names = ["document", *[path.rpartition(".")[2] for path in paths]]
    token_array = bind_once(parse_json_document(decode_utf8(value)), extract_tokens)
    return bind_once(
        token_array,
        lambda tokens: func({name: tokens[index] for index, name in enumerate(names)}),
    )


def _variant_to_token(value: Column) -> Column:
    def format_token(variant_type: Column) -> Column:
        return (
            when(variant_type == "STRING", concat(lit('"'), value.try_cast("string")))
            .when(variant_type == "VOID", "null")
            .when(variant_type == "OBJECT", "{")
            .when(variant_type == "ARRAY", "[")
            .when(variant_type == "DECIMAL", value.try_cast("double").cast("string"))
            .otherwise(value.try_cast("string"))
        )

    return bind_once(_variant_kind(value), format_token)


def is_object(token: Column) -> Column:
    return token.startswith("{")


def string_value(token: Column) -> Column:
    """Return the text of a string token, or null for other types."""
    return when(token.startswith('"'), substr(token, lit(2)))


def number_value(token: Column) -> Column:
    """Cast a number token to double, returning null for other types."""
    return when(
        lit("-0123456789IN").contains(token.substr(1, 1)), token.try_cast("double")
    )


def integer_value(token: Column, data_type: str) -> Column:
    """Cast an integer literal token to ``data_type``, returning null on overflow or for any other token."""
    return when(token.rlike(r"\A-?\d+\z"), token.try_cast(data_type))


def struct_to_json(struct: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return to_json(struct, {"ignoreNullFields": "false"})
