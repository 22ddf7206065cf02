"""JSON payload parsing and serialization.

`from_json` alone is too permissive for validation: it ignores content after the first object, and `7` and `"7"`
are indistinguishable once read as strings. Every JSON string is therefore prefixed with a marker (a space) before
parsing. Each field is returned as a *token*: a marked string, the compact JSON of any other value, or null.
A single parse yields both the value and the JSON type of every field. Numbers that the parser would round or
reject are quoted without the marker to preserve their original digits.

Most payloads are *canonical*: exactly the event's fields, in schema order, without escapes. Their tokens are
extracted with substring operations, which is much cheaper than parsing.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    size,
    struct,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    to_json,
    transform,
    translate,
    try_validate_utf8,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from sluicebox.functions.clock import floor_div
from sluicebox.model import EVENT_SCHEMA, build_schema

STRING_MARKER = " "

# Exclusive upper bound in epoch seconds. Valid event times fall in the years 1970 to 9999.
EPOCH_SECONDS_LIMIT = 253_402_300_800

# Matches a JSON string after its opening quote. The closing quote is optional so that a truncated string
# is not rescanned from each of its escaped quotes.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'

# Matches a value that may be a fraction, an exponent, a negative zero or an integer too long for the parser.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?+(?:\d{500}|\d++[.eE]))"

# Captures the text up to the next number outside a string, then that number, unless it is used as an object key.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)"
)

# Matches a number token or a digits-only string token. Groups: integer part without leading zeros, fraction, exponent.
_DECIMAL_PATTERN = (
    r"\A(?: (?=\d+\z)|-?(?=\d))0*+(\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?\z"
)

_PLAIN_STRING = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_NUMBER = r"(?:[1-9]\d*+|null)"
_CANONICAL_FIELD_PATTERNS = [
    f'"{field.name}": ?{_PLAIN_STRING if field.dataType == StringType() else _PLAIN_NUMBER}'
    for field in EVENT_SCHEMA
]
_CANONICAL_PAYLOAD_PATTERN = r"\A\{" + ", ?".join(_CANONICAL_FIELD_PATTERNS) + r"\}\z"

# Matches an ISO-8601 timestamp in a string token. Group 6 is the seconds and group 7 the UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A (\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)"
    r"(?::?(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _without_codegen(build: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Bypass codegen for a large, rarely evaluated expression by wrapping it in a higher-order function.

    Inlining it would make the generated method, which runs for every row, too large for the JVM to compile.
    """

    @wraps(build)
    def wrapper(token: Column) -> Column:
        return get(transform(array(token), build), 0)

    return wrapper


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data)


def encode(schema: StructType) -> Column:
    """Serialize the columns of `schema` as UTF-8 JSON, with explicit nulls and timestamps in whole epoch seconds."""
    fields = [
        (
            unix_seconds(field.name).alias(field.name)
            if field.dataType == TimestampType()
            else field.name
        )
        for field in schema
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def is_canonical_payload(payload: Column) -> Column:
    """Check whether a payload matches the layout `encode` writes for a typical event, allowing optional spaces."""
    return payload.rlike(_CANONICAL_PAYLOAD_PATTERN)


def extract_canonical_tokens(payload: Column, field_names: list[str]) -> Column:
    """Extract tokens from a canonical payload by counting quotes. The result matches `extract_tokens`."""
    tokens, quote_count = {}, 0
    for field in EVENT_SCHEMA:
        if field.dataType == StringType():
            quote_count += 4
            tokens[field.name] = concat(
                lit(STRING_MARKER),
                _substring_after_last('"', substring_index(payload, '"', quote_count)),
            )
        else:
            quote_count += 2
            number = ltrim(
                substring_index(
                    _substring_after_last(
                        ":", substring_index(payload, '"', quote_count + 1)
                    ),
                    ",",
                    1,
                )
            )
            tokens[field.name] = nullif(number, lit("null"))
    null_token = lit(None).cast("string")
    return struct(
        *[
            tokens.get(name, null_token).alias(STRING_MARKER + name)
            for name in field_names
        ],
        null_token.alias("end"),
    )


def scan_payload(payload: Column, field_names: list[str] | None) -> Column:
    """Parse a payload. Store the result in a column and pass that column to `extract_tokens`.

    `field_names` lists the top-level fields to keep as a struct. If None, all fields are kept as a map that
    preserves duplicate keys. In both cases, field names are prefixed with `STRING_MARKER`.
    """
    if field_names is None:
        item_type = MapType(StringType(), StringType())
    else:
        item_type = build_schema(
            **{STRING_MARKER + name: StringType() for name in field_names},
            end=StringType(),
        )
    wrapped = concat(lit('{"items":['), _mark_strings(payload), lit(',{"end":""}]}'))
    return from_json(
        wrapped,
        build_schema(items=ArrayType(item_type), error=StringType()),
        _STRICT_JSON_OPTIONS,
    )


def extract_tokens(parsed: Column) -> Column:
    """Return the tokens from a `scan_payload` result, or null unless the payload was exactly one well-formed object.

    The trailing sentinel's key has no string marker, so a payload cannot spoof it.
    """
    items = parsed["items"]
    is_well_formed = (
        parsed["error"].isNull() & (size(items) == 2) & get(items, 1)["end"].isNotNull()
    )
    return when(is_well_formed, get(items, 0))


def is_string(token: Column) -> Column:
    """Check whether the token represents a JSON string."""
    return token.startswith(STRING_MARKER)


def unmarked(token: Column) -> Column:
    """Strip the marker from a string token or field name."""
    return substr(token, lit(len(STRING_MARKER) + 1))


def json_type(token: Column) -> Column:
    """Return the name of the token's JSON type."""
    first_char = substring(token, 1, 1)
    return (
        when(token.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def cast_token(token: Column, data_type: DataType) -> Column:
    """Cast the token to `data_type`, returning null on a type mismatch. Any value can be cast to a string."""
    match data_type:
        case StringType():
            return when(is_string(token), unmarked(token)).otherwise(
                _token_to_json(token)
            )
        case IntegralType() | FractionalType():
            return when(~is_string(token), token.try_cast(data_type))
        case BooleanType():
            return when(token.isin("true", "false"), token == "true")
        case TimestampType():
            return when(is_string(token), _parse_iso_timestamp(token)).otherwise(
                _parse_epoch_timestamp(token)
            )
        case ArrayType():
            return when(
                token.startswith("["), from_json(_token_to_json(token), data_type)
            )
        case MapType() | StructType():
            return when(
                token.startswith("{"), from_json(_token_to_json(token), data_type)
            )
    raise TypeError(f"a payload field cannot have the type {data_type.simpleString()}")


@_without_codegen
def lenient_time(token: Column) -> Column:
    """Parse any non-negative number or string of digits as a timestamp, truncated to whole seconds.

    Values too large for epoch seconds are interpreted as epoch milliseconds.
    """
    integer_part, fraction, exponent = (
        regexp_extract(token, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    digits = concat(integer_part, fraction)
    # Extract the integer digits as a string, because a double could round up to the next second.
    decimal_position = length(integer_part) + zeroifnull(exponent.try_cast("double"))
    num_integer_digits = greatest(
        least(decimal_position, length(digits) + 20), lit(0)
    ).cast("int")
    epoch_value = concat(lit("0"), rpad(digits, num_integer_digits, "0")).try_cast(
        "bigint"
    )
    seconds = when(epoch_value < EPOCH_SECONDS_LIMIT, epoch_value).otherwise(
        floor_div(epoch_value, 1000)
    )
    is_valid = token.rlike(_DECIMAL_PATTERN) & ~(
        token.startswith("-") & digits.rlike("[1-9]")
    )
    return when(is_valid & (seconds < EPOCH_SECONDS_LIMIT), timestamp_seconds(seconds))


def _substring_after_last(separator: str, text: Column) -> Column:
    return substring_index(text, separator, -1)


def _mark_strings(payload: Column) -> Column:
    # Without escaped quotes it is safe to mark every quote: a marker after a closing quote is just whitespace.
    marked_by_regex = regexp_replace(
        payload, f'"{_STRING_TAIL_PATTERN}', f'"{STRING_MARKER}$1'
    )
    marked_by_replace = replace(payload, lit('"'), lit(f'"{STRING_MARKER}'))
    needs_regex = payload.contains('\\"') | payload.rlike(_LOSSY_NUMBER_PATTERN)
    return when(
        needs_regex, regexp_replace(marked_by_regex, _NEXT_NUMBER_PATTERN, '$1"$2"')
    ).otherwise(marked_by_replace)


@_without_codegen
def _token_to_json(token: Column) -> Column:
    """Convert a token back to JSON by stripping string markers and unquoting numbers."""
    return regexp_replace(
        token, f'("){STRING_MARKER}{_STRING_TAIL_PATTERN}|"([^"]*+)"', "$1$2$3"
    )


def _parse_epoch_timestamp(token: Column) -> Column:
    seconds = token.try_cast("bigint")
    return when(seconds.between(0, EPOCH_SECONDS_LIMIT - 1), timestamp_seconds(seconds))


@_without_codegen
def _parse_iso_timestamp(token: Column) -> Column:
    def extract_group(index: int, default: str) -> Column:
        return regexp_replace(
            regexp_extract(token, _ISO_TIMESTAMP_PATTERN, index), r"\A\z", default
        )

    minute_prefix = regexp_replace(token, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:")
    normalized = concat(
        minute_prefix,
        translate(extract_group(6, "00"), ",", "."),
        extract_group(7, "Z"),
    )
    timestamp = when(
        token.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp")
    )
    return when(unix_seconds(timestamp).between(0, EPOCH_SECONDS_LIMIT - 1), timestamp)
