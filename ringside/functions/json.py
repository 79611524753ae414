"""Strict parsing, merging and canonicalization of JSON strings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.functions import ColumnOrName, struct_of
from ringside.functions.text import matches_fully
from ringside.functions.time import UTC_MICROS

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
# Maximum nesting: the event object, its payload, an array in the payload, and the objects in that array.
_EVENT_DEPTH = 4
# Unicode escapes that JSON does not require: all but control characters, quotes, backslashes and unpaired surrogates.
_REDUNDANT_ESCAPES = (
    r"(?i:\\u(?!d[89a-f]|00[01]|0022|005c)\w{4}|\\ud[89ab]\w{2}\\ud[c-f]\w{2})++"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path: most events contain one flat object, no string arrays, and no strings with escapes, spaces, commas or braces.
_WORD = r'"[^"\\ ,{}]*+"'
_MEMBER = rf"{_WORD}: ?+(?:{_WORD}|[\w.+-]++|\[[\w.+, -]*+\])"
_PLAIN_EVENT = rf"\{{(?:{_MEMBER}, ?+)*+{_WORD}: ?+\{{{_MEMBER}(?:, ?+{_MEMBER})*+\}}(?:, ?+{_MEMBER})*+\}}"


def _container_pattern(depth: int) -> str:
    """Build a regex matching a JSON object or array with at most `depth` levels, including its own."""
    unquoted = r'(?>[^"\[\]{}]*)'
    nested = f"(?:{_STRING}|{_container_pattern(depth - 1)})" if depth > 1 else _STRING
    return rf"[\[{{]{unquoted}(?:{nested}{unquoted})*+[\]}}]"


def with_parsed(rows: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Add expensive `columns`, evaluating each only once per row.

    Spark inlines a regular column's expression into every downstream filter on it, which repeats
    the parsing. Generator output is not inlined.
    """
    parsed = rows.withColumn("_parsed", struct_of(**columns))
    return parsed.selectExpr("* EXCEPT (_parsed)", "inline(array(_parsed))")


def with_document(rows: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse `text` into a variant column `document`, which is null unless `text` is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash appended as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    document = F.when(
        F.try_variant_get("sealed", "$[1]", "bigint") == sentinel,
        F.variant_get("sealed", "$[0]", "variant"),
    )
    return (
        with_parsed(rows, sealed=wrapped)
        .withColumn("document", document)
        .drop("sealed")
    )


def with_top_level_strings(
    rows: DataFrame, text: ColumnOrName, *names: str
) -> DataFrame:
    """Add a column per named field, null unless `text` is exactly one JSON object and the field is a string.

    Unlike variant parsing, this allows duplicate keys. A sentinel detects trailing content, as in `with_document`.
    """
    sentinel = F.xxhash64(text).cast("string")
    fields_ddl = ", ".join(f"{name}: variant" for name in names)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":'), sentinel, F.lit("}]"))
    parsed = with_parsed(
        rows,
        sealed=F.from_json(
            wrapped, f"array<struct<{fields_ddl}, seal: string>>", _STRICT_JSON_OPTIONS
        ),
    )
    document = F.when(F.get("sealed", 1)["seal"] == sentinel, F.get("sealed", 0))
    string_columns = {name: _string_or_null(document[name]) for name in names}
    return parsed.withColumns(string_columns).drop("sealed")


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_inner_object(text: ColumnOrName) -> Column:
    """Extract the first nested object verbatim from the JSON object `text`, which must contain one."""

    def occurs_twice(brace: str) -> Column:
        return F.octet_length(F.replace(text, F.lit(brace))) == F.octet_length(text) - 2

    # Fast path: usually the only braces belong to the two objects, so there is no need to skip string literals.
    between_braces = F.concat(
        F.lit("{"),
        F.substring_index(F.substring_index(text, "}", 1), "{", -1),
        F.lit("}"),
    )
    regex_match = F.regexp_extract(
        text,
        rf'\A\s*+\{{(?:{_STRING}|[^"{{]++)*+({_container_pattern(_EVENT_DEPTH - 1)})',
        1,
    )
    return F.when(occurs_twice("{") & occurs_twice("}"), between_braces).otherwise(
        F.nullif(regex_match, F.lit(""))
    )


def member(document: ColumnOrName, path: str) -> Column:
    """Return the value at a dotted `path` in a variant, or null if it is missing or JSON null."""
    value = F.try_variant_get(document, f"$.{path}", "variant")
    return F.when(~F.is_variant_null(value), value)


def get_string_field(document: ColumnOrName, path: str) -> Column:
    """Return the value at `path` if it is a JSON string, otherwise null."""
    return _string_or_null(member(document, path))


def get_number_field(document: ColumnOrName, path: str) -> Column:
    """Return the value at `path` if it is a JSON number, otherwise null."""
    value = member(document, path)
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_object(**members: ColumnOrName) -> Column:
    """Serialize `members` as a JSON object, omitting nulls and writing timestamps in UTC."""
    return F.to_json(struct_of(**members), {**UTC_MICROS, "ignoreNullFields": "true"})


def merge_objects(base: ColumnOrName, patch: ColumnOrName) -> Column:
    """Shallow-merge `patch` over the JSON object `base`. Return `base` unchanged if either fails to parse."""
    base_map, patch_map = (
        F.try_variant_get(F.try_parse_json(text), "$", "map<string, variant>")
        for text in (base, patch)
    )
    base_only = F.map_filter(
        base_map, lambda key, _: ~F.array_contains(F.map_keys(patch_map), key)
    )
    return F.coalesce(F.to_json(F.map_concat(base_only, patch_map)), base)


def normalize_labels(text: ColumnOrName) -> Column:
    """Minify a JSON object of strings and sort its keys, keeping the last value for each duplicate key."""

    def upsert_entry(acc: Column, entry: Column) -> Column:
        return F.array_append(
            F.filter(acc, lambda existing: existing["key"] != entry["key"]), entry
        )

    entries = F.map_entries(F.from_json(text, "map<string, string>"))
    deduplicated = F.aggregate(
        entries,
        F.array().cast("array<struct<key: string, value: string>>"),
        upsert_entry,
    )
    return F.to_json(F.map_from_entries(F.sort_array(deduplicated)))


def canonical_json(text: ColumnOrName) -> Column:
    """Minify an event's JSON and sort its keys recursively, preserving numeric literals exactly.

    Spark's JSON writers reformat numbers (`686.0` becomes `686`, long fractions lose precision), but archives must not
    change values, so members are extracted and sorted as text. Input that is not an event-shaped object is unchanged.
    """

    def sort_if_event(minified: Column) -> Column:
        is_event = matches_fully(
            minified, rf"(?=\{{){_container_pattern(_EVENT_DEPTH)}"
        )
        return F.when(is_event, _sort_keys(minified, _EVENT_DEPTH))

    minified = F.regexp_replace(
        _unescape_unicode(text), rf'((?:{_STRING}|[^"\s]++)*+)\s*+', "$1"
    )
    fallback = F.coalesce(_let(minified, sort_if_event), text)
    return F.when(
        matches_fully(text, _PLAIN_EVENT), _sort_plain_event_keys(text)
    ).otherwise(fallback)


def _sort_plain_event_keys(event: ColumnOrName) -> Column:
    """Sort the keys of a `_PLAIN_EVENT` match. Its strings contain no delimiters, so a much cheaper split is safe."""

    def to_sorted_object(members: Column) -> Column:
        return F.concat(
            F.lit("{"),
            F.array_join(F.sort_array(F.split(members, " ")), ","),
            F.lit("}"),
        )

    space_delimited = F.replace(F.replace(event, F.lit(" ")), F.lit(',"'), F.lit(' "'))
    segments = F.split(F.replace(space_delimited, F.lit("}"), F.lit("{")), r"\{")
    return _let(
        segments,
        lambda parts: to_sorted_object(
            F.concat(parts[1], to_sorted_object(parts[2]), parts[3])
        ),
    )


def _unescape_unicode(text: ColumnOrName) -> Column:
    def unescape(token: Column) -> Column:
        utf16_bytes = F.unhex(F.replace(token, F.lit("\\u")))
        return F.when(
            token.startswith("\\u") & (F.length(token) > 2),
            F.decode(utf16_bytes, "UTF-16BE"),
        ).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(rf"(?s){_REDUNDANT_ESCAPES}|\\.?|[^\\]++"), 0
    )
    return F.when(
        F.contains(text, F.lit("\\u")), F.array_join(F.transform(tokens, unescape), "")
    ).otherwise(F.concat(text))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once."""
    return F.get(F.transform(F.array(value), func), 0)


def _sort_keys(container: Column, depth: int) -> Column:
    """Recursively sort keys in a minified object or array. Members start with their key, so they sort as text."""
    nested = f"|{_container_pattern(depth - 1)}" if depth > 1 else ""
    body = F.substring(container, F.lit(2), F.length(container) - 2)
    items = F.regexp_extract_all(
        body, F.lit(rf'(?:{_STRING}|[^"\[{{,]++{nested})++'), 0
    )

    def sort_nested_keys(item: Column) -> Column:
        key = F.regexp_extract(item, rf"\A(?:{_STRING}:)?", 0)
        value = _let(
            F.substr(item, F.length(key) + 1),
            lambda child: _sort_keys(child, depth - 1),
        )
        contains_object = item.endswith("}") | item.endswith("]") & item.contains("}")
        return F.when(contains_object, F.concat(key, value)).otherwise(item)

    def serialize(parts: Column) -> Column:
        as_object = F.concat(
            F.lit("{"), F.array_join(F.sort_array(parts), ","), F.lit("}")
        )
        as_array = F.concat(F.lit("["), F.array_join(parts, ","), F.lit("]"))
        return F.when(container.startswith("{"), as_object).otherwise(as_array)

    return _let(F.transform(items, sort_nested_keys) if depth > 1 else items, serialize)
