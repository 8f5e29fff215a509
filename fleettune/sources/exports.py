"""Parsing of raw system-view exports: one JSON payload per line, validated against its view's schema."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import false_if_null
from fleettune.operators.joins import filter_to_group_max


@dataclass(frozen=True)
class Field:
    """A field in a view's payload schema. A missing field is read as null."""

    name: str
    type: str = "bigint"
    required: bool = False


VIEWS = {
    "index_usage": (
        Field("database_id", required=True),
        Field("user_seeks"),
        Field("user_scans"),
        Field("user_lookups"),
        Field("user_updates"),
        Field("last_user_seek", "string"),
        Field("last_user_scan", "string"),
    ),
    "missing_details": (
        Field("index_handle", required=True),
        Field("statement", "string"),
        Field("equality_columns", "string"),
        Field("inequality_columns", "string"),
        Field("included_columns", "string"),
    ),
    "missing_groups": (
        Field("index_group_handle", required=True),
        Field("index_handle", required=True),
    ),
    "missing_stats": (
        Field("group_handle", required=True),
        Field("avg_total_user_cost", "double"),
        Field("avg_user_impact", "double"),
        Field("user_seeks"),
        Field("user_scans"),
    ),
    "segments": (
        Field("schema_name", "string", required=True),
        Field("segment_name", "string", required=True),
        Field("bytes"),
    ),
    "data_files": (
        Field("file_no", required=True),
        Field("name", "string"),
        Field("tablespace_name", "string", required=True),
        Field("bytes"),
    ),
    "file_stats": (
        Field("file_no", required=True),
        Field("phyrds"),
        Field("phywrts"),
        Field("readtim"),
        Field("writetim"),
    ),
    "free_space": (Field("tablespace_name", "string", required=True), Field("bytes")),
}

# Metadata columns of an export line, in addition to its view name and payload.
LINE_COLUMNS = ["export_id", "instance_id", "captured_at", "object_id", "index_id"]
LOADED = "loaded"

# Maps a view name to its typed DataFrame: ``partial(good_lines, exports)``, or ``store.read`` after ingestion.
ViewReader = Callable[[str], DataFrame]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# Identifies string values, since no other JSON value can start with this prefix.
_STRING_PREFIX = "s_"


def validate_lines(
    exports: DataFrame, views: Sequence[str] = tuple(VIEWS)
) -> DataFrame:
    """Parse and validate export lines, adding a typed column for each field of the given views and an ``outcome``.

    The outcome is the first match among ``unknown_view``, ``malformed`` (not exactly one complete JSON object),
    ``missing_field``, ``wrong_type`` and ``loaded``. Field values are only meaningful on loaded lines, and only for
    that line's view. Unknown fields are ignored, and a duplicated field takes its last value.
    """
    fields = {field.name: field for view in views for field in VIEWS[view]}

    def validate_payload(parsed: Column) -> Column:
        tokens = F.get(parsed.parts, 0)
        checksum = F.get(parsed.parts, 1).seal
        is_well_formed = (
            tokens.isNotNull()
            & checksum.eqNullSafe(_payload_checksum())
            & parsed.error.isNull()
        )
        values = [
            _parse_field_value(tokens, field).alias(name)
            for name, field in fields.items()
        ]
        return F.struct(
            *values, _validation_outcome(views, tokens, is_well_formed).alias("outcome")
        )

    # The generator blocks predicate pushdown. With a plain projection, each pushed filter would re-parse the payload.
    return exports.select(
        "*", F.inline(F.transform(F.array(_parse_payload(fields)), validate_payload))
    )


def good_lines(exports: DataFrame, view: str) -> DataFrame:
    """Return the valid lines of one view as a typed DataFrame, deduplicated so each ``export_id`` appears once."""
    validated = validate_lines(exports.filter(F.col("view_name") == view), [view])
    field_names = [field.name for field in VIEWS[view]]
    return (
        validated.filter(F.col("outcome") == LOADED)
        .select(*LINE_COLUMNS, *field_names)
        .distinct()
    )


def filter_latest_capture(exports: DataFrame) -> DataFrame:
    """Keep the lines from each server's latest capture, determined across all views and including invalid lines."""
    return filter_to_group_max(exports, ["instance_id"], "captured_at")


def _parse_payload(field_names: Iterable[str]) -> Column:
    """Parse the payload into a struct of ``error`` and ``parts``: the fields' raw text, followed by a checksum.

    ``from_json`` is too lenient in three ways:

    - It reads ``5`` and ``"5"`` as the same text. To distinguish them, every string is prefixed, including field names.
    - It ignores content after the first value. To detect this, the payload is wrapped in an array and followed by its
      checksum (``seal``), which is parsed as the second element only if the payload has no trailing content.
    - It may continue after a syntax error inside a value, which is only visible in ``error``.
    """
    prefixed = F.regexp_replace("payload", _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    wrapped = F.concat(
        F.lit('{"parts":['),
        prefixed,
        F.lit(',{"seal":'),
        _payload_checksum().cast("string"),
        F.lit("}]}"),
    )
    fields_ddl = ", ".join(f"{_STRING_PREFIX}{name}: string" for name in field_names)
    return F.from_json(
        wrapped,
        f"parts array<struct<{fields_ddl}, seal: bigint>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def _payload_checksum() -> Column:
    return F.xxhash64("payload")


def _get_field_token(tokens: Column, field: Field) -> Column:
    return tokens[_STRING_PREFIX + field.name]


def _parse_field_value(tokens: Column, field: Field) -> Column:
    """Return the field's typed value, or null if it is missing, null or of the wrong type."""
    token = _get_field_token(tokens, field)
    if field.type == "string":
        return F.when(
            token.startswith(_STRING_PREFIX),
            F.substr(token, F.lit(len(_STRING_PREFIX) + 1)),
        )
    return token.try_cast(field.type)


def _validation_outcome(
    views: Sequence[str], tokens: Column, is_well_formed: Column
) -> Column:
    view_name = F.col("view_name")
    outcome = F.when(~false_if_null(view_name.isin(*views)), "unknown_view").when(
        ~is_well_formed, "malformed"
    )
    for view in views:
        missing = [
            _get_field_token(tokens, field).isNull()
            for field in VIEWS[view]
            if field.required
        ]
        wrong_type = [
            _get_field_token(tokens, field).isNotNull()
            & _parse_field_value(tokens, field).isNull()
            for field in VIEWS[view]
        ]
        field_error = F.when(reduce(or_, missing), "missing_field").when(
            reduce(or_, wrong_type), "wrong_type"
        )
        outcome = outcome.when(view_name == view, field_error.otherwise(LOADED))
    return outcome
