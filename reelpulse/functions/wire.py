"""Wire formats: JSON event payloads, message keys and the view predicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.schema import EVENT_FIELDS, EVENT_SCHEMA

# The one event type that counts as a view: matched exactly, case-sensitive
# and untrimmed, so 'VIEW' or ' view' are other types.
VIEW_TYPE = "view"

# Events as elements of a JSON array; variants remember which JSON type a text field had.
_ELEMENTS = T.ArrayType(
    T.StructType(
        [T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in EVENT_SCHEMA]
    )
)
_TEXT_FIELDS = [f.name for f in EVENT_SCHEMA if f.dataType == T.StringType()]
# A number in a text field.  Between quotes it keeps its digits; the parser would make 1.5 of 1.50.
_BARE_NUMBER = rf'("(?:{"|".join(_TEXT_FIELDS)})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}])'
# How the text of a JSON boolean, object or array starts when it is read into a text field.
_MAYBE_NOT_TEXT = r"^(true$|false$|[{\[])"


def is_view(event_type: Column | str = "event_type") -> Column:
    col = F.col(event_type) if isinstance(event_type, str) else event_type
    return col == F.lit(VIEW_TYPE)


def _string_value(value: Column) -> Column:
    """The text of a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _end_mark(text: Column) -> Column:
    """An event to put behind a JSON text, to see that the text is read to its end.

    The parser stops at the end of the first value, and a broken text may
    close a bracket put around it.  No text holds its own hash by chance.
    """
    return F.concat(F.lit('{"event_id":"'), F.xxhash64(text).cast("string"), F.lit('"}'))


def _is_end_mark(event: Column, text: Column) -> Column:
    return F.coalesce(event["event_id"].cast("string") == F.xxhash64(text).cast("string"), F.lit(False))


def decode_event_json(payload: Column | str) -> Column:
    """Parse a binary or text JSON payload into the event struct.

    A single JSON object yields its seven fields, each null when missing or
    of the wrong JSON type; anything else (empty text, ``null``, arrays,
    several objects, text after the object, broken JSON, a byte order mark,
    invalid UTF-8) yields null.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    text = col.cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(","), _end_mark(text), F.lit("]")), _ELEMENTS)
    single = F.transform(F.array(elements), lambda e: F.when((F.size(e) == 2) & _is_end_mark(e[1], text), e[0]))

    def event(found: Column) -> Column:
        fields = [_string_value(found[f.name]) if f.dataType == T.StringType() else found[f.name] for f in EVENT_SCHEMA]
        return F.when(found.isNotNull(), F.struct(*[value.alias(name) for value, name in zip(fields, EVENT_FIELDS)]))

    return F.when(F.is_valid_utf8(text), F.transform(single, event)[0])


def decode_history_line(line: Column | str) -> Column:
    """The events of one line of a history file, as an array.

    An object is one event and an array one event per element; any other
    text, also text after the first value, is one null event.  Fields that
    are missing or of the wrong JSON type are null; text fields take strings
    and, with their digits unchanged, numbers.
    """
    col = F.regexp_replace(line, _BARE_NUMBER, '$1"$2"')
    is_array = F.ltrim(col).startswith("[")
    listed = F.when(is_array, col).otherwise(F.concat(F.lit("["), col, F.lit("]")))
    text = F.concat(F.lit("["), listed, F.lit(",["), _end_mark(col), F.lit("]]"))
    variants = T.StructType([T.StructField(name, T.VariantType()) for name in _TEXT_FIELDS])

    def fields_of(event: Column, number: Column) -> Column:
        # Only a text that could be another JSON type is looked at again.
        typed = F.get(F.get(F.from_json(text, T.ArrayType(T.ArrayType(variants))), F.lit(0)), number)
        fields = []
        for f in EVENT_SCHEMA:
            value = event[f.name]
            if f.name in _TEXT_FIELDS:
                value = F.when(~value.rlike(_MAYBE_NOT_TEXT), value).otherwise(
                    F.when(value.isNotNull(), _string_value(typed[f.name]))
                )
            fields.append(value.alias(f.name))
        return F.when(event.isNotNull(), F.struct(*fields))

    def events_of(read: Column) -> Column:
        ended = (F.size(read) == 2) & _is_end_mark(F.get(read[1], F.lit(0)), col)
        whole = ended & read[0].isNotNull() & (is_array | (F.size(read[0]) == 1))
        nothing = F.array(F.lit(None).cast(EVENT_SCHEMA))
        return F.when(whole, F.transform(read[0], fields_of)).otherwise(nothing)

    read = F.from_json(text, T.ArrayType(T.ArrayType(EVENT_SCHEMA)))
    return F.transform(F.array(read), events_of)[0]


def encode_event_json(*fields: str) -> Column:
    """One JSON object with every event field, nulls written explicitly."""
    names = fields or EVENT_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def message_key(user_id: Column | str = "user_id") -> Column:
    """The message key: the viewer id in decimal digits as UTF-8 bytes."""
    col = F.col(user_id) if isinstance(user_id, str) else user_id
    return col.cast("string").cast("binary")
