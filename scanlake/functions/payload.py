"""Column expressions that read DICOMweb JSON instance headers.

A header is one JSON object keyed by 8-digit hex tag IDs; each entry is
``{"vr": .., "Value": [..]}`` (or ``BulkDataURI`` / ``InlineBinary`` for
binary content).  The payload is parsed once per row with ``try_parse_json``
into a VARIANT; every tag is then a literal variant path, so Catalyst keeps the
parse in a single projection and each attribute read is a cheap path lookup.

One parse rule serves every job: a payload counts only when it is a JSON
object without repeated keys (``try_parse_json`` returns NULL for broken text
and for repeated keys; arrays and scalars are rejected by the object test).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# An integral number: optional sign and digits, at most zeros behind the point.
PLAIN_INTEGER = r"^[+-]?\d+(\.0*)?$"
# Stands behind a payload while it is parsed; see parse_payload.
END_MARK = "~end of payload~"
# An 8-character data-element ID in upper-case hex.
UPPER_HEX_TAG = r"^[0-9A-F]{8}$"


def parse_value(text: Column) -> Column:
    """The text as a VARIANT, or NULL when it is not exactly one JSON value
    without repeated keys.

    The parser ignores text behind the first value.  So the text is parsed as
    the first item of an array with a mark behind it: only if the text is
    exactly one value does the mark come second.
    """
    parsed = parse_marked(text)
    return F.when(is_whole(parsed), marked_value(parsed))


def parse_marked(text: Column) -> Column:
    """The text and the mark behind it as one VARIANT array; see :func:`parse_value`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def is_whole(marked: Column) -> Column:
    """Whether the text of a :func:`parse_marked` array is exactly one value."""
    return F.try_variant_get(marked, "$[1]", "string") == END_MARK


def marked_value(marked: Column) -> Column:
    """The text's value in a :func:`parse_marked` array."""
    return F.try_variant_get(marked, "$[0]", "variant")


def is_object_text(text: Column) -> Column:
    """Whether the text begins as a JSON object does."""
    return text.rlike(r"^\s*\{")


def parse_payload(payload: Column) -> Column:
    """The payload as a VARIANT object, or NULL when it is not one JSON object
    without repeated keys.  Accepts STRING or VARIANT payload columns."""
    text = payload.cast("string")
    return F.when(is_object_text(text), parse_value(text))


def parse_variant_payload(payload: Column) -> Column:
    """A VARIANT payload restricted to objects (for tables already migrated)."""
    return F.when(F.schema_of_variant(payload).startswith("OBJECT"), payload)


def tag_path(*steps: str | int) -> str:
    """A variant path from tag IDs and item positions.

    ``tag_path("52009229", 0, "00289110", 0, "00180050")`` addresses the first
    item of the shared functional group, its first pixel-measures item and the
    slice-thickness entry.  Tag IDs are quoted, so all-digit keys resolve.
    """
    parts = ["$"]
    for step in steps:
        if isinstance(step, int):
            parts.append(f".Value[{step}]")
        else:
            parts.append(f"['{step}']")
    return "".join(parts)


def value_path(tag_steps: tuple[str | int, ...] | str, index: int = 0) -> str:
    """Path to element ``index`` (0-based) of a tag's ``Value`` array."""
    steps = (tag_steps,) if isinstance(tag_steps, str) else tuple(tag_steps)
    return tag_path(*steps) + f".Value[{index}]"


def variant_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text (numbers in their text form, objects as JSON)."""
    return F.try_variant_get(v, path, "string")


def clean_text(raw: Column) -> Column:
    """Trimmed text, with the empty string as NULL."""
    t = F.trim(raw)
    return F.when(t != "", t)


def to_double(raw: Column) -> Column:
    """A number from text: a plain decimal after trimming, else NULL ('1.25mm' is NULL)."""
    t = F.trim(raw)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def to_int(raw: Column) -> Column:
    """An integer from text: an integral number after trimming ('120' and '120.0'), else NULL."""
    t = F.trim(raw)
    return F.when(t.rlike(PLAIN_INTEGER), F.regexp_replace(t, r"\.0*$", "").try_cast("int"))


def to_date(raw: Column) -> Column:
    """A DA date: trimmed, '.', '-' and '/' removed, then a valid yyyyMMdd, else NULL."""
    digits = F.regexp_replace(F.trim(raw), r"[./-]", "")
    return F.when(digits.rlike(r"^\d{8}$"), F.try_to_date(digits, "yyyyMMdd"))


def read_text(v: Column, tag: str, index: int = 0) -> Column:
    return clean_text(variant_text(v, value_path(tag, index)))


def read_number(v: Column, path: str) -> Column:
    """A JSON number in exponent form as double; NULL for text that looks like one."""
    value = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(value).isin("DOUBLE", "FLOAT"), F.try_variant_get(v, path, "double"))


def double_at(v: Column, path: str) -> Column:
    """The number at ``path``: a JSON number, or text that is a plain decimal, else NULL."""
    return double_from(variant_text(v, path), v, path)


def double_from(text: Column, v: Column, path: str) -> Column:
    """:func:`double_at` with the text at ``path`` already read."""
    return F.when(text.contains("E"), read_number(v, path)).otherwise(to_double(text))


def read_double(v: Column, tag: str | tuple, index: int = 0) -> Column:
    return double_at(v, value_path(tag, index))


def read_int(v: Column, tag: str, index: int = 0) -> Column:
    path = value_path(tag, index)
    return int_from(variant_text(v, path), v, path)


def int_from(text: Column, v: Column, path: str) -> Column:
    """The integer at ``path``, whose text is already read: an integral number, else NULL."""
    number = read_number(v, path)
    return F.when(text.contains("E"), F.when(number == F.floor(number), number.try_cast("int"))).otherwise(to_int(text))


def read_array(v: Column, tag: str) -> Column:
    """The whole ``Value`` array as text, each element trimmed; empty ones are NULL and keep their place."""
    return F.transform(array_text(v, tag), clean_text)


def array_text(v: Column, tag: str) -> Column:
    """The whole ``Value`` array as text, as it is written."""
    return F.try_variant_get(v, tag_path(tag) + ".Value", "array<string>")


def has_key(v: Column, tag: str) -> Column:
    """True when the payload has the exact key, with or without a Value."""
    return F.try_variant_get(v, tag_path(tag), "variant").isNotNull()
