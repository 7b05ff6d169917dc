"""Deterministic "first value" aggregates.

Curated tables take, per group and per column, the non-NULL value of the
instance with the smallest SOP instance UID; among rows of that same UID the
latest loaded, then the greatest value.  That is one lexicographic order, so it
is one ``max`` over a struct key: the UID enters through an order-reversing
text key, the load time and the value as they are.  ``max`` is a plain
partial/final aggregate, so the rollup combines map-side and a series holding
a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "0123456789ABCDEF"


def descending_text(c: Column) -> Column:
    """A text key whose ascending order is the descending byte order of ``c``.

    Each hex digit of the UTF-8 bytes is complemented; the trailing 'G' sorts
    after every hex digit, so a string sorts after its own extensions.
    """
    return F.concat(F.translate(F.hex(c), _HEX, _HEX[::-1]), F.lit("G"))


def first_by_instance(value: Column, sop_desc: Column, loaded_at: Column) -> Column:
    """Aggregate: the value of the smallest-UID row having one (ties: latest
    load, then greatest value).  ``sop_desc`` is ``descending_text(sop_uid)``."""
    key = F.struct(sop_desc.alias("k"), loaded_at.alias("t"), value.alias("v"))
    return F.max(F.when(value.isNotNull(), key)).getField("v")


def latest_by(value: Column, *order: Column) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` tuple (then value)."""
    key = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("v"))
    return F.max(key).getField("v")
