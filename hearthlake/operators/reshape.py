"""Reshaping numbered slot columns (``<family>_<n>_<field>``) to and from rows.

Raw listing rows carry repeated children (rooms, images) as numbered column
groups. Slot columns are found once from the schema on the driver; the data
work is a single ``inline`` generator per row, so no per-cell regular
expressions run on executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot_columns(columns: Sequence[str], family: str) -> dict[int, dict[str, str]]:
    """Map slot number -> {field: column name} for columns ``<family>_<n>_<field>``."""
    pattern = re.compile(rf"^{re.escape(family)}_(\d+)_(.+)$")
    slots: dict[int, dict[str, str]] = {}
    for c in columns:
        m = pattern.match(c)
        if m:
            slots.setdefault(int(m.group(1)), {})[m.group(2)] = c
    return dict(sorted(slots.items()))


def explode_slots(
    df: DataFrame,
    keep: Sequence[str],
    slots: dict[int, dict[str, str]],
    fields: Sequence[tuple[str, str, str]],
    index_name: str,
) -> DataFrame:
    """One row per input row and slot, for slots with any non-null listed field.

    ``fields`` lists (output name, slot field, Spark type); a field a slot
    lacks is null. ``keep`` columns are carried. Slot numbers become
    ``index_name`` (bigint), so all-null slots leave gaps.
    """
    structs = []
    for n, cols in slots.items():
        members = [F.lit(n).cast("bigint").alias(index_name)]
        for out, field, typ in fields:
            src = F.col(cols[field]).cast(typ) if field in cols else F.lit(None).cast(typ)
            members.append(src.alias(out))
        structs.append(F.struct(*members))
    exploded = df.select(*keep, F.inline(F.array(*structs)))
    any_value = None
    for out, _, _ in fields:
        present = F.col(out).isNotNull()
        any_value = present if any_value is None else (any_value | present)
    return exploded.where(any_value)


def text_of(c: Column) -> Column:
    """A slot value as text; integers become plain decimal digits."""
    return c.cast("string")


def unpivot_slots(
    df: DataFrame,
    keep: Sequence[str],
    families: dict[str, dict[int, dict[str, str]]],
    family_name: str = "family",
    index_name: str = "slot_index",
    field_name: str = "field",
    value_name: str = "value",
) -> DataFrame:
    """Wide slot columns to long rows (family, index, field, value as text),
    dropping null values. Grouping the rows back by input row, family and
    slot restores every non-null slot value."""
    structs = []
    for family, slots in families.items():
        for n, cols in slots.items():
            for field, col in sorted(cols.items()):
                structs.append(
                    F.struct(
                        F.lit(family).alias(family_name),
                        F.lit(n).cast("bigint").alias(index_name),
                        F.lit(field).alias(field_name),
                        text_of(F.col(col)).alias(value_name),
                    )
                )
    long = df.select(*keep, F.inline(F.array(*structs)))
    return long.where(F.col(value_name).isNotNull())


def null_columns(df: DataFrame) -> list[str]:
    """Columns that are null on every row, found with one aggregation."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0]


def drop_null_columns(df: DataFrame) -> DataFrame:
    """``df`` without the columns that are null on every row."""
    return df.drop(*null_columns(df))
