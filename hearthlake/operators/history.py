"""Slowly changing history (type 2) built from repeated sightings.

Both builders first reduce sightings to one row per state (or per distinct
ordered sighting) with partial aggregation, and only then use windows. A
window partitions by entity id, and after the reduction an entity holds at
most one row per state or per batch, so a listing seen millions of times
does not become one huge window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlake.operators.latest import first_value_nulls_first


def close_intervals(
    versions: DataFrame, entity: str, start: str, order_ties: Sequence[str], end: str = "valid_to"
) -> DataFrame:
    """Add ``end``: the next version's ``start`` minus one day, null for the
    last version of an entity. Versions are ordered by ``start`` then
    ``order_ties``, nulls first."""
    w = Window.partitionBy(entity).orderBy(
        F.col(start).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order_ties]
    )
    return versions.withColumn(end, F.date_sub(F.lead(start).over(w), 1))


def first_per_state(
    rows: DataFrame,
    entity: str,
    state: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str],
) -> DataFrame:
    """Earliest row per (entity, state), nulls equal; ``order`` ranks rows
    (least first, nulls first) and ``carried`` columns come from that row.

    A return to an earlier state is not a new version.
    """
    chosen = F.min(
        F.struct(
            F.struct(*[F.col(c) for c in order]).alias("o"),
            F.struct(*[F.col(c) for c in carried]).alias("p"),
        )
    ).alias("__first")
    out = rows.groupBy(entity, *state).agg(chosen)
    return out.select(
        entity,
        *state,
        *[F.col(f"__first.o.{c}").alias(c) for c in order],
        *[F.col(f"__first.p.{c}").alias(c) for c in carried if c not in order],
    )


def consecutive_versions(
    rows: DataFrame,
    entity: str,
    state: Sequence[str],
    order: Sequence[str],
    carried: str,
    start: str,
) -> DataFrame:
    """A version starts at an entity's first row and wherever ``state``
    differs (null-safe) from the previous row in ``order`` (nulls first).

    Rows that tie on every ``order`` column and the state are collapsed first
    (partial aggregation), keeping the least ``carried`` value, nulls first.
    Returns ``entity``, the state, ``carried``, ``start`` and ``__seq``, the
    position of the version's first row within its entity.
    """
    keys = list(dict.fromkeys([*order, *state]))
    collapsed = rows.groupBy(entity, *keys).agg(first_value_nulls_first(carried).alias(carried))
    w = Window.partitionBy(entity).orderBy(*[F.col(c).asc_nulls_first() for c in keys])
    changed = None
    for s in state:
        differs = ~F.col(s).eqNullSafe(F.lag(s).over(w))
        changed = differs if changed is None else (changed | differs)
    marked = collapsed.withColumn("__seq", F.row_number().over(w))
    marked = marked.withColumn("__starts", (F.col("__seq") == 1) | changed)
    return marked.where("__starts").select(
        entity, *state, carried, F.col(order[0]).alias(start), "__seq"
    )
