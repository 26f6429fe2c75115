"""Top-1 per key as an aggregation.

``max(struct(order..., payload...))`` picks the row with the greatest order
values per key. Unlike ``row_number()`` over a window it is a hash
aggregation with a map-side partial step, so a key that holds a large share
of all rows is reduced inside each input partition before the shuffle and
never gathered into one task. Remaining ties are settled by the payload
columns themselves, which makes the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER = "__order"
_PAYLOAD = "__payload"


def _order_struct(order: Sequence[Column | str]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(cols)])


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str],
    greatest: bool = True,
) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row whose ``order``
    values are greatest (or least), nulls ranking lowest.

    Returns ``keys`` followed by ``payload`` columns of the chosen row.
    """
    pick = F.max if greatest else F.min
    payload = [p for p in payload if p not in keys]
    chosen = pick(
        F.struct(_order_struct(order).alias(_ORDER), F.struct(*payload).alias(_PAYLOAD))
    ).alias("__top")
    out = df.groupBy(*keys).agg(chosen)
    return out.select(*keys, *[F.col(f"__top.{_PAYLOAD}.{p}").alias(p) for p in payload])


def first_value_nulls_first(c: str) -> Column:
    """Aggregate: the least value of ``c`` where null counts as least."""
    return F.min(F.struct(F.col(c).alias("v")))["v"]
