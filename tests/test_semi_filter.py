"""The filter that spares a join the rows without a partner."""

from __future__ import annotations

from hearthlake.operators.semi_filter import with_likely_partner


def test_rows_without_partner_are_dropped_before_the_join(spark):
    large = spark.createDataFrame([(i, "t") for i in [*range(-500, 5000), 7, None]], "id int, text string")
    small = spark.createDataFrame([(i,) for i in [*range(-7000, 7000, 7), 7, None]], "id bigint")
    kept = [r.id for r in with_likely_partner(large, small, "id").collect()]
    partners = [i for i in [*range(-500, 5000), 7] if i % 7 == 0]
    assert set(partners) <= set(kept) and len(kept) < len(partners) + 20 and kept.count(7) == 2
    assert with_likely_partner(large, small.limit(0), "id").count() == 0
