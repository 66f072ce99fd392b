"""Table-writing jobs, integrity checks and stage counts against SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cartlens.plans import queries as q


def test_strict_star_ids_are_dense_at_any_partition_count(spark, sf001):
    from cartlens.operators import quality, strict_star

    clean = quality.clean_strict(quality.flag_rows(q.raw_events(spark, sf001)))
    n = clean.count()
    for ranges in (1, 3, 16):
        from cartlens.operators.dense_ids import with_dense_ids

        ids = with_dense_ids(strict_star.fact_rows(clean), ["source_file", "line_no"], "event_id", 1, ranges)
        got = ids.agg(F.min("event_id"), F.max("event_id"), F.countDistinct("event_id")).first()
        assert tuple(got) == (1, n, n)
        # Ids follow source order.
        ordered = ids.orderBy("source_file", "line_no").select("event_id").collect()
        assert [r[0] for r in ordered] == list(range(1, n + 1))
