"""Repeated records are found by digest first, and training rows are dealt in parts of bounded size."""

from __future__ import annotations
from meterline.operators.quality import distinct_records, repeated_records

# Made-up records: NULLs in different places, and numbers that count as equal.
RECORDS = [(1, None, 0.0), (1, None, -0.0), (None, 1, 0.0), (2, 2, float("nan")), (2, 2, float("nan")),
           (2, 2, float("nan")), (3, 3, 1.5), (None, None, None), (None, None, None)]


def shown(rows) -> list[str]:
    return sorted(str(tuple(0.0 if v == 0 else v for v in row)) for row in rows)


def test_only_records_with_a_shared_digest_are_grouped_whole(spark):
    records = spark.createDataFrame(RECORDS, "a int, b int, c double")
    repeated = repeated_records(records, records.columns)
    assert shown(repeated.collect()) == shown([(1, None, 0.0, 2), (2, 2, float("nan"), 3), (None, None, None, 2)])
    assert "LeftSemi" in repeated._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_records_compare_only_those_with_a_shared_digest(spark):
    records = spark.createDataFrame(RECORDS, "a int, b int, c double")
    distinct = distinct_records(records)
    assert shown(distinct.collect()) == shown([(1, None, 0.0), (None, 1, 0.0), (2, 2, float("nan")), (3, 3, 1.5),
                                               (None, None, None)])
    lone = distinct_records(spark.createDataFrame([(1, None, -0.0)], "a int, b int, c double")).first()
    assert str(lone.c) == "0.0"
    assert "LeftAnti" in distinct._jdf.queryExecution().optimizedPlan().toString()
