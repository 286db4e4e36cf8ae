"""Feed-quality checks: rule failures, repeats, nulls and lookup problems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.aggregates import row_count
from meterline.functions.ids import is_decimal_id
from meterline.functions.time import month_start
from meterline.operators.clean import DEFAULT_RULES, Rule, any_failure, with_rule_flags
from meterline.operators.zones import ZoneLookup, anti_match
from meterline.schema import UNIFIED_COLUMNS


def rule_failure_counts(trips_with_duration: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Per fleet: rows, rows failing each rule (a row can fail several) and rows kept."""
    flagged = with_rule_flags(trips_with_duration, rules)
    fails = [F.count_if(F.col(r.flag)).alias(r.flag.replace("bad_", "fail_")) for r in rules]
    return (flagged.groupBy("taxi_type")
            .agg(row_count().alias("trips"), *fails, F.count_if(~any_failure(rules)).alias("kept")))


def _by_digest(records: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``records`` with a ``__digest`` of ``columns``, and the digests that two or more of them have.

    Equal records have equal digests, so a digest found once belongs to a record
    without a copy. Counting digests takes a fraction of the memory that counting
    whole records takes, when nearly all of them differ.
    """
    keyed = records.withColumn("__digest", F.xxhash64(*columns))
    shared = keyed.groupBy("__digest").agg(row_count().alias("__rows")).where("__rows > 1").select("__digest")
    return keyed, shared


def repeated_records(unified: DataFrame, columns: Sequence[str] = UNIFIED_COLUMNS) -> DataFrame:
    """Each record delivered two or more times, with its number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. Only records
    that share their digest with another are grouped as a whole. The partial
    aggregates collapse a record repeated many times within each task.
    """
    keyed, shared = _by_digest(unified, columns)
    return (keyed.join(shared, "__digest", "left_semi").groupBy(*columns).agg(row_count().alias("copies"))
            .where(F.col("copies") >= F.lit(2)))


def distinct_records(unified: DataFrame) -> DataFrame:
    """One row per distinct record; only those that share their digest with another are compared as a whole."""
    keyed, shared = _by_digest(unified, unified.columns)
    single = keyed.join(shared, "__digest", "left_anti").drop("__digest")
    # Grouping turns -0.0 into 0.0, and so does adding zero.
    single = single.withColumns({f.name: (F.col(f.name) + F.lit(0.0)).cast(f.dataType) for f in unified.schema
                                 if isinstance(f.dataType, (T.FloatType, T.DoubleType))})
    return single.unionByName(keyed.join(shared, "__digest", "left_semi").drop("__digest").distinct())


def null_field_counts(unified: DataFrame, columns: Sequence[str] = UNIFIED_COLUMNS,
                      by: str = "taxi_type") -> DataFrame:
    """Per fleet and column: the fleet's rows and how many hold NULL there.

    One aggregate with a conditional count per column, unpivoted afterwards;
    NaN is a value, not a NULL.
    """
    counted = [c for c in columns if c != by]
    agg = unified.groupBy(by).agg(row_count().alias("rows"),
                                  *[F.count_if(F.col(c).isNull()).alias(c) for c in counted])
    if by in columns:
        agg = agg.withColumn(by + "__nulls", F.lit(0).cast("bigint"))
    values = [c if c != by else by + "__nulls" for c in columns]
    long = agg.unpivot([by, "rows"], values, "column_name", "nulls")
    return long.select(by, F.regexp_replace("column_name", "__nulls$", "").alias("column_name"),
                       "rows", "nulls")


def out_of_period_trips(unified: DataFrame, year: int = 2024) -> DataFrame:
    """Trips whose pickup lies outside ``year``, per fleet and pickup month."""
    ts = F.col("pickup_datetime")
    return (unified.where(ts.isNotNull() & (F.year(ts) != F.lit(year)))
            .groupBy("taxi_type", month_start(ts).alias("pickup_month"))
            .agg(row_count().alias("trips")))


def zone_lookup_issues(lookup: DataFrame) -> DataFrame:
    """Lookup rows with a problem, first that applies: bad_id, repeated_id,
    padded_id, missing_name. Rows without a problem are left out."""
    parsed = lookup.withColumn(
        "_id", F.when(is_decimal_id("LocationID"), F.trim("LocationID").try_cast("decimal(38,0)")))
    repeats = (parsed.where(F.col("_id").isNotNull()).groupBy("_id")
               .agg(row_count().alias("_copies")))
    joined = parsed.join(repeats, "_id", "left")
    raw = F.col("LocationID")
    issue = (F.when(~is_decimal_id(raw), F.lit("bad_id"))
             .when(F.col("_copies") > 1, F.lit("repeated_id"))
             .when(raw != F.trim(raw), F.lit("padded_id"))
             .when(F.col("Zone").isNull() | F.col("Zone").rlike(r"^\s*$"), F.lit("missing_name")))
    return (joined.select("LocationID", "Zone", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def unmatched_location_ids(valid: DataFrame, zones: ZoneLookup) -> DataFrame:
    """Trip ids, per role and fleet, that no lookup row reads as; with trip counts.

    The trips are scanned once: ``stack`` turns each trip into its pickup and
    drop-off (role, id) rows inside the scan's stage, and the counts are
    aggregated (partially, before the shuffle) so the anti join only sees one
    row per (role, fleet, id).
    """
    roles = (valid.select("taxi_type",
                          F.stack(F.lit(2), F.lit("pickup"), F.col("PULocationID"),
                                  F.lit("dropoff"), F.col("DOLocationID")).alias("role", "location_id"))
             .where(F.col("location_id").isNotNull()))
    counts = roles.groupBy("role", "taxi_type", "location_id").agg(row_count().alias("trips"))
    return anti_match(counts, zones, "location_id").select("role", "taxi_type", "location_id", "trips")
