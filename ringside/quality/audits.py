"""Cross-event audits that detect data quality issues that per-event validation cannot catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.event_format import (
    COMBAT_TYPES,
    ENVELOPE_FIELDS,
    FULL_HEALTH,
    PAYLOAD_FIELDS,
    Field,
)
from ringside.functions.time import add_seconds
from ringside.models.events import (
    WINDOW_SECONDS,
    entity_id,
    is_type,
    typed_events,
    with_fields,
)
from ringside.operators.grouping import sum_by_key, union_all
from ringside.operators.joins import matching, lookup_stored_keys
from ringside.operators.running import RunningAggregate, with_running_aggregates
from ringside.operators.skew import repartition_if_small
from ringside.schemas import (
    EVENT_KEY,
    MATCH_KEY,
    OBSERVATION_KEY,
    OFFSET_KEY,
    RUN_KEY,
    SERVER_KEY,
)
from ringside.sources.scratch import stage
from ringside.wire.decode import deduplicate_records, with_unvalidated_identity
from ringside.wire.validate import accepted, read_event


def find_health_discontinuities(facts: DataFrame) -> DataFrame:
    """Return hits whose starting health differs from what the previous hit left, and eliminations at nonzero health."""
    combat_events = typed_events(
        facts,
        COMBAT_TYPES,
        "match_id",
        "victim_id",
        "sequence",
        "health_before",
        "health_after",
    )
    output_cols = [*EVENT_KEY, "match_id", "victim_id", "event_type", "sequence"]
    hit = F.when(
        is_type("damage_dealt"), F.struct("sequence", "event_id", "health_after")
    )
    with_last_hit = with_running_aggregates(
        combat_events.select(*output_cols, "health_before", "health_after"),
        [*MATCH_KEY, "victim_id"],
        ["sequence", "event_id"],
        last_hit=RunningAggregate("max", hit, include_current=False),
    )
    return with_last_hit.select(
        *output_cols,
        F.coalesce("last_hit.health_after", F.lit(FULL_HEALTH)).alias(
            "expected_health"
        ),
        F.zeroifnull("health_before").alias("stated_health"),
    ).filter("expected_health != stated_health")


def sequence_gaps(facts: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers for each source. Pending late facts count as received."""
    source_key = [*RUN_KEY, "topic", "entity_id"]
    events = with_fields(facts, "match_id", "server_id", "sequence").withColumn(
        "entity_id", entity_id()
    )
    sequences = (
        events.filter("sequence >= 1").select(*source_key, "sequence").distinct()
    )
    return (
        with_running_aggregates(
            sequences,
            source_key,
            ["sequence"],
            previous=RunningAggregate("max", "sequence", include_current=False),
        )
        .selectExpr(
            *source_key,
            "coalesce(previous, 0) + 1 AS gap_start",
            "sequence - 1 AS gap_end",
        )
        .filter("gap_start <= gap_end")
        .withColumn("missing", F.expr("gap_end - gap_start + 1"))
    )


def _content_hash() -> Column:
    """Hash the content of a parsed event, ignoring JSON formatting differences and `emitted_at`."""

    def normalize_field(path: str, field: Field) -> str:
        # Adding zero normalizes -0.0 to 0.0, the only pair of equal numbers that serialize differently.
        exprs_by_type = {
            "double": f"{path} + 0",
            "array<double>": f"transform({path}, one -> one + 0)",
        }
        return exprs_by_type.get(field.data_type.simpleString(), path)

    field_exprs = [
        f"{normalize_field(f'{parent}.{name}', field)} AS {name}"
        for parent, fields in (
            ("event", ENVELOPE_FIELDS),
            ("event.payload", PAYLOAD_FIELDS),
        )
        for name, field in fields.items()
        if name != "emitted_at"
    ]
    return F.sha2(F.to_json(F.struct(*map(F.expr, field_exprs))), 256)


def payload_conflicts(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Return event keys with conflicting content across valid `records` and stored `facts`.

    Deduplication keeps the first delivery, so these conflicts would otherwise go unnoticed.
    """
    keyed_records = with_unvalidated_identity(
        repartition_if_small(records, *OFFSET_KEY)
    )
    delivery_counts = stage(
        keyed_records.groupBy(*EVENT_KEY).agg(F.count("*").alias("versions"))
    )
    # Only keys that occur more than once need to be validated and compared.
    stored_counts = lookup_stored_keys(facts, delivery_counts, EVENT_KEY).withColumn(
        "versions", F.lit(1)
    )
    duplicate_keys = stage(
        sum_by_key(EVENT_KEY, delivery_counts, stored_counts).filter("versions > 1")
    )

    incoming = accepted(
        deduplicate_records(
            keyed_records.join(duplicate_keys, EVENT_KEY, "semi").select(
                *records.columns
            )
        )
    )
    existing = matching(facts, duplicate_keys, EVENT_KEY).withColumn(
        "event", read_event("envelope")
    )
    versions = union_all(
        df.select(*EVENT_KEY, "event", F.lit(is_stored).alias("stored"))
        for df, is_stored in ((incoming, False), (existing, True))
    )
    return (
        versions.select(*EVENT_KEY, "stored", _content_hash().alias("content"))
        .groupBy(*EVENT_KEY)
        .agg(
            F.count_distinct("content").alias("variants"),
            F.count_if(~F.col("stored")).alias("deliveries"),
            F.bool_or("stored").alias("stored"),
        )
        .filter("variants > 1")
    )


def find_window_drift(observations: DataFrame, windows: DataFrame) -> DataFrame:
    """Return windows whose streaming count is `under` or `over` the count from stored facts, or is `unobserved`."""
    window_end = add_seconds("window_start", WINDOW_SECONDS).alias("window_end")
    canonical_counts = windows.select(
        *SERVER_KEY, window_end, F.col("sample_count").alias("canonical_count")
    )
    drift_expr = """CASE
        WHEN observed_count IS NULL THEN 'unobserved'
        WHEN observed_count < canonical_count THEN 'under'
        WHEN observed_count > canonical_count THEN 'over' END"""
    return (
        observations.withColumnRenamed("sample_count", "observed_count")
        .join(canonical_counts, OBSERVATION_KEY, "full")
        .fillna(0, "canonical_count")
        .withColumn("drift", F.expr(drift_expr))
        .filter(F.isnotnull("drift"))
    )
