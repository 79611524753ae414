"""Triage reports that help operators diagnose rejected records, provisional matches and missing events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.event_format import GAMEPLAY_TOPIC
from ringside.functions.json import with_top_level_strings
from ringside.functions.logic import all_of, first_match
from ringside.models.declarations import match_manifests
from ringside.models.events import (
    simulate_reconciliation,
    is_pending,
    count_pending_per_match,
    filter_visible,
    with_fields,
)
from ringside.models.matches import compute_match_results
from ringside.operators.grouping import sum_by_key
from ringside.operators.joins import matching, lookup_stored_keys
from ringside.operators.skew import repartition_if_small
from ringside.schemas import EVENT_KEY, MATCH_KEY, OFFSET_KEY
from ringside.sources.scratch import stage
from ringside.wire.decode import with_unvalidated_identity
from ringside.wire.validate import accepted


def _with_event_identifiers(rejections: DataFrame) -> DataFrame:
    """Extract `run_id` and `event_id` from bodies that are well-formed JSON objects containing them as strings."""
    return with_top_level_strings(rejections, "body", "run_id", "event_id").drop("body")


def rejection_summary(rejections: DataFrame, facts: DataFrame) -> DataFrame:
    """Count rejections by namespace, topic and reason class, and how many were `recovered` by a valid delivery."""
    group_cols = ["topic", F.substring_index("reason", ":", 1).alias("reason_class")]
    rejection_counts = stage(
        _with_event_identifiers(rejections)
        .groupBy(*EVENT_KEY, *group_cols)
        .agg(
            F.count("*").alias("records"),
            F.min("processed_at").alias("first"),
            F.max("processed_at").alias("last"),
        )
    )

    def count_non_null_records(*columns: str) -> Column:
        return F.sum(
            F.when(all_of(map(F.isnotnull, columns)), F.col("records")).otherwise(0)
        )

    return (
        rejection_counts.join(
            lookup_stored_keys(facts, rejection_counts, EVENT_KEY).withColumn(
                "stored", F.lit(True)
            ),
            EVENT_KEY,
            "left",
        )
        .groupBy("namespace", "topic", "reason_class")
        .agg(
            F.sum("records").alias("records"),
            count_non_null_records("run_id", "event_id").alias("identified"),
            count_non_null_records("stored").alias("recovered"),
            F.min("first").alias("first_at"),
            F.max("last").alias("last_at"),
        )
    )


def diagnose_provisional_matches(facts: DataFrame) -> DataFrame:
    """Report how each provisional match differs from its manifest, and whether reconciliation would complete it."""
    pending_counts = stage(count_pending_per_match(facts))
    reconciled = compute_match_results(
        simulate_reconciliation(facts), only=pending_counts
    )
    simulated_statuses = pending_counts.join(
        reconciled.selectExpr(*MATCH_KEY, "status AS prospect"), MATCH_KEY
    )
    provisional = compute_match_results(facts).filter("status = 'provisional'")
    return provisional.join(simulated_statuses, MATCH_KEY, "left").selectExpr(
        *MATCH_KEY,
        "expected_gameplay_count - matched_ids AS missing_ids",
        "actual_gameplay_count - matched_ids AS undeclared_facts",
        "(sequence_max = gameplay_sequence_max) IS TRUE AS sequence_ok",
        "roster_size - matched_players AS unmatched_players",
        "coalesce(pending_late, 0) AS pending_late",
        "prospect <=> 'corrected' AS fixed_by_reconcile",
    )


def find_missing_events(
    facts: DataFrame, records: DataFrame, rejections: DataFrame
) -> DataFrame:
    """Return manifest events missing from the match's visible gameplay facts, with their location in `whereabouts`."""
    expected = match_manifests(facts).select(
        *MATCH_KEY, F.explode("expected_event_ids").alias("event_id")
    )
    received = with_fields(
        filter_visible(facts).filter(F.col("topic") == GAMEPLAY_TOPIC), "match_id"
    )
    missing = stage(expected.join(received, [*MATCH_KEY, "event_id"], "anti"))

    candidate_records = matching(
        with_unvalidated_identity(repartition_if_small(records, *OFFSET_KEY)),
        missing,
        EVENT_KEY,
    )
    locations = {
        "pending_late": facts.filter(is_pending()),
        "in_backlog": accepted(candidate_records),
        "rejected": _with_event_identifiers(rejections),
    }
    location_counts = sum_by_key(
        EVENT_KEY,
        *(
            df.select(*EVENT_KEY, F.lit(True).alias(name))
            for name, df in locations.items()
        ),
    )
    location_col = first_match((F.col(name) > 0, name) for name in locations).otherwise(
        "unknown"
    )
    return missing.join(location_counts, EVENT_KEY, "left").select(
        *MATCH_KEY, "event_id", location_col.alias("whereabouts")
    )
