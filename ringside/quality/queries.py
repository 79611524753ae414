"""Predefined data quality tests, audits and triage reports that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringside.models import declarations, matches, servers
from ringside.models.sessions import current_sessions
from ringside.operators.grouping import clock
from ringside.plans.model_graph import Models
from ringside.quality import audits, rules, triage
from ringside.quality.suite import run_suite
from ringside.sources.inputs import read_facts, read_input, read_records


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 22 data tests."""
    return run_suite(Models(read_facts(spark, data_dir)))


def check_server_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return servers that have multiple regions, or have windows but no dimension row."""
    facts = read_facts(spark, data_dir)
    dim_servers = declarations.dim_servers(declarations.match_definitions(facts))
    return rules.find_invalid_servers(
        dim_servers, servers.window_counts(servers.server_samples(facts))
    )


def check_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that are still connected after their run has finished and become inactive."""
    facts = read_facts(spark, data_dir)
    return rules.open_sessions(
        current_sessions(facts),
        matches.settled_matches(facts),
        clock(facts, "processed_at"),
    )


def check_placements_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placements assigned to more than one player in a match."""
    return rules.find_duplicate_placements(
        matches.player_match_facts(read_facts(spark, data_dir))
    )


def check_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete matches that have invalid totals or do not have exactly one winner."""
    return rules.find_invalid_outcomes(
        matches.compute_match_results(read_facts(spark, data_dir))
    )


def check_health_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits and eliminations that are inconsistent with the victim's health after the previous hit."""
    return audits.find_health_discontinuities(read_facts(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost events in all four topics from gaps in the producers' sequence numbers."""
    return audits.sequence_gaps(read_facts(spark, data_dir))


def payload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event keys that were delivered with conflicting content."""
    return audits.payload_conflicts(
        read_records(spark, data_dir), read_facts(spark, data_dir)
    )


def window_observation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows whose streaming counts do not match the stored facts."""
    windows = servers.window_counts(servers.server_samples(read_facts(spark, data_dir)))
    return audits.find_window_drift(
        read_input(spark, data_dir, "window_observations"), windows
    )


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by namespace, topic and reason, and how many were recovered by a valid delivery."""
    return triage.rejection_summary(
        read_input(spark, data_dir, "rejections"), read_facts(spark, data_dir)
    )


def provisional_match_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each provisional match is not final, and whether reconciliation would complete it."""
    return triage.diagnose_provisional_matches(read_facts(spark, data_dir))


def missing_manifest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing manifest event, classified as pending, in the backlog, rejected or unknown."""
    rejections = read_input(spark, data_dir, "rejections")
    return triage.find_missing_events(
        read_facts(spark, data_dir), read_records(spark, data_dir), rejections
    )
