"""Tests for ranking wide rows by serial number, as used by the replay job."""

import random

import pyarrow as pa

from ringside.jobs.archive import archive_runs
from ringside.jobs.replay import replay
from ringside.operators.running import with_rank_by_serial
from ringside.sources.scratch import stage
from tests.support.compare import assert_same_rows
from tests.support.telemetry import facts


def test_rank_matches_row_number_with_gaps_ties_nulls_and_extremes(any_size):
    rng = random.Random(3)
    serials = [
        *range(-70, 130),
        *rng.sample(range(200, 900), 90),
        *[1000] * 20,
        1001,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]
    rows = [
        {"key": key, "serial": serial, "tie": rng.random()}
        for key in ("a", None)
        for serial in serials
    ]
    df = stage(any_size.createDataFrame(pa.Table.from_pylist(rows)))
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY key ORDER BY serial, tie)) AS rank"
    )
    assert_same_rows(with_rank_by_serial(df, ["key"], "serial", ["tie"]), expected_df)
