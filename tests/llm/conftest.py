"""Fixtures for small text datasets. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id ids row record leader hash bucket weight copies rest tree leaf bytes rank length start offset fingerprint whole"
    " label first header payload digest language symbols bits count turn spans turns score kept _salt"
).split()

# Null, empty, blank and very long texts, ties, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "twice the same row"),
    (4, "twice the same row"),
    (5, "twice the same row"),
    (5, "one id with another text"),
    (None, "one id with another text"),
    (None, "no id at all, naïve 日本語 🦊"),
    (6, " ".join(f"word{number * number % 9973}" for number in range(40_000))),
]


def prose(seed: int, num_words: int) -> str:
    """Generate reproducible text from random syllables and punctuation."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vo ul den sha pi or ne".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory for (id, text) or (id, text, language) rows that adds a column per conflicting name."""

    def create_documents(
        rows: Iterable[tuple], session: SparkSession = spark
    ) -> DataFrame:
        schema = pa.schema(
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        )
        extra_cols = (
            F.lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        )
        return session.createDataFrame(table).repartition(3).select("*", *extra_cols)

    return create_documents


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> Callable[[str], list[dict]]:
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
