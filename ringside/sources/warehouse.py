"""The warehouse: the root directory for a deployment's tables, archives, exports and streaming state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ringside.functions.time import DAY, HOUR
from ringside.schemas import TABLE_SCHEMAS
from ringside.sources.inputs import input_path
from ringside.sources.layout import BY_RUN, UNPARTITIONED, Layout
from ringside.sources.scratch import create_scratch_folder
from ringside.sources.table import Table

# Only late facts are ever updated, so they are partitioned separately.
_FACTS_LAYOUT = Layout(
    "run_id", split_by=["excessively_late"], order=["namespace", "topic"]
)
_LAYOUTS = {
    "raw_events": _FACTS_LAYOUT,
    "quarantined_events": _FACTS_LAYOUT,
    "rejections": Layout("kafka_offset", span=2**32),
    "metric_samples": Layout("sampled_at", span=HOUR),
    "offset_polls": Layout("polled_at", span=DAY),
    "window_observations": BY_RUN,
    "match_leaderboard": BY_RUN,
}


class Warehouse:
    """Resolves tables and storage paths under `root`.

    Until a table is first written, reads return the Parquet data at its path in `initial`, or no rows if it has none.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, str | None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.archive_root = f"{self.root}/archive"
        self.export_root = f"{self.root}/exports"
        self.topic_root = f"{self.root}/topics"
        self._initial = initial or {}
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, **initial: str | None) -> Warehouse:
        """Create a warehouse in the shared scratch directory. The `initial` data is never modified."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), initial)

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> Warehouse:
        """Create a `scratch` warehouse with the given tables seeded from `data_dir`."""
        return cls.scratch(
            spark, **{name: input_path(data_dir, name) for name in table_names}
        )

    @property
    def facts(self) -> Table:
        return self.table("raw_events")

    def table(self, name: str) -> Table:
        if name not in self._tables:
            layout = _LAYOUTS.get(
                name, BY_RUN if name.startswith("live_") else UNPARTITIONED
            )
            location = f"{self.root}/tables/{name}"
            initial = self._initial.get(name)
            self._tables.setdefault(
                name,
                Table(self.spark, location, TABLE_SCHEMAS.get(name), layout, initial),
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def stream_folder(self, job_name: str) -> str:
        """Return the checkpoint and state directory for a streaming job."""
        return f"{self.root}/streams/{job_name}"
