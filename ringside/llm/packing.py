"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.llm.bpe import token_count
from ringside.llm.configuration_lp import Configuration, plan_sequences
from ringside.llm.salting import with_salted_rank
from ringside.llm.vocabulary import ID_BYTES
from ringside.sources.scratch import stage

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def cut(
    encoded: DataFrame,
    capacity: int,
    end_id: int | None = None,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Split `bpe.encode` output into pieces with columns `id_col`, `piece` (0-based), `start`, `length` and `ids`.

    `end_id`, if set, is appended to each document. Documents that then exceed `capacity` are split into full-size
    pieces, except that the first may be shorter. Null token ids are treated as empty, and a document with no tokens
    yields no pieces. Rows with a null or duplicate `id_col` are processed normally.
    """
    suffix = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
    docs = encoded.select(
        id_col, F.concat(F.coalesce(ids_col, F.lit(b"")), F.lit(suffix))
    ).toDF("id", "ids")
    num_tokens = token_count("ids")
    end_offsets = F.when(
        num_tokens > 0,
        F.sequence((num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity)),
    )
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    return docs.select(
        "id", "ids", F.posexplode(end_offsets).alias("piece", "end")
    ).select(
        F.col("id").alias(id_col),
        "piece",
        start.alias("start"),
        (F.col("end") - start).alias("length"),
        F.substring(
            "ids", start * ID_BYTES + 1, (F.col("end") - start) * ID_BYTES
        ).alias("ids"),
    )


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Pack rows contiguously into sequences, adding or replacing `sequence_id` (0-based) and `offset`.

    Each sequence holds at most `capacity` tokens. Only the length histogram is collected to the driver. The packing
    plan built from it allocates a range of slots per length, and pieces are assigned by rank within their length.
    Duplicate rows each get their own slot. Raises `ValueError` if a length is null, zero or above `capacity`.
    """
    with_length = pieces.select(
        F.struct("*").alias("whole"), F.coalesce(length_col, F.lit(0)).alias("length")
    )
    with_row_id = stage(
        with_length.withColumn("row", F.monotonically_increasing_id()), bulky=True
    )
    plan = plan_sequences(
        dict(with_row_id.groupBy("length").count().collect()), capacity
    )
    # Safe to broadcast: the plan size is bounded by the capacity, regardless of the number of pieces.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(_build_slots(plan)))
    ranked = with_salted_rank(with_row_id, "length", ["row"])
    assigned = ranked.join(
        slots, F.expr("length = slot_length AND first_rank <= rank AND rank < end_rank")
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div copies")
    offset = F.expr("first_offset + (rank - first_rank) % copies * length")
    output_row = (
        F.col("whole").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(output_row.alias("whole")).select("whole.*")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack` output by `sequence_id` into concatenated `ids` and the start `offsets` of the pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _build_slots(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build one row per (configuration, length) that maps a range of ranks to sequence ids and offsets."""
    slots, next_rank, sequence_id = [], {}, 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, copies in configuration:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + num_sequences * copies
            slots.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (length, rank, next_rank[length], copies, sequence_id, offset),
                    )
                )
            )
            offset += length * copies
        sequence_id += num_sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
