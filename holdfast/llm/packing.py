"""Packing document chunks into as few training sequences as possible.

Chunks are hash-partitioned into shards of a few thousand, and each shard is packed independently
by bin completion. Every shard has the same length distribution as the corpus, so sharding costs
only one partially filled sequence per shard. Those sequences are repacked in a second pass.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import InputError
from holdfast.llm import bin_completion
from holdfast.llm.sampling import hash_bucket
from holdfast.operators.joins import HotKeys
from holdfast.workspace import checkpoint

CHUNKS_PER_SHARD = 8_192

_IDS_PER_SHARD = 1 << 32
_SORT_COLUMNS = ("length", "doc_id", "piece")


def pack(chunks: DataFrame, capacity: int, search_steps: int = 500_000) -> DataFrame:
    """Pack chunks into sequences, adding or replacing ``sequence_id`` and ``offset``.

    Offsets start at 0 in each sequence and leave no gaps. ``chunks`` must have ``doc_id``,
    ``piece`` and a ``length`` from 1 to ``capacity``; other columns are passed through. Every row
    is packed, including duplicates and rows with null ids, and empty input produces empty output.
    Chunks of equal length are placed in id order. ``search_steps`` limits each shard's search for
    a packing that improves on best fit.
    """
    chunks = checkpoint(chunks.drop("sequence_id", "offset"))
    has_valid_length = F.col("length").between(1, capacity)
    total_count, valid_count = chunks.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if valid_count < total_count:
        raise InputError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}."
        )

    num_shards = max(1, math.ceil(total_count / CHUNKS_PER_SHARD))
    key = F.struct("doc_id", "piece")
    wrapped = chunks.select(*_SORT_COLUMNS, F.struct("*").alias("row"))
    # Salt hot keys: heavily duplicated rows differ only by their position in the checkpoint.
    salt = F.when(F.col("is_hot"), F.monotonically_increasing_id())
    flagged = HotKeys.of(wrapped, key).mark(wrapped, key, "is_hot")
    packed = _pack_shards(
        flagged, hash_bucket(num_shards, "shard", key, salt), capacity, search_steps
    )
    if num_shards > 1:
        packed = checkpoint(packed)
        is_shortest = F.col("sequence_id") % _IDS_PER_SHARD == 0
        to_repack = packed.filter(is_shortest)
        num_repack_shards = math.ceil(to_repack.count() / CHUNKS_PER_SHARD)
        shard = num_shards + hash_bucket(num_repack_shards, "rest", "sequence_id")
        packed = packed.filter(~is_shortest).union(
            _pack_shards(to_repack, shard, capacity, search_steps)
        )
    return packed.select("row.*", "sequence_id", "offset")


def _pack_shards(
    wrapped: DataFrame, shard: Column, capacity: int, search_steps: int
) -> DataFrame:
    """Pack each shard's ``row`` structs, and assign sequence ids from shortest to longest.

    Existing assignments are kept unless repacking reduces the number of sequences.
    """
    output_cols = ["row", "sequence_id", "offset"]

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        bins = bin_completion.pack(table["length"].to_pylist(), capacity, search_steps)
        if "sequence_id" in table.column_names and len(
            table["sequence_id"].unique()
        ) <= len(bins):
            return table.select(output_cols)
        first_id = table["shard"][0].as_py() * _IDS_PER_SHARD
        slots = sorted(
            (length, sequence_id, offset)
            for sequence_id, lengths in enumerate(sorted(bins, key=sum), first_id)
            for length, offset in zip(lengths, itertools.accumulate(lengths, initial=0))
        )
        return pa.table([table["row"], *np.array(slots).T[1:]], output_cols)

    schema = (
        StructType([wrapped.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    keyed = wrapped.withColumns(
        {name: F.col("row")[name] for name in _SORT_COLUMNS} | {"shard": shard}
    )
    return keyed.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` plus ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
