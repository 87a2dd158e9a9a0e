"""Compressed float blocks, the training data format shared by all models.

Shuffling, sorting, caching or converting a wide row in Spark costs far more than a training pass over it. Each row
is therefore converted once, directly after the scan, and all later stages operate on blocks.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod
from pyspark.sql.types import DecimalType, DoubleType

from flowloom.functions.columns import (
    array_from_template,
    indicator_columns,
    row_key_columns,
)

# Starting a Python task costs about as much as a pass over one shard, so each task processes several shards.
_MAX_SHARDS_PER_TASK = 8
# Bytes a task buffers before flushing one chunk per shard.
_SHARD_BUFFER_BYTES = 2**25
_BYTES_PER_BLOCK = 2**20
_CODEC = "lz4"
# A row's position has the shard number in the high bits and its index within the shard in this many low bits.
_ROW_BITS = 33
_BLOCK_SCHEMA = "shard_no int, block_no long, rows_before map<int, int>, rows_through map<int, int>, size long, block binary"


def pack_blocks(
    rows: DataFrame, input_names: Sequence[str], num_shards: int
) -> DataFrame:
    """Hash-partition rows into shards by key, sort each shard by label, signs and key, and split it into blocks.

    A packed row holds ``label_index`` (-1 if null), ``fold_no`` and the inputs, with non-finite values set to 0.
    ``rows_before`` and ``rows_through`` are the shard's cumulative row counts per fold, excluding and including the block.
    """
    keys = row_key_columns(rows)
    # Casting to float would underflow very small values to zero and lose their sign.
    needs_double = any(
        isinstance(field.dataType, DoubleType | DecimalType) for field in rows.schema
    )
    projected_df = rows.select(
        pmod(F.hash(*keys), lit(num_shards)).alias("shard_no"),
        coalesce("label_index", lit(-1)).alias("label"),
        "fold_no",
        *keys,
        array_from_template(
            "double({0})" if needs_double else "float({0})", input_names
        ).alias("inputs"),
    )
    input_indices = {name: index for index, name in enumerate(input_names)}
    sign_order = [
        input_indices[name]
        for name in dict.fromkeys([*indicator_columns(rows), *input_names])
    ]
    chunks_df = projected_df.mapInArrow(
        partial(_shard_batches, keys, sign_order), "shard_no int, piece binary"
    )
    return repartition_by_shard(chunks_df, num_shards).mapInArrow(
        partial(_split_into_blocks, keys), _BLOCK_SCHEMA
    )


def repartition_by_shard(
    blocks: DataFrame, num_shards: int, *sort_columns: str
) -> DataFrame:
    """Repartition so that each partition holds a few complete shards, sorted by shard and ``sort_columns``."""
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_shards,
        parallelism * math.ceil(num_shards / _MAX_SHARDS_PER_TASK / parallelism),
    )
    return blocks.repartitionById(num_partitions, "shard_no").sortWithinPartitions(
        "shard_no", *sort_columns
    )


def select_training_blocks(
    blocks: DataFrame, held_out_fold: int, seed: int
) -> DataFrame:
    """Select blocks with rows outside ``held_out_fold``, adding ``held_out`` and ``draws`` (those rows' position hashes)."""

    def position_expr(counts_column: str) -> str:
        train_counts = f"map_values(map_filter({counts_column}, (fold, count) -> fold != {held_out_fold}))"
        return f"aggregate({train_counts}, shiftleft(bigint(shard_no), {_ROW_BITS}), (total, count) -> total + count)"

    start = position_expr("rows_before")
    end = position_expr("rows_through")
    draws = expr(
        f"transform(sequence({start}, {end} - 1), place -> xxhash64({seed}L, place))"
    )
    return blocks.filter(f"{start} < {end}").withColumns(
        {"held_out": lit(held_out_fold), "draws": draws}
    )


def iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[pa.StructScalar]]]:
    """Yield ``(shard_no, rows)`` for each shard in a partition's batches."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    return (
        (shard_no, list(shard_rows))
        for shard_no, shard_rows in groupby(rows, lambda row: row["shard_no"].as_py())
    )


def unpack_block(block: pa.StructScalar) -> np.ndarray:
    """Decompress a block produced by ``pack_blocks`` into a matrix of packed rows."""
    start, end = (
        sum(count for _, count in block[name].as_py())
        for name in ("rows_before", "rows_through")
    )
    buffer = pa.decompress(block["block"].as_buffer(), block["size"].as_py(), _CODEC)
    return np.frombuffer(buffer, np.float32).reshape(end - start, -1)


def buffer_batches(
    batches: Iterable[pa.RecordBatch], flush_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer non-empty batches, flushing whenever they reach ``flush_bytes`` and at the end of the input."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _shard_batches(
    keys: list[str], sign_order: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packed_batches = (
        _pack_batch(batch, keys, sign_order) for batch in filter(len, batches)
    )
    for buffer in buffer_batches(packed_batches, _SHARD_BUFFER_BYTES):
        yield from _serialize_shards(pa.concat_batches(buffer))


def _pack_batch(
    batch: pa.RecordBatch, keys: list[str], sign_order: list[int]
) -> pa.RecordBatch:
    """Pack each row's values and input signs into the fixed-width binary columns ``cells`` and ``signs``."""
    inputs = batch["inputs"].flatten()
    values = inputs.to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    cells = np.empty((len(batch), 2 + values.shape[1]), np.float32)
    with np.errstate(over="ignore"):
        cells[:, 0], cells[:, 1], cells[:, 2:] = (
            batch["label"],
            batch["fold_no"],
            values,
        )
    cells[~np.isfinite(cells)] = 0
    # Sign codes follow Spark's sort order: null, negative, zero, positive, NaN.
    signs = np.uint8(1) + (values >= 0) + (values > 0) + np.uint8(3) * np.isnan(values)
    signs *= inputs.is_valid().to_numpy(zero_copy_only=False).reshape(values.shape)
    passthrough = {name: batch[name] for name in ("shard_no", "label", *keys)}
    return pa.record_batch(
        passthrough
        | {
            "signs": _to_binary_rows(signs.take(sign_order, axis=1)),
            "cells": _to_binary_rows(cells),
        }
    )


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
    )


def _serialize_shards(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sort_indices = np.argsort(rows["shard_no"].to_numpy(), kind="stable")
    shard_numbers, offsets = np.unique(
        rows["shard_no"].to_numpy()[sort_indices], return_index=True
    )
    chunks = []
    options = pa.ipc.IpcWriteOptions(compression=_CODEC, use_threads=False)
    for row_indices in np.split(sort_indices, offsets[1:]):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), rows.schema, options=options
        ) as writer:
            writer.write(rows.take(row_indices))
        chunks.append(sink.getvalue().to_pybytes())
    yield pa.record_batch({"shard_no": shard_numbers, "piece": chunks})


def _split_into_blocks(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_map_array(counts: Counter) -> pa.Array:
        return pa.array([list(counts.items())], pa.map_(pa.int32(), pa.int32()))

    sort_keys = [(name, "ascending") for name in ("label", "signs", *keys)]
    for shard_no, chunks in iter_shards(batches):
        shard = pa.concat_batches(
            [
                pa.ipc.open_stream(chunk["piece"].as_buffer()).read_next_batch()
                for chunk in chunks
            ]
        )
        cells = shard.sort_by(sort_keys, null_placement="at_start")["cells"]
        rows = np.ndarray(
            (len(cells), cells.type.byte_width // 4), np.float32, cells.buffers()[1]
        )
        rows_per_block = math.ceil(_BYTES_PER_BLOCK / cells.type.byte_width)
        counts_before = Counter()
        for block_no, block in enumerate(
            np.split(rows, range(rows_per_block, len(rows), rows_per_block))
        ):
            counts_after = counts_before + Counter(block[:, 1].astype(int).tolist())
            block_key = {
                "shard_no": pa.array([shard_no], pa.int32()),
                "block_no": [block_no],
            }
            payload = {
                "size": [block.nbytes],
                "block": [pa.compress(block, _CODEC, asbytes=True)],
            }
            yield pa.record_batch(
                block_key
                | {
                    "rows_before": to_map_array(counts_before),
                    "rows_through": to_map_array(counts_after),
                }
                | payload
            )
            counts_before = counts_after
