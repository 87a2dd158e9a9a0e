"""Handing texts and groups of rows to NumPy inside tasks, a bounded amount at a time."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, ceil, col, count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.llm.frames import salted_join, aggregate_with_salts

_SLICE_BYTES = 1 << 18
_ROW_BYTES = 1 << 11
_OUTPUT_ROWS = 1 << 16
# A row is shuffled once per tile that it takes part in, so each side of a tile holds several blocks.
_BLOCKS_PER_SIDE = 8


def map_texts(text: Column, compute: Callable[[list], Sequence], schema: str) -> Column:
    """A struct computed from each whole text. ``compute`` turns a few texts into one sequence per field."""
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def records(texts: pa.Array) -> pa.Array:
        parts = [compute(texts[part].to_pylist()) for part in text_slices(texts)]
        columns = [
            pa.concat_arrays([pa.array(values, field.type) for values in column])
            for field, column in zip(fields, zip(*parts, strict=True), strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    return arrow_udf(records, struct)(text)


def text_slices(texts: pa.Array) -> list[slice]:
    """Runs of non-null texts that fit a processor's cache together. A longer text stays whole."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // _SLICE_BYTES)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
    most: int = sys.maxsize,
) -> DataFrame:
    """Apply ``compute`` to each run of equal ``keys`` in sorted partitions, in parts of ``most`` rows at most.

    Unlike ``applyInArrow`` this moves many small groups in one Arrow batch. ``compute`` returns one array
    per column of ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def packed(results: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            arrow_schema,
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, held_rows = [], 0
        for group in _iter_groups(batches, keys, most):
            result = compute(group)
            if len(result[0]):
                results.append(result)
                held_rows += len(result[0])
            if held_rows >= _OUTPUT_ROWS:
                yield packed(results)
                results, held_rows = [], 0
        if results:
            yield packed(results)

    return rows.mapInArrow(run, schema)


def map_block_pairs(
    hosts: DataFrame,
    guests: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch, pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
    most: int,
) -> DataFrame:
    """Apply ``compute`` to blocks of hosts and guests, so that each host meets each guest of its ``key`` once.

    A block has ``most`` rows at most. Both sides are dealt into tiles by their ``id``, so either may have any size.
    """

    def compute_tile(tile: pa.RecordBatch) -> list[np.ndarray]:
        sides = tile.filter(tile["host"]), tile.filter(pc.invert(tile["host"]))
        blocks = [
            [side.slice(start, most) for start in range(0, len(side), most)]
            for side in sides
        ]
        results = [compute(*pair) for pair in product(*blocks)]
        return [np.concatenate(column) for column in zip(*results, strict=True)] or [
            np.empty(0)
        ]

    host = col("host")
    side_rows = _BLOCKS_PER_SIDE * most
    rows = hosts.withColumn("host", lit(True))
    rows = rows.unionByName(
        guests.withColumn("host", lit(False)), allowMissingColumns=True
    )
    host_parts = ceil(count_if(host) / side_rows).alias("host_parts")
    guest_parts = ceil(count_if(~host) / side_rows).alias("guest_parts")
    sizes = aggregate_with_salts(rows, [key], ["id"], host_parts, guest_parts).filter(
        "host_parts > 0 AND guest_parts > 0"
    )
    placed = salted_join(rows, sizes, [key], ["id"]).selectExpr(
        "*",
        f"pmod(xxhash64({key}, id), if(host, host_parts, guest_parts)) AS own_part",
        "explode(sequence(0, if(host, guest_parts, host_parts) - 1)) AS other_part",
    )
    tiles = placed.selectExpr(
        *rows.columns,
        "if(host, own_part, other_part) AS host_part",
        "if(host, other_part, own_part) AS guest_part",
    )
    keys = [key, "host_part", "guest_part"]
    return map_groups(
        tiles.repartition(*keys).sortWithinPartitions(*keys), keys, compute_tile, schema
    )


def tile_block_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers of the two blocks that a tile compares; both are the same where a block meets itself."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], most: int
) -> Iterator[pa.RecordBatch]:
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        changes = [
            pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        bounds = [0, *(np.flatnonzero(np.any(changes, axis=0)) + 1).tolist(), len(rows)]
        cuts = [
            cut for start, end in pairwise(bounds) for cut in range(start, end, most)
        ]
        for start, end in pairwise(cuts):
            yield rows.slice(start, end - start)
        unfinished = [rows.slice(cuts[-1])]
    yield from unfinished
