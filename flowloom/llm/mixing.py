"""Mix sources by target weight into fixed-length token blocks, using only DataFrame operations.

Each source's documents are concatenated in a seeded order and split into blocks. Every output shard
samples how many of its slots each source fills. A source's slots are numbered across all shards, and a
pseudorandom permutation, reseeded for every epoch, maps those numbers to its blocks. Only
sizes and indexes are shuffled until a caller requests the texts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    isnan,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowloom.errors import InputError
from flowloom.llm.frames import identified, shuffle_hash_join, stored, sanitize_text

TOKEN = r"[^\x20\x09-\x0D]+"
_NUM_RANGES = 4096
_TICKET_BUCKETS = 4096
_SWAP_ROUNDS = 48
_SLOTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target``. ``pieces`` maps each document span
    (``doc_id``, ``first_word``, ``n_words``) to its output position (``shard``, ``slot``, ``block_offset``).
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and target, and words sampled (``taken``), including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def texts(self) -> DataFrame:
        """Return the pieces with space-joined tokens as ``text``. Each document is shuffled and tokenised once."""
        fields = [name for name in self.pieces.columns if name != "doc_id"]
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(struct(*fields)).alias("pieces")
        )
        joined = shuffle_hash_join(
            self.documents.select("doc_id", "text"), pieces_by_doc, "doc_id"
        )
        tokens = joined.select(
            "doc_id",
            "pieces",
            regexp_extract_all(sanitize_text(), lit(TOKEN), 0).alias("tokens"),
        )

        def with_text(piece: Column) -> Column:
            piece_tokens = F.slice(
                "tokens",
                (piece["first_word"] + 1).cast("int"),
                piece["n_words"].cast("int"),
            )
            return piece.withField("text", array_join(piece_tokens, " "))

        return tokens.select("doc_id", inline(transform("pieces", with_text)))

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``text``."""
        sorted_pieces = sort_array(
            collect_list(struct("block_offset", "doc_id", "text"))
        )
        by_slot = self.texts().groupBy("shard", "slot", "source")
        return by_slot.agg(
            F.sum("n_words").alias("n_words"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            array_join(sorted_pieces["text"], " ").alias("text"),
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 42,
) -> Mixture:
    """Plan a mixture of ``volume`` times the corpus size, allocated by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Each
    source contributes exactly its target, rounded to a word, and completes an epoch before repeating any word.
    The last block of an epoch or a target may therefore be partial; all others have ``block_words`` tokens.

    Each shard samples ``shard_blocks`` slots multinomially. Draws beyond a source's target are dropped, and one
    final shard makes up any shortfall. The result depends on the seed but not on partitioning.

    A null source is treated as its own source. Sources without a positive weight and null or empty texts
    contribute nothing; weights for duplicate sources are summed. Ids are handled as in ``identified``, other
    columns are ignored, and empty input produces an empty mixture.
    """
    if volume < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise InputError(
            "The volume must not be negative, and epochs, block and shard sizes must be positive"
        )
    documents = identified(documents)
    sort_key = xxhash64(lit(seed), "doc_id")
    sizes = documents.select(
        "doc_id",
        struct("source").alias("key"),
        regexp_count(sanitize_text(), lit(TOKEN)).cast("long").alias("size"),
        pmod(sort_key, lit(_NUM_RANGES)).alias("stretch"),
    )
    sizes = stored(sizes, "sizes")
    # Compute offsets over many ranges in parallel, so that no single task has to process an entire source.
    ranges = sizes.groupBy("key", "stretch").agg(F.sum("size").alias("stretch_size"))
    sources = stored(
        _with_quotas(_compute_targets(sizes, weights, volume, max_epochs), block_words),
        "sources",
    )

    range_start = _exclusive_cumsum(
        "stretch_size", Window.partitionBy("key").orderBy("stretch")
    )
    ranges = ranges.select("key", "stretch", range_start.alias("stretch_start")).join(
        sources, "key"
    )
    doc_offset = _exclusive_cumsum(
        "size", Window.partitionBy("key", "stretch").orderBy(sort_key, "doc_id")
    )
    layout = sizes.join(ranges, ["key", "stretch"]).withColumn(
        "start", col("stretch_start") + doc_offset
    )
    layout = stored(
        layout.select(
            "doc_id", "key", "key.source", "size", "source_size", "target", "start"
        ),
        "layout",
    )

    n_slots, n_sources = sources.agg(
        coalesce(F.sum("n_slots"), lit(0)), count("*")
    ).first()
    counts = _shard_counts(sources, n_slots, n_sources, shard_blocks, seed)
    slots = stored(_assign_slots(counts, sources, n_slots, block_words, seed), "slots")
    return Mixture(
        documents,
        layout,
        sources.select("key.source", "source_size", "target"),
        _split_into_pieces(layout, slots, block_words),
    )


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign weights by repeating ``cycle`` over the sources in code-point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = array(*[lit(float(value)) for value in cycle])[source_index % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through the swap-or-not permutation of ``0 .. size - 1`` determined by ``key``."""

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: ``min(cap, level * weight)`` for a common level.

    Sources reach their caps in order of ``cap / weight``. Capping any prefix of that order and allocating the
    remainder by weight gives a lower bound on the level, so the true level is the largest of these bounds.
    """
    weights = weights.groupBy(struct("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        weights.filter((col("weight") > 0) & ~isnan("weight")), "key", "left"
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(asc_nulls_last(cap / weight), "key")
    uncapped_weight = F.sum(weight).over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = (
        volume * F.sum("source_size").over(global_window)
        - _exclusive_cumsum(cap, cap_window)
    ) / uncapped_weight
    target = when(
        weight > 0, least(cap, F.max("level").over(global_window) * weight)
    ).otherwise(0.0)
    return sources.withColumn("level", level).select(
        "key", "source_size", target.alias("target")
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, block and slot counts, and the start of its ticket range for weighted sampling."""
    sources = sources.selectExpr(
        "*",
        "CAST(round(target) AS BIGINT) AS quota",
        f"ceil(source_size / {block_words}) AS n_blocks",
    )
    n_slots = expr(
        f"(quota DIV source_size) * n_blocks + ceil(quota % source_size / {block_words})"
    )
    sources = sources.withColumn(
        "n_slots", when(col("quota") > 0, n_slots).otherwise(0)
    )
    return sources.withColumn(
        "first_ticket", _exclusive_cumsum("n_slots", Window.orderBy("key"))
    )


def _shard_counts(
    sources: DataFrame, n_slots: int, n_sources: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample multinomial slot counts per shard and source.

    Each slot draws a uniform random integer (``ticket``) and is assigned to the source whose range contains it.
    A source's range has one ticket per slot in its quota.
    """
    sources = sources.filter("n_slots > 0")
    bucket_width = max(n_slots // max(n_sources, _TICKET_BUCKETS), 1)
    buckets_expr = f"explode(sequence(first_ticket DIV {bucket_width}, (first_ticket + n_slots - 1) DIV {bucket_width})) AS cell"
    tickets = sources.sparkSession.range(n_slots).selectExpr(
        f"id DIV {shard_blocks} AS shard",
        f"pmod(xxhash64({seed}, id), {max(n_slots, 1)}) AS ticket",
    )
    sampled = (
        tickets.withColumn("cell", expr(f"ticket DIV {bucket_width}"))
        .join(
            sources.selectExpr("key", "first_ticket", "n_slots", buckets_expr), "cell"
        )
        .filter("ticket >= first_ticket AND ticket < first_ticket + n_slots")
    )
    final_shard = sources.select(
        lit(math.ceil(n_slots / shard_blocks)), "key", "n_slots"
    )
    return sampled.groupBy("shard", "key").count().union(final_shard)


def _assign_slots(
    counts: DataFrame, sources: DataFrame, n_slots: int, block_words: int, seed: int
) -> DataFrame:
    """Return one row per slot with its assigned ``block`` and the source's remaining word quota (``allowed``)."""
    first_draw = _exclusive_cumsum("count", Window.partitionBy("key").orderBy("shard"))
    draw_ranges = (
        counts.withColumn("first_draw", first_draw)
        .join(sources, "key")
        .filter("first_draw < n_slots")
    )
    # Repartition explicitly: Spark would size tasks by the few count rows, not by the slots they explode into.
    n_partitions = (
        counts.sparkSession.sparkContext.defaultParallelism + n_slots // _SLOTS_PER_TASK
    )
    draws = draw_ranges.repartition(n_partitions, "shard").selectExpr(
        "*",
        "explode(sequence(first_draw, least(first_draw + count, n_slots) - 1)) AS draw",
    )
    epoch = expr("draw DIV n_blocks")
    index = col("draw") % col("n_blocks")
    # Keep a source's partial block last in every epoch, so a slot's word offset can be derived from its index.
    n_full_blocks = expr(f"source_size DIV {block_words}")
    permuted_index = permute_index(
        index, n_full_blocks, xxhash64(lit(seed), "key", epoch)
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "key", "draw"), "key", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "key",
        epoch.alias("epoch"),
        when(index < n_full_blocks, permuted_index).otherwise(index).alias("block"),
        (col("quota") - epoch * col("source_size") - index * block_words).alias(
            "allowed"
        ),
    )


def _split_into_pieces(
    layout: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Split documents at block boundaries and join the pieces to the slots on source and block index."""
    blocks_expr = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) AS block"
    pieces = (
        layout.filter("size > 0")
        .selectExpr("*", blocks_expr)
        .join(slots, ["key", "block"])
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    piece_end = least(
        col("start") + col("size"), block_start + least("allowed", lit(block_words))
    )
    return pieces.filter(piece_end > piece_start).select(
        "doc_id",
        "source",
        "shard",
        "slot",
        "epoch",
        "block",
        (piece_start - block_start).alias("block_offset"),
        (piece_start - col("start")).alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
    )


def _exclusive_cumsum(value: str | Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
