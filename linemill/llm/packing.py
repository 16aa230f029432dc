"""Pack tokenised documents into fixed-length training sequences with few splits.

A document longer than a sequence first fills whole sequences. The remainder, or all of a shorter
document, is its *tail*. Only the histogram of tail lengths is collected to the driver. A
cutting-stock plan for that histogram provides a slot for each piece, and the piece ranked ``r``
within its width is assigned to slot ``r`` of that width.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.functions.arrays import let
from linemill.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from linemill.llm.cutting_stock import CuttingPlan, plan_cutting
from linemill.llm.tables import save
from linemill.llm.tokenizing import ID_TYPE, tokenize
from linemill.operators.windows import Scan, apply_window_measures, position


@dataclass(frozen=True)
class PackingResult:
    """The assignment of tokens to training sequences.

    ``tokens`` has the ``doc_id`` and ``ids`` of each input row, keyed by a unique ``row_id``.

    ``pieces`` has one row per piece: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (checksum), ``doc_tokens`` (document length), ``sequence_id``,
    ``offset`` (in the sequence) and ``row_id``. Sequences are numbered from 0 and contain no gaps.
    """

    tokens: DataFrame
    pieces: DataFrame
    capacity: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each ``sequence_id`` with its pieces' ``doc_ids``, ``lengths`` and token ``ids``.

        Token ids are little-endian 32-bit integers. A sequence is padded to the capacity unless
        its length is a power of two, in which case it can be batched as is.
        """
        with_ids = self.pieces.join(
            self.tokens.select("row_id", "ids").hint("merge"), "row_id"
        )
        piece_ids = _slice(F.col("ids"), F.col("start"), F.col("length"))
        piece = F.struct("offset", "doc_id", "length", piece_ids.alias("ids"))
        grouped = with_ids.groupBy("sequence_id").agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            F.sum("length").alias("used"),
        )
        pad_length = F.when(
            F.bit_count("used") > 1, self.capacity - F.col("used")
        ).otherwise(0)
        pad_hex = F.lit(np.array(pad_id, ID_TYPE).tobytes().hex())
        ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
        return grouped.select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.concat(ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))).alias(
                "ids"
            ),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.02,
) -> PackingResult:
    """Tokenise documents, append ``end_id`` to each, and assign every token to exactly one piece.

    Tails are not split unless the padding fraction would exceed ``max_padding``, as when most are
    just over half a sequence. They are then split at half the capacity, then a quarter, and so on.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only ``end_id``. Pieces of equal width are ranked by a hash of id and content, so the layout
    does not depend on partitioning. Other columns are ignored, and empty input returns no pieces.
    """
    tokenized = tokenize(documents, tokenizer_path, end_id).select(
        "*",
        F.monotonically_increasing_id().alias("row_id"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("doc_tokens"),
    )
    tokens = save(tokenized, "tokens")
    split_length, plan = _plan_packing(tokens, capacity, max_padding)

    # Small enough to broadcast: one row per length up to the capacity, and one row per width.
    widths, slots = map(F.broadcast, _build_lookup_tables(documents.sparkSession, plan))
    pieces = _split_into_pieces(tokens, capacity, split_length).join(widths, "length")
    sort_keys = ["lot", "doc_id", "start", "doc_tokens", "row_id"]
    hashed = pieces.withColumn("lot", F.xxhash64("doc_id", "start", "ids_crc32"))
    ranked = apply_window_measures(
        hashed, ["width"], Scan(sort_keys, rank=position())
    ).join(slots, "width")

    matching_run = F.element_at(
        F.filter("runs", lambda run: run["first_rank"] <= F.col("rank")), -1
    )
    # Assign round-robin so adjacent ranks, such as duplicate documents, go to different sequences.
    sequence_id = F.expr("run.first_sequence + (rank - run.first_rank) % run.uses")
    assigned = ranked.withColumn("run", matching_run).withColumn(
        "sequence_id", sequence_id
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(*sort_keys)
    offset = (F.sum("length").over(sequence_window) - F.col("length")).alias("offset")
    columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id")
    return PackingResult(tokens, assigned.select(*columns, offset, "row_id"), capacity)


def _plan_packing(
    tokens: DataFrame, capacity: int, max_padding: float
) -> tuple[int, CuttingPlan]:
    """Return the largest tail split length that meets the padding limit, and its cutting plan."""
    by_tail_length = tokens.groupBy(F.col("doc_tokens") % capacity)
    tail_counts = np.zeros(capacity, np.int64)
    total_tokens = 0
    for length, count, n_tokens in by_tail_length.agg(
        F.count("*"), F.sum("doc_tokens")
    ).collect():
        tail_counts[length], total_tokens = count, total_tokens + n_tokens

    lengths = np.arange(capacity)
    split_length = capacity
    while True:
        histogram = np.zeros(capacity + 1, np.int64)
        histogram[capacity] = (total_tokens - tail_counts @ lengths) // capacity
        histogram[split_length] += tail_counts @ (lengths // split_length)
        np.add.at(histogram, lengths % split_length, tail_counts)
        plan = plan_cutting(histogram, capacity)
        if (
            split_length == 1
            or (plan.uses.sum() - 1) * capacity * (1 - max_padding) <= total_tokens
        ):
            return split_length, plan
        split_length //= 2


def _split_into_pieces(
    tokens: DataFrame, capacity: int, split_length: int
) -> DataFrame:
    """Return one row per piece, with a checksum in place of the token ids."""
    n_tokens = F.col("doc_tokens")
    tail_start = n_tokens - n_tokens % capacity
    candidate_starts = F.sequence(
        F.lit(0).cast("long"), n_tokens - 1, F.lit(split_length).cast("long")
    )
    starts = F.filter(
        candidate_starts, lambda start: (start >= tail_start) | (start % capacity == 0)
    )

    def build_piece(ids: Column, start: Column) -> Column:
        length = F.when(start < tail_start, capacity).otherwise(
            F.least(n_tokens - start, F.lit(split_length))
        )
        checksum = F.crc32(_slice(ids, start, length))
        return F.struct(
            start.alias("start"), length.alias("length"), checksum.alias("ids_crc32")
        )

    # Exploding first would copy all of a long document's ids for each of its pieces.
    pieces = let(
        F.col("ids"),
        lambda ids: F.transform(starts, lambda start: build_piece(ids, start)),
    )
    return tokens.select("doc_id", "row_id", "doc_tokens", F.inline(pieces))


def _slice(ids: Column, start: Column, length: Column) -> Column:
    return F.substring(ids, start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize)


def _build_lookup_tables(
    spark: SparkSession, plan: CuttingPlan
) -> tuple[DataFrame, DataFrame]:
    """Map each ``length`` to a ``width``, and each width to ``runs`` (rank ranges per pattern)."""
    lengths = np.arange(plan.widths.max(initial=0)) + 1
    width_lookup = {
        "length": lengths,
        "width": plan.widths[np.searchsorted(plan.widths, lengths)],
    }

    width_indices, pattern_indices = np.nonzero(plan.patterns.T)
    slot_counts = plan.patterns * plan.uses[:, None]
    runs = to_struct_array(
        first_rank=(slot_counts.cumsum(axis=0) - slot_counts + 1)[
            pattern_indices, width_indices
        ],
        first_sequence=lengths_to_offsets(plan.uses)[pattern_indices],
        uses=plan.uses[pattern_indices],
    )
    runs_by_width = to_list_array(
        runs, np.searchsorted(width_indices, np.arange(len(plan.widths) + 1))
    )
    tables = (width_lookup, {"width": plan.widths, "runs": runs_by_width})
    return tuple(spark.createDataFrame(pa.table(table)) for table in tables)
