"""Packing documents into fixed-length token sequences by cutting-stock column generation.

Documents are cut into whole sequences and one shorter rest.  The rests form a
histogram of lengths, and a linear program over packing patterns (which lengths
share a sequence) covers it with the fewest sequences: a knapsack dynamic
program prices new patterns until none improves the plan.  The plan depends on
the histogram alone, so its size is bounded by the sequence length and not by
the number of documents.  Rounded down, it leaves fewer sequences than there are
lengths, which best fit fills.  Spark then ranks the pieces of each length and
deals them to the places of the patterns.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Lengths are rounded up to a multiple of this many tokens when patterns are chosen.
LENGTH_STEP = 8
#: Column generation ends once the plan is within this share of the best possible one.
RELATIVE_GAP = 5e-4
#: Column generation also ends after this many changes of a pattern for each length in use.
CHANGES_PER_LENGTH = 4
#: The rule by which this vocabulary's texts are split before merging.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")
#: Tokens that this vocabulary has besides its ranks; they are recognised inside a text.
ADDED_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def byte_pair_encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file (base64 token and rank on each line)."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=ADDED_TOKENS)


def token_pieces(docs: DataFrame, rank_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode whole texts and cut each into pieces of at most ``sequence_tokens`` ids.

    A document is the ids of its text (null: none) and ``end_id``.  Returns
    ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the piece's ids as
    little-endian unsigned 32-bit integers) and ``doc_tokens``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_pair_encoding(rank_file)
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"),
                                np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    piece = ids[start:start + sequence_tokens]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1, 2, ... that fits into ``capacity``."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        gains = values[:room] + best[room - 1::-1]
        size = int(gains.argmax())
        if gains[size] > best[room - 1]:
            best[room], last[room] = gains[size], size + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(capacity, dtype=np.int64), capacity
    while room:
        size = last[room]
        if size:
            pattern[size - 1] += 1
        room -= int(size) or 1
    return float(best[capacity]), pattern


def _exchange(inverse: np.ndarray, change: np.ndarray, out: int) -> None:
    """Update a basis inverse in place; ``change`` is the new column in terms of the old basis."""
    row = inverse[out] / change[out]
    inverse -= np.outer(change, row)
    inverse[out] = row


def _first_patterns(need: np.ndarray, sizes: np.ndarray,
                    capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A first fractional plan: fill greedily, largest first, and repeat until a size is used up.

    Each pattern uses up one size that later ones lack, so they form a basis.
    Returns the patterns as columns, how often to use each, and the inverse.
    """
    left = need.copy()
    columns, amounts = np.zeros((len(need), len(need))), np.zeros(len(need))
    inverse = np.eye(len(need))
    open_sizes = list(range(len(need)))
    while open_sizes:
        room, column = capacity, np.zeros(len(need))
        for i in reversed(open_sizes):
            if sizes[i] <= room:
                column[i], room = room // sizes[i], room % sizes[i]
        places = np.flatnonzero(column)
        times = left[places] / column[places]
        spent = places[times.argmin()]
        columns[:, spent], amounts[spent] = column, times.min()
        _exchange(inverse, column, spent)
        left = np.maximum(left - times.min() * column, 0)
        open_sizes.remove(spent)
    return columns, amounts, inverse


def packing_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, to pack ``demand[i]`` items of size ``i + 1``.

    The capacity is ``len(demand)``.  Every item gets exactly one place.
    """
    capacity, used = len(demand), np.flatnonzero(demand)
    if not len(used):
        return []
    need = demand[used].astype(float)
    columns, amounts, inverse = _first_patterns(need, used + 1, capacity)
    for _ in range(CHANGES_PER_LENGTH * len(used)):
        duals = inverse.sum(axis=0)
        values = np.zeros(capacity)
        values[used] = np.maximum(duals, 0)
        worth, pattern = _best_pattern(values, capacity)
        if worth <= 1 + RELATIVE_GAP:
            break
        column = pattern[used].astype(float)
        change = inverse @ column
        steps = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        amounts = np.maximum(amounts - steps[out] * change, 0)
        amounts[out] = steps[out]
        columns[:, out] = column
        _exchange(inverse, change, out)
    left, plan = demand.astype(np.int64).copy(), []
    for at in np.argsort(-amounts, kind="stable"):
        pattern = np.zeros(capacity, dtype=np.int64)
        pattern[used] = columns[:, at]
        places = pattern > 0
        times = min(int(amounts[at] + 1e-6), int((left[places] // pattern[places]).min()))
        if times:
            plan.append((pattern, times))
            left -= times * pattern
    return plan + [(pattern, 1) for pattern in _best_fit(left)]


def _best_fit(left: np.ndarray) -> list[np.ndarray]:
    """Patterns for the few remaining items: largest first, into the fullest that has room."""
    by_room: list[list[np.ndarray]] = [[] for _ in range(len(left) + 1)]
    for size in range(len(left), 0, -1):
        for _ in range(int(left[size - 1])):
            room = next((r for r in range(size, len(left) + 1) if by_room[r]), None)
            pattern = by_room[room].pop() if room else np.zeros(len(left), dtype=np.int64)
            pattern[size - 1] += 1
            by_room[(room or len(left)) - size].append(pattern)
    return [pattern for patterns in by_room for pattern in patterns]


@dataclass(frozen=True)
class Places:
    """For each size, from which rank on pieces go to a pattern, and to which sequences."""

    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[np.ndarray, int]], capacity: int) -> list[Places]:
        rows: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity)]
        ranks, sequence = np.zeros(capacity, dtype=np.int64), 0
        for pattern, times in plan:
            for i in np.flatnonzero(pattern):
                rows[i].append((int(ranks[i]), int(pattern[i]), sequence))
                ranks[i] += pattern[i] * times
            sequence += times
        return [cls(*np.array(r, dtype=np.int64).reshape(-1, 3).T) for r in rows]


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``start``, ``length``, ...)."""
    spark = pieces.sparkSession
    capacity = -(-sequence_tokens // LENGTH_STEP)
    size = F.ceil(F.col("length") / LENGTH_STEP).cast("int")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized = pieces.withColumn("size", size).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    counts = stored(sized.groupBy("size", "bucket").count(), "length-histogram")
    demand = np.zeros(capacity, dtype=np.int64)
    for row in counts.groupBy("size").agg(F.sum("count").alias("n")).collect():
        demand[row["size"] - 1] = row["n"]
    places = Places.of(packing_patterns(demand), capacity)

    before = counts.select("size", "bucket", (F.sum("count").over(
        Window.partitionBy("size").orderBy("bucket")) - F.col("count")).alias("before"))
    within = Window.partitionBy("size", "bucket").orderBy("doc_id", "start")
    ranked = sized.withColumn("row", F.row_number().over(within) - 1) \
        .join(before, ["size", "bucket"]).withColumn("rank", F.col("before") + F.col("row"))

    @F.arrow_udf("long")
    def sequence_of(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        sizes, ranks = sizes.to_numpy(), ranks.to_numpy()
        out = np.empty(len(sizes), dtype=np.int64)
        for each in np.unique(sizes):
            rows = np.flatnonzero(sizes == each)
            place, rank = places[each - 1], ranks[rows]
            at = place.first.searchsorted(rank, side="right") - 1
            out[rows] = place.sequence[at] + (rank - place.first[at]) // place.each[at]
        return pa.array(out)

    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
    return ranked.withColumn("sequence_id", sequence_of("size", "rank")) \
        .withColumn("offset", F.sum("length").over(order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) - F.col("length")) \
        .select(*pieces.columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, rank_file: str,
                     sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents; one row per piece with its sequence and its offset there.

    A null text counts as empty and gives a piece that holds only the end
    token.  Repeated rows are packed once each, rows with a null ``doc_id``
    too, and an empty table gives an empty result.
    """
    return pack(stored(token_pieces(docs, rank_file, sequence_tokens), "token-pieces"),
                sequence_tokens)
