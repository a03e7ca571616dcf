"""Documents that hold passages of a benchmark, found by latent semantic retrieval.

Documents are cut into blocks of words, and a passage is a run of blocks long
enough for an item of the benchmark.  Passages and items become TF-IDF vectors
over hashed words of the benchmark and are projected on the leading singular
vectors of a randomised SVD.  Items whose cosine with a passage is high enough, or whose
first words stand there in a row, are then compared word by word: the longest
common subsequence decides, and for a looser match, a paraphrase, the item's
answer must be there as well.  Very short items must be there word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import repeat
from operator import or_
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.storage import stored

BLOCK_WORDS = 16
RANK, OVERSAMPLING, POWER_STEPS = 64, 16, 2
#: Vectors are gathered for this many rows at a time, which a core's cache holds.
CACHED_ROWS = 1024
#: Tasks add up their parts of a product for this many words at a time.
ADDED_WORDS = 256
LEAST_COSINE = 0.7
#: Documents are searched together up to about this many words, for this many items at a time.
SEARCHED_WORDS, SEARCHED_ITEMS = 1 << 18, 1024
#: Items are searched in parts of about this many characters, to bound the memory.  Weights and
#: vectors are those of the whole benchmark, so the parts change no result.
PART_CHARS = 1 << 21
#: Words of the benchmark are hashed to at most this many dimensions.
DIMENSIONS = 1 << 16
#: Share of an item's words that must recur in order: alone, or together with its answer.
COPIED, PARAPHRASED = 0.8, 0.6
#: Words at the end of an item that count as its answer if the benchmark names none.
ANSWER_WORDS = 5
#: Parts of shorter items occur by chance, so all their words must stand in a row.
LEAST_LOOSE_WORDS = 8
#: An item is also compared wherever this many of its first words stand in a row.
OPENING_WORDS = 8

_SEPARATORS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII characters other than letters and digits separate them."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_SEPARATORS).split()


@dataclass(frozen=True)
class Item:
    item_id: object
    words: tuple[int, ...]
    answer: frozenset[int]
    blocks: int

    @cached_property
    def places(self) -> dict[int, int]:
        """The places of each word as bits."""
        places: dict[int, int] = {}
        for at, word in enumerate(self.words):
            places[word] = places.get(word, 0) | 1 << at
        return places

    def shared(self, passage: list[int], least: float = 0.0) -> int:
        """Length of the longest common subsequence of words, by bit-parallel rows.

        It is 0 if the words in common, in any order, are fewer than ``least`` of the item's.
        """
        common = list(filter(None, map(self.places.get, passage)))
        if min(len(common), reduce(or_, common, 0).bit_count()) / len(self.words) < least:
            return 0
        full = (1 << len(self.words)) - 1
        row = full
        for match in common:
            match &= row
            row = (row + match | row - match) & full
        return len(self.words) - row.bit_count()

    def recurs_in(self, passage: list[int]) -> float:
        """Share of the item's words found in order; 0 if the passage does not hold the item."""
        size = len(self.words)
        if size < LEAST_LOOSE_WORDS:
            return float(any(tuple(passage[at:at + size]) == self.words
                             for at in range(len(passage) - size + 1)))
        least = PARAPHRASED if self.answer.issubset(passage) else COPIED
        share = self.shared(passage, least) / size
        return share if share >= least else 0.0


@dataclass(frozen=True)
class Vocabulary:
    """The words of the whole benchmark; word 0 stands for all words that no item has.

    Each word has a dimension of the vectors, which hashed words may share, and
    each dimension a weight: the inverse frequency of its words among the items.
    How many documents repeat an item does not matter, and no item's word
    weighs nothing.
    """

    ids: dict[bytes, int]
    dimensions: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, items: DataFrame) -> Vocabulary:
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = [w for text in batch.column(0) for w in {b"", *words_of(text.as_py())}]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary())], names=["word"])

        rows = items.select("text").where("text is not null").mapInArrow(split, "word binary") \
            .groupBy("word").count().orderBy("word").collect()
        held_by = {bytes(row["word"]): row["count"] for row in rows}
        total = held_by.pop(b"", 0)
        hashed = np.array([crc32(word) % DIMENSIONS for word in held_by], np.int64)
        used, dimensions = np.unique(hashed, return_inverse=True)
        counts = np.bincount(dimensions, list(held_by.values()), len(used)) if held_by else np.zeros(0)
        weights = np.log((total + 1) / np.minimum(counts, total))
        return cls({word: at for at, word in enumerate(held_by, 1)},
                   np.append(0, dimensions + 1).astype(np.int32), np.append(0, weights).astype(np.float32))

    def encode(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))

    def items(self, table: DataFrame) -> list[Item]:
        """The items of ``table`` that have words."""
        found = []
        for item_id, text, *answer in table.orderBy("item_id", "text").collect():
            words = tuple(self.encode(text).tolist())
            if words:
                named = [self.ids.get(w, -1) for w in words_of(answer[0])] if answer else []
                found.append(Item(item_id, words, frozenset(named or words[-ANSWER_WORDS:]),
                                  -(-len(words) // BLOCK_WORDS) + 1))
        return found


def _block_sums(dimensions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each block of words, given by dimension; that of dimension 0 is zero."""
    blocks = dimensions.reshape(-1, BLOCK_WORDS)
    sums = np.zeros((len(blocks), vectors.shape[1]), dtype=np.float32)
    for at in range(0, len(blocks), CACHED_ROWS):
        for words in blocks[at:at + CACHED_ROWS].T:
            sums[at:at + CACHED_ROWS] += vectors[words]
    return sums


def _runs(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the runs of 1, 2, ... words that begin at each place."""
    runs = codes
    for length in range(1, OPENING_WORDS + 1):
        if length > 1:
            runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[length - 1:]
        yield length, runs


class Openings:
    """Places where the first words of an item stand in a row, so that no copy is missed."""

    def __init__(self, items: dict[tuple[int, int], Item], terms: int) -> None:
        self.codes = np.random.default_rng(5).integers(0, 1 << 64, terms, np.uint64)
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.items: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for key, item in items.items():
            opening = list(item.words[:OPENING_WORDS])
            code = int(dict(_runs(self.codes[opening]))[len(opening)][0])
            self.marks[code >> 44] = True
            self.items.setdefault(len(opening), {}).setdefault(code, []).append(key)

    def places(self, ids: np.ndarray) -> Iterator[tuple[int, tuple[int, int]]]:
        for length, runs in _runs(self.codes[ids]):
            if length in self.items:
                at = np.flatnonzero(self.marks[runs >> np.uint64(44)])
                for place, code in zip(at.tolist(), runs[at].tolist(), strict=True):
                    for key in self.items[length].get(code, ()):
                        yield place, key


def encoded(docs: DataFrame, key: str, vocabulary: Vocabulary) -> DataFrame:
    """``key`` and the ids of all words of each text, filled up with 0 to whole blocks."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (vocabulary.encode(text.as_py()) for text in batch.column(1))
            words = [ids.tobytes() + bytes(4 * (-len(ids) % BLOCK_WORDS)) for ids in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())],
                                             names=[key, "words"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(encode, f"{key} {kind}, words binary")


def _groups(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Encoded texts to be handled together, with the row of the first."""
    waiting, words, begun = [], 0, 0
    for row, text in enumerate(column):
        waiting.append(np.frombuffer(text.as_py(), np.int32))
        words += len(waiting[-1])
        if words >= SEARCHED_WORDS or row == len(column) - 1:
            yield begun, waiting
            waiting, words, begun = [], 0, row + 1


def latent_words(texts: DataFrame, items: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """One row per dimension: its weight times its part in the leading singular vectors.

    The randomised SVD runs on the blocks of all ``encoded`` texts and on whole
    items, which count as much as the texts altogether.  Each step sums the
    products of the tasks' own rows.
    """
    weights, dimensions = vocabulary.weights, vocabulary.dimensions
    terms = len(weights)
    rows = texts.select("words", F.lit(0).alias("side")).unionAll(items.select("words", F.lit(1)))

    def product(basis: np.ndarray) -> np.ndarray:
        """A' A basis, where the rows of A have unit length."""
        vectors = (weights[:, None] * basis).astype(np.float32)

        def add_items(column: pa.Array, total: np.ndarray) -> None:
            for item in column:
                ids = dimensions[np.frombuffer(item.as_py(), np.int32)]
                words, counts = np.unique(ids[ids > 0], return_counts=True)
                row = (counts * weights[words]).astype(float)
                row /= max(float(np.sqrt((row ** 2).sum())), 1e-6)
                total[words] += np.outer(row, row @ basis[words])

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                side = batch.column(1)[0].as_py() if len(batch) else 0
                total = totals.setdefault(side, np.zeros(basis.shape, dtype=np.float32))
                if side:
                    add_items(batch.column(0), total)
                    continue
                for _, group in _groups(batch.column(0)):
                    ids = dimensions[np.concatenate(group)]
                    at = np.flatnonzero(ids)
                    if len(at):
                        blocks = _block_sums(ids, vectors)
                        mass = np.bincount(at // BLOCK_WORDS, weights[ids[at]] ** 2, len(blocks))
                        blocks /= np.maximum(mass, 1e-6)[:, None]
                        at = at[np.argsort(ids[at].astype(np.min_scalar_type(terms)), kind="stable")]
                        for some in np.split(at, range(CACHED_ROWS, len(at), CACHED_ROWS)):
                            words, starts = np.unique(ids[some], return_index=True)
                            total[words] += weights[words, None] * np.add.reduceat(
                                blocks[some // BLOCK_WORDS], starts, axis=0)
            parts = [(side, at, total[at:at + ADDED_WORDS].tobytes())
                     for side, total in totals.items() for at in range(0, terms, ADDED_WORDS)]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*parts, strict=True),
                                                    (pa.int32(), pa.int64(), pa.binary()), strict=True)],
                    names=["side", "at", "part"])

        def added(parts: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(part.as_py(), np.float32).astype(float) for part in parts["part"])
            return pa.table({"side": parts["side"][:1], "at": parts["at"][:1],
                             "part": pa.array([total.tobytes()], pa.binary())})

        schema = "side int, at bigint, part binary"
        totals = np.zeros((2, *basis.shape))
        for row in rows.mapInArrow(summed, schema).groupBy("side", "at").applyInArrow(added, schema).collect():
            part = np.frombuffer(row["part"]).reshape(-1, basis.shape[1])
            totals[row["side"], row["at"]:][:len(part)] = part
        return sum(total / max(float(np.sqrt((total ** 2).sum())), 1e-6) for total in totals)

    width = min(terms, RANK + OVERSAMPLING)
    basis = np.random.default_rng(11).standard_normal((terms, width))
    for _ in range(POWER_STEPS):
        basis, _ = np.linalg.qr(product(basis))
    return (weights[:, None] * basis[:, :RANK]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors ** 2).sum(axis=1, keepdims=True)), 1e-6)


def benchmark_passages(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Documents that hold an item of the benchmark ``table`` (``item_id``, ``text``, maybe ``answer``).

    One row per document and item: ``doc_id``, ``item_id``, the best ``cosine``
    and ``matched_share``, the share of the item's words found in order.  Whole
    texts are searched.  Null texts hold nothing, repeated rows are reported
    repeatedly, and an empty benchmark gives an empty result.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {table.schema['item_id'].dataType.simpleString()}, "
              "cosine double, matched_share double")
    columns = ["item_id", "text", *(["answer"] if "answer" in table.columns else [])]
    items = table.select(*columns).dropDuplicates()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS)
    found = docs.sparkSession.createDataFrame([], schema)
    item_type = to_arrow_type(table.schema["item_id"].dataType)
    vocabulary = Vocabulary.of(items)
    if not vocabulary.ids:
        return found
    texts = encoded(docs, "doc_id", vocabulary).persist(StorageLevel.DISK_ONLY)
    texts.count()  # encoding on its own first, so no task keeps two Python processes
    vectors = latent_words(texts, stored(encoded(items, "item_id", vocabulary), "encoded-items"), vocabulary)
    for part in range(parts):
        some = vocabulary.items(items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part))
        found = found.unionAll(stored(
            _passages(texts, some, vocabulary, vectors, schema, item_type), "benchmark-passages"))
    texts.unpersist()
    return found


def _passages(texts: DataFrame, benchmark: list[Item], vocabulary: Vocabulary, vectors: np.ndarray,
              schema: str, item_type: pa.DataType) -> DataFrame:
    """The rows of ``benchmark_passages`` for some items and ``encoded`` texts."""
    dimensions = vocabulary.dimensions
    alike: list[tuple[int, list[Item], np.ndarray]] = []
    for blocks in sorted({item.blocks for item in benchmark}):
        same = [item for item in benchmark if item.blocks == blocks]
        for at in range(0, len(same), SEARCHED_ITEMS):
            items = same[at:at + SEARCHED_ITEMS]
            alike.append((blocks, items, _unit(np.array(
                [vectors[dimensions[list(i.words)]].sum(axis=0) for i in items])).T.copy()))
    openings = Openings({(group, which): item for group, (_, items, _) in enumerate(alike)
                         for which, item in enumerate(items)}, len(dimensions))

    def matches(texts: list[np.ndarray]) -> Iterator[tuple[int, int, float, float]]:
        sizes = np.array([len(ids) // BLOCK_WORDS for ids in texts])
        owner, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
        joined = np.concatenate(texts)
        sums = _block_sums(dimensions[joined], vectors)
        opened: dict[int, set[tuple[int, int]]] = {}
        for place, (group, which) in openings.places(joined):
            opened.setdefault(group, set()).add((place // BLOCK_WORDS, which))
        found: dict[tuple[int, int], tuple[float, float]] = {}
        passages, summed = sums.copy(), 1
        for group, (blocks, items, wanted) in enumerate(alike):
            # Longer items come later, so their passages only add the blocks still missing.
            for shift in range(summed, min(blocks, len(sums))):
                passages[:-shift] += sums[shift:] * (owner[shift:] == owner[:-shift])[:, None]
            summed = max(summed, blocks)
            products = passages @ wanted
            lengths = np.maximum(np.sqrt(np.einsum("ij,ij->i", passages, passages)), 1e-6)
            near = zip(*(x.tolist() for x in np.nonzero(products >= LEAST_COSINE * lengths[:, None])), strict=True)
            for at, which in sorted(opened.get(group, set()).union(near)):
                row, item = int(owner[at]), items[which]
                begin = (at - int(first[row])) * BLOCK_WORDS
                share = item.recurs_in(texts[row][begin:begin + blocks * BLOCK_WORDS].tolist())
                if share > found.get((row, item.item_id), (0.0, 0.0))[1]:
                    found[row, item.item_id] = float(products[at, which] / lengths[at]), share
        return ((row, item_id, *match) for (row, item_id), match in found.items())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(begun + at, *match) for begun, group in _groups(batch.column(1))
                    for at, *match in matches(group)]
            at, item_ids, cosines, shares = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item_ids, item_type),
                 pa.array(cosines, pa.float64()), pa.array(shares, pa.float64())],
                names=["doc_id", "item_id", "cosine", "matched_share"])

    return texts.mapInArrow(search, schema)


def without_benchmark(docs: DataFrame, table: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark; rows without an id are kept."""
    held = stored(benchmark_passages(docs, table).select("doc_id").distinct(), "held-benchmark")
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)
