"""Ranked lexical search: the best documents for each query text, scored in whole numbers.

A document's impact vector holds what each term adds to a score, and a score is
the sum of the impacts of a query's terms.  Each task sorts its documents by
the length of their vectors and searches them bucket by bucket, longest first.
By the Cauchy-Schwarz inequality, a bucket whose longest vector cannot reach a
query's k-th best score so far holds no result, nor does any bucket after it.
Inside a bucket, the rarest terms are added first, and the length of what
remains bounds each document's score; the others are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.storage import stored

BUCKET_DOCUMENTS = 4096
#: Terms of a query that are added before the remaining length is looked at.
FIRST_TERMS = 4
#: Queries are searched in parts of about this many characters, to bound the memory of a task.
PART_CHARS = 1 << 21

#: Letters and digits, with A-Z in lower case; other ASCII characters separate terms.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else
                    c + 32 if chr(c).isupper() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``size`` (all terms) and the sorted ``terms`` of ``vocabulary`` with ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                known = [at for at in map(vocabulary.get, words) if at is not None]
                held, times = np.unique(np.array(known, np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(held)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "size", "terms", "counts"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary")) \
        .mapInArrow(count, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>")


class Bucket:
    """Impact vectors of similar length, held by term."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.ids = batch.column("doc_id").to_numpy()
        self.lengths = batch.column("length").to_numpy()
        impacts = batch.column("impacts")
        terms = batch.column("terms").flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.ids)), impacts.value_lengths().to_numpy())[order]
        self.impacts = impacts.flatten().to_numpy()[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(starts, len(terms))

    def add(self, term: int, scores: np.ndarray, squares: np.ndarray | None = None) -> None:
        at = int(np.searchsorted(self.terms, term))
        if at < len(self.terms) and self.terms[at] == term:
            some = slice(self.ends[at], self.ends[at + 1])
            scores[self.rows[some]] += self.impacts[some]
            if squares is not None:
                squares[self.rows[some]] += self.impacts[some].astype(float) ** 2

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that score at least ``least``, and maybe others."""
        scores, squares = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids))
        for term in terms[:FIRST_TERMS]:
            self.add(term, scores, squares)
        rest = np.sqrt(max(len(terms) - FIRST_TERMS, 0) * np.maximum(self.lengths ** 2 - squares, 0))
        likely = np.flatnonzero((scores + rest) * (1 + 1e-9) + 1e-3 >= least)
        if len(likely):
            for term in terms[FIRST_TERMS:]:
                self.add(term, scores)
        return likely, scores[likely]


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, for scores
    above 0; equal scores go to the smaller id.  With N documents that hold
    terms, L terms in them, and df documents that hold a term, the term weighs
    floor(1000 * ln((2N + 2) / (2df + 1))); a document of n terms that holds it
    tf times adds weight * (10^9 * tf div (1000 * tf + 8 * (10 + 90 * n * N div L))).

    Whole texts are counted; null and empty ones hold no term.  Rows that repeat
    a query count once, and different texts under one id are ranked apart.
    Documents without an id take no part, and repeated ones are found repeatedly.
    """
    asked = queries.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    item_type = queries.schema["item_id"].dataType
    schema = f"item_row bigint, item_id {item_type.simpleString()}, doc_id bigint, score bigint"
    rows = _distinct_terms(asked)
    vocabulary = {term: at for at, term in enumerate(rows)}
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    holding, total = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    found = docs.sparkSession.createDataFrame([], schema)
    if vocabulary and total:
        held_by = np.zeros(len(vocabulary), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held_by[row["term"]] = row["count"]
        weights = [math.floor(1000 * math.log((2 * holding + 2) / (2 * int(df) + 1))) for df in held_by]
        impacts = stored(_impacts(counted, weights, holding, total), "term-impacts")
        parts = -(-asked.agg(F.sum(F.length("text"))).first()[0] // PART_CHARS)
        for part in range(parts):
            some = asked.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
            items = []
            for item_id, text in some:
                terms = np.array(sorted({vocabulary[t] for t in terms_of(text)}, key=lambda t: (-weights[t], t)), np.int64)
                if len(terms):
                    items.append((len(items) * parts + part, item_id, terms))
            found = found.unionAll(impacts.mapInArrow(_searcher(items, k, to_arrow_type(item_type)), schema))
    order = Window.partitionBy("item_row").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def _distinct_terms(texts: DataFrame) -> list[bytes]:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = {t for text in batch.column(0) for t in terms_of(text.as_py())}
            yield pa.RecordBatch.from_arrays([pa.array(list(terms), pa.binary())], names=["term"])

    return [bytes(row["term"]) for row in texts.select("text").mapInArrow(split, "term binary")
            .distinct().orderBy("term").collect()]


def _impacts(counted: DataFrame, weights: list[int], holding: int, total: int) -> DataFrame:
    """Impact vectors with their lengths, the longest of each partition first."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_term = np.array(weights, np.int64)
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            sizes = terms.value_lengths().to_numpy()
            # Python's whole numbers, as sizes times documents may pass 64 bits.
            damping = np.array([10 + 90 * n * holding // total for n in batch.column("size").to_pylist()], np.int64)
            impacts = by_term[terms.flatten().to_numpy()] * (
                1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, sizes)))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            lengths = np.sqrt(np.bincount(owner, impacts.astype(float) ** 2, len(sizes)))
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths), terms, pa.ListArray.from_arrays(ends, pa.array(impacts))],
                names=["doc_id", "length", "terms", "impacts"])

    return counted.where(F.size("terms") > 0).mapInArrow(
        weigh, "doc_id bigint, length double, terms array<int>, impacts array<bigint>") \
        .sortWithinPartitions(F.desc("length"))


def _searcher(items: list[tuple[int, object, np.ndarray]], k: int, item_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for batch in batches:
            for at in range(0, len(batch), BUCKET_DOCUMENTS):
                bucket = Bucket(batch.slice(at, BUCKET_DOCUMENTS))
                for which, (_, _, terms) in enumerate(items):
                    ids, scores = best[which]
                    least = int(scores[-1]) if len(scores) == k else 1
                    if bucket.lengths.max() * math.sqrt(len(terms)) * (1 + 1e-9) < least:
                        continue
                    places, more = bucket.search(terms, least)
                    good = more >= least
                    ids, scores = np.append(ids, bucket.ids[places[good]]), np.append(scores, more[good])
                    order = np.lexsort((ids, -scores))[:k]
                    best[which] = ids[order], scores[order]
        sizes = [len(ids) for ids, _ in best]
        columns = [pa.array(np.repeat([row for row, _, _ in items], sizes), pa.int64()),
                   pa.array([item for (_, item, _), n in zip(items, sizes, strict=True) for _ in range(n)], item_type),
                   *(pa.array(np.concatenate([b[c] for b in best] or [[]]), pa.int64()) for c in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, names=["item_row", "item_id", "doc_id", "score"])

    return search
