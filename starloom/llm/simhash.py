"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two fingerprints that differ in at most ``d`` of their 64 bits, cut into a ring
of ``d + 1`` segments, always hold a segment from which every chain of ``l``
consecutive segments differs in at most ``l * d / (d + 1)`` bits.  The search
keeps only the fingerprints that share a chain of ``d`` segments with another
one, and checks the full distance for these alone.  Distances up to 2 are
supported.

No step compares the members of a group in pairs.  A chain with a budget of one
bit is looked up under all its one-bit masks, and two fingerprints at distance
two meet at a third one that is one bit from both.  A fingerprint has a fixed
number of such keys, and at most 65 fingerprints can meet at one, so large
groups of near copies cost no more per row than small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import stored

BITS = 64
HASH_SEED = 42
#: Shingles whose bits are counted at once; bounds the memory for a very long text.
COUNTED_AT_ONCE = 1 << 17


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    width = min(shingle_words, len(words))
    begins, ends = starts[:-width], starts[width:] - 1
    counts = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(begins), COUNTED_AT_ONCE):
        some = slice(at, at + COUNTED_AT_ONCE)
        hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in
                           zip(begins[some].tolist(), ends[some].tolist(), strict=True)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        whole = len(bits) // 128 * 128
        # Sums of 128 bits fit a byte, which is much faster to add than wide integers.
        counts += bits[:whole].reshape(-1, 128, BITS).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
        counts += bits[whole:].sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(begins)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``fingerprint`` (long).

    A-Z are lower-cased and words are split at ASCII white space.  Each shingle
    of ``shingle_words`` words votes with its XXH64 hash (a shorter text is one
    shingle), and a bit is set if more than half of the shingles set it.  Null,
    empty and blank texts get 0.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint_of(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=[id_column, "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        hashed, f"`{id_column}` {kind}, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _spread(df: DataFrame) -> DataFrame:
    """Deal a small stored table to all tasks before its rows are multiplied."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                          "fingerprint")


def _in_chains(prints: DataFrame, max_distance: int) -> DataFrame:
    """The fingerprints that share a chain within its budget with another fingerprint.

    A chain starts with an equal segment.  For distance 2 the next segment may
    differ in one bit, so it is looked up with each of its bits masked.
    """
    segments = max_distance + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    positions = [range(edges[i], edges[i + 1]) for i in range(segments)]

    def shared(keyed: DataFrame) -> DataFrame:
        repeated = keyed.groupBy("first", "masked", "value").count().where("count > 1")
        return keyed.join(repeated.drop("count"), ["first", "masked", "value"]) \
            .select("fingerprint", "first").distinct()

    def key(masked: int, bits: list[int]) -> Column:
        kept = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        return F.struct(F.lit(masked).alias("masked"), kept.alias("value"))

    starts = F.explode(F.array(*(F.struct(F.lit(i).alias("first"), key(-1, [*p]).alias("key"))
                                 for i, p in enumerate(positions))))
    chains = _spread(prints).select("fingerprint", starts.alias("start")) \
        .select("fingerprint", "start.first", "start.key.*")
    if max_distance == 2:
        # Asking for the first segment alone would keep ever more of a growing corpus.
        masks = F.lit(None)
        for i, p in enumerate(positions):
            following = positions[(i + 1) % segments]
            masks = F.when(F.col("first") == i, F.array(*(
                key(out, [*p, *(b for b in following if b != out)]) for out in following))) \
                .otherwise(masks)
        chains = chains.select("fingerprint", "first", F.explode(masks).alias("key")) \
            .select("fingerprint", "first", "key.*")
    return stored(shared(chains).select("fingerprint").distinct(), "chains")


def close_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links that connect all fingerprints at most ``max_distance`` (0 to 2) bits apart.

    ``prints`` holds distinct values of ``fingerprint``.  Each returned pair
    (``a``, ``b``) is within the distance; pairs that are connected through
    other returned pairs may be left out.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")) \
            .where("false")
    prints = _in_chains(prints, max_distance)
    whole, flips = F.col("fingerprint"), [F.lit(_signed(1 << bit)) for bit in range(BITS)]
    if max_distance == 1:
        meeting = [F.struct(F.lit(bit).alias("tag"), whole.bitwiseAND(F.lit(_signed(~(1 << bit)
                   & ((1 << BITS) - 1)))).alias("value")) for bit in range(BITS)]
    else:
        meeting = [F.struct(F.lit(0).alias("tag"), whole.alias("value"))] + [
            F.struct(F.lit(0).alias("tag"), whole.bitwiseXOR(flip).alias("value"))
            for flip in flips]
    met = (_spread(prints).select("fingerprint", F.explode(F.array(*meeting)).alias("key"))
           .groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
           .where(F.size("members") > 1))
    return (met.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
            .where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that a document reaches over any
    number of links, its own included.  Documents without words share
    fingerprint 0 and are linked like any others.  Rows with a null id keep a
    fingerprint and take the smallest id of their component, null if it has
    none.  Repeated rows stay repeated; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")),
                    "distinct-fingerprints")
    roots = connected_components(close_fingerprints(firsts.select("fingerprint"), max_distance)) \
        .withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(roots, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = stored(rooted.join(smallest, "component").select("fingerprint", "component_id"),
                     "fingerprint-components")
    return prints.join(members, "fingerprint").select(id_column, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3,
                            max_distance: int = 2) -> DataFrame:
    """The documents that hold the smallest ``doc_id`` of their group of near duplicates.

    Columns and values are unchanged.  Rows with a null ``doc_id`` are kept, as
    they cannot be told apart.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    repeated = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)
