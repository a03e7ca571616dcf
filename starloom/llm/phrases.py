"""Phrases whose words occur together more often than apart, mined by relations of occurrences.

The relation for one word lists every occurrence of the frequent words, sorted
by place.  A merge join of a relation with itself at neighbouring places gives
the occurrences of phrases one word longer.  Their groups are counted, and only
occurrences of frequent groups are stored as the next relation: a phrase can
only be frequent if its parts are.  A document is one row of a relation, so a
merge join needs no shuffle, and words and phrases stand there as 64-bit hashes.

Tasks learn which groups are frequent from a bit map of fixed size.  Groups
that share a bit with a frequent one are carried along and dropped by their count.
The words of a frequent group are read from one part of the relation that holds it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import stored

#: Bits of the map of frequent groups, and of each part of it that a task builds.
MAP_BITS, PART_BITS = 26, 16
#: Tasks keep counts of about this many different words, and pass them on in parts.
KEPT_WORDS, PASSED_WORDS = 1 << 17, 1 << 15
#: Tasks keep hashes of about this many different words.
KEPT_HASHES = 1 << 15
#: Documents are handled together up to about this many occurrences.
JOINED_WORDS = 1 << 18

_LOWER = bytes(10 if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def pieces_of(text: bytes | None) -> list[list[bytes]]:
    """The words of each piece of a UTF-8 text."""
    return [piece.split() for piece in (text or b"").translate(_LOWER).split(b"\n")]


class Hashes(dict):
    """Hashes of the words of one language."""

    def __init__(self, lang: str) -> None:
        self.seed = xxhash.xxh32_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return found


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its hash ``code`` and its number of occurrences ``f``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, held in counts.items():
                entries, seed = iter(held.items()), Hashes(lang).seed
                while some := list(islice(entries, PASSED_WORDS)):
                    words, numbers = zip(*some, strict=True)
                    codes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()),
                         pa.array(codes.view(np.int64)), pa.array(numbers, pa.int64())],
                        names=["lang", "word", "code", "f"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held = counts.setdefault(lang, Counter())
                for piece in pieces_of(text.as_py()):
                    held.update(piece)
                if sum(map(len, counts.values())) > KEPT_WORDS:
                    yield from rows()
        yield from rows()

    return _texts(docs).mapInArrow(count, "lang string, word binary, code bigint, f bigint") \
        .groupBy("lang", "word", "code").agg(F.sum("f").alias("f"))


def bit_map(frequent: DataFrame) -> np.ndarray:
    """A map with the bit of every ``code`` set; its size does not depend on their number."""
    bit = F.shiftrightunsigned("code", 64 - MAP_BITS)

    def pack(part: pa.Table) -> pa.Table:
        bits = np.zeros(1 << PART_BITS, np.uint8)
        bits[part["bit"].to_numpy() & ((1 << PART_BITS) - 1)] = 1
        return pa.table({"part": part["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    parts = frequent.select(bit.alias("bit")).distinct() \
        .select("bit", F.shiftright("bit", PART_BITS).alias("part")) \
        .groupBy("part").applyInArrow(pack, "part bigint, bits binary").collect()
    found = np.zeros((1 << (MAP_BITS - PART_BITS), 1 << (PART_BITS - 3)), np.uint8)
    for row in parts:
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def _marked(codes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bits = codes >> np.uint64(64 - MAP_BITS)
    return (marks[bits >> np.uint64(3)] << (bits & np.uint64(7)).astype(np.uint8) & 128) > 0


RELATION = "part bigint, places array<int>, words array<bigint>"


def _relation(part: pa.Array, owner: np.ndarray, places: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """One row per document: its ``part``, the places of its occurrences and the words of each, one after the other."""
    rows = len(part)
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=rows)))
    lists = [pa.ListArray.from_arrays(pa.array(ends * width, pa.int32()), pa.array(values))
             for width, values in ((1, places.astype(np.int32)), (words.shape[1], words.reshape(-1).view(np.int64)))]
    return pa.RecordBatch.from_arrays([part, *lists], names=["part", "places", "words"])


def frequent_words(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """The relation of single words.  Places skip one between pieces, so neighbours share a piece.

    Documents read by one task get the same random number as their ``part``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[str, Hashes] = {}
        for batch in batches:
            owners, places, words, read = [], [], [], 0
            for row, (lang, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True)):
                if sum(map(len, hashes.values())) > KEPT_HASHES:
                    hashes.clear()
                of_lang = hashes.setdefault(lang, Hashes(lang))
                pieces = pieces_of(text.as_py())
                sizes = [len(piece) for piece in pieces]
                codes = np.fromiter((of_lang[word] for piece in pieces for word in piece), np.uint64, sum(sizes))
                kept = np.flatnonzero(_marked(codes, marks))
                owners.append(np.full(len(kept), len(owners)))
                places.append(kept + np.repeat(np.arange(len(sizes)), sizes)[kept])
                words.append(codes[kept])
                read += len(codes)
                if read > JOINED_WORDS or row == len(batch) - 1:
                    yield _relation(batch.column(2).slice(row + 1 - len(owners), len(owners)),
                                    *map(np.concatenate, (owners, places)), np.concatenate(words)[:, None])
                    owners, places, words, read = [], [], [], 0

    return _texts(docs).withColumn("part", F.xxhash64(F.spark_partition_id())).mapInArrow(encode, RELATION)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each part of a relation, in slices of bounded size but for single long documents."""
    for batch in batches:
        before = np.cumsum(batch.column("places").value_lengths().to_numpy()) // JOINED_WORDS
        part = batch.column("part").to_numpy()
        for rows in np.split(np.arange(len(batch)), np.flatnonzero((before[1:] != before[:-1]) | (part[1:] != part[:-1])) + 1):
            if len(rows):
                yield batch.slice(rows[0], len(rows))


def _joined(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of phrases one word longer than ``size``: document, place, words and hash."""
    places = batch.column("places")
    owner = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
    at = places.flatten().to_numpy()
    words = batch.column("words").flatten().to_numpy().view(np.uint64).reshape(-1, size)
    # Occurrences are sorted, so the one at the next place can only be the next one.
    first = np.flatnonzero((at[1:] == at[:-1] + 1) & (owner[1:] == owner[:-1]))
    longer = np.column_stack([words[first], words[first + 1, -1]])
    codes = longer[:, 0]
    for word in longer.T[1:]:
        codes = (codes ^ codes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + word
        codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return owner[first], at[first], longer, codes


def frequent_phrases(relation: DataFrame, size: int, least: int) -> DataFrame:
    """``code``, occurrences ``f`` and one ``part`` of each frequent phrase one word longer than those of ``relation``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            codes, counts = np.unique(_joined(batch, size)[3], return_counts=True)
            part = np.full(len(codes), batch.column("part")[0].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts, pa.int64()), pa.array(part)],
                                             names=["code", "f", "part"])

    return stored(relation.mapInArrow(count, "code bigint, f bigint, part bigint").groupBy("code")
                  .agg(F.sum("f").alias("f"), F.min("part").alias("part")).where(F.col("f") >= least), "frequent-phrases")


def phrase_words(relation: DataFrame, frequent: DataFrame, size: int) -> DataFrame:
    """``code`` and ``words`` of the ``frequent`` phrases one word longer than those of ``relation``.

    Each is read from its ``part`` of the relation only, so there are few more rows than phrases.
    """
    marks = bit_map(frequent.select(F.col("code").bitwiseXOR(F.col("part")).alias("code")))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            _, _, words, codes = _joined(batch, size)
            part = batch.column("part").to_numpy().view(np.uint64)[0]
            kept = np.flatnonzero(_marked(codes ^ part, marks))
            codes, first = np.unique(codes[kept], return_index=True)
            named = words[kept[first]].reshape(-1).view(np.int64)
            ends = np.arange(len(codes) + 1, dtype=np.int32) * (size + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(named))],
                names=["code", "words"])

    return relation.mapInArrow(name, "code bigint, words array<bigint>")


def longer_phrases(relation: DataFrame, size: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(relation, groups) of the frequent phrases one word longer than those of ``relation``.

    The groups hold ``words`` (hashes) and the number of occurrences ``f``.
    """
    frequent = frequent_phrases(relation, size, least)
    marks = bit_map(frequent)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            owner, places, words, codes = _joined(batch, size)
            kept = _marked(codes, marks)
            yield _relation(batch.column("part"), owner[kept], places[kept], words[kept])

    named = phrase_words(relation, frequent, size).dropDuplicates(["code"])
    groups = stored(frequent.join(named, "code").select("words", "f"), "phrase-groups")
    return stored(relation.mapInArrow(keep, RELATION).where(F.size("places") > 1), "phrase-relation"), groups


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends,
    and into words at spaces and tabs.  A phrase has 2 to ``longest`` words of a
    piece and at least ``least`` occurrences ``a``.  Of its cuts into two parts
    with ``l`` and ``r`` occurrences, the one with the lowest
    floor(2000000 * a / (l + r)) gives its ``score``, the first one if several
    do.  Phrases inside a longer one that has at least ``covered`` percent of
    their occurrences are left out.  ``n`` is the number of words of the language.

    A null ``lang`` counts as ``und``, null and empty texts hold no word, and
    repeated documents count repeatedly.
    """
    words = stored(word_counts(docs), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = stored(words.where(F.col("f") >= least), "frequent-words")
    groups = words.select(F.array("code").alias("words"), "f")
    relation = stored(frequent_words(docs, bit_map(words)), "word-relation")
    for size in range(1, longest):
        relation, found = longer_phrases(relation, size, least)
        groups = groups.unionAll(found)
    groups = stored(groups, "all-groups")
    phrases = groups.where(F.size("words") > 1)
    scored = _weakest_cuts(phrases, groups)
    inside = phrases.select(F.explode(_inner_phrases(F.col("words"), longest)).alias("words"), "f") \
        .groupBy("words").agg(F.max("f").alias("longer"))
    kept = scored.join(inside, "words", "left").where(
        f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}").drop("longer")
    spelled = kept.select("*", F.posexplode("words").alias("at", "code")).join(words.drop("f"), "code") \
        .groupBy("words").agg(F.first("lang").alias("lang"), *(F.first(c).alias(c) for c in ("a", "l", "r", "score")),
                              F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("spelled")) \
        .withColumn("phrase", F.array_join("spelled.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(sizes, "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _weakest_cuts(phrases: DataFrame, groups: DataFrame) -> DataFrame:
    """``words``, ``a``, and ``l``, ``r`` and ``score`` of the cut with the lowest score."""
    cut = phrases.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cut.select("*", F.slice("words", 1, F.col("k")).alias("head"),
                       F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    counted = parts.join(groups.select(F.col("words").alias("head"), F.col("f").alias("l")), "head") \
        .join(groups.select(F.col("words").alias("tail"), F.col("f").alias("r")), "tail")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    return counted.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("words", "a", "cut.l", "cut.r", "cut.score")


def _inner_phrases(words: Column, longest: int) -> Column:
    """All shorter phrases of at least two words inside a phrase."""
    def of_size(size: int) -> Column:
        starts = F.when(F.size(words) > size, F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))))
        return F.coalesce(F.transform(starts, lambda at: F.slice(words, at, size)), F.array().cast("array<array<bigint>>"))

    return F.concat(F.array().cast("array<array<bigint>>"), *map(of_size, range(2, longest)))
