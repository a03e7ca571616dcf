"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A sequence of three letters is
bound into one vector by rotating each letter's vector by its position and
multiplying them; a text is the sum of the vectors of all its sequences.  The
same sum over all texts of a language is its prototype, and a text gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Letters share vectors modulo this number; vector 0 marks the edge of a word.
LETTER_VECTORS = 1024
#: Letter sequences bound at once; bounds the memory for a very long text.
BOUND_AT_ONCE = 4096


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Vector number of each code point (0: no letter), and the rotated vectors by position."""
    letter = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)
    number = np.where(letter, 1 + np.arange(len(letter)) % (LETTER_VECTORS - 1), 0)
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.int8),
                                           (LETTER_VECTORS, DIMENSIONS))
    return number.astype(np.int32), np.stack([np.roll(base, p, axis=1) for p in range(3)])


def letter_sequences(text: str) -> np.ndarray:
    """Codes of all sequences of three letters, words padded by an edge; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    numbers = np.concatenate([[0], _letters()[0][codes], [0]])
    kept = numbers[np.concatenate([[True], (numbers[1:] > 0) | (numbers[:-1] > 0)])]
    if not kept.any():
        return np.empty(0, dtype=np.int32)
    return kept[:-2] << 20 | kept[1:-1] << 10 | kept[2:]


def bundle(sequences: np.ndarray) -> np.ndarray:
    """Sum of the bound vectors of ``sequences``."""
    codes, counts = np.unique(sequences, return_counts=True)
    vectors, total = _letters()[1], np.zeros(DIMENSIONS)
    for at in range(0, len(codes), BOUND_AT_ONCE):
        some = codes[at:at + BOUND_AT_ONCE]
        bound = vectors[0][some >> 20] * vectors[1][some >> 10 & 1023] * vectors[2][some & 1023]
        total += counts[at:at + BOUND_AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
    return total


def language_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each non-null ``lang`` over the whole texts of ``docs``.

    Tasks add up their own texts, so what reaches the driver is one vector for
    each language.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            groups: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                groups.setdefault(lang.as_py(), []).append(letter_sequences(text.as_py()))
            for lang, sequences in groups.items():
                totals[lang] = totals.get(lang, 0) + bundle(np.concatenate(sequences))
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                 pa.array(total, pa.float64())], names=["lang", "dimension", "total"])

    sums = docs.where("lang is not null and text is not null").select("lang", "text") \
        .mapInArrow(summed, "lang string, dimension int, total double") \
        .groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
    prototypes: dict[str, np.ndarray] = {}
    for row in sums.collect():
        prototypes.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["dimension"]] = row["total"]
    return {lang: v / np.linalg.norm(v) for lang, v in prototypes.items() if v.any()}


def predicted_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 if negative) to ``docs``.

    Only ``text`` is used.  Null texts, texts without letters, and all texts if
    there are no prototypes get ``und`` and 0.  Languages that tie go to the
    first name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names])

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            sequences = letter_sequences(text or "")
            if not names or not len(sequences):
                rows.append((UNDETERMINED, 0.0))
                continue
            vector = bundle(sequences)
            cosines = matrix @ vector / max(float(np.sqrt(vector @ vector)), 1e-12)
            best = int(cosines.argmax())
            rows.append((names[best], float(min(max(cosines[best], 0.0), 1.0))))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.withColumn("found", predict("text")).select(
        *docs.columns, "found.lang_pred", "found.score")


def identified_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows that are not ``held_out`` and predict the language of every row.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    marked = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False))
                         .alias("held_out"))
    prototypes = language_prototypes(marked.where("not held_out"))
    return predicted_languages(marked.select("doc_id", "held_out", "text"), prototypes) \
        .select("doc_id", "held_out", "lang_pred", "score")
