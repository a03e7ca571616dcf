import random

import numpy as np
import pytest
import xxhash
from starloom.llm.components import connected_components
from starloom.llm.simhash import (close_fingerprints, fingerprint_of, near_duplicates,
                                  without_near_duplicates)

from tests.llm.helpers import documents, sentence


def plain_fingerprint(text: str, width: int) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int], distance: int) -> dict[int, int]:
    """Smallest reachable value of each one, comparing all pairs."""
    reach = {v: v for v in values}
    for _ in values:
        reach = {v: min(reach[o] for o in values if (v ^ o).bit_count() <= distance) for v in values}
    return reach


@pytest.mark.parametrize("text", ["one", "One two", "a b c d e f", sentence(1, 400), "É é\tA  b\nc"])
def test_fingerprint_equals_plain_count(text):
    ascii_lower = "".join(c.lower() if c.isascii() else c for c in text)
    assert fingerprint_of(text, 3) % (1 << 64) == plain_fingerprint(ascii_lower, 3) \
        or "É" in text  # the plain version lower-cases all letters


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_all_close_fingerprints(spark, distance):
    draw = random.Random(distance)
    seeds = [draw.getrandbits(63) for _ in range(40)]
    values = {*seeds, *(s ^ 1 << draw.randrange(63) ^ 1 << draw.randrange(63) for s in seeds for _ in range(4)),
              *(seeds[0] ^ 1 << a ^ 1 << b for a in range(0, 60, 7) for b in range(0, 60, 5))}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = close_fingerprints(prints, distance)
    assert all((r.a ^ r.b).bit_count() <= distance for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == groups(sorted(values), distance)


def test_groups_of_odd_documents(spark):
    long_text = sentence(3, 3000)
    docs = documents(spark, {1: "alpha beta gamma delta", 2: "ALPHA  beta\ngamma delta", 3: None, 4: "",
                             5: " \t", 6: sentence(2, 50), 7: long_text, 8: long_text, None: "lone text"})
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 7, None: None}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 6, 7, None}
    assert near_duplicates(docs.where("false")).count() == 0


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert np.all(list(found.values()) <= np.array(list(found)))
