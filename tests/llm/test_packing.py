import os
import zlib

import numpy as np
import pytest
from starloom.llm.packing import packed_documents, packing_patterns
from tokenizers import Tokenizer

from tests.llm.helpers import documents, sentence


@pytest.mark.parametrize("counts", [[0] * 64, [1] + [0] * 63, [3, 0, 7] * 21 + [5], list(range(64))])
def test_patterns_hold_every_item_once(counts):
    plan = packing_patterns(np.array(counts))
    sizes = np.arange(1, 65)
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert sum((times * pattern for pattern, times in plan), np.zeros(64)).tolist() == counts


def test_patterns_waste_little_with_many_items():
    counts = np.random.default_rng(0).integers(200, 900, 64)
    counts[32:] //= 3
    used = sum(times for _, times in packing_patterns(counts))
    assert used <= 1.01 * np.ceil(counts @ np.arange(1, 65) / 64)


def test_pieces_are_the_documents_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = {1: "Hello  world's\n\n 12 cafés!  ", 2: None, 3: "", 4: sentence(1, 4000), 5: "x" * 9000,
             6: "<|endoftext|> is text", 7: "One  <|endoftext|> two", **{i: sentence(i, i) for i in range(10, 90)}}
    rows = packed_documents(documents(spark, texts), f"{folder}/byte_bpe_50k.tiktoken").collect()
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packed_documents(documents(spark, texts).where("false"),
                            f"{folder}/byte_bpe_50k.tiktoken").count() == 0
