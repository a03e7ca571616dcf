import pyarrow as pa

from starloom.llm import quality


def test_rated_texts_are_described_a_few_at_a_time():
    texts = [f"text number {i}" for i in range(1000)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array([i % 4 for i in range(1001)], pa.int32()), pa.array(texts)], names=["grade", "text"])
    found = list(quality._described(iter([batch])))
    assert max(map(len, found)) <= 256
    rows = pa.Table.from_batches(found)
    assert rows["grade"].to_pylist() == batch.column(0).to_pylist()
    for text, features in zip(texts, rows["features"].to_pylist(), strict=True):
        sequences, repetition = quality._sequences(text)
        assert features == sorted(set(sequences.tolist())) + [repetition]
