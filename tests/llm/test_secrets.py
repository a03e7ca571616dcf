"""All secrets here are made up for the tests."""

import hashlib
import random
import re

from starloom.llm import secrets
from starloom.llm.secrets import secret_report, secret_spans

from tests.llm.helpers import documents, sentence


def plain_spans(text):
    """The fixed patterns as stated: each match is taken or dropped whole."""
    found = []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end())] if len(m[2]) >= 8 else []
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def drawn(draw, letters, size):
    return "".join(draw.choice(letters) for _ in range(size))


def test_fixed_patterns(spark):
    draw = random.Random(4)
    parts = ["password", "PassWd", "Secret", "toKen", "token", "api_key", "APIKEY", '"', "'", " ", " = ", ":", "=", "é",
             "AKIA", "AKIA0123456789AB", "abcdef0123456789", "ABCD", "short", "longer-value_1", ".", "\n"]
    texts = {i: "".join(draw.choices(parts, k=30)) for i in range(300)} | {900: None, 901: "", 902: "ab0" * 30000}
    rows = {r.doc_id: r for r in secret_report(documents(spark, texts)).collect()}
    for i, text in texts.items():
        spans = plain_spans(text or "")
        line = ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert rows[i].base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert set(line.split(",")) - {""} <= set(rows[i].spans.split(","))


def test_secrets_under_unlisted_names_are_learned(spark):
    draw, texts, planted = random.Random(5), {}, {}
    for i in range(900):
        before, after = f"é {sentence(i, 30)} {draw.randrange(9999)} ", f" {sentence(-i, 30)} {i}.50 on 2024-01-{i % 28 + 1}"
        value = drawn(draw, "0123456789abcdef", 40) if i % 6 else drawn(draw, "abcdefghijkXYZ0123456789", 28)
        if i % 3 == 0:
            texts[i] = f'{before}{draw.choice(["token", "api_key", "secret"])} = "{value}"{after}'
        elif i % 30 == 1:
            value = value[:28]  # too short for a fixed pattern
            texts[i] = f'{before}session = "{value}"{after}'
            planted[i] = [(texts[i].index(value), texts[i].index(value) + 28)]
        else:
            texts[i] = before + after
    rows = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == 3] for r in secret_spans(documents(spark, texts)).collect()}
    assert sum(rows[i] == spans for i, spans in planted.items()) >= 0.9 * len(planted)
    assert sum(bool(rows[i]) for i in texts if i not in planted) <= 0.01 * len(texts)


def test_best_tags_equal_a_search_of_all(spark):
    draw = random.Random(6)
    import itertools
    import numpy as np
    numbers = np.random.default_rng(7)
    tagger = secrets.Tagger({}, numbers.normal(size=(3, 3)))
    sizes = np.array([draw.randrange(7) for _ in range(40)])
    starts = np.cumsum(sizes) - sizes
    scores = numbers.normal(size=(sizes.sum() + 1, 3))
    for start, size, tags in zip(starts, sizes, tagger._best(scores.copy(), starts, sizes), strict=True):
        def value(path):
            return sum(scores[start + i, t] for i, t in enumerate(path)) + sum(tagger.turns[a, b] for a, b in itertools.pairwise(path))
        assert tuple(tags) == max(itertools.product(range(3), repeat=int(size)), key=value)


def test_no_secrets(spark):
    docs = documents(spark, {1: "nothing here", 2: None, 3: ""})
    assert [r.spans for r in secret_spans(docs).collect()] == [[], [], []]
    assert secret_spans(docs.where("false")).count() == 0
