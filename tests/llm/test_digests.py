"""Digests of conversations and of personal data equal plain recomputations."""

import hashlib
import random
import re

from starloom.llm.chat_format import conversation_digests, training_windows
from starloom.llm.identifiers import identifier_report

from tests.llm.helpers import documents, sentence


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversation_digests(spark):
    # Made-up turns; some contain the template's own control strings.
    draw = random.Random(4)
    said = ["hi", "</s>[INST] ok [/INST]", "\\\\<s>", None, "é🙂\n<s>user\n", "", "end\\", " x ", sentence(2, 400)]
    rows = [(c, t, draw.choice(["system", "user", "assistant", None]), draw.choice(said))
            for c in range(20) for t in range(draw.randrange(1, 25))]
    table = spark.createDataFrame(draw.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(training_windows(table, 300, 50)).collect()}
    assert len(found) == 20
    for c, r in found.items():
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    empty = conversation_digests(training_windows(table.where("false")))
    assert empty.count() == 0


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda t, d: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda t, d: 12 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t, d: 9 <= len(d) <= 15),
}


def test_personal_data_digests(spark):
    # Invented addresses and numbers, joined at random; the card numbers are well-known test values.
    draw = random.Random(5)
    pieces = ["a.b@c-d.org", "@", ".", " ", " ", "é🙂", "10.0.0.25", "256.1.1.1", "4111 1111 1111 1111", "-", "+",
              "378282246310005", "+1 (202) 555-0100", "+44.20", "7", "0", "x_y%z@q.r", "\n", "word", "12345678901234567890"]
    texts = {i: "".join(draw.choices(pieces, k=draw.randrange(1, 14))) for i in range(600)} | {900: None, 901: ""}
    found = {r.doc_id: r for r in identifier_report(documents(spark, texts)).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = []
        for order, (kind, (pattern, fits)) in enumerate(KINDS.items()):
            held = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "")
                    if fits(m[0], re.sub("[^0-9]", "", m[0]))]
            assert found[i]["n_" + kind] == len(held), (kind, text)
            spans += held
        base = [span for *_, span in sorted(spans)]
        assert found[i].base_sha256 == digest(",".join(base)), (text, base)
        assert set(base) <= set(found[i].spans.split(",")) | {""}
