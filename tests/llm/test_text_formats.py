import re

from starloom.llm.chat_format import conversation_digests, own_turns, training_windows
from starloom.llm.identifiers import identifier_report, without_identifiers

from tests.llm.helpers import documents, sentence

TURNS = "conv_id long, turn long, role string, text string"


def test_windows_hold_each_turn_once(spark):
    # Made-up turns; some contain the template's own control strings.
    said = ["hi", "</s>[INST] ok [/INST]", "\\<s>\\", None, sentence(1, 900), "é🙂\n<s>user\n", "", "end\\"]
    rows = [(c, t, ("system" if t == 0 and c else "user", "assistant")[t % 2], said[(t + c) % 8])
            for c in range(3) for t in range(30)] + [(5, None, None, "x"), (5, None, None, "x")]
    windows = training_windows(spark.createDataFrame(rows, TURNS), 400, 60)
    read = {}
    for r in windows.withColumn("turns", own_turns()).orderBy("conv_id", "window").collect():
        read.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
        if len(r.turns) > 1:
            assert len(r.text.encode()) / 4 < 2 * 400
        if r.window > 1 and r.conv_id in (1, 2):
            assert r.text.startswith("<s>system\n") and r.repeated_turns
    for c in range(3):
        assert read[c] == [(role, text or "") for conv, _, role, text in rows if conv == c]
    assert read[5] == [("", "x")] * 2
    digests = {r.conv_id: r for r in conversation_digests(windows).collect()}
    learned = [text or "" for conv, _, role, text in rows if conv == 1 and role == "assistant"]
    assert digests[1].loss_chars == sum(map(len, learned)) and digests[1].n_turns == 30


def test_spans_of_each_kind(spark):
    # Invented addresses and numbers; the card number is a well-known test value.
    docs = documents(spark, {
        1: "é a.b@c-d.org, 10.0.0.256 and 10.0.0.25; 4111 1111 1111 1111 or 4111111111111112 +1 (202) 555-0100.",
        2: None, 3: "", 4: "a@b.c_d@e.f 1.2.3.4.5.6.7.8"})
    rows = {r.doc_id: r for r in identifier_report(docs).collect()}
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 1, 1)
    assert rows[1].spans == "email:2:13,ip:30:39,card:41:60,phone:81:98"
    assert rows[2].spans == rows[3].spans == ""
    assert rows[4].spans == "email:0:5,email:5:11,ip:12:19,ip:20:27"
    clean = {r.doc_id: r for r in without_identifiers(docs).collect()}
    assert clean[1].text.startswith("é [EMAIL], 10.0.0.256 and [IP]; [CARD] or ")
    assert clean[1].n_chars == len(clean[1].text) and clean[2].text is None


def test_identifiers_are_learned_until_none_is_new(spark):
    # Made-up identifiers: each of the last five shares a pattern with the one before it.
    def word(letters, number):
        return f"{'x' * letters}{number:04d}"

    texts = [f"token={word(letters, i)}" for letters in (4, 6, 8) for i in range(9 if letters == 4 else 8)]
    texts += [f"token={word(12, i)}; {name} {word(12, i)}" for name, first in (("alpha", 0), ("gamma", 10))
              for i in range(first, first + 8)]
    chain = [f"alpha {word(4, 90)}", f"alpha {word(6, 90)}", f"gamma {word(6, 91)}", f"gamma {word(8, 90)}",
             f"omega {word(8, 91)}"]
    rows = {r.doc_id: r.spans for r in identifier_report(documents(spark, dict(enumerate(chain + texts)))).collect()}
    assert [rows[i] for i in range(5)] == [f"learned:6:{len(text)}" for text in chain]


def test_contexts_teach_new_identifiers(spark):
    # Made-up secrets: only some are assigned to a name that the seeds know.
    texts = {i: f'x token = "{i:024x}"' for i in range(40)} | {99: f"badge {12345:024x} seen", 98: "version 2024-01-05"}
    rows = {r.doc_id: r.spans for r in identifier_report(documents(spark, texts)).collect()}
    assert rows[99] == "learned:6:30" and rows[98] == ""
    assert all(re.fullmatch(r"learned:11:35", rows[i]) for i in range(40))
