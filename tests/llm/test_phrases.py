import random
import re
from collections import Counter, defaultdict

from starloom.llm import phrases
from starloom.llm.phrases import collocations

from tests.llm.helpers import DOCUMENTS


def plain_collocations(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = tuple(re.findall("[^ \t]+", piece))
            sizes[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(words[i:i + size] for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for phrase, a in candidates.items():
            score, k = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k) for k in range(1, len(phrase)))
            longer = [b for p, b in candidates.items() if len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if not any(100 * b >= 80 * a for b in longer):
                kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "JOINED_WORDS", 500)
    draw = random.Random(2)
    stock = ["new york", "New York City", "à la carte", "out of the box", "the", "of", "a", "x y", "box", "city", "é"]
    rows = [("".join(draw.choice(stock) + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(60)),
             draw.choice(["en", "en", "de", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("word " * 20000, "fr"), ("!?", "fr")]
    docs = spark.createDataFrame([(i, text, lang, None, None) for i, (text, lang) in enumerate(rows)], DOCUMENTS)
    for top in (2000, 7):
        found = collocations(docs.repartition(4), top=top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 30, top)
    assert dict(found.dtypes) == {"lang": "string", "phrase": "string", **dict.fromkeys(("rank", "a", "l", "r", "n", "score"), "bigint")}
    assert collocations(docs.where("false")).count() == 0


def test_words_of_a_frequent_phrase_are_read_once(spark):
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(words), "en", None, None) for i in range(64)], DOCUMENTS).repartition(8)
    counted = phrases.word_counts(docs)
    relation = phrases.stored(phrases.frequent_words(docs, phrases.bit_map(counted)), "word-relation")
    parts = relation.select("part").distinct().count()
    frequent = phrases.frequent_phrases(relation, 1, 30)
    assert parts == 8 and frequent.count() == 299
    assert 299 <= phrases.phrase_words(relation, frequent, 1).count() < 320
