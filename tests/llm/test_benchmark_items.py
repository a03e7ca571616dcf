import random

from starloom.llm.decontamination import COPIED, PARAPHRASED, Item


def plain_share(item, passage):
    """The share of the item's words in the longest common subsequence, by the usual table."""
    row = [0] * (len(item.words) + 1)
    for word in passage:
        before = row[:]
        for at, own in enumerate(item.words):
            row[at + 1] = before[at] + 1 if own == word else max(before[at + 1], row[at])
    share = row[-1] / len(item.words)
    return share if share >= COPIED or share >= PARAPHRASED and item.answer <= set(passage) else 0.0


def test_items_recur_as_by_plain_comparison():
    draw, shares = random.Random(3), []
    for _ in range(2000):
        words = tuple(draw.randrange(1, 40) for _ in range(draw.randrange(8, 30)))
        item = Item(1, words, frozenset(words[-draw.randrange(1, 5):]), 2)
        passage = [w if draw.random() < 0.75 else draw.randrange(40) for w in words] + [0] * 5
        shares.append(item.recurs_in(passage))
        assert shares[-1] == plain_share(item, passage)
    assert 0.0 in shares and max(shares) > COPIED and any(PARAPHRASED <= s < COPIED for s in shares)


def test_passages_with_few_common_words_are_not_compared():
    item = Item(1, tuple(range(1, 11)), frozenset([10]), 2)
    assert item.shared([1, 2, 3, 3, 3, 3, 3, 3]) == 3
    assert item.shared([1, 2, 3, 3, 3, 3, 3, 3], least=PARAPHRASED) == 0
