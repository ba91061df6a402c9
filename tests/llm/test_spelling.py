"""Spelling variants against a comparison of all words.  The words are made up."""

import random
from collections import Counter

import pytest

from clickledger.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts):
    neighbours = {w: [o for o in counts if near(w, o)] for w in counts}
    form = {}
    for w, found in neighbours.items():
        best = min(found, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(neighbours[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "abcdéßÿÀ"
    said = ["aaabbbb"] * 300 + ["aabbbb", "aaabbbbc", "aaabbb"] * 4  # repeated letters, and one word below the shortest
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(7, 9)))
        for steps, times in enumerate((rng.choice([1, 30, 400]), rng.randint(1, 30), rng.randint(1, 3), 2)):  # chains of variants
            said += [word] * times
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", rng.choice(letters), word[k] + rng.choice(letters)]) + word[k + 1:]
    rng.shuffle(said)
    return [None, "", "short words only", "x" * 3000 + " " + "x" * 3000] + [" 1".join(said[k:k + 50]).replace("a", rng.choice("aA")) for k in range(0, len(said), 50)]


def test_variants_equal_a_comparison_of_all_words(spark, texts):
    low = {c: c + 32 for c in range(65, 91)}
    runs = [w for t in texts for w in "".join(c if c.isalpha() else " " for c in t or "").translate(low).split() if len(w) >= 7]
    want = expected({w: n for w, n in Counter(runs).items() if n > 1})
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spelling.words(docs)).collect()}
    assert found == want
    assert sum(form is not None for form, *_ in want.values()) > 20 and any(root not in (w, form) for w, (form, root, *_) in want.items())


def test_filters_in_several_passes_find_the_same_pairs(spark, texts):
    vocab = spelling.vocabulary(spelling.words(spark.createDataFrame([(t,) for t in texts], "text string"))).cache()
    pairs = lambda size: sorted(map(tuple, spelling.near_pairs(vocab, size).collect()))
    assert pairs(1) == pairs(2**25) and pairs(1)


def test_no_words(spark):
    none = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling.spelling_variants(spelling.words(none)).count() == 0
