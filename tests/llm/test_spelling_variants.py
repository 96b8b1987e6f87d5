"""Spelling variants against a comparison of all words, on words made up for the test."""

from __future__ import annotations

import random

from tallo.llm.spelling_variants import letter_runs, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def invented(seed: int) -> dict[str, int]:
    rng, words = random.Random(seed), {}
    for _ in range(120):
        word = "".join(rng.choices("abñ", k=rng.randrange(4, 12)))
        words[word] = rng.choice([1, 5, 6, 30, 200])
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            words[word[:at] + rng.choice(["", "a", "bb"]) + word[at + 1:]] = rng.choice([4, 5, 7, 40])
    return words


def test_equals_a_comparison_of_all_words(spark):
    counts = invented(1)
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)] * 9
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling_variants(spark.createDataFrame(rows, "word string, n int"))
    assert sorted(map(tuple, found.collect())) == sorted(
        (w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())
    assert any(form[w] and root(w) != form[w] for w in words)


def test_scan_of_a_sorted_list():
    words = sorted({"ab" + "".join(random.Random(i).choices("abc", k=i % 6)) for i in range(300)})
    assert sorted(near_words(words, 2)) == [
        (i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Ñandú, ÁRBOL x2y"), (2, None), (3, ""), (4, "Q" * 300_000)], "doc_id long, text string")
    assert sorted((r.doc_id, r.word[:9]) for r in letter_runs(docs).collect()) == [
        (1, "x"), (1, "y"), (1, "Árbol"), (1, "Ñandú"), (4, "q" * 9)]
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
