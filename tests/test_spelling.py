"""Spelling variants against a plain comparison of all words, on made-up words."""

from __future__ import annotations

import random

from tallyrank.operators import spelling


def _edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    drop = {a + b[1:] for a, b in cuts if b}
    swap = {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    change = {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (drop | swap | change | {a + c + b for a, b in cuts for c in letters}) - {word}


def test_variants_match_a_plain_comparison(spark):
    rng = random.Random(5)
    letters = "abé漢"
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, 6))) for _ in range(250)}
    for size in (39, 40, 41, 42, 43, 90, 91):  # around the length from which words are listed differently
        long_ = "".join(rng.choice(letters) for _ in range(size))
        at = [0, 1, size // 2 - 2, size // 2 - 1, size // 2, size // 2 + 1, size - 2]
        words |= {long_} | {long_[:i] + long_[i + 1] + long_[i] + long_[i + 2 :] for i in at} | {long_[:i] + long_[i + 1 :] for i in at} | {long_[:i] + "b" + long_[i + 1 :] for i in at}
    counts = {w: rng.choice([1, 2, 9, 10, 19, 20, 100]) for w in words}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)).collect()
    want = {(w, v, n, counts[v]) for w, n in counts.items() if n >= 10 for v in _edits(w, letters) if v in counts and n >= 10 * counts[v]}
    assert set(map(tuple, got)) == want and len(got) == len(want) and len(want) > 100


def test_words_are_lower_cased_runs_of_letters(spark):
    lines = spark.createDataFrame([("Don't SHOUT, über-été",), ("don 2nd_ ÜBER",), ("",)], "line string")
    assert {r.word: r.n for r in spelling.letter_words(lines).collect()} == {"don": 2, "t": 1, "shout": 1, "über": 2, "été": 1, "nd": 1}
