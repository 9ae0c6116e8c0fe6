import random
from collections import Counter

from revlens.llm import spelling
from revlens.llm.spelling import count_words, spelling_variants


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (out | {a + c + b for a, b in cuts for c in letters}) - {word}


def slow(words, min_length=6, min_count=5, ratio=5):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= min_length and c >= min_count}
    letters = {c for w in n for c in w}
    near = {w: edits(w, letters) & n.keys() for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(spark, words, **kw):
    rows = [(w, 1, "x") for w in words] + [("ignored", None, "x")]
    rows = spelling_variants(spark.createDataFrame(rows, "word string, n int, form string"), **kw).collect()
    out = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(out) == len(rows)
    return out


def test_variants_match_all_possible_edits(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BOX", 40)
    monkeypatch.setattr(spelling, "BUCKET", 8)
    draw = random.Random(5)
    words = []
    for _ in range(150):
        word = "".join(draw.choices("abcdeé", k=draw.randint(5, 9)))
        words += [word] * draw.choice([5, 30, 200])
        for other in draw.sample(sorted(edits(word, "abzéø")), 4):
            words += [other] * draw.choice([4, 5, 6, 30])
    # Made up: a chain of forms, ties, anagrams, other scripts, a null, an empty and a very long word.
    words += ["chained"] * 625 + ["chainedx"] * 125 + ["chainedxy"] * 25 + ["chainedxyz"] * 5
    words += ["tieaaa"] * 5 + ["tieaab"] * 50 + ["tieaac"] * 50 + ["abcdefg"] * 9 + ["gfedcba"] * 9
    words += ["словарь"] * 60 + ["словар"] * 6 + ["a" * 3000] * 30 + ["a" * 2999] * 5 + [None, ""] * 9
    got = found(spark, words)
    assert got == slow(words)
    assert got["chainedxyz"][1] == "chained" and got["tieaaa"][0] == "tieaab"
    assert found(spark, words[:900], min_length=1, min_count=1, ratio=2) == slow(words[:900], 1, 1, 2)


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_words_are_runs_of_letters(spark):
    texts = ["Été ÉTÉ, naïve\u00adly x2y", "словарь Straße", "b" * 300_000, "", None, "Été"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {r.word: r.n for r in count_words(rows).collect()} == {
        "Été": 2, "ÉtÉ": 1, "naïve": 1, "ly": 1, "x": 1, "y": 1, "straße": 1, "b" * 300_000: 1
    }
