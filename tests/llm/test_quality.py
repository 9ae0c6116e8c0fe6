import random

from revlens.llm import quality

GOOD = "the committee published a careful report about river levels and described how each gauge was read".split()
BAD = "click here buy now cheap pills best price winner free offer subscribe limited deal casino bonus".split()
NEUTRAL = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen".split()


def made_up_documents(n, seed):
    """Texts made up for the test: the same kind of words at the start, a class's own words only far behind it."""
    draw = random.Random(seed)
    for i in range(n):
        label = i % 2
        start = " ".join(draw.choices(NEUTRAL, k=1200))
        yield i + seed * n, start + " " + " ".join(draw.choices((BAD, GOOD)[label], k=1200)), label


def test_what_comes_late_in_long_texts_is_learned(spark):
    rows = list(made_up_documents(200, 1))
    assert all(not set(t[: quality.PIECE].split()) & {*GOOD, *BAD} for _, t, _ in rows)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    fresh = list(made_up_documents(60, 2))
    table = spark.createDataFrame([(i, t) for i, t, _ in fresh], "doc_id long, text string")
    got = {r.doc_id: r.score >= 0.5 for r in quality.score(table, quality.train(docs, labels)).collect()}
    assert got == {i: q == 1 for i, _, q in fresh}


def test_a_dictionary_of_several_batches_holds_words_of_all():
    draw = random.Random(3)
    texts = [" ".join(draw.choices(words, k=3000)) for words in (NEUTRAL, GOOD, BAD) for _ in range(30)]
    found = quality._dictionary(iter(texts), 50_000, batch=400_000)
    assert all(w.encode() in found for w in ("thirteen", "committee", "casino"))


def test_a_long_text_that_repeats_itself_leaves_room_for_others():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(9000)]
    texts = ["spam " * 40_000] + [" ".join(draw.choices(words, k=500)) for _ in range(200)]
    assert len(quality._dictionary(texts, 50_000)) > 20_000


def test_without_labels_every_text_gets_the_same_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score(docs, quality.train(docs, labels)).collect()} == {0.5}
