import random
import re

from pyspark.sql import functions as F

from revlens.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall((text or "").encode().lower().decode())


def slow(docs, items, n):
    out = {}
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            wanted = split(passage)
            for at in range(max(len(wanted) - n + 1, 1) if wanted else 0):
                run = wanted[at : at + n]
                for start in range(len(words) - len(run) + 1):
                    if words[start : start + len(run)] == run:
                        hit.update(range(start, start + len(run)))
                        found.add(str(item))
        out[i] = (len(words), len(hit), sorted(found), bool(hit))
    return out


def test_matches_equal_a_search_of_every_position(spark):
    draw = random.Random(6)
    make = lambda n: " ".join(draw.choice("the of to and in it is as at on É é Zürich 42 ab-cd".split()) for _ in range(n))
    items = [(i, make(draw.randrange(3, 25))) for i in range(25)] + [(90, None), (91, ""), (92, "?"), (93, "Only One")]
    items += [(94, items[0][1]), (10, "a b c d e f g h i j k l")]
    docs = [(0, None), (1, ""), (2, " - "), (3, "one only one"), (4, "A, b: c d e f g h i j"), (5, "the " * 3000)]
    for i in range(6, 70):
        parts = [make(draw.randrange(40))] + [draw.choice(items)[1] or "" for _ in range(draw.randrange(3))]
        docs.append((i, "\n".join(parts).replace(" ", draw.choice([" ", "  ", ", "]))))
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, _key string").withColumn("n_hit", F.lit(7))
    found = find_contamination(table, spark.createDataFrame(items, "item_id long, text string"), length=6)
    assert "_key" in found.columns
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()}
    assert got == slow(docs, items, 6)


def test_empty_tables_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "d"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "B c")], "item_id long, text string")
    assert sorted(r.n_hit for r in find_contamination(docs, items).collect()) == [0, 2, 2, 2]
    assert [r.n_hit for r in find_contamination(docs, items.limit(0)).collect()] == [0] * 4
    assert find_contamination(docs.limit(0), items).count() == 0


def test_words_near_each_other_in_any_order(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices("abcdefghijklm", k=draw.randrange(60))) for _ in range(80)] + ["a b " * 500, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "a m l"), (2, "b b c"), (3, "k j i h"), (4, "c d zz"), (5, "e")]
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), within=4).collect()
    for r in found:
        words = split(texts[r.doc_id])
        counts = {w: sum(split(t).count(w) for t in texts) for _, p in items for w in split(p)}
        near = set()
        for item, phrase in items:
            wanted = split(phrase)
            rare = min(range(len(wanted)), key=lambda k: (counts[wanted[k]], k))
            for at, word in enumerate(words):
                if word == wanted[rare] and set(wanted) <= set(words[max(0, at - 4) : at + 5]):
                    near.add(str(item))
        assert r.near_item_ids == sorted(near), texts[r.doc_id]
