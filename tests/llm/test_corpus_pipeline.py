import os
import random

import corpus_pipeline
from corpus_pipeline import drop_benchmark_passages, drop_near_duplicates, drop_repeated_lines, keep_good_text, pack_sequences


def test_only_near_duplicates_leave(spark):
    draw = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (9, c), (None, d), (3, e), (2, e.upper()), (3, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (2, e.upper())], key=str)


DOCS = "doc_id long, text string, lang string, n_chars int"


def stage(spark, function, texts, folder=""):
    docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in enumerate(texts)], DOCS)
    out = function(spark, docs, folder)
    return out, {r.doc_id: r for r in out.collect()}


def test_good_text_stays(spark, scratch_dir):
    draw = random.Random(2)
    good = "the committee published a careful report about river levels".split()
    bad = "click here buy now cheap pills best price".split()
    texts = [" ".join(draw.choices(bad if i % 2 else good, k=300)) for i in range(120)]
    spark.createDataFrame([(i, 1 - i % 2) for i in range(120)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    out, rows = stage(spark, keep_good_text, texts, scratch_dir)
    assert out.columns == DOCS.replace(",", "").split()[::2] and set(rows) == set(range(0, 120, 2))


def test_repeated_lines_leave_all_but_the_last_document(spark):
    line = "All rights reserved by nobody at all"
    _, rows = stage(spark, drop_repeated_lines, [f"{line}\nown text {i}" for i in range(4)] + [None])
    assert [rows[i].text for i in range(4)] == ["own text 0", "own text 1", "own text 2", f"{line}\nown text 3"]
    assert rows[0].n_chars == 10


def test_documents_with_benchmark_passages_leave(spark, scratch_dir):
    item = " ".join(f"word{i}" for i in range(12))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    out, rows = stage(spark, drop_benchmark_passages, [f"so {item} it is", "word1 word2", None], scratch_dir)
    assert set(rows) == {1, 2} and out.columns == DOCS.replace(",", "").split()[::2]


def test_packing_places_every_document(spark):
    out, rows = stage(spark, pack_sequences, ["a b c", "", None])
    assert set(rows) == {0, 1, 2} and {r.sequence_id for r in out.collect()} == {rows[0].sequence_id}


def test_the_whole_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0 < packed.select("doc_id").distinct().count() < n
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024
