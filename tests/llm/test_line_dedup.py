import random
from collections import defaultdict

from revlens.llm.line_dedup import LineRuns, drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return line.strip(SPACE).encode().lower().decode()


def slow(rows, length, least):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= length:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(holders[key(x)]) < least or max(holders[key(x)]) == i]
        out[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return out


def test_lines_match_a_plain_count(spark):
    draw = random.Random(4)
    shared = [f"A shared line of the corpus number {i}" for i in range(12)] + ["short", "É" * 20, "é" * 20, " \r"]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "x" * 100_000)]
    for i in range(4, 80):
        lines = [draw.choice(shared) for _ in range(draw.randrange(8))] + [f"its own line of text, {draw.random()}"]
        draw.shuffle(lines)
        rows.append((i, "\n".join(draw.choice([x, x.upper(), f"\t{x} "]) for x in lines)))
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, n_lines string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got == slow(rows, 20, 3)


def test_runs_are_compacted_and_lose_no_counts(spark):
    runs = LineRuns(fanout=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(i, b"a"), (i, b"a"), (i, bytes([i]))], "doc_id long, key binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [(bytes(r.key), r.n_docs, r.last_id) for r in runs.repeated(2).collect()] == [(b"a", 5, 4)]


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(docs).count() == 0
    line = "the same long line in every row"
    docs = spark.createDataFrame([(None, line), (1, line), (2, line), (3, line)], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(docs).collect()) == ["", "", line, line]
