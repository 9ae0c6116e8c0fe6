import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revlens.llm.packing import Capacity, best_fit, pack
from revlens.llm.token_counts import TokenRollup, signed_counts
from revlens.llm.tokens import Encoder, read_ranks

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b \n c", "\n\n", "it's  the\tend\n", "x  y", "é É\x1c z",
    "a <|endoftext|> b", "<|endoftext|>", "1234 5,6 !!", "word " * 3000, "tab\t word", "日本語 テスト",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_whole_text(tokenizer):
    draw = random.Random(1)
    pieces = [" ", "  ", "\n", "\t", "\r\n", "word", "It's", "é", "12", "!", " ", "-", "the"]
    texts = ODD + ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(2000)]
    got = Encoder(read_ranks()).encode(texts)
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    lengths = np.random.default_rng(2).integers(1, 81, 3000)
    bins = best_fit(lengths, Capacity(100, pieces=4, cost=8000), rule)
    for limit, weight in ((100, lengths), (4, np.ones_like(lengths)), (8000, lengths**2)):
        assert np.bincount(bins, weight).max() <= limit
    loose = best_fit(lengths, Capacity(100), rule)
    assert loose.max() + 1 <= 1.03 * lengths.sum() / 100 + 1


def test_packed_pieces_rebuild_every_document(spark, tokenizer):
    rows = list(enumerate(ODD))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, offset int")
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack(docs, read_ranks(), Capacity(64)).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            assert r.length == 64 or k == 0
            at += r.length
        assert at == len(ids)
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 64


def test_totals_follow_inserts_deletes_revisions_and_replays(spark, scratch_dir):
    rollup = TokenRollup(spark, scratch_dir + "/totals")
    schema = "text string, source string, lang string, sign int"
    first = spark.createDataFrame(
        [("a b", "s", "en", 1), (None, "s", None, 1), ("c", "t", "en", 1), ("x", "t", "en", None)], schema
    )
    later = spark.createDataFrame([("a b", "s", "en", -1), ("a b c d", "s", "en", 1), ("c", "t", "en", -1)], schema)
    for name, batch in (("1", first), ("2", later), ("1", first), ("2", later)):
        rollup.commit(name, signed_counts(batch, read_ranks(), "v1"))
    got = {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in rollup.totals().collect()}
    assert got == {("s", "en"): (1, 4), ("s", None): (1, 0)}
