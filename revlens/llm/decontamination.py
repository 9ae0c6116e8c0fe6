"""Benchmark passages in training text, found through a positional inverted index.

DataFrame functions only. The index holds a row for each place where a document has a word
that some benchmark text uses. A passage is looked up by its two rarest words: their places,
moved by the words' offsets in the passage, must name the same start. What is left is compared
with the document's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import save

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; none for null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.array_remove(F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _BETWEEN), "")


def _doc_key() -> Column:
    """Rows without an id are told apart by their text; places are checked against the text later."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the places, ``doc`` and ``position``, of every word of ``docs`` that ``terms`` has as ``term``."""
    places = docs.select(_doc_key().alias("doc"), F.posexplode(words(F.col("text"))).alias("position", "term"))
    # Written first, so that Spark knows the size of the smaller side and can choose the join by it.
    return save(places.join(save(terms.select("term").distinct(), "terms"), "term"), "postings")


def passages(items: DataFrame, length: int) -> DataFrame:
    """``phrase`` (a list of words) and ``item_id`` for each run of ``length`` words; shorter texts are one run."""
    found = items.select("item_id", words(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1)))
    runs = found.select("item_id", "all", F.explode(starts).alias("at"))
    return runs.select("item_id", F.slice("all", F.col("at"), F.lit(length)).alias("phrase")).distinct()


def _rarest(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest words of each phrase with their offsets; a phrase with an unseen word is left out."""
    seen = index.groupBy("term").agg(F.count("*").alias("n"))
    terms = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    ranked = terms.join(seen, "term", "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("phrase_id").orderBy(F.coalesce("n", F.lit(0)), "offset"))
    )
    chosen = ranked.where("rank <= 2").groupBy("phrase_id").agg(
        F.min_by("term", "rank").alias("term"),
        F.min_by("offset", "rank").alias("offset"),
        F.max_by("term", "rank").alias("term_2"),
        F.max_by("offset", "rank").alias("offset_2"),
        F.min(F.coalesce("n", F.lit(0))).alias("n"),
    )
    return chosen.where("n > 0").drop("n")


def _starts(index: DataFrame, lookups: DataFrame, term: str, offset: str) -> DataFrame:
    """Where each phrase would start if this word of it stood there as in the phrase, which may be before the text."""
    wanted = lookups.select("phrase_id", F.col(term).alias("term"), F.col(offset).alias("offset"))
    return index.join(wanted, "term").select("phrase_id", "doc", "position", (F.col("position") - F.col("offset")).alias("start"))


def find_phrases(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """Places (``phrase_id``, ``doc``, ``start``) where both of a phrase's rarest words stand as in the phrase."""
    first, second = (_starts(index, lookups, f"term{n}", f"offset{n}").where("start >= 0").drop("position") for n in ("", "_2"))
    return first.join(second, ["phrase_id", "doc", "start"], "left_semi")


def find_near(index: DataFrame, lookups: DataFrame, within: int) -> DataFrame:
    """Candidates (``phrase_id``, ``doc``, ``position``) for a phrase in another order: places of its
    rarest word with the second rarest at most ``within`` words away."""
    cell = lambda move: F.floor((F.col("position") + move) / within)
    first = _starts(index, lookups, "term", "offset").drop("start")
    cells = F.sequence(cell(-within), cell(within))
    first = first.withColumn("cell", F.explode(cells))
    second = _starts(index, lookups, "term_2", "offset_2").select("phrase_id", "doc", F.col("position").alias("other"), cell(0).alias("cell"))
    apart = F.abs(first["position"] - second["other"]) <= within
    met = [first[c] == second[c] for c in ("phrase_id", "doc", "cell")]
    return first.join(second, [*met, apart], "left_semi").select("phrase_id", "doc", "position").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, length: int = 10, within: int | None = None) -> DataFrame:
    """Mark documents that repeat ``length`` consecutive words of an item, or all words of a shorter one.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. All columns of
    ``docs`` are kept; added or replaced are ``n_words``, ``n_hit`` (words inside a repeated
    passage), ``item_ids`` (whose passages occur, as strings in order) and ``contaminated``.
    Null and empty texts have no words and match nothing; items without an id count, with no
    entry in ``item_ids``. Repeated rows are judged alike. With ``within``, ``near_item_ids`` lists
    the items that have a passage whose words all stand at most so many words from its rarest one,
    in any order; it doesn't change the other columns. Names that start with ``_dc_`` are reserved.
    """
    names = ["n_words", "n_hit", "item_ids", "contaminated", *(["near_item_ids"] if within else [])]
    docs = docs.drop(*names)
    runs = passages(items, length).groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    # A number for each phrase, from its hash: equal phrases are one row already.
    phrases = save(runs.withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    index = build_index(docs, phrases.select(F.explode("phrase").alias("term")))
    lookups = save(_rarest(phrases, index), "lookups")
    texts = phrases.select("phrase_id", "phrase", "items")

    def by_doc(found: DataFrame, at: str, name: str) -> DataFrame:
        listed = F.collect_list(F.struct(F.col(at).alias("at"), "phrase", "items"))
        return found.join(texts, "phrase_id").groupBy(F.col("doc").alias(f"{name}_doc")).agg(listed.alias(name))

    out = docs.withColumn("_dc_key", _doc_key())
    out = out.join(by_doc(find_phrases(index, lookups), "start", "_dc_found"), F.col("_dc_key") == F.col("_dc_found_doc"), "left")
    if within:
        out = out.join(by_doc(find_near(index, lookups, within), "position", "_dc_near"), F.col("_dc_key") == F.col("_dc_near_doc"), "left")
    out = out.withColumn("_dc_words", words(F.col("text")))
    same = lambda f: F.slice("_dc_words", f["at"] + 1, F.size(f["phrase"])) == f["phrase"]
    hits = F.coalesce(F.filter("_dc_found", same), F.array())
    out = out.withColumn("n_words", F.size("_dc_words").cast("long")).withColumn("_dc_hits", hits)
    covered = F.flatten(F.transform("_dc_hits", lambda h: F.sequence(h["at"], h["at"] + F.size(h["phrase"]) - 1)))
    ids = lambda found: F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda h: h["items"]))))
    out = (
        out.withColumn("n_hit", F.size(F.array_distinct(covered)).cast("long"))
        .withColumn("item_ids", ids(F.col("_dc_hits")))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
    if within:
        first = lambda f: F.greatest(f["at"] - within, F.lit(0))
        around = lambda f: F.slice("_dc_words", first(f) + 1, f["at"] + within + 1 - first(f))
        near = F.filter("_dc_near", lambda f: F.size(F.array_except(f["phrase"], around(f))) == 0)
        out = out.withColumn("near_item_ids", ids(F.coalesce(near, F.array())))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], *names)
