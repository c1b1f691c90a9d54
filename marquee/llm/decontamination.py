"""Find benchmark passages in training documents with a positional inverted index.

Every window of ``WINDOW`` consecutive words of a benchmark item is searched
for by its rarest words.  The index stores where those words stand in the
documents, with the few words around them.  Postings of one item are shifted by
their place in the item, so the words of a copied passage meet in one list;
lists in which only one of a window's rare words turns up are dropped, and the
stored surroundings of the others tell exactly how far the passage reaches.

The same index answers proximity searches: the rarest words of one stretch of an
item within a few words of each other, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.staging import ascii_lower, document_key, documents, same_document, small_side, staged

WINDOW = 10
# Rare words that each window is searched by; all of them must be found in place.
ANCHORS = 2
# A proximity match has NEAR_WORDS rare words within NEAR_SPAN words, as they are in the item.
NEAR_WORDS = 3
NEAR_SPAN = 30

# All ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; none for a null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items with words: ``item_no, item_id, item_words``; repeated ids stay apart by number."""
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    return staged(items.withColumn("item_no", F.monotonically_increasing_id()), "benchmark-items")


def word_positions(docs: DataFrame) -> DataFrame:
    """Every word of every document: key, ``doc_words``, ``pos``, ``term``."""
    return docs.select(*document_key(), words(F.col("text")).alias("doc_words")).select(
        "*", F.posexplode_outer("doc_words").alias("pos", "term"))


def rare_words(items: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``ANCHORS`` rarest words of every window: ``item_no, item_pos, term, frequency``."""
    placed = items.select("item_no", F.posexplode("item_words").alias("item_pos", "term"))
    vocabulary = small_side(staged(placed.select("term").distinct(), "benchmark-words"))
    counts = word_positions(docs).join(vocabulary, "term", "left_semi").groupBy("term").agg(F.count("*").alias("frequency"))
    ranked = placed.join(counts, "term", "left").groupBy("item_no").agg(F.array_sort(F.collect_list(
        F.struct("item_pos", F.coalesce("frequency", F.lit(0)).alias("frequency"), "term"))).alias("places"))
    window = lambda start: F.slice("places", start + 1, F.lit(WINDOW))
    by_rarity = lambda places: F.array_sort(F.transform(
        places, lambda p: F.struct(p["frequency"].alias("frequency"), p["item_pos"].alias("item_pos"), p["term"].alias("term"))))
    starts = F.sequence(F.lit(0), F.greatest(F.size("places") - WINDOW, F.lit(0)))
    chosen = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.slice(by_rarity(window(s)), 1, ANCHORS))))
    return staged(ranked.select("item_no", F.inline(chosen)), "benchmark-rare-words")


def build_index(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Postings of the searched words: key, ``term``, ``pos``, and the words ``before`` (nearest first) and ``after``."""
    terms = small_side(staged(anchors.select("term").distinct(), "benchmark-terms"))
    reach = WINDOW - 1
    before = F.reverse(F.slice("doc_words", F.greatest(F.col("pos") - reach + 1, F.lit(1)), F.least(F.col("pos"), F.lit(reach))))
    after = F.slice("doc_words", F.col("pos") + 2, F.lit(reach))
    found = word_positions(docs).join(terms, "term", "left_semi")
    return staged(found.select("doc_id", "text_key", "term", "pos", before.alias("before"), after.alias("after")), "posting-index")


def _agreeing(a: Column, b: Column) -> Column:
    """Length of the common beginning of two word lists."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first_other = F.array_position(same, False)
    return F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int")


def phrase_matches(index: DataFrame, anchors: DataFrame, items: DataFrame) -> DataFrame:
    """Copied passages: key, ``item_id`` and ``spans`` of first and last word position."""
    shifted = index.join(small_side(anchors), "term").groupBy(
        "doc_id", "text_key", "item_no", (F.col("pos") - F.col("item_pos")).alias("shift")
    ).agg(F.collect_list(F.struct("item_pos", "pos", "before", "after")).alias("found"))
    aligned = shifted.join(small_side(items), "item_no").where(
        F.size("found") >= F.least(F.lit(ANCHORS), F.size("item_words")))
    reach = WINDOW - 1

    def span(p: Column) -> Column:
        at = p["item_pos"]
        before = F.reverse(F.slice("item_words", F.greatest(at - reach + 1, F.lit(1)), F.least(at, F.lit(reach))))
        after = F.slice("item_words", at + 2, F.lit(reach))
        return F.struct((p["pos"] - _agreeing(p["before"], before)).alias("first"),
                        (p["pos"] + _agreeing(p["after"], after)).alias("last"))

    long_enough = lambda s: s["last"] - s["first"] + 1 >= F.least(F.lit(WINDOW), F.size("item_words"))
    spans = F.array_distinct(F.filter(F.transform("found", span), long_enough))
    return aligned.select("doc_id", "text_key", "item_id", spans.alias("spans")).where(F.size("spans") > 0)


def near_words(anchors: DataFrame) -> DataFrame:
    """The rarest searched words that an item has within ``NEAR_SPAN`` words: ``item_no, wanted, term``.

    They stand as close in the item as a match asks for, so every copy of it matches.
    """
    placed = anchors.groupBy("item_no").agg(F.array_sort(F.collect_set(F.struct("item_pos", "frequency", "term"))).alias("places"))

    def rarest(first: Column, i: Column) -> Column:
        near = F.filter(F.slice("places", i + 1, F.lit(NEAR_SPAN)), lambda p: p["item_pos"] < first["item_pos"] + NEAR_SPAN)
        terms = F.array_distinct(F.transform(near, lambda p: F.struct(p["frequency"].alias("frequency"), p["term"].alias("term"))))
        found = F.slice(F.array_sort(terms), 1, NEAR_WORDS)
        return F.struct((-F.size(found)).alias("most_first"), found.alias("found"))

    chosen = placed.select("item_no", F.array_min(F.transform("places", rarest))["found"].alias("found"))
    return staged(chosen.select("item_no", F.size("found").alias("wanted"), F.explode("found.term").alias("term")), "benchmark-rarest")


def proximity_matches(index: DataFrame, anchors: DataFrame, items: DataFrame) -> DataFrame:
    """Documents with an item's :func:`near_words` close together: key and ``item_id``, once each."""
    wanted = near_words(anchors)
    # Stretches of twice the span, half overlapping: any match lies inside one of them.
    block = F.floor(F.col("pos") / NEAR_SPAN)
    near = index.select("doc_id", "text_key", "term", "pos").join(small_side(wanted), "term")
    stretches = near.withColumn("block", F.explode(F.array(block, block + 1))).groupBy(
        "doc_id", "text_key", "item_no", "wanted", "block").agg(F.collect_set(F.struct("pos", "term")).alias("found"))
    together = F.exists("found", lambda first: F.size(F.array_distinct(F.transform(F.filter(
        "found", lambda p: (p["pos"] >= first["pos"]) & (p["pos"] < first["pos"] + NEAR_SPAN)),
        lambda p: p["term"]))) == F.col("wanted"))
    hits = stretches.where(F.size("found") >= F.col("wanted")).where(together)
    return hits.join(small_side(items), "item_no").select("doc_id", "text_key", "item_id").distinct()


def _covered(spans: Column) -> Column:
    """Number of positions that lie in any of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto"))
    add = lambda so_far, s: F.struct(
        (so_far["n"] + F.greatest(s["last"] - F.greatest(so_far["upto"] + 1, s["first"]) + 1, F.lit(0))).alias("n"),
        F.greatest(so_far["upto"], s["last"]).alias("upto"))
    return F.aggregate(F.array_sort(spans), start, add, lambda total: total["n"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with benchmark passages: key, ``n_hit`` words, ``item_ids``, ``near_ids``.

    ``item_ids`` have a window in the document word for word; ``near_ids`` also
    hold items of which only some rare words stand close together.  Items shorter
    than a window are searched whole, items without words never match.
    """
    items = benchmark_items(benchmark)
    anchors = rare_words(items, docs)
    index = build_index(docs, anchors)
    exact = phrase_matches(index, anchors, items).select("doc_id", "text_key", "item_id", "spans", F.lit(None).cast(items.schema["item_id"].dataType).alias("near_id"))
    near = proximity_matches(index, anchors, items).select(
        "doc_id", "text_key", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
        F.lit(None).cast(exact.schema["spans"].dataType).alias("spans"), F.col("item_id").alias("near_id"))
    found = exact.unionByName(near).groupBy("doc_id", "text_key").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.collect_set("item_id").alias("item_ids"),
        F.collect_set("near_id").alias("near_ids"))
    return staged(found.select("doc_id", "text_key", _covered(F.col("spans")).alias("n_hit"), "item_ids", "near_ids"), "benchmark-leaks")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark window, with their columns as they are."""
    leaks = small_side(staged(find_leaks(docs, benchmark).where("n_hit > 0").select("doc_id", "text_key"), "contaminated"))
    rows = docs.select(F.struct("*").alias("row"), *document_key())
    return rows.alias("d").join(leaks.alias("l"), same_document("d", "l"), "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words and which benchmark items are copied."""
    docs = documents(spark, data_dir)
    leaks = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    rows = docs.select(*document_key(), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    ids = F.coalesce(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.alias("d").join(leaks.alias("l"), same_document("d", "l"), "left").select(
        "d.doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.greatest(F.size("near_ids"), F.lit(0)).cast("long").alias("n_near"))
