"""Benchmark passages in training documents, by a distributed positional inverted index.

A window is ten consecutive words of a benchmark item, or all words of a shorter one. The index holds
a posting (document, position, term) for each word of the documents that some item also has. A
posting's position less the term's place in an item is where the item would begin: its start. For
every window, the lists of its two rarest terms are intersected first, by start. Only where they meet
are the lists of the item's other terms read and intersected too.

Terms that share one start at ten places in a row are an exact match. A near match has all words of a
window in their order, with at most ``GAP`` other words between neighbours.

Everything runs on built-in column functions, and only postings are moved, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import read, stored
from dockcast.operators.joins import sized_broadcast

WINDOW = 10
GAP = 2
#: How far apart the starts of a near match's words can lie.
REACH = GAP * (WINDOW - 1)
#: Positions are joined in blocks of so many words, so that a word repeated throughout a long text
#: meets only what stands near it.
BLOCK = 64
#: Whatever is neither an ASCII letter, a digit nor outside ASCII separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def benchmark_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, item_id, item_words, least) for each different item with words; ``item`` tells apart
    items that share an id, and ``least`` is the length of the item's windows."""
    items = benchmark.select(benchmark[id_col].alias("item_id"), words_of(benchmark[text_col]).alias("item_words"))
    least = F.least(F.size("item_words"), F.lit(WINDOW))
    return items.where("size(item_words) > 0").distinct().select(F.xxhash64("item_id", "item_words").alias("item"), "*", least.alias("least"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc, position) for each word of ``docs`` (doc, words) that is among ``terms``."""
    postings = docs.select("doc", F.posexplode("words").alias("position", "term"))
    return stored(postings.join(sized_broadcast(terms), "term"), "index")


def rarest_terms(places: DataFrame, index: DataFrame) -> DataFrame:
    """(item, place, term, next_place, next_term) for the two rarest terms of every window, counted
    in the index. Windows with a term that no document has are left out."""
    counts = index.groupBy("term").count()
    known = places.join(counts, "term", "left").na.fill(0, ["count"])
    by_item = known.groupBy("item", "least").agg(F.sort_array(F.collect_list(F.struct("place", "count", "term"))).alias("terms"))
    windows = by_item.select("item", "least", "terms", F.explode(F.sequence(F.lit(0), F.size("terms") - F.col("least"))).alias("begin"))
    by_count = F.transform(F.slice("terms", F.col("begin") + 1, F.col("least")), lambda t: F.struct(t["count"], t["place"], t["term"]))
    ranked = windows.select("item", F.sort_array(by_count).alias("ranked")).select("item", F.col("ranked")[0].alias("a"), F.element_at("ranked", F.least(F.size("ranked"), F.lit(2))).alias("b"))
    return ranked.where("a.count > 0").selectExpr("item", "a.place place", "a.term term", "b.place next_place", "b.term next_term").distinct()


def _blocks(first: Column, last: Column) -> Column:
    """One row for each block that holds a position from ``first`` to ``last``."""
    return F.explode(F.sequence(F.floor(first / BLOCK), F.floor(last / BLOCK)))


def meeting_starts(index: DataFrame, rarest: DataFrame) -> DataFrame:
    """(doc, item, start) where the two rarest terms of a window stand as far apart as in a match."""
    keys = ["doc", "item", "place", "next_place"]
    first = index.join(sized_broadcast(rarest.drop("next_term")), "term").select(*keys, (F.col("position") - F.col("place")).alias("start"))
    second = index.join(sized_broadcast(rarest.drop("term").withColumnRenamed("next_term", "term")), "term").select(*keys, (F.col("position") - F.col("next_place")).alias("next_start"))
    first = first.withColumn("block", F.floor(F.col("start") / BLOCK)).alias("x")
    second = second.withColumn("block", _blocks(F.col("next_start") - REACH, F.col("next_start") + REACH)).alias("y")
    room = GAP * (F.col("x.next_place") - F.col("x.place"))
    apart = (F.col("y.next_start") - F.col("x.start")).between(F.least(room, F.lit(0)), F.greatest(room, F.lit(0)))
    same = [F.col(f"x.{k}") == F.col(f"y.{k}") for k in (*keys, "block")]
    return first.join(second, [*same, apart], "left_semi").select("doc", "item", "start").distinct()


def _exact_places() -> Column:
    """Positions inside windows whose terms all share the start; ``met`` has (place, position)."""
    on = F.array_sort(F.transform(F.filter("met", lambda m: m["position"] - m["place"] == F.col("start")), lambda m: m["place"]))
    begins = F.filter(on, lambda p, k: F.get(on, k + F.col("least") - 1) == p + F.col("least") - 1)
    return F.array_distinct(F.flatten(F.transform(begins, lambda p: F.sequence(F.col("start") + p, F.col("start") + p + F.col("least") - 1))))


def _longest_chain() -> Column:
    """Most terms in a row, by place, that follow each other with at most ``GAP`` words between."""
    return F.expr(f"""aggregate(array_sort(met), cast(array() as array<struct<place: int, position: int, n: int>>),
        (chains, m) -> array_append(chains, named_struct('place', m.place, 'position', m.position, 'n', 1 + coalesce(array_max(transform(
            filter(chains, c -> c.place = m.place - 1 and m.position - c.position between 1 and {GAP + 1}), c -> c.n)), 0))),
        chains -> array_max(transform(chains, c -> c.n)))""")


def phrase_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc, item_id, places) for each start at which a window of an item matches a document, exactly
    or nearly. ``places`` are the document's words inside exact windows, none for a near match.
    ``docs`` has doc and words."""
    items = stored(benchmark_items(benchmark), "items")
    places = items.select("item", "least", F.posexplode("item_words").alias("place", "term"))
    index = positional_index(docs, places.select("term").distinct())
    starts = stored(meeting_starts(index, stored(rarest_terms(places, index), "rarest")), "starts")
    sizes = items.select("item", "least", F.size("item_words").alias("size"))
    first, last = F.col("start") - REACH, F.col("start") + F.col("size") + REACH
    around = starts.join(sized_broadcast(sizes), "item").select("*", _blocks(first, last).alias("block"))
    near = index.withColumn("block", F.floor(F.col("position") / BLOCK)).join(sized_broadcast(around), ["doc", "block"]).where(F.col("position").between(first, last))
    lists = near.join(sized_broadcast(places.drop("least")), ["item", "term"]).where(F.abs(F.col("position") - F.col("place") - F.col("start")) <= REACH)
    met = lists.groupBy("doc", "item", "start", "least").agg(F.collect_set(F.struct("place", "position")).alias("met"))
    exact = met.where(F.size("met") >= F.col("least")).withColumn("places", _exact_places())
    found = exact.where((F.size("places") > 0) | (_longest_chain() >= F.col("least")))
    return found.join(sized_broadcast(items.select("item", "item_id")), "item").select("doc", "item_id", "places")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence
    of a window), ``n_items`` and ``items_sha256`` (the items that occur), ``contaminated``, and
    ``n_near_items`` (items that occur or match nearly).

    Null texts have no words; items without words occur nowhere. Rows that repeat an id are told
    apart by their texts, and repeated rows get the same result.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    doc = F.struct(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_hash")).alias("doc")
    texts = docs.select(doc, words_of(text).alias("words"))
    name = F.col("item_id").cast("string")
    names = F.sort_array(F.collect_set(F.when(F.size("places") > 0, name)))
    found = phrase_matches(texts, benchmark).groupBy("doc").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.array_join(names, ",").alias("items"),
        F.count_distinct(name).alias("n_near_items"),
    )
    none = F.lit(0).cast("long")
    return texts.select("doc", F.size("words").cast("long").alias("n_words")).join(found, "doc", "left").select(
        "doc.doc_id",
        "n_words",
        F.coalesce("n_hit", none).alias("n_hit"),
        F.coalesce("n_items", none).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", none) > 0).alias("contaminated"),
        F.coalesce("n_near_items", none).alias("n_near_items"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark windows in all documents."""
    return contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
