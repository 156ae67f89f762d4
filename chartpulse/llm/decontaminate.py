"""Find benchmark items inside training documents with a positional index.

The index stores a posting (term, document, position) for every training word
that some benchmark item uses.  Each window of an item looks up its two
rarest terms.  A posting's position minus the term's place in the item is the
position at which the item would have to start, so the two lists are
intersected on that start.  What survives is compared word by word with the
document.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.session import work_dir

WINDOW = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A join side is broadcast only below this many bytes of text.
BROADCAST_BYTES = 64 << 20


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    found = F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS)
    return F.array_remove(F.coalesce(found, F.array().cast("array<string>")), "")


def _keyed(documents: DataFrame) -> DataFrame:
    """doc_id, a text key that tells rows with the same id apart, and the words."""
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with at least one word: item_id, item (a key), words."""
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .withColumn("item", F.xxhash64("item_id", F.array_join("words", " ")))
            .dropDuplicates(["item"]))


def _sized(df: DataFrame, text_bytes: int) -> DataFrame:
    return F.broadcast(df) if text_bytes <= BROADCAST_BYTES else df


def positional_index(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Postings of every training word that an item uses: term, doc_id, text_key, pos.

    Written once as Parquet and reread, because term frequencies and lookups
    both need it.
    """
    spark = documents.sparkSession
    terms = items.select(F.explode("words").alias("term")).distinct()
    size = terms.agg(F.sum(F.octet_length("term") + 16)).first()[0] or 0
    postings = (_keyed(documents).select("doc_id", "text_key", F.posexplode("words").alias("pos", "term"))
                .join(_sized(terms, size), "term")
                .select("term", "doc_id", "text_key", "pos"))
    path = work_dir(spark, "positional-index")
    postings.write.parquet(path)
    return spark.read.schema(postings.schema).parquet(path)


def rarest_terms(index: DataFrame, items: DataFrame, window: int, lists: int) -> DataFrame:
    """The ``lists`` rarest terms of every window: item, place (in the item), term.

    Frequencies are counts over the whole index; ties go to the earlier place.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    placed = items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("place", "term"))
    last = F.greatest(F.col("size") - window, F.lit(0))
    in_windows = (placed.join(frequency, "term")
                  .select("item", "place", "term", "n",
                          F.explode(F.sequence(F.greatest(F.col("place") - window + 1, F.lit(0)),
                                               F.least(F.col("place"), last))).alias("start")))
    rank = F.row_number().over(Window.partitionBy("item", "start").orderBy("n", "place"))
    return (in_windows.withColumn("rank", rank).where(F.col("rank") <= lists)
            .select("item", "place", "term").distinct())


def candidate_starts(index: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places where an item may stand: doc_id, text_key, item, start.

    ``start`` is the document position of the item's first word; it is
    negative when the document holds only a later part of the item.
    """
    seeds = rarest_terms(index, items, window, lists=2)
    size = items.agg(F.sum(F.size("words") * 24)).first()[0] or 0
    found = (index.join(_sized(seeds, size), "term")
             .groupBy("doc_id", "text_key", "item", (F.col("pos") - F.col("place")).alias("start"))
             .agg(F.min("place").alias("low"), F.max("place").alias("high")))
    single = _sized(items.select("item", (F.size("words") == 1).alias("single")), size)
    return (found.join(single, "item").where((F.col("low") < F.col("high")) | F.col("single"))
            .select("doc_id", "text_key", "item", "start"))


def _window_starts(words: Column, item_words: Column, start: Column, window: int) -> Column:
    """Document positions at which a whole window of the item stands."""
    length = F.least(F.size(item_words), F.lit(window))
    first = F.greatest(F.lit(0), -start)
    last = F.least(F.size(item_words), F.size(words) - start) - length
    offsets = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    same = F.filter(offsets, lambda o: F.slice(words, start + o + 1, length) == F.slice(item_words, o + 1, length))
    return F.transform(same, lambda o: F.struct((start + o).alias("at"), length.alias("length")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Exact phrase matches of ``benchmark`` (item_id, text) in ``documents`` (doc_id, text).

    A window is ``window`` consecutive words of an item, or the whole item if
    it is shorter.  Returns one row for each document row: ``doc_id``,
    ``text_key``, ``n_words``, ``n_hit`` (words inside an occurrence of any
    window) and ``item_ids`` (sorted as strings, of items with an occurrence).

    A null text has no words, and items without words match nothing.  A null
    item id counts for ``n_hit`` but isn't listed.  Repeated rows each get
    the same result; other columns are ignored.
    """
    items = benchmark_items(benchmark)
    index = positional_index(documents, items)
    size = items.agg(F.sum(F.size("words") * 24)).first()[0] or 0
    details = _sized(items.select("item", "item_id", F.col("words").alias("item_words")), size)
    candidates = (candidate_starts(index, items, window).join(details, "item")
                  .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
                  .agg(F.collect_list(F.struct("start", "item_id", "item_words")).alias("candidates")))
    rows = _keyed(documents)
    joined = rows.join(candidates, rows["doc_id"].eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    matches = F.transform("candidates", lambda c: F.struct(
        c["item_id"].cast("string").alias("item_id"),
        _window_starts(F.col("words"), c["item_words"], c["start"], window).alias("found")))
    hit = F.array_distinct(F.flatten(F.transform(F.flatten(F.col("matches")["found"]), lambda f: F.sequence(
        f["at"], f["at"] + f["length"] - 1))))
    return (joined.withColumn("matches", F.filter(matches, lambda m: F.size(m["found"]) > 0))
            .select("doc_id", "text_key", F.size("words").alias("n_words"),
                    F.coalesce(F.size(hit), F.lit(0)).alias("n_hit"),
                    F.coalesce(F.array_sort(F.array_distinct(F.array_compact(F.col("matches")["item_id"]))),
                               F.array().cast("array<string>")).alias("item_ids")))


def find_proximity(documents: DataFrame, benchmark: DataFrame, terms: int = 3, slop: int = 20) -> DataFrame:
    """Items whose rarest words stand close together in a document, in any order.

    Looser than :func:`find_contamination`: it also finds reordered and
    edited passages.  Returns ``doc_id``, ``text_key``, ``item_id`` and
    ``start``, the first position from which the item's ``terms`` rarest
    distinct words all occur within ``slop`` words.
    """
    items = benchmark_items(benchmark)
    index = positional_index(documents, items)
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("n", "term"))
    rare = (items.select("item", "item_id", F.explode(F.array_distinct("words")).alias("term"))
            .join(frequency, "term").withColumn("rank", rank).where(F.col("rank") <= terms)
            .withColumn("wanted", F.count("*").over(Window.partitionBy("item"))))
    # A span of at most `slop` words lies in one of two overlapping rows of blocks.
    block = F.floor(F.col("pos") / slop)
    spans = (index.join(rare, "term").withColumn("block", F.explode(F.array(block, block - 1)))
             .groupBy("doc_id", "text_key", "item", "item_id", "wanted", "block")
             .agg(F.array_sort(F.collect_set(F.struct("pos", "term"))).alias("found")))
    near = F.filter("found", lambda a: F.size(F.array_distinct(F.transform(
        F.filter("found", lambda b: (b["pos"] >= a["pos"]) & (b["pos"] < a["pos"] + slop)),
        lambda b: b["term"]))) >= F.col("wanted"))
    return (spans.withColumn("near", near).where(F.size("near") > 0)
            .groupBy("doc_id", "text_key", "item", "item_id").agg(F.min(F.col("near")[0]["pos"]).alias("start"))
            .select("doc_id", "text_key", "item_id", "start"))
