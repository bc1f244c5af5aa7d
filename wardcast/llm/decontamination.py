"""Find and remove benchmark passages in training documents, with built-in functions only.

The text of a benchmark item is cut into windows of consecutive words. A document is
cut into blocks of half a window, at fixed places: whatever window occurs in it contains
one whole block. So only one hash per block is looked up among the hashes of all such
word groups of the benchmark, and only around the blocks found are windows compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wardcast.llm.common import LOWER, UPPER, broadcast_up_to, same, text_key

#: Everything but digits, letters and characters outside ASCII parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _normalised(text: Column) -> Column:
    """Words in lower case (A-Z only), each followed by one space."""
    spaced = F.concat(F.regexp_replace(text, BETWEEN_WORDS, " "), F.lit(" "))
    return F.translate(F.regexp_replace(F.ltrim(spaced), " +$", " "), UPPER, LOWER)


def _grams(words: Column, size: Column | int) -> Column:
    """Every run of `size` consecutive words, joined by spaces, in order."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " "))


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The distinct windows of every item: (item_id, length, gram).

    An item of fewer words than a window is one window of its own length; an item without
    words has none.
    """
    words = F.filter(F.split(_normalised(F.col("text")), " "), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    return items.select("item_id", "length", F.explode(_grams(F.col("words"), F.col("length"))).alias("gram")).distinct()


def _found_windows(docs: DataFrame, windows: DataFrame, window: int, max_broadcast: int) -> DataFrame:
    """Places where a benchmark window occurs: (doc_id, text_key, start, length, item_id)."""
    half = window // 2
    blocks = F.regexp_extract_all(_normalised(F.col("text")), F.lit(f"(?:[^ ]+ ){{1,{half}}}"), F.lit(0))
    rest = -(-window // half)
    docs = docs.select("doc_id", text_key().alias("text_key"), blocks.alias("b0"))
    parts = [F.slice("b0", i + 1, F.greatest(F.size("b0"), F.lit(1))).alias(f"b{i}") for i in range(1, rest + 1)]
    zipped = F.arrays_zip("b0", *parts)
    around = docs.where(F.size("b0") > 0).select("doc_id", "text_key", F.posexplode(zipped).alias("block", "near"))
    around = around.select("doc_id", "text_key", "block", "near.*").where("b0 is not null")

    short = [r[0] for r in windows.where(F.col("length") < window).select("length").distinct().collect()]
    probes = windows.where(F.col("length") == window).select(F.explode(_grams(F.split("gram", " "), half)).alias("g"))
    probes = broadcast_up_to(probes.select(F.xxhash64(F.concat("g", F.lit(" "))).alias("probe")).distinct(), max_broadcast)
    near = around.join(probes, F.xxhash64("b1") == F.col("probe"), "left_semi")
    exact = broadcast_up_to(windows, max_broadcast // 8)

    found = None
    for rows, length in [(near, window), *((around, n) for n in short)]:
        words = F.filter(F.split(F.concat_ws("", *(f"b{i}" for i in range(rest + 1))), " "), lambda w: w != "")
        places = rows.select("doc_id", "text_key", (F.col("block") * half).alias("at"), F.size(F.split("b0", " ")).alias("own"), words.alias("words"))
        starts = places.where(F.size("words") >= length).select("doc_id", "text_key", "at", "own", F.posexplode(_grams(F.col("words"), length)).alias("i", "gram"))
        starts = starts.where(F.col("i") < F.col("own") - 1).select("doc_id", "text_key", (F.col("at") + F.col("i")).alias("start"), F.lit(length).alias("length"), "gram")
        hits = starts.join(exact, ["length", "gram"]).drop("gram")
        found = hits if found is None else found.unionByName(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_broadcast: int = 2_000_000) -> DataFrame:
    """Measure per document how much of it repeats benchmark passages.

    `docs` needs doc_id and text, `benchmark` item_id and text; other columns are ignored.
    Returns one row per row of `docs`: doc_id, text_key, n_words, n_hit (words inside any
    occurring window), n_items and items (ids of the items with such windows, sorted as
    strings), contaminated (n_hit > 0).

    A null text has no words. Rows that repeat an id are judged by their own text. An item
    whose id is null counts as a hit but is not listed. An empty benchmark hits nothing.
    Benchmark hashes are broadcast up to `max_broadcast`; beyond it the joins shuffle.
    """
    found = _found_windows(docs, benchmark_windows(benchmark, window), window, max_broadcast)
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    per_doc = found.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda sofar, s: F.struct(
            (sofar["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], sofar["upto"]))).alias("n"),
            F.greatest(sofar["upto"], s["end"]).alias("upto"),
        ),
        lambda sofar: sofar["n"],
    )
    hits = per_doc.select("doc_id", "text_key", covered.cast("bigint").alias("n_hit"), "items")
    every = docs.select("doc_id", text_key().alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    joined = every.join(hits, same(every, hits, "doc_id", "text_key"), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(every["doc_id"], every["text_key"], "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"), items.alias("items"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no window with the benchmark, columns unchanged."""
    bad = _found_windows(docs, benchmark_windows(benchmark, window), window, 2_000_000).select("doc_id", "text_key").distinct()
    keyed = docs.withColumn("_text_key", text_key())
    match = keyed["doc_id"].eqNullSafe(bad["doc_id"]) & (keyed["_text_key"] == bad["text_key"])
    return keyed.join(bad, match, "left_anti").drop("_text_key")
