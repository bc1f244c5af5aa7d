"""Spelling variants: words that differ in one letter, grouped under the usual spelling.

Comparing all words would take a join of the vocabulary with itself. Instead every letter is
hashed to one of a few symbols. If two words differ in one letter, their reduced forms differ in
at most one symbol, and over so few symbols all forms at that distance can be listed: the list
joins the reduced vocabulary, and only the words met there are compared as they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wardcast.llm.common import LOWER, UPPER, stored

#: Letters A to Z in either case and the letters of Latin-1 (with its signs for times and divided by).
LETTER = r"a-zA-Z\u00C0-\u00FF"
#: A reduced word of this length and one inserted symbol fit into a bigint.
LONG = 29


def document_words(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """(doc_id, word) of every occurrence of a word of at least `least_length` letters.

    Words are the longest runs of letters in `text`, A-Z in lower case; a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTER}]{{{least_length},}}"), F.lit(0))
    ascii_only = F.octet_length("word") == F.char_length("word")
    lowered = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lowered.alias("word"))


def word_counts(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """The vocabulary (word, n) of a table with one row per occurrence, without short and rare words."""
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def reduced(word: str) -> Column:
    """The word over four symbols as a number, two bits a character after a leading 1.

    Letters take turns by how common they are, so that common ones are told apart; characters
    that are no letters share a symbol.
    """
    letters = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
    symbols = F.translate(word, letters, "".join("0123"[i % 4] for i in range(len(letters))))
    return F.conv(F.concat(F.lit("1"), F.regexp_replace(symbols, "[^0-3]", "0")), 4, 10).cast("bigint")


def neighbourhood(words: DataFrame) -> DataFrame:
    """(word, form) for every number that one inserted, deleted or replaced symbol makes of a word's `form`, and itself.

    `words` has word, size and form. Each number comes once: a symbol is inserted only beside a
    different one, and of equal symbols in a row only the first is deleted.
    """
    at = words.select("word", "size", "form", F.posexplode(F.sequence(F.lit(0), "size")).alias("i", "_"))
    form, inside = F.col("form"), F.col("i") < F.col("size")

    def shift(name: str, number: Column, by: Column) -> Column:
        return F.call_function(name, number.cast("bigint"), 2 * by)

    i = F.col("i")
    low = form.bitwiseAND(shift("shiftleft", F.lit(1), i) - 1)
    here, ahead = shift("shiftright", form, i), shift("shiftright", form, i + 1)
    parts = at.select("word", "form", inside.alias("inside"), "i", low.alias("low"), here.alias("here"), ahead.alias("ahead"), (i + 1 == F.col("size")).alias("first"))
    symbol, next_symbol = F.col("here").bitwiseAND(3), F.col("ahead").bitwiseAND(3)
    made = [F.when(~F.col("inside"), form), F.when(F.col("inside") & (F.col("first") | (symbol != next_symbol)), shift("shiftleft", F.col("ahead"), i) + F.col("low"))]
    for new in range(4):
        put = shift("shiftleft", F.lit(new), i) + F.col("low")
        other = symbol != new
        made.append(F.when(F.col("inside") & other, shift("shiftleft", F.col("ahead"), i + 1) + put))
        made.append(F.when(~F.col("inside") | other, shift("shiftleft", F.col("here"), i + 1) + put))
    return parts.select("word", F.explode(F.array(*made)).alias("form")).where("form is not null")


def halves(word: str) -> Column:
    """Keys of which words that differ in one character share at least one.

    The longer of two such words has m characters, and at least (m - 1) / 2 of them are the same
    before or after the edit. A word may be the longer or the shorter one, hence two keys for each end.
    """
    size = F.char_length(word)
    keys = []
    for longer in (size, size + 1):
        half = ((longer - 1) / 2).cast("int")
        keys += [F.concat_ws(" ", longer, F.lit(end), part) for end, part in (("first", F.left(F.col(word), half)), ("last", F.right(F.col(word), half)))]
    return F.array(*keys)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words that differ by exactly one inserted, deleted or replaced character.

    Pairs with a word of over `LONG` characters, which its number could not hold, meet by an equal
    half instead.
    """
    sized = vocabulary.select("word", F.char_length("word").alias("size"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    short = sized.where(F.col("size") <= LONG).withColumn("form", reduced("word"))
    met = neighbourhood(short).join(short.select("form", "near", "near_n").hint("shuffle_hash"), "form").drop("form")
    long = sized.where(F.col("size") >= LONG).select("word", "near", "near_n", F.explode(halves("word")).alias("half"))
    met_long = long.select("half", "word").join(long.select("half", "near", "near_n"), "half").drop("half")
    met_long = met_long.where(F.greatest(F.char_length("word"), F.char_length("near")) > LONG).distinct()
    return met.union(met_long).where(F.levenshtein("word", "near", 1) == 1)


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): forms are followed until a word has none.

    Each round doubles the steps taken, so chains of n words take log n rounds.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        reached = steps.drop("moved")


def spelling_variants(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """Group words under their usual spelling.

    `vocabulary` has one row per word: word and n, its number of occurrences. A word's form is its
    near word with the largest n (ties: the smallest in code-point order), if that is at least
    `ratio` times the word's own n. Returns word, form (null if none), root (where following the
    forms ends; the word itself if it has none), n, n_near (number of near words) and form_n.

    `ratio` must be over 1, so that forms never lead in a circle. Words are compared by code
    points, not by how they look; an empty vocabulary gives an empty table.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    words = stored(words, "word-forms")
    roots = _follow(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
