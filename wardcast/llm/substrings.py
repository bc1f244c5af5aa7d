"""Remove passages that occur more than once in a corpus, down to the word.

A window is a number of consecutive words. Each window is filed under its minimiser: the
smallest hash among its shorter word groups, which equal windows share. Neighbouring windows
mostly have the same minimiser and travel as one packed string.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wardcast.llm.common import add_columns, text_key

#: Words of the groups among which a minimiser is chosen.
GROUP = 8
#: Windows that one packed string holds at most.
LONGEST = 256
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 1 << 16


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


#: Powers of the base and of its inverse modulo 2 ** 64, for one stretch of bytes.
_UP, _DOWN = _powers(_STEP, _BASE), _powers(_STEP, pow(_BASE, -1, 1 << 64))


class Words:
    """The words of a text as one byte string, joined by spaces, with their places."""

    def __init__(self, text: str | None) -> None:
        words = (text or "").encode().split()
        self.n, self.joined = len(words), b" ".join(words)
        spaces = np.flatnonzero(np.frombuffer(self.joined, dtype=np.uint8) == 32)
        self.start = np.concatenate([[0], spaces + 1])
        self.end = np.concatenate([spaces, [len(self.joined)]])

    def group_hashes(self, size: int) -> np.ndarray:
        """A hash of each run of `size` words."""
        data = np.frombuffer(self.joined, dtype=np.uint8).astype(np.uint64)
        word = np.zeros(self.n, dtype=np.uint64)
        # Bytes are weighted by rising powers and summed; the inverse power removes the place.
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        place = np.arange(len(data)) % _STEP
        np.cumsum((data + np.uint64(1)) * _UP[place], out=sums[1:])
        whole = self.start // _STEP == (self.end - 1) // _STEP
        word[whole] = (sums[self.end[whole]] - sums[self.start[whole]]) * _DOWN[self.start[whole] % _STEP]
        for i in np.flatnonzero(~whole):  # a word across two stretches, summed on its own
            part = data[self.start[i] : self.end[i]] + np.uint64(1)
            word[i] = (part * _UP[np.arange(len(part)) % _STEP]).sum()
        word ^= word >> np.uint64(32)
        n = self.n - size + 1
        out = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            out = (out ^ word[k : k + n]) * np.uint64(_BASE)
            out ^= out >> np.uint64(31)
        return out


def minimiser_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, minimiser, and its occurrences in the text, of each run."""
    hashes = words.group_hashes(GROUP)
    least, size, wanted = hashes, 1, window - GROUP + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    new = np.concatenate([[True], least[1:] != least[:-1]])
    first = np.flatnonzero(new)
    # Long runs, as of one repeated word, are cut.
    age = np.arange(len(least)) - np.repeat(first, np.diff([*first, len(least)]))
    first = np.flatnonzero(age % LONGEST == 0)
    kinds, counts = np.unique(hashes, return_counts=True)
    return first, np.diff([*first, len(least)]), least[first].view(np.int64), counts[np.searchsorted(kinds, least[first])]


#: Stands for a null doc_id in keys.
NO_ID = -(2**63)


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts under a key without nulls: the doc_id, and a hash to tell apart rows that repeat it."""
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"), text_key().alias("text_key"), "text")


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """(id, text_key, first, n, minimiser, times): the runs of each text, without their words."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows, found = batch.iloc[at : at + 500], []
                for i, text in enumerate(rows["text"]):
                    words = Words(text)
                    if words.n >= window:
                        runs = minimiser_runs(words, window)
                        found.append((np.full(len(runs[0]), i), *runs))
                if found:
                    row, first, n, minimiser, times = map(np.concatenate, zip(*found, strict=True))
                    yield pd.DataFrame({"id": rows["id"].to_numpy()[row], "text_key": rows["text_key"].to_numpy()[row], "first": first, "n": n, "minimiser": minimiser, "times": np.minimum(times, 2)})

    return docs.mapInPandas(of, "id bigint, text_key bigint, first int, n int, minimiser bigint, times int")


def _cut(window: int, apart: bool):
    """A function that packs the wanted runs of each text, or hashes their windows one by one."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, key, text, runs in zip(batch["id"], batch["text_key"], batch["text"], batch["runs"], strict=True):
                words, out = Words(text), []
                for run in runs:
                    first, n = run["first"], run["n"]
                    if apart:
                        spans = zip(words.start[first : first + n].tolist(), words.end[first + window - 1 : first + window - 1 + n].tolist(), strict=True)
                        out += [(first + i, 1, 0, hashlib.blake2b(words.joined[a:b], digest_size=16).digest()) for i, (a, b) in enumerate(spans)]
                    else:
                        out.append((first, n, run["minimiser"], words.joined[words.start[first] : words.end[first + n + window - 2]]))
                first, n, minimiser, packed = zip(*out, strict=True)
                yield pd.DataFrame({"id": doc, "text_key": key, "first": first, "n": n, "minimiser": minimiser, "packed": packed})

    return of


PACKED = "id bigint, text_key bigint, first int, n int, minimiser bigint, packed binary"


def _repeated_in(buckets: pd.DataFrame, window: int) -> pd.DataFrame:
    """Spans of the windows that occur more than once; windows of whole buckets are compared."""
    windows = []
    for packed in buckets["packed"]:
        words = Words(packed.decode())
        starts, ends = words.start[: words.n - window + 1].tolist(), words.end[window - 1 :].tolist()
        windows.append([packed[a:b] for a, b in zip(starts, ends, strict=True)])
    times = Counter(chain.from_iterable(windows))
    out = []
    for doc, key, first, row in zip(buckets["id"], buckets["text_key"], buckets["first"], windows, strict=True):
        last = None
        for i, w in enumerate(row):
            if times[w] > 1:
                if last == i - 1:  # neighbouring windows are one span
                    out[-1][3] += 1
                else:
                    out.append([doc, key, first + i, first + i + window])
                last = i
    return pd.DataFrame(out, columns=["id", "text_key", "start", "end"])


def _count_buckets(window: int):
    """A function over rows sorted by minimiser: it holds back the last bucket until that is complete."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                last = part["minimiser"] == part["minimiser"].iloc[-1]
                if waiting and (not last.all() or waiting[-1]["minimiser"].iloc[-1] != part["minimiser"].iloc[-1]):
                    yield _repeated_in(pd.concat([*waiting, part[~last]]), window)
                    waiting = []
                elif not last.all():
                    yield _repeated_in(part[~last], window)
                waiting.append(part[last])
        if waiting:
            yield _repeated_in(pd.concat(waiting), window)

    return of


def repeated_spans(docs: DataFrame, window: int = 35, crowded: int = 20_000) -> DataFrame:
    """Spans of words that windows occurring more than once cover: (id, text_key, start, end).

    First only the minimisers are counted: a window whose minimiser occurs once in the corpus
    is unique. The other runs are packed and sent to the bucket of their minimiser, where
    windows are compared as text. If a minimiser occurs more than `crowded` times, its bucket
    could overload a task; the windows there are counted by 128-bit hashes instead, in a grouped
    count that Spark adds up before it shuffles. Both ways find the same windows.
    """
    keyed = _keyed(docs)
    runs = _runs(keyed, window)
    times = runs.groupBy("minimiser").agg(F.sum("times").alias("uses"), F.count("*").alias("runs")).where("uses > 1")
    wanted = runs.drop("times").join(times, "minimiser").withColumn("apart", F.col("runs") > crowded)
    wanted = wanted.groupBy("id", "text_key").agg(F.collect_set(F.struct("first", "n", "minimiser", "apart")).alias("runs"))
    texts = keyed.join(wanted, ["id", "text_key"])

    def cut(apart: bool) -> DataFrame:
        some = texts.withColumn("runs", F.filter("runs", lambda r: r["apart"] == apart)).where(F.size("runs") > 0)
        return some.mapInPandas(_cut(window, apart), PACKED)

    buckets = cut(False).repartition("minimiser").sortWithinPartitions("minimiser")
    spans = buckets.mapInPandas(_count_buckets(window), "id bigint, text_key bigint, start int, end int")
    alone = cut(True).select("id", "text_key", "first", "packed")
    again = alone.groupBy("packed").count().where("count > 1").select("packed")
    crowd = alone.join(again, "packed", "left_semi").select("id", "text_key", F.col("first").alias("start"), (F.col("first") + window).alias("end"))
    return spans.union(crowd)


def drop_repeated(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a window occurring more than once in the corpus covers.

    `docs` needs doc_id and text; other columns are ignored. Returns one row per row: doc_id,
    n_words, n_removed and text, the kept words joined by one space. All copies go, also those in
    one text; windows are judged on the input. Words are what ASCII white space parts. A null text
    has no words, and texts shorter than a window stay. Rows that repeat an id and its text count
    as two documents.
    """
    spans = repeated_spans(docs, window).groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(texts: list[str | None], spans: list[list[dict] | None]) -> list[list]:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            words = (text or "").encode().split()
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            for span in found or ():
                edges[span["start"]] += 1
                edges[span["end"]] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            rows.append((len(words), int(gone.sum()), b" ".join(compress(words, (~gone).tolist())).decode()))
        return list(zip(*rows, strict=True))

    joined = _keyed(docs).join(spans, ["id", "text_key"], "left").select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text", "spans")
    return add_columns(joined, ["text", "spans"], {"n_words": "bigint", "n_removed": "bigint", "text": "string"}, lambda: remove)
