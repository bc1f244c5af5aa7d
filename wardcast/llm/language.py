"""Language identification by unigram models of word pieces, summed over all segmentations.

A word can be cut into pieces of a fixed vocabulary in many ways. Its probability in a
language is the sum over all cuts of the product of the pieces' probabilities there. The
sum runs from left to right over the word's characters, for many words of one length at a time.
Long words, such as whole sentences of a script without spaces, are summed one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from wardcast.llm.common import add_columns, hashed_sample

UNKNOWN = "und"
#: Words over this length are summed in logarithms, `STRETCH` characters at a time.
LONG, STRETCH = 40, 1 << 16
SLOTS = 1 << 22
#: Characters of the words whose scores a task remembers.
REMEMBERED = 1 << 23
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length from 1 on, a hash of the characters from every start: a row per word."""
    out, h = [], np.full(codes.shape, 1469598103934665603, dtype=np.uint64)
    for size in range(1, longest + 1):
        n = codes.shape[1] - size + 1
        h = (h[:, :n] ^ codes[:, size - 1 : size - 1 + n]) * _BASE
        h ^= h >> np.uint64(29)
        out.append(h)
    return out


class Pieces:
    """The pieces of a public vocabulary, found in words by hash.

    Number 0 stands for a single character that is no piece.
    """

    def __init__(self, vocabulary_file: str) -> None:
        model = SentencePieceProcessor(model_file=vocabulary_file)
        texts = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
        self.texts = ["", *sorted(t for t in texts if t)]
        self.longest = max(map(len, self.texts))
        self.number = np.zeros(SLOTS, dtype=np.int32)
        self.hash = np.zeros(len(self.texts), dtype=np.uint64)
        self.overflow: dict[int, int] = {}
        for size in range(1, self.longest + 1):
            ids = [i for i, t in enumerate(self.texts) if len(t) == size]
            if ids:
                hashes = _hashes(_codes([self.texts[i] for i in ids], size), size)[-1][:, 0]
                self.hash[ids] = hashes
                for i, h in zip(ids, hashes.tolist(), strict=True):
                    if self.number[h >> 42]:
                        self.overflow[h] = i
                    else:
                        self.number[h >> 42] = i

    def find(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length from 1 on, the number of the piece at every start, 0 if there is none."""
        out = []
        for h in _hashes(codes, min(self.longest, codes.shape[1])):
            found = self.number[h >> np.uint64(42)]
            missed = (found != 0) & (self.hash[found] != h)
            if missed.any():
                found[missed] = [self.overflow.get(x, 0) for x in h[missed].tolist()]
            out.append(found)
        return out


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), length).astype(np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and character codes of the words of each length, at most 20,000 at a time."""
    if not words:
        return
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(group), 20_000):
            part = group[at : at + 20_000]
            yield part, _codes([words[i] for i in part], int(lengths[part[0]]))


def _sums(pieces: Pieces, codes: np.ndarray, prob: np.ndarray) -> tuple[list[np.ndarray], list[list[np.ndarray]]]:
    """Probability of every beginning of the words, in each language, and the pieces used.

    `prob` has a row per piece and a column per language. Each character is scaled by 1,000,
    so that long words stay within the range of a double.
    """
    n = codes.shape[1]
    found = pieces.find(codes)
    begin = [np.ones((len(codes), prob.shape[1]))]
    for end in range(1, n + 1):
        total = begin[end - 1] * prob[found[0][:, end - 1]] * 1e3
        for size in range(2, min(end, len(found)) + 1):
            number = found[size - 1][:, end - size]
            rows = np.flatnonzero(number)
            if len(rows):
                total[rows] += begin[end - size][rows] * prob[number[rows]] * 1e3**size
        begin.append(total)
    return begin, found


def _cuts(pieces: Pieces, word: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Where pieces start and end in a long word, and their numbers, ordered by end, a stretch at a time."""
    for at in range(0, len(word), STRETCH):
        first = max(0, at - pieces.longest)
        part = word[first : at + STRETCH]
        start, end, number = [], [], []
        for size, found in enumerate(pieces.find(_codes([part], len(part))), 1):
            places = np.arange(len(part)) if size == 1 else np.flatnonzero(found[0])
            places = places[places + size > at - first]
            start.append(places + first)
            end.append(places + first + size)
            number.append(found[0][places])
        order = np.argsort(np.concatenate(end), kind="stable")
        yield np.concatenate(start)[order], np.concatenate(end)[order], np.concatenate(number)[order]


def _long_sum(pieces: Pieces, word: str, log_prob: np.ndarray) -> np.ndarray:
    """Log-probability of a long word in each language; only the last sums are kept."""
    sums, base = np.zeros((1, log_prob.shape[1])), 0
    for start, end, number in _cuts(pieces, word):
        kept = sums[-pieces.longest :]
        base += len(sums) - len(kept)
        sums = np.concatenate([kept, np.full((int(end[-1]) - base + 1 - len(kept), kept.shape[1]), -np.inf)])
        for a, b, p in zip((start - base).tolist(), (end - base).tolist(), log_prob[number], strict=True):
            np.logaddexp(sums[b], sums[a] + p, out=sums[b])
    return sums[-1]


def _long_uses(pieces: Pieces, word: str, log_prob: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the pieces in a long word and how often each is expected to be used, in one language."""
    start, end, number = (np.concatenate(part) for part in zip(*_cuts(pieces, word), strict=True))
    begin, rest = [-math.inf] * (len(word) + 1), [-math.inf] * (len(word) + 1)
    begin[0] = rest[-1] = 0.0
    steps = list(zip(start.tolist(), end.tolist(), log_prob[number].tolist(), strict=True))
    for a, b, p in steps:
        begin[b] = _log_add(begin[b], begin[a] + p)
    for a, b, p in sorted(steps, key=lambda step: -step[0]):
        rest[a] = _log_add(rest[a], rest[b] + p)
    return number, np.exp(np.array(begin)[start] + log_prob[number] + np.array(rest)[end] - begin[-1])


def _log_add(x: float, y: float) -> float:
    low, high = (x, y) if x < y else (y, x)
    return high + math.log1p(math.exp(low - high))


def log_likelihood(pieces: Pieces, words: list[str], log_prob: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language, all segmentations summed."""
    prob, out = np.exp(log_prob), np.zeros((len(words), log_prob.shape[1]))
    short = np.array([i for i, w in enumerate(words) if len(w) <= LONG], dtype=int)
    for i in set(range(len(words))).difference(short.tolist()):
        out[i] = _long_sum(pieces, words[i], log_prob)
    for rows, codes in _by_length([words[i] for i in short]):
        out[short[rows]] = np.log(_sums(pieces, codes, prob)[0][-1]) - codes.shape[1] * np.log(1e3)
    return out


def fit(pieces: Pieces, words: list[str], counts: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Log-probabilities of the pieces in one language from its words and their counts.

    Each round takes as new probabilities the expected uses of every piece over all
    segmentations under the old ones, plus a little for unused pieces.
    """
    log_prob = np.full((len(pieces.texts), 1), -np.log(len(pieces.texts)))
    long = [(w, n) for w, n in zip(words, counts, strict=True) if len(w) > LONG]
    counts, words = counts[[len(w) <= LONG for w in words]], [w for w in words if len(w) <= LONG]
    for _ in range(rounds):
        prob, uses = np.exp(log_prob), np.full(len(pieces.texts), 0.01)
        for word, n in long:
            number, used = _long_uses(pieces, word, log_prob[:, 0])
            uses += np.bincount(number, used * n, len(uses))
        for rows, codes in _by_length(words):
            begin, found = _sums(pieces, codes, prob)
            n, weight = codes.shape[1], counts[rows] / begin[-1][:, 0]
            rest = [np.ones(len(codes))]  # of the characters from each place on, last place first
            for start in range(n - 1, -1, -1):
                total = np.zeros(len(codes))
                for size in range(1, min(n - start, len(found)) + 1):
                    number = found[size - 1][:, start]
                    step = prob[number, 0] * 1e3**size * rest[-size]
                    if size > 1:
                        step[number == 0] = 0
                    total += step
                    uses += np.bincount(number, begin[start][:, 0] * step * weight, len(uses))
                rest.append(total)
        log_prob = np.log(uses / uses.sum())[:, None]
    return log_prob[:, 0]


def words_of(text: str) -> list[str]:
    """Words in lower case, each after the mark that begins a word in the vocabulary."""
    return ["▁" + w for w in text.lower().split()]


def train(docs: DataFrame, vocabulary_file: str, per_language: int = 400) -> tuple[list[str], np.ndarray]:
    """Learn a model for each language: their names and the pieces' log-probabilities.

    `docs` needs doc_id, text and lang. For each value of lang, at most `per_language` texts are
    used: those whose hashed doc_id and text are smallest. Rows without text or lang are left out. Their
    words are counted by Spark, and each language is fitted in a task of its own, whose input
    is bounded by the sample.
    """
    sample = hashed_sample(docs.where("text is not null and lang is not null").select("doc_id", "lang", "text"), "lang", per_language, "doc_id", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"], strict=True):
                word, n = np.unique(np.array(words_of(text), dtype=object), return_counts=True)
                yield pd.DataFrame({"lang": language, "word": word, "n": n})

    def learn(key: tuple[str], table: pd.DataFrame) -> pd.DataFrame:
        log_prob = fit(Pieces(vocabulary_file), table["word"].tolist(), table["n"].to_numpy(dtype=float))
        return pd.DataFrame({"lang": [key[0]], "log_prob": [log_prob]})

    counted = sample.select("lang", "text").mapInPandas(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    models = {r["lang"]: r["log_prob"] for r in counted.groupBy("lang").applyInPandas(learn, "lang string, log_prob array<double>").collect()}
    names = sorted(models)
    return names, np.array([models[n] for n in names]).T if names else np.zeros((0, 0))


def _predicted(docs: DataFrame, names: list[str], log_prob: np.ndarray, vocabulary_file: str) -> DataFrame:
    """`docs` with the columns _language and _score, without changing the others."""
    shared = docs.sparkSession.sparkContext.broadcast(log_prob)

    def make():
        pieces, known, held, scores = Pieces(vocabulary_file), {}, 0, np.zeros((0, len(names)))

        def predict(texts: list[str | None]) -> list[list]:
            nonlocal known, held, scores
            split = [words_of(t) if t else [] for t in texts]
            if held > REMEMBERED:
                known, held, scores = {}, 0, scores[:0]
            new = [w for w in set().union(*split) if w not in known]
            held += sum(map(len, new))
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            scores = np.concatenate([scores, log_likelihood(pieces, new, shared.value)])
            best, sure = [], []
            for words in split:
                total = scores[list(map(known.__getitem__, words))].sum(axis=0) if words else None
                best.append(names[int(total.argmax())] if words else UNKNOWN)
                sure.append(float(1 / np.exp(total - total.max()).sum()) if words else 0.0)
            return [best, sure]

        return predict

    lettered = F.when(F.col("text").rlike(r"\p{L}") & F.lit(bool(names)), F.col("text"))
    return add_columns(docs.withColumn("_lettered", lettered), ["_lettered"], {"_language": "string", "_score": "double"}, make, rows=1024)


def predict(docs: DataFrame, names: list[str], log_prob: np.ndarray, vocabulary_file: str) -> DataFrame:
    """Predict the language of every text, from the text alone.

    Returns one row per row of `docs`: doc_id, lang_pred and score, the probability of that
    language if all were equally frequent before. A text that is null or has no letter, or any
    text if no language was learned, gets `und` and 0. At a tie the first name wins.
    """
    found = _predicted(docs.select("doc_id", "text"), names, log_prob, vocabulary_file)
    return found.select("doc_id", F.col("_language").alias("lang_pred"), F.col("_score").alias("score"))


def keep_identified(docs: DataFrame, names: list[str], log_prob: np.ndarray, vocabulary_file: str) -> DataFrame:
    """The documents whose language can be told, columns unchanged."""
    found = _predicted(docs, names, log_prob, vocabulary_file)
    return found.where(F.col("_language") != UNKNOWN).select(*docs.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for about a fifth of the documents, which are kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
