"""Find credentials in text: fixed patterns, and strings that look random."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wardcast.llm.common import add_columns, hashed_sample

#: Kinds in the order in which they are listed at equal places.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: A run is matched whole, so these lengths only leave out runs that are too short.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
#: Identifiers and words of eight characters or more, and anything of two or more with a digit.
ORDINARY = re.compile(r"[A-Za-z0-9+/_-]{8,}|[A-Za-z+/_-]*[0-9][A-Za-z0-9+/_-]+")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CODE = np.zeros(256, dtype=np.int64)
CODE[np.frombuffer(ALPHABET.encode(), dtype=np.uint8)] = np.arange(len(ALPHABET))
#: Spreads a count evenly over the digits, and over the signs.
ALIKE = np.eye(len(ALPHABET))
for alike in (slice(52, 62), slice(62, 66)):
    ALIKE[alike, alike] = 1 / (alike.stop - alike.start)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the fixed patterns as (start, end, kind), unsorted."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def pair_counts(tokens: Iterable[str]) -> np.ndarray:
    """How often each character follows each other one in the tokens."""
    counts = np.zeros(len(ALPHABET) ** 2, dtype=np.int64)
    for token in tokens:
        codes = CODE[np.frombuffer(token.encode(), dtype=np.uint8)]
        counts += np.bincount(codes[:-1] * len(ALPHABET) + codes[1:], minlength=len(counts))
    return counts.reshape(len(ALPHABET), -1)


def _transitions(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of a character given the one before.

    Any digit stands for every other, and so does any sign: a number or date never seen is as likely
    as one that was. Rare pairs lean on how frequent the second character is, and no character is
    rarer than 1 in 500.
    """
    counts = ALIKE @ counts @ ALIKE
    floor = len(ALPHABET) / 500
    single = (1 - floor) * counts.sum(axis=0) / max(1, counts.sum()) + floor / len(ALPHABET)
    return np.log((counts + 5 * single) / (counts.sum(axis=1, keepdims=True) + 5))


def ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each pair of neighbouring characters, random over ordinary."""
    return _transitions(random) - _transitions(ordinary)


def train(docs: DataFrame, max_documents: int = 2000) -> np.ndarray:
    """Learn how random strings differ from ordinary ones, from at most `max_documents` texts of each class.

    The classes are texts with and without a match of a fixed pattern. The texts are those whose
    hash is smallest, so the choice does not depend on order or partitioning. The keys found in the
    first class are the random strings; words, identifiers, dates and numbers of the second are the
    ordinary ones. Executors count pairs of characters, so only a table of these leaves them.
    """
    keyed = F.col("text").rlike(f"{ACCESS.pattern}|{HEX.pattern}|(?i:{ASSIGN.pattern})")
    sample = hashed_sample(docs.where("text is not null").select("text", keyed.alias("keyed")), "keyed", max_documents, "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, len(ALPHABET), len(ALPHABET)), dtype=np.int64)
        for batch in batches:
            for text, has_key in zip(batch["text"], batch["keyed"], strict=True):
                if has_key:
                    total[1] += pair_counts(m.group() for kind in (ACCESS, HEX) for m in kind.finditer(text))
                else:
                    total[0] += pair_counts(ORDINARY.findall(text))
        pair = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pair, "n": total.ravel()[pair]})

    counts = np.zeros(2 * len(ALPHABET) ** 2)
    for pair, n in sample.mapInPandas(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    ordinary, random = counts.reshape(2, len(ALPHABET), -1)
    return ratios(random, ordinary)


def random_spans(text: str, ratio: np.ndarray, per_char: float, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Long tokens that the random model explains better, outside the spans already `taken`."""
    found = []
    for m in TOKEN.finditer(text):
        codes = CODE[np.frombuffer(m.group().encode(), dtype=np.uint8)]
        if ratio[codes[:-1], codes[1:]].mean() > per_char and not any(a < m.end() and m.start() < b for a, b, _ in taken):
            found.append((m.start(), m.end(), "random"))
    return found


def scan_secrets(docs: DataFrame, ratio: np.ndarray, per_char: float = 0.5) -> DataFrame:
    """List the credentials of every text.

    Returns one row per row of `docs`: doc_id, the number of spans of each fixed kind, `fixed` (those
    spans) and `spans` (all), as kind:start:end by start, then kind in the order of `KINDS`, joined by
    commas. Places are code points, the end exclusive. `ratio` comes from `train`; a long token is
    random if its mean ratio per character exceeds `per_char`. A null or empty text has no spans.
    """

    def listed(spans: list[tuple[int, int, str]]) -> str:
        return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))

    def scan(texts: list[str | None]) -> list[list]:
        rows = []
        for text in texts:
            fixed = fixed_spans(text or "")
            kinds = [k for _, _, k in fixed]
            rows.append((*map(kinds.count, KINDS[:3]), listed(fixed), listed(fixed + random_spans(text or "", ratio, per_char, fixed))))
        return list(zip(*rows, strict=True))

    new = {**{f"n_{k}": "bigint" for k in KINDS[:3]}, "fixed": "string", "spans": "string"}
    return add_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), ["text"], new, lambda: scan)
