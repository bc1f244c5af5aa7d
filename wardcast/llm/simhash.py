"""Near-duplicate documents by SimHash fingerprints and pivot distances."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

from wardcast.llm.common import LOWER_BYTES, add_columns, stored
from wardcast.llm.components import connected_components

#: Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64 bits; each is 1 if it is set in over half of the hashes of the text's word shingles."""
    words = (text or "").encode().translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    last = (ends - 1)[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        pairs = zip(starts[at : min(n, at + CHUNK)].tolist(), last[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in pairs], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (its 64 bits as a bigint)."""

    return add_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), ["text"], {"fingerprint": "bigint"}, lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def _pivots(n: int) -> list[int]:
    """Reference fingerprints: fixed random bits."""
    return np.random.default_rng(7).integers(-(2**63), 2**63, n, dtype=np.int64).tolist()


def close_pairs(prints: DataFrame, max_bits: int = 2, pivots: int = 12) -> DataFrame:
    """Pairs of different fingerprints that differ in at most `max_bits` bits: (x, y).

    `prints` holds distinct fingerprints in a column `fingerprint`. Its distances to the
    pivots are computed once. Two fingerprints can only be close if they agree in two of
    `max_bits` + 2 equal blocks of bits, and if their distance to every pivot is the same up
    to `max_bits`; the survivors of both tests are compared bit by bit.
    """
    n = max_bits + 2
    edges = [round(64 * i / n) for i in range(n + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(signed[a] | signed[b])).alias("bits")) for i, (a, b) in enumerate(combinations(range(n), 2))]
    table = prints.select("fingerprint", *(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(p))).cast("tinyint").alias(f"d{i}") for i, p in enumerate(_pivots(pivots))))
    table = table.withColumn("key", F.explode(F.array(*keys))).select("*", "key.*").drop("key")
    x, y = table.alias("x"), table.alias("y")
    near = (F.col("x.blocks") == F.col("y.blocks")) & (F.col("x.bits") == F.col("y.bits")) & (F.col("x.fingerprint") < F.col("y.fingerprint"))
    furthest = F.greatest(*(F.abs(F.col(f"x.d{i}") - F.col(f"y.d{i}")) for i in range(pivots)))
    differing = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    pairs = x.join(y, near & (furthest <= max_bits)).where(differing <= max_bits)
    return pairs.select(F.col("x.fingerprint").alias("x"), F.col("y.fingerprint").alias("y")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most `max_bits` bits.

    Returns one row per row of `docs`: doc_id, fingerprint (bigint), component_id (smallest
    doc_id that links reach). Documents without words share the fingerprint 0. Equal texts
    meet as one fingerprint first, so a group of copies never forms pairs. Rows with a null
    doc_id take part but never name a component, unless the group has no other id.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    pairs = close_pairs(classes.select("fingerprint"), max_bits)
    names = classes.where("first is not null")
    links = pairs.join(names.select(F.col("fingerprint").alias("x"), F.col("first").alias("a")), "x")
    links = links.join(names.select(F.col("fingerprint").alias("y"), F.col("first").alias("b")), "y").select("a", "b")
    reached = connected_components(links)
    classes = classes.join(reached, classes["first"] == reached["node"], "left")
    classes = classes.select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id; columns unchanged.

    Of rows that repeat a doc_id, all stay or go together; rows with a null doc_id stay.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    gone = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
