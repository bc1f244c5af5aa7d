"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Where both end a token at the same byte, a group ends, and
the tokens of a group stand for each other. Tokens are aligned as Arrow tables, a lot of
documents at a time: lists are flattened, lengths summed up to byte ends, and the ends joined. Each
lot counts its token pairs itself, and Spark adds up the counts of all lots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text in a lot; a longer document is a lot of its own.
LOT = 2_000_000
PAIRS = "array<struct<a:int,b:int,docs:bigint>>"


class Side:
    """One of the two tokenizers: encodes texts to lists of ids and knows the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> None:
        self.encode, self.tokens = encode, pa.array(tokens, pa.binary())
        # An id with each mark that may follow it when groups are written as text.
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(len(tokens))])


def byte_level(file: str) -> Side:
    """A byte-level BPE tokenizer from its tokenizers file; a text gets a space in front. Ids must follow the order of merges."""
    vocabulary = Tokenizer.from_file(file).get_vocab(with_added_tokens=False)
    # Printable bytes stand for themselves; the others take characters from 256 on, in order.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding(file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], tokens)


def pieces(file: str) -> Side:
    """A sentencepiece tokenizer that puts a space before the text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Side(lambda texts: model.encode(texts, num_threads=1), tokens)


def _same_bytes(side: Side, ids: list[list[int]], texts: list[str]) -> list[bool]:
    """Whether the tokens' bytes, joined, are a space and the text."""
    flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32)
    _, offsets, joined = side.tokens.take(pa.array(flat)).buffers()
    joined = joined.to_pybytes() if joined else b""
    ends = np.frombuffer(offsets, dtype=np.int32)[np.cumsum([0, *map(len, ids)])] if len(flat) else [0] * (len(ids) + 1)
    return [joined[a:b] == b" " + t.encode() for a, b, t in zip(ends, ends[1:], texts)]


def _ends(side: Side, lists: pa.ListArray) -> pa.Table:
    """One row per token: its document, the byte where it ends there, its id and its place in the lot."""
    docs, ids = pc.list_parent_indices(lists), pc.list_flatten(lists)
    upto = pc.cumulative_sum(pc.cast(pc.binary_length(side.tokens.take(ids)), pa.int64()))
    before = np.concatenate([[0], upto.to_numpy()])[lists.offsets.to_numpy()[:-1]]
    return pa.table({"doc": docs, "end": pc.subtract(upto, pa.array(before).take(docs)), "id": ids, "at": np.arange(len(ids))})


def _linked(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> pa.Table:
    """(group, a, b, times) of all tokens that share a group; equal tokens of a group count as one with a number."""
    left = pa.table({"group": group_a, "a": a}).group_by(["group", "a"], use_threads=False).aggregate([([], "count_all")])
    right = pa.table({"group": group_b, "b": b}).group_by(["group", "b"], use_threads=False).aggregate([([], "count_all")])
    both = left.join(right.rename_columns(["group", "b", "times"]), "group", join_type="inner", use_threads=False)
    return pa.table({"group": both["group"], "a": both["a"], "b": both["b"], "times": pc.multiply(both["count_all"], both["times"])})


def _groups_as_text(first: Side, second: Side, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, last: np.ndarray, n_docs: np.ndarray) -> pa.Array:
    """`a1,a2|b1;a3|b2,b3` for each document; `last` marks the last group of one, `n_docs` counts the groups of each."""
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    mark_a, mark_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    mark_a[end_a - 1], mark_b[end_b - 1] = 1, np.where(last, 3, 2)
    place_a = np.arange(len(a)) + np.repeat(end_b - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(end_a, size_b)
    strings = pa.concat_arrays([first.written.take(pa.array(mark_a * len(first.tokens) + a)), second.written.take(pa.array(mark_b * len(second.tokens) + b))])
    order = np.empty(len(strings), dtype=np.int64)
    order[np.concatenate([place_a, place_b])] = np.arange(len(strings))
    ends = np.concatenate([[0], (end_a + end_b)])[np.concatenate([[0], np.cumsum(n_docs)])]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), strings.take(pa.array(order))), "")


def align(first: Side, second: Side, texts: list[str | None]) -> dict[str, pa.Array]:
    """The new columns of `align_documents` for a lot of texts."""
    some = [i for i, t in enumerate(texts) if t]
    given = [texts[i] for i in some]
    ids = [side.encode(given) for side in (first, second)]
    whole = [x and y for x, y in zip(*(_same_bytes(side, i, given) for side, i in zip((first, second), ids)))]
    lists = []
    for side_ids in ids:
        of_doc = [[] for _ in texts]
        for i, tokens, good in zip(some, side_ids, whole):
            if good:
                of_doc[i] = tokens
        lists.append(pa.array(of_doc, pa.list_(pa.int32())))
    ends_a, ends_b = _ends(first, lists[0]), _ends(second, lists[1])
    common = ends_a.join(ends_b, ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    # Ends follow the order of the tokens on both sides, so the n-th end is the same byte on both.
    last_a, last_b = np.sort(common["at"].to_numpy()), np.sort(common["at_b"].to_numpy())
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    doc = ends_a["doc"].to_numpy()[last_a]
    a, b = (t["id"].to_numpy().astype(np.int64) for t in (ends_a, ends_b))
    n_groups = np.bincount(doc, minlength=len(texts))
    written = _groups_as_text(first, second, a, b, size_a, size_b, np.diff(doc, append=-1) != 0, n_groups)

    groups = np.arange(len(doc))
    single = (size_a == 1) & (size_b == 1)
    in_a, in_b = np.repeat(single, size_a), np.repeat(single, size_b)
    linked = _linked(np.repeat(groups, size_a)[~in_a], a[~in_a], np.repeat(groups, size_b)[~in_b], b[~in_b])
    linked = pa.concat_tables([linked, pa.table({"group": groups[single], "a": a[in_a], "b": b[in_b], "times": np.ones(single.sum(), dtype=np.int64)})])
    links = linked.append_column("doc", pa.array(doc[linked["group"].to_numpy()])).group_by(["doc", "a", "b"], use_threads=False).aggregate([("times", "sum")])
    pairs = links.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
    numbered = pairs.append_column("pair", pa.array(np.arange(len(pairs), dtype=np.int32)))
    links = links.join(numbered, ["a", "b"], join_type="inner", use_threads=False).sort_by([("doc", "ascending"), ("pair", "ascending")])
    of_doc = np.concatenate([[0], np.cumsum(np.bincount(links["doc"].to_numpy(), minlength=len(texts)))]).astype(np.int32)
    counted = pa.StructArray.from_arrays([pairs["a"].cast(pa.int32()).combine_chunks(), pairs["b"].cast(pa.int32()).combine_chunks(), pairs["count_all"].combine_chunks()], ["a", "b", "docs"])
    return {
        "n_a": pc.cast(pc.list_value_length(lists[0]), pa.int64()),
        "n_b": pc.cast(pc.list_value_length(lists[1]), pa.int64()),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(np.bincount(doc, size_a * size_b, minlength=len(texts)).astype(np.int64)),
        "groups": written,
        "link_pairs": pa.ListArray.from_arrays(pa.array(of_doc), links["pair"].combine_chunks()),
        "link_times": pa.ListArray.from_arrays(pa.array(of_doc), links["times_sum"].cast(pa.int32()).combine_chunks()),
        # The lot's pairs stand in its first row.
        "pairs": pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * len(texts), pa.int32()), counted),
    }


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, lot: int = LOT) -> DataFrame:
    """Tokenize every text with both tokenizers (A: `byte_file`, B: `piece_file`) and align the tokens.

    Returns one row per row of `docs`: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an A
    and a B token of one group), groups (`a1,a2|b1;a3|b2,b3`, token ids in order), and what
    `count_links` needs: the lot, and the document's links by their number in the lot's list of pairs.

    Strings of special tokens are ordinary text. A text that is null or empty, or whose tokens do
    not spell a space and the text on both sides, has no tokens.
    """
    schema = f"doc_id bigint, lot bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, link_pairs array<int>, link_times array<int>, pairs {PAIRS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level(byte_file), pieces(piece_file)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                upto = lot + (size[start - 1] if start else 0)
                stop = max(start + 1, int(np.searchsorted(size, upto, side="right")))
                part = batch.slice(start, stop - start)
                made = align(*sides, part["text"].to_pylist())
                lots = pa.array(np.full(len(part), number, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lots, *made.values()], names=["doc_id", "lot", *made])
                start, number = stop, number + 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Tell how usual the links of each document are in the whole corpus.

    `aligned` is a written table with the columns of `align_documents`; others, and those that
    `count_links` does not need, pass through or may be missing. The count of a pair of ids is the number of
    documents that link it. Adds n_best, the links whose pair has the highest count of all pairs
    with its A id (ties included), and count_sum, the sum of the counts of all links.

    Each lot asks once for each of its pairs, so a pair that every document has is no hot key.
    """
    pairs = aligned.where(F.size("pairs") > 0).select("lot", F.posexplode("pairs").alias("pair", "ids")).select("lot", "pair", "ids.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("n"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = pairs.join(counts, ["a", "b"]).select(F.col("lot").alias("of_lot"), "pair", "n", "best")
    kept = [c for c in aligned.columns if c not in ("lot", "link_pairs", "link_times", "pairs")]

    def look_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("pair")
        pair, times = (pc.list_flatten(docs[c]) for c in ("link_pairs", "link_times"))
        links = pa.table({"doc": pc.list_parent_indices(docs["link_pairs"]), "sum": pc.multiply(answers["n"].take(pair), times), "best": pc.multiply(answers["best"].take(pair).cast(pa.int64()), times)})
        sums = links.group_by("doc", use_threads=False).aggregate([("best", "sum"), ("sum", "sum")])
        out = np.zeros((2, len(docs)), dtype=np.int64)
        out[:, sums["doc"].to_numpy()] = sums["best_sum"].to_numpy(), sums["sum_sum"].to_numpy()
        return docs.select(kept).append_column("n_best", pa.array(out[0])).append_column("count_sum", pa.array(out[1]))

    types = [f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept]
    both = aligned.drop("pairs").groupBy("lot").cogroup(answers.groupBy("of_lot"))
    return both.applyInArrow(look_up, ", ".join([*types, "n_best bigint", "count_sum bigint"]))
