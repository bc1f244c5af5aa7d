"""Tokenizer alignment against a plain version that walks both token lists; all texts are made up for the tests."""

import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wardcast.llm import alignment
from wardcast.llm.common import stored

TEXTS = [
    "Hello world, this is the first text.", "hello  world\n\n\tof  unusual   spaces ", None, "", " ", "a", "naïve café — “quotes” 日本語 😀👍🏽",
    "<|endoftext|> and <s> are plain text </s>", "▁ stands for itself", "zero \x00 byte", "Hello world, this is the first text.", "=" * 500 + "aaaa" * 300, "ab" * 4000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(files, texts):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    alphabet = {c: b for b, c in enumerate(map(alignment_character, range(256)))}
    rows, counts = [], Counter()
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
                while a or b:
                    x, y, size_x, size_y = [a[0][0]], [b[0][0]], len(a.pop(0)[1]), len(b.pop(0)[1])
                    while size_x != size_y:
                        side, ids = (a, x) if size_x < size_y else (b, y)
                        i, token = side.pop(0)
                        ids.append(i)
                        size_x, size_y = size_x + len(token) * (side is a), size_y + len(token) * (side is b)
                    groups.append((x, y))
        links = [pair for x, y in groups for pair in product(x, y)]
        counts.update(set(links))
        rows.append((groups, links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [
        (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
         ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
        for groups, links in rows
    ]


def alignment_character(byte):
    """The character that byte-level vocabularies show for a byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in plain else chr(256 + [b for b in range(256) if b not in plain].index(byte))


@pytest.mark.parametrize("lot", [60, alignment.LOT])
def test_equals_walking_both_lists(spark, files, lot):
    rng = np.random.default_rng(8)
    words = ["the", "The", " ", "\n", "ing", "x", "é", "漢", "1234", "...", "<|endoftext|>", "\U0001F680", "uns", "don't"]
    texts = TEXTS + ["".join(rng.choice(words, rng.integers(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id bigint, text string, groups string, lot int").repartition(4)
    found = alignment.count_links(stored(alignment.align_documents(docs, *files, lot=lot), "aligned"))
    got = {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(files, texts)


def test_tables_without_tokens(spark, files):
    for rows in ([], [(None, None), (1, "")]):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        found = alignment.count_links(stored(alignment.align_documents(docs, *files), "aligned")).collect()
        assert sorted((r["doc_id"] or 0, r["n_a"], r["n_best"], r["count_sum"], r["groups"]) for r in found) == [(r[0] or 0, 0, 0, 0, "") for r in rows]
