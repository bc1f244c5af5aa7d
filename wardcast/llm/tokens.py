"""Byte-pair encoding of whole texts, long ones by joining the encodings of their parts."""

from __future__ import annotations

import os
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from wardcast.llm.common import LOWER, UPPER, add_columns

#: Texts above this many characters are cut into halves until the parts are no longer.
PART = 8192
#: Tokens in a row that two encodings must share to count as agreeing.
AGREE = 3
#: Encoded words that a task remembers.
REMEMBERED = 1 << 20

#: A row per token: id, start and end in the text.
Encoded = np.ndarray


def _rows(encoding, shift: int) -> Encoded:
    spans = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2) + shift
    return np.column_stack([np.array(encoding.ids, dtype=np.int64), spans])


def _meet(a: Encoded, b: Encoded, last: bool) -> tuple[int, int] | None:
    """Where `AGREE` tokens in a row are the same in both: their first (or last) such places."""
    places = {row.tobytes(): i for i, row in enumerate(a)} if len(a) and len(b) else {}
    order = range(len(b) - AGREE, -1, -1) if last else range(len(b) - AGREE + 1)
    for j in order:
        i = places.get(b[j].tobytes())
        if i is not None and i + AGREE <= len(a) and np.array_equal(a[i : i + AGREE], b[j : j + AGREE]):
            return i, j
    return None


def join_at(tokenizer: Tokenizer, text: str, left: Encoded, right: Encoded, lo: int, cut: int, hi: int) -> Encoded:
    """The encoding of text[lo:hi] from those of its parts before and after `cut`.

    A window around the cut is encoded anew and grows until it starts with tokens of the left
    part and ends with tokens of the right part; the tokens between them replace those at the cut.
    """
    reach = 64
    while cut - reach > lo or cut + reach < hi:
        a, b = max(lo, cut - reach), min(hi, cut + reach)
        window = _rows(tokenizer.encode(text[a:b], add_special_tokens=False), a)
        before = (0, 0) if a == lo else _meet(left[np.searchsorted(left[:, 1], a) :], window, last=False)
        after = (len(right), len(window)) if b == hi else _meet(right[: np.searchsorted(right[:, 1], b)], window, last=True)
        if before and after and before[1] <= after[1]:
            skipped = 0 if a == lo else int(np.searchsorted(left[:, 1], a)) + before[0]
            return np.concatenate([left[:skipped], window[before[1] : after[1]], right[after[0] :]])
        reach *= 4
    return _rows(tokenizer.encode(text[lo:hi], add_special_tokens=False), lo)


def encode_unspaced(tokenizer: Tokenizer, text: str, part: int = PART) -> Encoded:
    """Encode a text without white space by halves: all parts in one parallel call, then joined."""
    cuts = [0, len(text)]
    while max(np.diff(cuts)) > part:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in pairwise(cuts))})
    spans = list(pairwise(cuts))
    encoded = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    level = [(a, b, _rows(e, a)) for (a, b), e in zip(spans, encoded, strict=True)]
    while len(level) > 1:
        pairs = [(x[0], y[1], join_at(tokenizer, text, x[2], y[2], x[0], x[1], y[1])) for x, y in zip(level[::2], level[1::2], strict=False)]
        level = pairs + level[len(pairs) * 2 :]
    return level[0][2]


class Encoder:
    """Encodes texts to ids as little-endian unsigned 32-bit integers.

    The tokenizer never joins what white space parts, and it has no normalisation that
    reaches across white space. So a text is a list of words, and a task encodes each
    different word once.
    """

    def __init__(self, tokenizer_file: str, part: int = PART) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.part, self.known = part, {}
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.token = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.added_bytes = [t.encode() for t in self.added]
        self.merged: dict[str, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str(UPPER) == LOWER

    def _split(self, text: str) -> list[bytes]:
        """The words of a text, A-Z in lower case if the tokenizer ignores case."""
        raw = text.encode()
        if self.folds and not any(t in text for t in self.added):
            raw = raw.lower()
        return raw.split()

    def _by_pieces(self, words: list[bytes]) -> bool:
        """Encode words through the tokenizer's own steps, so that each piece is merged only once.

        False, with nothing done, if normalisation changes the number of words.
        """
        text = " ".join([w.decode() for w in words])
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        if text.count(" ") != len(words) - 1:
            return False
        ids = [[] for _ in words]
        word, end = -1, -1
        ends = iter(accumulate(len(w) + 1 for w in text.split(" ")))
        merged, merge = self.merged, self.tokenizer.model.tokenize
        for piece, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            while start >= end:
                end, word = next(ends), word + 1
            if piece not in merged:
                merged[piece] = np.array([t.id for t in merge(piece)], dtype="<u4").tobytes()
            ids[word].append(merged[piece])
        self.known.update(zip(words, map(b"".join, ids), strict=True))
        return True

    def learn(self, texts: list[str]) -> None:
        """Encode the words of some texts that are not known yet."""
        words: set[bytes] = set()
        for text in texts:
            words.update(self._split(text))
        if len(self.known) + len(words) > REMEMBERED:
            self.known, self.merged = {}, {}
        new = {w for w in words if w not in self.known}
        special = [w for w in new if any(t in w for t in self.added_bytes)]
        plain = [w for w in new.difference(special) if len(w) <= self.part]
        if not (plain and self.tokenizer.pre_tokenizer and self._by_pieces(plain)):
            special += plain
        for w, e in zip(special, self.tokenizer.encode_batch_fast([w.decode() for w in special], add_special_tokens=False), strict=True):
            self.known[w] = np.array(e.ids, dtype="<u4").tobytes()
        for w in new:
            if len(w) > self.part:
                self.known[w] = encode_unspaced(self.tokenizer, w.decode(), self.part)[:, 0].astype("<u4").tobytes()

    def _words(self, text: str) -> list[bytes]:
        """The ids of each word of a text."""
        words = self._split(text)
        try:
            return list(map(self.known.__getitem__, words))
        except KeyError:  # a cut made a new word
            self.learn([text])
            return list(map(self.known.__getitem__, words))

    def _join(self, text: str, left: list[bytes], right: list[bytes], cut: int) -> list[bytes]:
        """The words of a text from those of its halves.

        A cut may fall inside a word. A window of words around it is encoded anew and grows
        until its first word agrees with the left half and its last one with the right half.
        """
        reach, size = 1, 64
        while reach < min(len(left), len(right)):
            a, b = max(0, cut - size), min(len(text), cut + size)
            before, after = text[a:cut].encode().split(), text[cut:b].encode().split()
            if len(before) > reach + 1 and len(after) > reach + 1:
                # Whole words only: the outermost ones may be cut by the window itself.
                a = cut - len(text[a:cut].split(before[0].decode(), 1)[1])
                b = cut + len(text[cut:b].rsplit(after[-1].decode(), 1)[0])
                window = self._words(text[a:b])
                if window[0] == left[1 - len(before)] and window[-1] == right[len(after) - 2]:
                    return left[: 1 - len(before)] + window + right[len(after) - 1 :]
                reach += 1
            elif a == 0 and b == len(text):
                break
            size *= 2
        return self._words(text)

    def _halves(self, text: str) -> list[bytes]:
        if len(text) <= self.part:
            return self._words(text)
        cut = len(text) // 2
        return self._join(text, self._halves(text[:cut]), self._halves(text[cut:]), cut)

    def encode(self, text: str) -> bytes:
        return b"".join(self._halves(text))

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        if self.tokenizer.decoder is None:  # then the tokenizer puts a space between tokens
            return " ".join([self.token[i] for i in numbers])
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer_file: str, part: int = PART) -> DataFrame:
    """Encode every text and decode the result again.

    `tokenizer_file` is a tokenizers file that every executor can read and whose splits keep
    white space out of tokens. Returns one row per row of `docs`: doc_id, n_tokens, ids
    (little-endian unsigned 32-bit integers) and decoded. A null text is encoded as an empty
    one: 0 tokens. Strings of special tokens inside a text become those tokens.
    """

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        encoder = Encoder(tokenizer_file, part)

        def encode(texts: list[str | None]) -> list[list]:
            encoder.learn([t for t in texts if t])
            ids = [encoder.encode(t or "") for t in texts]
            return [[len(i) // 4 for i in ids], ids, [encoder.decode(i) for i in ids]]

        return encode

    return add_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), ["text"], {"n_tokens": "bigint", "ids": "binary", "decoded": "string"}, make)
