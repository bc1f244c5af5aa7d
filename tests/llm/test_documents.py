"""Document operators against plain Python on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wardcast.llm import decontamination, language, line_dedup, secrets, simhash, substrings, tokens
from wardcast.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, words string, spans int"


def table(spark, texts, sources=None):
    """Documents with clashing extra columns."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentence(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages: nulls, empty and blank ones, copies, one word over and over."""
    rng = random.Random(5)
    shared = [sentence(rng, 60), sentence(rng, 36)]
    out = [None, "", " \n\t ", "a " * 300, "...", "one two"]
    for i in range(40):
        parts = [sentence(rng, rng.randrange(0, 60)) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(rng.randrange(3), shared[i % 2])
        out.append("\n".join(parts))
    return [*out, out[8], out[8], out[9].upper()]


def test_benchmark_overlap_equals_brute_force(spark, texts):
    items = [(1, texts[6].split("\n")[0]), (2, " ".join(texts[6].split()[5:30]).upper()), (3, "W1, w2!"), (4, None), (5, "..."), (None, "w3 w4 w5 w6 w7 w8 w9")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for item, text in items:
        w = word.findall((text or "").lower())
        for i in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    want = Counter()
    for doc, text in enumerate(texts):
        w, hit, found = word.findall((text or "").lower()), set(), set()
        for gram, ids in windows.items():
            for i in range(len(w) - len(gram) + 1):
                if tuple(w[i : i + len(gram)]) == gram:
                    hit.update(range(i, i + len(gram)))
                    found |= ids
        want[doc, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None)), bool(hit)] += 1
    got = decontamination.contamination(table(spark, texts), bench).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in got) == want
    assert any(k[4] for k in want)
    kept = decontamination.drop_contaminated(table(spark, texts), bench)
    assert {r["doc_id"] for r in kept.collect()} == {k[0] for k in want if not k[4]}
    assert kept.columns == table(spark, texts).columns
    assert decontamination.contamination(table(spark, texts), bench.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_repeated_passages_equal_brute_force(spark, texts, crowded, monkeypatch):
    monkeypatch.setattr(substrings.repeated_spans, "__defaults__", (35, crowded))
    words = [(t or "").encode().split() for t in texts]
    times = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = {}
    for doc, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if times[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[doc] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in substrings.drop_repeated(table(spark, texts)).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 500


def test_fingerprints_and_groups_equal_brute_force(spark, texts):
    def plain(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    kept = simhash.drop_near_duplicates(table(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(group) and kept.columns == table(spark, texts).columns


def test_close_pairs_of_random_fingerprints(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63, 60, dtype=np.int64).tolist()
    near = [b ^ (1 << int(rng.integers(0, 63))) ^ (1 << int(rng.integers(0, 63))) for b in base for _ in range(3)]
    values = sorted({*base, *near})
    want = {(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) % 2**64).bit_count() <= 2}
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()
    assert {(r["x"], r["y"]) for r in got} == want and len(want) > 100


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i + 1, i) for i in range(20, 60)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (5, 6), (6, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 20 for i in range(21, 61)} | {100 + i: 100 for i in range(1, 30)} | {6: 5}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_lines_of_many_sites_go_and_copies_stay(spark):
    unique = [f"text number {i} that stands on one site only" for i in range(12)]
    texts = [f"{u}\nAll rights reserved \n\nsite {i}" for i, u in enumerate(unique)] + ["All rights reserved", None, "", unique[0]]
    sources = [f"s{i}" for i in range(12)] + ["s1", "s2", None, None]
    docs = table(spark, texts, sources)
    out = {r["doc_id"]: r for r in line_dedup.drop_spread_lines(docs, min_sites=10).collect()}
    assert all(out[i]["text"] == f"{unique[i]}\n\nsite {i}" and (out[i]["n_lines"], out[i]["n_removed"]) == (3, 1) for i in range(12))
    assert out[12]["text"] == "All rights reserved" and out[12]["n_removed"] == 0  # a copy, not boilerplate
    assert (out[13]["text"], out[13]["n_lines"], out[14]["text"]) == (None, 0, "")
    kept = line_dedup.drop_spread_lines(docs, min_sites=13)
    assert kept.agg(F.sum("n_removed")).first()[0] == 0
    assert line_dedup.drop_spread_lines(docs.limit(0)).count() == 0


def test_shared_lines_go_from_short_pages_and_stay_in_circulating_texts(spark):
    # All texts are made up for this test.
    licence, passage = "Licensed to everyone", "a long passage of a text that goes round from site to site"
    pages = [f"page {i} has enough text of its own to say\n{licence}" for i in range(10)]
    near = [f"{passage}\nedited {i}\n{licence}" for i in range(10)]
    docs = table(spark, [*pages, *near, f"short\n{licence}"], [f"s{i % 10}" for i in range(21)])
    repeated = docs.where("doc_id = 0")
    got = line_dedup.drop_spread_lines(docs.union(repeated).union(repeated).union(repeated)).collect()
    want = {i: t.removesuffix(f"\n{licence}") for i, t in enumerate([*pages, *near, "short"])}
    assert len(got) == 24 and all(r["text"] == want[r["doc_id"]] and r["n_removed"] == 1 for r in got)


def test_secrets_on_made_up_credentials(spark):
    # All keys below are made up for this test.
    texts = [None, "", "password = short", 'é Secret: "abcDEF123456/x" end', "token=secret=abcdefghijkl", "password:token: abcdefghijklmn",
             "AKIAABCDEFGHIJKLMN AKIA123", "0123456789abcdef 0123", "plain words only", "key Zx9Qk2Lp7Vt4Rw8Yb3Nm6 here", "a_rather_long_identifier"]
    rng = random.Random(2)
    keys = ["".join(rng.choice(secrets.ALPHABET[:62]) for _ in range(32)) for _ in range(300)]
    ratio = secrets.ratios(secrets.pair_counts(keys), secrets.pair_counts(["configuration_of_the_session", "plain_identifier", "another-ordinary-name"] * 50))
    got = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["spans"]) for r in secrets.scan_secrets(table(spark, texts), ratio).collect()}
    assert got[0] == got[1] == got[2] == got[8] == got[10] == (0, 0, 0, "")
    assert got[3] == (1, 0, 0, "assign:2:25") and got[4] == (1, 0, 0, "assign:0:25") and got[5] == (0, 0, 0, "")
    assert got[6] == (0, 1, 0, "access:0:18") and got[7] == (0, 0, 1, "hex:0:16") and got[9] == (0, 0, 0, "random:4:25")


def test_numbers_are_not_random(spark, data_dir):
    # The numbers and keys are made up for this test.
    rng = random.Random(6)
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    ratio = secrets.train(docs)
    assert np.array_equal(ratio, secrets.train(docs.repartition(5)))
    plain = ["user_1234567890123456", "0800-1234-5678-9000", "order/2023/11/0000123456"]
    random_ones = ["".join(rng.choice(secrets.ALPHABET[:62]) for _ in range(24)) for _ in range(100)]
    found = [bool(secrets.random_spans(t, ratio, 0.5, [])) for t in plain + random_ones]
    assert found[:3] == [False] * 3 and sum(found[3:]) >= 95
    assert secrets.train(docs.limit(0)).shape == ratio.shape


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_segmentations_are_summed(vocabulary):
    pieces = language.Pieces(vocabulary)
    log_prob = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces.texts)), 2).T + 1e-12)
    number = {t: i for i, t in enumerate(pieces.texts)}

    def total(word, k):
        if not word:
            return 1.0
        heads = [(number.get(word[:n]), word[n:]) for n in range(1, len(word) + 1)]
        return sum(np.exp(log_prob[0 if i is None else i, k]) * total(rest, k) for n, (i, rest) in enumerate(heads) if i is not None or n == 0)

    total = cache(total)
    longest = max(pieces.texts, key=len)
    assert len(longest) > 8
    words = ["▁the", "▁", "▁straße", "▁☃then", "▁internation", longest, "▁internationalisation☃straße" * 3]
    want = np.log([[total(w, k) for k in range(2)] for w in words])
    assert np.allclose(language.log_likelihood(pieces, words, log_prob), want)


def test_long_words_are_summed_like_short_ones(vocabulary, monkeypatch):
    pieces = language.Pieces(vocabulary)
    words, counts = ["▁internationalisation☃", "▁the", "▁straßenbahnhaltestelle"], np.array([2.0, 5.0, 1.0])
    learned = language.fit(pieces, words, counts)
    monkeypatch.setattr(language, "LONG", 0)
    monkeypatch.setattr(language, "STRETCH", 5)
    assert np.allclose(language.fit(pieces, words, counts), learned)
    log_prob = learned[:, None]
    one_by_one = language.log_likelihood(pieces, words, log_prob)
    monkeypatch.setattr(language, "LONG", 40)
    assert np.allclose(language.log_likelihood(pieces, words, log_prob), one_by_one)


def test_languages_of_held_out_documents(spark, data_dir, vocabulary):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    names, log_prob = language.train(docs.where(~language.held_out()), vocabulary)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "123 !?"), (None, "the and of that")], "doc_id bigint, text string")
    found = language.predict(docs.select("doc_id", "text").union(odd), names, log_prob, vocabulary)
    joined = found.join(docs.where(language.held_out()), "doc_id").where("lang is not null")
    right, n = joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.95 and n > 20
    rest = {r["doc_id"]: r["lang_pred"] for r in found.where("doc_id is null or doc_id < 0").collect()}
    assert rest == {-1: "und", -2: "und", -3: "und", None: "en"}
    assert language.train(docs.limit(0), vocabulary)[0] == []
    kept = language.keep_identified(docs.withColumn("score", F.lit("a")), names, log_prob, vocabulary)
    assert kept.columns == [*docs.columns, "score"] and kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_joined_encodings_equal_direct_ones(tokenizer_file):
    encoder, rng = tokens.Encoder(tokenizer_file, part=24), random.Random(3)
    letters = ["aabcdetthé's!! \n1ñ́Σ", "abcthe'sing!1é́", "ABCİ\x1c \x85. ,<|endoftext|>"]
    for i in range(900):
        text = "".join(rng.choice(letters[i % 3]) for _ in range(rng.randrange(400))) + "<|endoftext|>" * (i % 7 == 0)
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == want
        assert encoder.decode(ids) == encoder.tokenizer.decode(want, skip_special_tokens=False)


def test_encoded_documents(spark, texts, tokenizer_file):
    encoder = tokens.Encoder(tokenizer_file)
    got = {r["doc_id"]: (r["n_tokens"], hashlib.sha256(r["ids"]).digest()) for r in tokens.encode_documents(table(spark, texts), tokenizer_file).collect()}
    want = [np.array(encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, dtype="<u4") for t in texts]
    assert got == {i: (len(w), hashlib.sha256(w.tobytes()).digest()) for i, w in enumerate(want)}
