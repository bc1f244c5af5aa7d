"""Web pages, archives and embeddings against plain Python on small made-up tables."""

import hashlib

import numpy as np
import pytest

from wardcast.llm import archive, main_text, vectors

PAGES = [
    (1, "http://www.B.org/x#top", "<html><nav><a>Menu</a></nav><article><h1>Title &amp; more</h1><p>First\n  <b>line</b><br>on.<p>Second.</article><footer>End</footer>"),
    (2, "http://b.org/x", "p" * 150),
    (3, None, "p" * 150),
    (4, "http://a.b.org:8080/y?b=2&a=1", None),
    (5, "not a [url", "short"),
    (6, "http://b.org/x", "short"),
    (7, "http://b.org/x", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "é" * 100),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "x") for p in PAGES], "page_id bigint, url string, html string, digest string").repartition(3)


def test_archives_give_back_every_page(pages):
    rows = archive.archive_pages(pages).collect()
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["url"]) for r in rows}
    want = {}
    for page, url, html in PAGES:
        data = (html or "").encode()
        want[page] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if page == 3 else "response", 2 if page == 3 else None, url)
    assert got == want and len(rows) == len(PAGES)
    ordered = sorted(rows, key=lambda r: r["position"])
    assert [(r["url_key"], r["captured"]) for r in ordered] == sorted((r["url_key"], r["captured"]) for r in rows)
    assert archive.archive_pages(pages.limit(0)).count() == 0


def test_loser_tree_merges_runs():
    rng = np.random.default_rng(4)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted((int(x),) for x in rng.integers(0, 50, rng.integers(0, 20))) for _ in range(k)]
        assert list(archive.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert archive.url_key("https://www.News.example.org/A?b=2&a=1#x") == "org,example,news)/a?a=1&b=2"
    assert archive.url_key("http://example.org:8080") == "org,example:8080)/" and archive.url_key(None) == ")/"


@pytest.mark.parametrize(
    "html,text",
    [
        (None, ""),
        ("<nav>Home</nav>", ""),
        (PAGES[0][2], "Title & more\nFirst line on.\nSecond."),
        ("<article><header><h1>T</h1></header><p>One</p><aside>Ad</aside><form>Mail</form><p>Two&nbsp;x</p></article><p>Other</p>", "T\nOne\nTwo x"),
        ("<body><div class='menu top'>A B C</div><div><p>Long enough text of a page.</p><script>var a='<p>';</script></div><div id=comments><p>Nice!</p></div>", "Long enough text of a page."),
        ("<div class=cookie-notice><div>We use</div> cookies</div><main>Body<table><tr><td>1</td><td>2</td></tr></table></main>", "Body\n1\n2"),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_article_elements_that_are_only_teasers():
    text = "The long story of this page goes on and on. " * 9
    cards = "<article><h3>Card</h3><p>Read me</p></article>" * 3
    assert main_text.main_text(f"<div><a href=/>Home</a></div><div>{text}</div>{cards}<div>{text}</div>") == f"{text.strip()}\n{text.strip()}"


@pytest.mark.parametrize(
    "html",
    [
        "<article><p class=ad>Ad<p>One</p><p>Two</p></article>",
        "<article><ul><li class=ad>Ad<li>One<li>Two</ul></article>",
        "<article><ul><li class=ad>Ad</ul><p>One<p>Two</article>",
        "<article><table><tr><td class=ad>Ad<td>One<tr class=ad><td>Ad<tr><td>Two</table></article>",
        "<article><div><span class=ad>Ad</div><p>One<p>Two</article>",
    ],
)
def test_dropped_elements_without_end_tags(html):
    assert main_text.main_text(html) == "One\nTwo"


def test_short_sections_between_adverts_stay():
    parts = ["Long section. " * 200, "Short section. " * 20, "The end."]
    assert main_text.main_text("<div class=ad>Ad</div>".join(f"<p>{p}</p>" for p in parts)) == "\n".join(p.strip() for p in parts)


def test_main_text_of_a_table(pages):
    got = {r["page_id"]: (r["url"], r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect()}
    assert got[4] == (PAGES[3][1], "", 0) and got[5] == ("not a [url", "short", 5) and len(got) == len(PAGES)


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 16))
    points = centres[rng.integers(0, 40, 400)] + rng.normal(size=(400, 16)) * 0.18
    rows = [(i, [float(x) for x in p.astype("float32")], int(i % 2)) for i, p in enumerate(points)]
    rows += [(400, rows[0][1], 0), (401, rows[0][1], 1), (402, None, 0), (403, [0.0] * 16, 0), (404, [float("nan")] * 16, 0), (405, rows[0][1], None), (406, [], 1), (407, [None] * 16, 1)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, label int, first int").repartition(3)
    usable = {i: (np.array(v, dtype=float) / np.linalg.norm(v), label) for i, v, label in rows if i < 402}
    near = {i: [j for j, (w, m) in usable.items() if j != i and m == label and v @ w >= 0.93] for i, (v, label) in usable.items()}
    group = {i: i for i, _, _ in rows}
    for _ in range(40):
        group = {i: min([g, *(group[j] for j in near.get(i, []))]) for i, g in group.items()}
    for shard in (8192, 60):
        got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(table, shard=shard).collect()}
        found, true = sum(g[0] for g in got.values()), sum(map(len, near.values()))
        assert true > 500 and 0.95 * true <= found <= true
        assert all(got[i][0] <= len(near.get(i, [])) for i in got)
        assert np.mean([got[i][1] == group[i] for i in group]) > 0.95
        assert all(got[i] == (0, i, True) for i in range(402, 408)) and set(got) == set(group)


def test_repeated_ids_and_vectors_of_two_lengths(spark):
    rows = [(5, [1.0, 0.0], 0), (6, [0.99, 0.01], 0), (5, [0.0, 1.0], 1), (7, [0.01, 0.99], 1), (8, [1.0, 0.0, 0.0], 0), (2, [0.99, 0.01, 0.0], 0), (9, [1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(2)
    got = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in vectors.near_vectors(table).collect())
    assert got == [(2, 1, 2), (5, 1, 5), (5, 2, 5), (6, 2, 5), (7, 1, 5), (8, 1, 2), (9, 2, 5)]
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_links_are_tallied():
    rng = np.random.default_rng(2)
    x, y = np.unique(np.sort(rng.integers(0, 60, (35, 2)), axis=1), axis=0).T
    x, y, copies = x[x != y], y[x != y], rng.integers(1, 5, 60)
    beside, root = vectors.tally(x, y, copies)
    group = list(range(60))
    for _ in range(60):
        for a, b in zip(x, y, strict=True):
            group[a] = group[b] = min(group[a], group[b])
    assert root.tolist() == group
    assert beside.tolist() == [sum(copies[b] for a, b in [*zip(x, y, strict=True), *zip(y, x, strict=True)] if a == n) for n in range(60)]


@pytest.mark.parametrize("own", [False, True])
def test_rare_links_that_no_audited_query_has_are_found(own):
    rng = np.random.default_rng(5)
    stock = rng.normal(size=(2000, 48))
    queries = stock.copy() if own else rng.normal(size=(2000, 48))
    audited = set(np.linspace(0, 1999, 64).astype(int).tolist())
    rare = [i for i in range(1000) if i not in audited and i + 1000 not in audited][::5]
    for i in rare:
        queries[i] = stock[i + 1000] + rng.normal(size=48) * 0.3
    if own:
        stock = queries
    stock, queries = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (stock, queries))
    found = vectors.search(vectors.Graph(stock, neighbours=3, beam=4), queries, 0.93, audited=64, own=own)
    true = [i for i in rare if queries[i] @ stock[i + 1000] >= 0.93]
    assert len(true) > 100 and np.mean([i + 1000 in found[i] for i in true]) >= 0.97
