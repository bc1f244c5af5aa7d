"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame, functions as F

from wardcast.llm.common import add_columns

#: Elements that start and end a line of text.
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
DROPPED = frozenset("aside button dialog footer form header iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in class, id or role that mark menus, notices, adverts, reader comments and the like.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent disqus footer header masthead menu nav navbar navigation newsletter notice popup promo related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags do not end elements outside the innermost of these; tags of a table's parts reach up to the table.
SCOPE = frozenset("button caption object table td template th".split())
TABLE = frozenset(["table", "template"])
CELLS = frozenset("caption tbody td tfoot th thead tr".split())
_LISTS = SCOPE | {"ul", "ol", "menu", "dl"}
_ROW, _GROUP = (frozenset(["tr", "caption"]), TABLE), (frozenset(["tbody", "thead", "tfoot"]), TABLE)
#: Start tags that end open elements whose end tags may be left out: (names, bounds) for each.
ENDED_BY = {tag: ((frozenset("p"), SCOPE),) for tag in BLOCKS - CELLS - {"html", "legend"} | {"aside", "dialog", "footer", "form", "header", "menu", "nav"}} | {
    "li": ((frozenset(["li"]), _LISTS), (frozenset("p"), SCOPE)),
    **dict.fromkeys(("dt", "dd"), ((frozenset(["dt", "dd"]), _LISTS), (frozenset("p"), SCOPE))),
    **dict.fromkeys(("td", "th"), ((frozenset(["td", "th"]), TABLE | {"tr"}),)),
    "tr": (_ROW,),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (_ROW, _GROUP)),
    "option": ((frozenset(["option"]), frozenset(["select"])),),
}


class _Lines(HTMLParser):
    """Turns markup into lines: (text, its length or 0 for mere links, number of the article element or 0).

    Dropped elements and the borders of article elements leave empty lines, so that the text
    around them falls apart. Open elements end where HTML ends them, with or without an end tag.
    """

    def __init__(self, gap: int) -> None:
        super().__init__(convert_charrefs=True)
        self.gap, self.lines, self.words = gap, [], []
        self.open, self.roles = [], []  # names of the open elements, and "dropped", "article" or "" for each
        self.dropping, self.inside, self.articles = False, 0, 0
        self.link = self.counts = False

    def end_line(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.lines.append((text, len(text) if self.counts or self.inside else 0, self.articles if self.inside else 0))
        self.words, self.link, self.counts = [], False, False

    def break_off(self) -> None:
        self.end_line()
        self.lines += [("", 0, 0)] * self.gap

    def end(self, names: frozenset[str], bounds: frozenset[str], alone: bool = False) -> None:
        """End the innermost open element of these names within the bounds, with all in it unless `alone`."""
        if names.isdisjoint(self.open):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] in names:
                break
            if self.open[at] in bounds:
                return
        else:
            return
        ended = slice(at, at + 1 if alone else None)
        roles = self.roles[ended]
        del self.open[ended], self.roles[ended]
        if "dropped" in roles:
            self.dropping = False
        if n := roles.count("article"):
            if self.inside == n:
                self.break_off()
            self.inside -= n

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for names, bounds in ENDED_BY.get(tag, ()):
            self.end(names, bounds)
        role = ""
        if not self.dropping:
            if tag not in VOID and (tag in DROPPED and not (tag == "header" and self.inside) or self.marked(tag, attrs)):
                self.break_off()
                self.dropping, role = True, "dropped"
            elif tag in ("article", "main"):
                if self.inside:
                    self.end_line()
                else:
                    self.break_off()
                    self.articles += 1
                self.inside, role = self.inside + 1, "article"
            elif tag in BLOCKS:
                self.end_line()
                self.counts = tag in HEADINGS
            elif tag == "br":
                self.words.append(" ")
            elif tag == "a":
                self.link = any(k == "href" for k, _ in attrs)
        if tag not in VOID:
            self.open.append(tag)
            self.roles.append(role)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Browsers ignore the slash except on drawings and on elements that are empty anyway.
        if tag != "svg" and "svg" not in self.open:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.dropping and tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.link = False
        if tag not in ("html", "body"):  # what follows still belongs to the page
            self.end(HEADINGS if tag in HEADINGS else frozenset([tag]), TABLE if tag in CELLS else SCOPE, tag == "form" or tag not in BLOCKS and tag not in DROPPED)

    def handle_data(self, data: str) -> None:
        if not self.dropping:
            self.words.append(data)
            self.counts = self.counts or not self.link and any(map(str.isalnum, data))

    @staticmethod
    def marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        return tag not in ("html", "body", "article", "main") and bool(names) and not MARKS.isdisjoint(re.split(r"[^a-z]+", names.lower()))


def main_text(html: str | None, window: int = 3) -> str:
    """The article of a page: its blocks of text in page order, one per line.

    Lengths of text are summed over `window` lines; links outside article elements count as
    empty. The text surges where such a sum rises from zero and dives where it falls back. If an
    article element has more text between such points than the page has outside these elements,
    the article is the text of all article elements. Otherwise it runs from the first surge to
    the last dive outside them, and elements with less than a fifth of that text are teasers.
    """
    parser = _Lines(window)
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    stretches, total, last = [], 0, 0
    lengths = [n for _, n, _ in lines] + [0] * window
    for i, n in enumerate(lengths):
        total += n - (lengths[i - window] if i >= window else 0)
        if total and not last:
            stretches.append([i, i, 0])
        if n:
            stretches[-1][1:] = i, stretches[-1][2] + n
        last = total
    sizes = Counter()
    for first, _, n in stretches:
        sizes[lines[first][2]] += n
    plain = sizes.pop(0, 0)
    if max(sizes.values(), default=0) >= plain:
        return "\n".join(text for text, _, element in lines if text and element)
    outside = [s for s in stretches if not lines[s[0]][2]]
    article = range(outside[0][0], outside[-1][1] + 1)
    return "\n".join(text for i, (text, _, element) in enumerate(lines) if text and (5 * sizes[element] >= plain if element else i in article))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    `pages` needs page_id, url and html; other columns are ignored. Returns one row per row:
    page_id, url, text and n_chars (its code points). A null or empty page, or one without an
    article, has an empty text.
    """

    def extract(pages: list[str | None]) -> list[list]:
        texts = [main_text(html) for html in pages]
        return [texts, [len(t) for t in texts]]

    return add_columns(pages.select(F.col("page_id").cast("bigint"), "url", "html"), ["html"], {"text": "string", "n_chars": "bigint"}, lambda: extract)
