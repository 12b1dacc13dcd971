"""Main text of web pages, by comparing each page with its nearest neighbour on the same host.

A page is read as lines, one per block of text. Pages of a host with equal lines are reduced to one,
and the rest are sorted by host and URL path, so the page with the nearest URL is next to it. The two
pages' lines are aligned by their longest common subsequence, and what they share is the site's, not
the page's, and is deleted. This holds for all pages, with an article element or without.

Markup settles what comparing can't: lines inside navigation, footers, forms, comments and the like
are never text even where their wording differs from page to page, and lines inside an article are
the page's own even where a copy of it stands under another URL. Where there is no other page to
compare with, a page's text is its article, if it has one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.common import read, stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that begin and end a line of text.
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold others; the rest need no end tag and hold no regions of a page.
_HOLDERS = frozenset("article aside blockquote details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
_CHROME = frozenset("aside dialog footer form menu nav".split())
_ARTICLE = frozenset(("article", "main"))
#: A class, id or role made of these words marks a region as not being the page's own text.
_MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related reviews search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name without changing what it marks.
_BESIDE = frozenset("area bar block bottom box container content form inner item left list main outer page right section site top wrap wrapper".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")
CHROME, PLAIN, ARTICLE, HIDDEN = 0, 1, 2, 3
#: Pages of neighbouring URLs that are compared in one group.
GROUP_PAGES = 500


def _marked(attributes: str, inside: int) -> bool:
    """Whether a whole name says that an element isn't text: ``site-header`` does, ``social-science``
    doesn't. An article may have a header of its own."""
    for named in _NAMED.finditer(attributes):
        for name in "".join(named.groups("")).lower().split():
            parts = set(_PARTS.findall(name))
            marks = parts & _MARKS
            if marks and parts <= _MARKS | _BESIDE and not (inside == ARTICLE and marks == {"header"}):
                return True
    return False


def _region(name: str, attributes: str, inside: int) -> int:
    """What a holder's lines are, given what those around it are. An article that is marked, or lies
    in a region that isn't text, is hidden."""
    chrome = name in _CHROME or (name == "header" and inside not in (ARTICLE, HIDDEN)) or _marked(attributes, inside)
    if name in _ARTICLE:
        return HIDDEN if chrome or inside in (CHROME, HIDDEN) else ARTICLE
    return CHROME if chrome else inside


def page_lines(page: str) -> list[tuple[int, str]]:
    """(region, text) of every line that holds text, with character references decoded and white
    space turned into single spaces. Hidden articles are the page's text only if it has no other."""
    lines, parts, held, past, marked = [], [], [("", PLAIN)], 0, False

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((CHROME if marked else held[-1][1], text))

    for token in _TOKEN.finditer(page):
        parts.append(page[past : token.start()])
        past = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            end_line()
            marked = name not in _HOLDERS and not token[2] and _marked(token[4], held[-1][1])
            if name in _HOLDERS and not token[2]:
                held.append((name, _region(name, token[4], held[-1][1])))
            elif name in _HOLDERS and any(name == x for x, _ in held):
                while held.pop()[0] != name:
                    pass
    parts.append(page[past:])
    end_line()
    hidden = CHROME if any(region in (PLAIN, ARTICLE) for region, _ in lines) else ARTICLE
    return [(hidden if region == HIDDEN else region, text) for region, text in lines]


def shared(own: list, other: list) -> set[int]:
    """Which lines of ``own`` lie on a longest common subsequence with ``other``. Lines that only one
    of them has are left out of the alignment, and a common beginning needs none."""
    begin = 0
    while begin < min(len(own), len(other)) and own[begin] == other[begin]:
        begin += 1
    in_own, in_other = set(own[begin:]), set(other[begin:])
    places = [k for k in range(begin, len(own)) if own[k] in in_other]
    aligned = _aligned([own[k] for k in places], [line for line in other[begin:] if line in in_own])
    return {*range(begin), *(places[k] for k in aligned)}


def _aligned(own: list, other: list) -> set[int]:
    """``shared`` of any two lists. One bit set per line of ``own`` says at which lines of ``other``
    the common length grows."""
    at: dict = {}
    for k, line in enumerate(other):
        at[line] = at.get(line, 0) | 1 << k
    every = (1 << len(other)) - 1
    flat, rows = every, [every]
    for line in own:
        same = flat & at.get(line, 0)
        flat = ((flat + same) | (flat - same)) & every
        rows.append(flat)
    found, i, j = set(), len(own), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def own_lines(lines: list, neighbours: list[list]) -> list[bool] | None:
    """Which lines are the page's own, given other pages of the site, nearest first. The nearest that
    has a line of its own decides; if none has, the nearest. None if there are no other pages."""
    first = None
    for other in neighbours:
        common = shared(lines, other)
        first = common if first is None else first
        if len(common) < len(other):
            first = common
            break
    return None if first is None else [k not in first for k in range(len(lines))]


def _nearness(a: str, b: str) -> int:
    """Length of the common beginning of two paths."""
    for k, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return k
    return min(len(a), len(b))


def _numbered(pages: DataFrame) -> DataFrame:
    """``pages`` (host, path, key, lines) with ``number``: their place by host and path, without gaps."""
    order = ["host", "path", "key"]
    placed = stored(pages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "places")
    task, begins, total = F.shiftright("place", 33), [], 0
    for own, count in sorted(map(tuple, placed.groupBy(task).count().collect())):
        begins.append((own, total))
        total += count
    offsets = pages.sparkSession.createDataFrame(begins, "task long, begin long")
    return placed.withColumn("task", task).join(F.broadcast(offsets), "task").select(*order, "lines", (F.col("begin") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("number"))


def _compared(table: pa.Table) -> pa.Table:
    """Which lines are their own of the pages of a group, which also has the page before and the one
    after it."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("number", "inside", "host", "path", "key", "lines")), strict=True))
    out: tuple[list, list, list] = ([], [], [])
    for k, (_, inside, host, path, key, lines) in enumerate(rows):
        if inside:
            near = [i for i in (k - 1, k + 1) if 0 <= i < len(rows) and rows[i][2] == host]
            near.sort(key=lambda i: -_nearness(rows[i][3], path))
            for column, value in zip(out, (host, key, own_lines(lines, [rows[i][5] for i in near])), strict=True):
                column.append(value)
    return pa.table({"host": pa.array(out[0], pa.string()), "key": pa.array(out[1], pa.string()), "own": pa.array(out[2], pa.list_(pa.bool_()))})


def _lined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of pages that markup doesn't rule out, and which of them lie in an article."""
    for batch in batches:
        lines, article = [], []
        for page in batch.column(4):
            found = [(region == ARTICLE, text) for region, text in page_lines(page.as_py() or "") if region != CHROME]
            lines.append([text for _, text in found])
            article.append([inside for inside, _ in found])
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(lines, pa.list_(pa.string())), pa.array(article, pa.list_(pa.bool_())), pa.array(map(any, article), pa.bool_())], ["page_id", "url", "host", "path", "lines", "article", "has_article"])


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Every page is compared with the pages of the host before and after it by path whose lines differ
    from its own, however the pages are dealt out to tasks. A page alone on its host, or without URL,
    keeps its article, or without one all lines that markup does not rule out. A null or empty page
    has an empty text.

    Pages are compared by hashes of their lines. They are parsed once for these and once more for
    the texts, which takes less than storing all texts in between.
    """
    url = F.coalesce(pages[url_col], F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), host.alias("host"), path.alias("path"), pages[html_col].alias("html"))
    lined = rows.mapInArrow(_lined, f"page_id {rows.dtypes[0][1]}, url string, host string, path string, lines array<string>, article array<boolean>, has_article boolean")
    parsed = lined.withColumn("key", F.sha2(F.array_join("lines", "\n"), 256))

    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    comparable = parsed.where((F.size("lines") > 0) & (F.col("host") != "")).select("host", "path", "key", hashes.alias("lines"))
    different = comparable.groupBy("host", "key").agg(F.min(F.struct("path", "lines")).alias("page")).select("host", "page.path", "key", "page.lines")
    number = F.col("number")
    groups = F.array_distinct(F.transform(F.array(F.greatest(number - 1, F.lit(0)), number, number + 1), lambda n: F.floor(n / GROUP_PAGES)))
    dealt = _numbered(different).withColumn("group", F.explode(groups)).withColumn("inside", F.floor(number / GROUP_PAGES) == F.col("group"))
    own = dealt.groupBy("group").applyInArrow(_compared, "host string, key string, own array<boolean>")

    kept = F.filter("lines", lambda _, k: F.get("article", k) | F.coalesce(F.get("own", k), ~F.col("has_article")))
    texts = parsed.join(own, ["host", "key"], "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(read(spark, tables_dir, "pages"))
