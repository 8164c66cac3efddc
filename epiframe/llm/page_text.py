"""Main text of web pages by a site style tree.

Every page is read once into blocks: the text between two block-level tags,
with the path of its elements. Marks in the page (an article, a menu, an
advert) tell which blocks may belong to its text. These are judged by the style
tree of their site, the merged element trees of all its pages:

* A presentation node matters if pages lay it out differently: the entropy of
  the layouts found there, to the base of the number of pages.
* A content node matters if its texts differ from page to page: 1 less the
  entropy of each text's spread over the pages, to the same base.

Branches of low importance, which look and read the same all over the site,
are removed from each page. Within a marked article, whole containers are
judged, not single headings or paragraphs, which may well recur. Pages with the
same text count once, and sites of one or two pages lose nothing. A marked article of
which nothing would remain stays whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.storage import stored

MIN_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.9
MIN_PAGES = 3  # two pages that share a text say little about their site

_TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_WORD = re.compile(r"[a-z]+")
# Classes such as "has-sidebar" describe what else is on the page, not the element.
_LAYOUT = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]+[a-z]+")

# Elements whose content is no markup: it ends at their own end tag only.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "mark", "q", "ruby", "rb", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that hold a piece of text. In an article they are judged with the element around them.
PIECES = HEADINGS | {"p", "li", "dt", "dd", "blockquote", "pre", "figcaption", "caption", "tr", "td", "th", "br", "hr"}
MAIN = {"article", "main"}
# Parts of a page that are not its article, by element, by role and by name (see `_aside_names`).
ASIDE = {"nav", "header", "footer", "aside", "menu", "head", "dialog", "button", "select", "template", "svg",
         "object", "canvas", "audio", "video", "map", "datalist"} | RAW
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "menu", "menubar",
               "alert"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related", "share", "sharing",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
COMMENT_WORDS = {"comment", "comments", "disqus"}


def _aside_names(tag: str, classes: str, name: str) -> set[str]:
    """The names of ASIDE_WORDS that an element bears.

    A plain container such as a div goes by any word of its classes ("ad-slot")
    and by its whole id. Sections and pieces of text are named for their subject
    as well ("ad-hoc", "related-work"), so only a whole class counts there,
    and for a section a whole id. Headings are always text.
    """
    if tag in HEADINGS:
        return set()
    words = set(classes.split())
    if tag not in PIECES:
        words.add(name)
        if tag != "section":
            words.update(_WORD.findall(_LAYOUT.sub("", classes)))
    return ASIDE_WORDS & words


def _role(tag: str, attributes: str) -> tuple[str, str]:
    """("main" | "aside" | "form" | "wrap" | "", the element's name in its path).

    A form or an element with a name of ASIDE_WORDS ("wrap") is an aside within
    an article, but may itself be wrapped around the page's article.
    """
    if not attributes.strip():
        return "main" if tag in MAIN else "form" if tag == "form" else "aside" if tag in ASIDE else "", tag
    found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    style = found.get("style", "").replace(" ", "").lower()
    if tag in MAIN or found.get("role", "").lower() in ("main", "article"):
        role = "main"
    elif tag in ASIDE or found.get("role", "").lower() in ASIDE_ROLES or "display:none" in style:
        role = "aside"
    else:
        words = _aside_names(tag, found.get("class", "").lower(), found.get("id", "").strip().lower())
        form = tag == "form" or found.get("role", "").lower() == "form"
        role = "" if tag in ("html", "body") else "aside" if words & COMMENT_WORDS else "wrap" if words else "form" if form else ""
    return role, ".".join([tag, *found.get("class", "").split()])


def read_blocks(page: str | None) -> tuple[bool, list[tuple[str, str]], list[tuple[str, str]]]:
    """Whether a page marks its article, the blocks (path, content) that may be its text, and the unmarked others.

    A comment section may itself hold articles, so whatever lies in a part
    that isn't the article stays out. Elements that only bear the name of such
    a part may be wrapped around the whole page: the article, or without one
    the text, that lies in the fewest of them counts. Text outside all wrappers of
    an article stays with it. A missing end tag is implied by that of an outer
    element; an article that is never closed ends with the page.
    """
    page = page or ""
    stack: list[tuple[str, str, int, str]] = []  # (tag, state, wrappers around it, name)
    state, wraps, at = "", 0, 0
    # (path, path of the element that holds the piece, state, wrappers, text)
    blocks: list[tuple[str, str, str, int, list[str]]] = [("", "", "", 0, [])]

    def text(value: str) -> None:
        if blocks[-1][2:4] != (state, wraps):
            blocks.append((*blocks[-1][:2], state, wraps, []))
        blocks[-1][4].append(html.unescape(value))

    while tag_found := _TAG.search(page, at):
        if tag_found.start() > at and state != "aside":
            text(page[at:tag_found.start()])
        at = tag_found.end()
        closing, tag, attributes = tag_found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
                state, wraps = stack[-1][1:3] if stack else ("", 0)
        elif tag not in VOID and not (attributes.endswith("/") and tag in ("svg", "path")):
            role, name = _role(tag, attributes)
            if role in ("form", "wrap") and state == "main":
                role = "aside"
            state = "aside" if "aside" in (state, role) else "main" if "main" in (state, role) else ""
            wraps += role == "wrap" and state == ""
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                state, wraps = stack[-1][1:3] if stack else ("", 0)
            else:
                if tag in ("p", "li") and stack and stack[-1][0] == tag:
                    stack.pop()
                stack.append((tag, state, wraps, name))
        if tag not in INLINE:
            path = [x for x in stack if x[0] not in INLINE]
            holder = max((i for i, x in enumerate(path, 1) if x[0] not in PIECES), default=0)
            names = [x[3] for x in path]
            blocks.append((">".join(names), ">".join(names[:holder]), state, wraps, []))
    if at < len(page) and state != "aside":
        text(page[at:])
    found = [(*block, content) for *block, parts in blocks if (content := " ".join("".join(parts).split()))]
    marked = min((wraps for _, _, state, wraps, _ in found if state == "main"), default=None)
    fewest = min((wraps for _, _, _, wraps, _ in found), default=0)
    own: list[tuple[str, str]] = []
    others: list[tuple[str, str]] = []
    for path, holder, state, wraps, content in found:
        if wraps == fewest if marked is None else wraps == marked if state == "main" else wraps < marked:
            own.append((holder if state == "main" else path, content))
        elif state == "":
            others.append((path, content))
    return marked is not None, own, others


def _read(pages: DataFrame) -> DataFrame:
    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def nested(lists: list[list[tuple[str, str]]]) -> pa.Array:
            ends = pa.array(accumulate(map(len, lists), initial=0), pa.int32())
            columns = [pa.array([block[i] for blocks in lists for block in blocks], pa.string()) for i in (0, 1)]
            return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["path", "content"]))

        for batch in batches:
            marked, own, others = zip(*(read_blocks(page.as_py()) for page in batch.columns[2])) if len(batch) else ((), (), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(marked, pa.bool_()), nested(own), nested(others)],
                                             ["page_id", "url", "marked", "own", "others"])

    rows = pages.selectExpr("cast(page_id as bigint) page_id", "cast(url as string) url", "cast(html as string) html")
    blocks = "array<struct<path: string, content: string>>"
    return rows.mapInArrow(scan, f"page_id bigint, url string, marked boolean, own {blocks}, others {blocks}")


def node_importance(blocks: DataFrame) -> DataFrame:
    """(site, path, importance) from the blocks (site, page, path, content) of distinct pages."""
    node = ["site", "path"]
    pages = blocks.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    # Sums over n, the pages that share a text or a layout; the number of pages is applied to each node's sums.
    content = blocks.groupBy(*node, "content").agg(F.count_distinct("page").alias("n")).groupBy(node).agg(
        F.avg(F.log("n")).alias("spread"))
    layout = blocks.groupBy(*node, "page").agg(F.count("*").alias("shape")).groupBy(*node, "shape").agg(
        F.count("*").alias("n")).groupBy(node).agg(F.sum("n").alias("found"), F.sum(F.col("n") * F.log("n")).alias("alike"))
    base = F.when(F.col("pages") >= MIN_PAGES, F.log("pages"))  # null where there is too little to compare
    presentation = (F.col("found") - F.col("alike") / base) / F.col("pages")
    mixed = (1 - CONTENT_WEIGHT) * presentation + CONTENT_WEIGHT * (1 - F.col("spread") / base)
    return content.join(layout, node).join(pages, "site").select(*node, F.coalesce(mixed, F.lit(1.0)).alias("importance"))


def extract_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """page_id, url and main text of every row of (page_id, url, html).

    White space, character references included, becomes one space within and
    between blocks. Null and empty pages, and pages without any article, have
    an empty text; repeated rows are returned each; pages without a url form
    one site; other columns are ignored.
    """
    read = stored(_read(pages).withColumn("row", F.monotonically_increasing_id()), "page-blocks")
    site = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    nodes = stored(read.select(
        "row", site.alias("site"), F.xxhash64("own").alias("page"), F.size("own").alias("n_own"),
        F.posexplode(F.concat("own", "others")).alias("at", "block")).select(
        "row", "site", "page", (F.col("at") < F.col("n_own")).alias("is_own"), "at", F.xxhash64("block.path").alias("path"),
        F.xxhash64("block.content").alias("content")), "page-nodes")
    first = nodes.groupBy("site", "page").agg(F.min("row").alias("row")).select("row")
    importance = node_importance(stored(nodes.join(first, "row", "left_semi"), "distinct-pages"))
    low = stored(importance.where(F.col("importance") < min_importance).select("site", "path"), "unimportant-nodes")
    removed = stored(nodes.where("is_own").join(low, ["site", "path"], "left_semi").groupBy("row").agg(
        F.collect_list("at").alias("removed")), "removed-blocks")
    every = F.sequence(F.lit(0), F.size("own") - 1)
    some = F.transform(F.array_except(every, "removed"), lambda i: F.get(F.col("own.content"), i))
    whole = F.col("removed").isNull() | (F.col("marked") & (F.size("removed") == F.size("own")))
    return read.join(removed, "row", "left").select(
        "page_id", "url", F.array_join(F.when(whole, F.col("own.content")).otherwise(some), " ").alias("text"))
