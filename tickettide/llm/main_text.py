"""Main text of web pages by the distribution of text over lines.

Markup is stripped to one line per block element. The core of the article is where sliding windows
of lines hold much text: it begins where their sums surge and ends where they dive. Link text has
no weight. The article is the whole element around its core, short lines included.

Menus, forms, adverts, comments and the like, told by their elements or class names, never become
lines. A class name only tells of a part if all of it does (``comments-area``, but not
``comment-status-open``), and never if most of the page's text is inside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickettide.session import ship_package

WINDOW_LINES = 3
#: Characters in a window from which it counts as text.
SURGE = 80
#: Other cores count too if they have at least this share of the text of the largest.
LEAST_SHARE = 0.25

#: Elements whose content is never text of the article.
HIDDEN = "head script style noscript template iframe object svg math canvas audio video select textarea button"
#: Elements that surround the article, unless they stand inside it (headers and footers of sections).
AROUND = "nav aside form footer menu dialog"
BLOCKS = ("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
          "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot "
          "thead tr ul")
#: Words in class, id or role names of parts that are not the article. A name may hold several.
PARTS = ("ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments comentarios "
         "consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
         "notice notices popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe "
         "toolbar widget")
#: Words that say no more than where or how such a part stands on the page.
PLACES = ("area bar block body bottom box buttons col column container content div element form global group icons inner "
          "item items left links list main media outer page panel posts primary right row secondary section site slot "
          "thread top unit wrap wrapper")
COMMENTS = "comment comments comentarios"
#: Elements that can hold a whole article.
CONTAINERS = "article main section div td"
#: Elements that are the article or title its parts, whatever their names.
OWN = "article main h1 h2 h3 h4 h5 h6"

hidden, around, blocks, parts, places, remarks, own, containers = (
    frozenset(x.split()) for x in (HIDDEN, AROUND, BLOCKS, PARTS, PLACES, COMMENTS, OWN, CONTAINERS))
#: Inside an article, a header holds its title.
inside = parts - {"header"}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|<(?!(?:svg|math)\b[^>]*/>)(script|style|noscript|template|textarea|iframe|svg|math|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.S | re.I)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def is_part(attributes: str, kinds: frozenset[str] = parts) -> bool:
    """Whether a whole class, id or role name tells of a menu, advert, comment section or the like."""
    for found in NAMED.findall(attributes):
        for name in "".join(found).split():
            told = set(re.findall(r"[^\W\d_]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
            if told & kinds and told <= kinds | places:
                return True
    return False


def wrappers(html: str) -> set[int]:
    """Where elements begin that hold most of the page's text, or of its articles' text if it has any."""
    opened: dict[str, list[tuple[int, int, int]]] = {}
    closed: list[tuple[int, int, int]] = []
    at = total = marked = article = 0
    for tag in MARKUP.finditer(html):
        size = len(html[at:tag.start()].strip())
        total, marked, at = total + size, marked + size * (article > 0), tag.end()
        name = (tag[3] or "").lower()
        if name in ("article", "main"):
            article = max(0, article - 1) if tag[2] else article + 1
        if tag[2] and opened.get(name):
            start, *before = opened[name].pop()
            closed.append((start, total - before[0], marked - before[1]))
        elif name and not tag[2] and name not in VOID:
            opened.setdefault(name, []).append((tag.start(), total, marked))
    size = len(html[at:].strip())
    total, marked = total + size, marked + size * (article > 0)
    closed += [(start, total - a, marked - b) for some in opened.values() for start, a, b in some]
    return {start for start, a, b in closed if (2 * b > marked if marked else 2 * a > total)}


#: The containers around a line from the outermost on, each with a number of its own and its name.
Path = tuple[tuple[int, str], ...]


def lines_of(html: str) -> Iterator[tuple[str, int, Path]]:
    """Text, weight and place of each block element outside menus, forms and other such parts."""
    text: list[str] = []
    linked = depth = article = 0
    in_link, skipped, begun = False, "", False
    large: set[int] | None = None
    path: Path = ()

    def line() -> tuple[str, int, Path]:
        found = " ".join(unescape("".join(text)).split())
        return found, max(len(found) - linked, 0), path

    at = 0
    for tag in MARKUP.finditer(html):
        if not skipped and tag.start() > at:
            text.append(html[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name, closing, attributes = (tag[3] or "").lower(), tag[2] == "/", tag[4] or ""
        if not name:
            continue
        if skipped:
            if name in ("article", "main") and not closing and skipped not in ("article", "main") and not (
                    begun and is_part(attributes, remarks)):
                skipped = ""  # the part before the article was never closed
            elif name == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
                continue
            else:
                continue
        if name == "br":
            text.append("\n")
        elif name in ("td", "th"):
            text.append(" ")
        elif name == "a":
            in_link = not closing
        if name in blocks:
            yield line()
            text, linked = [], 0
        if closing or name in VOID or attributes.endswith("/") or name in ("html", "body"):
            skip = False
        elif name in own:  # each comment may be an article, too, but never the first
            skip = name == "article" and begun and is_part(attributes, remarks)
        else:
            skip = name in hidden or name in around or name == "header" and not article
            if not skip and is_part(attributes, inside if article else parts):
                large = wrappers(html) if large is None else large
                skip = tag.start() not in large
        if not skip and name in containers:
            if not closing:
                path = (*path, (tag.start(), name))
            elif any(x[1] == name for x in path):
                path = path[:max(i for i, x in enumerate(path) if x[1] == name)]
        if skip:
            skipped, depth = name, 1
        elif name in ("article", "main"):
            article = max(0, article - 1) if closing else article + 1
            begun = begun or name == "article"
    if not skipped:
        text.append(html[at:])
        yield line()


def cores(weight: np.ndarray) -> list[np.ndarray]:
    """Runs of lines from a surge of text to the next dive, without light lines at their ends."""
    sums = np.convolve(weight, np.ones(WINDOW_LINES, int))[WINDOW_LINES - 1:]
    full = np.convolve(sums >= min(SURGE, sums.max()), np.ones(WINDOW_LINES, int))[:len(weight)] > 0
    runs = np.split(np.arange(len(weight)), np.flatnonzero(np.diff(full)) + 1)
    heavy = weight * WINDOW_LINES >= min(SURGE, sums.max())
    dense = [run[heavy[run]] for run in runs if full[run[0]]]
    found = [np.arange(run[0], run[-1] + 1) for run in dense if len(run)]
    sizes = [weight[run].sum() for run in found]
    return [run for run, size in zip(found, sizes, strict=True) if size >= LEAST_SHARE * max(sizes)]


def element_around(core: np.ndarray, paths: list[Path]) -> Path:
    """The element that holds a core, with what belongs to it, such as a title above the text.

    An enclosing article is taken whole. Other elements count if they add few lines.
    """
    first, last = paths[core[0]], [paths[i] for i in core]
    shared = 0
    while shared < len(first) and all(x[:shared + 1] == first[:shared + 1] for x in last):
        shared += 1
    articles = [i for i, x in enumerate(first[:shared], 1) if x[1] == "article"]
    if articles:
        return first[:articles[-1]]
    held = sum(x[:shared] == first[:shared] for x in paths)
    while shared > 1 and sum(x[:shared - 1] == first[:shared - 1] for x in paths) <= held + WINDOW_LINES:
        shared -= 1
    return first[:shared]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, with an empty line between them."""
    lines = [x for x in lines_of(html or "") if x[0]]
    if not lines:
        return ""
    texts, weight, paths = zip(*lines, strict=True)
    kept: set[int] = set()
    for core in cores(np.array(weight)) or [np.arange(len(lines))]:
        around_it = element_around(core, paths)
        kept.update(core.tolist())
        # The page as a whole is no article: of its lines, those in no other element belong to the core.
        kept.update(i for i, path in enumerate(paths) if (path[:len(around_it)] == around_it if around_it else not path))
    return "\n\n".join(texts[i] for i in sorted(kept))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; repeated rows stay.

    A page without text, or a null one, has an empty text.
    """
    ship_package(pages.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [main_text(x.as_py()) for x in some.column("html")]
                yield pa.RecordBatch.from_arrays(
                    [some.column("page_id"), some.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(x) for x in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        task, f"page_id {page_id}, url string, text string, n_chars bigint")
