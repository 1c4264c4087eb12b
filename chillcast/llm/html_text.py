"""Main text of web pages, by what the pages of a host have in common.

Pages of one host fill the same template. Tags and texts that occur equally
often on each page of a group (equal occurrence vectors) form an equivalence
class. The classes found once a page and always in the same order are the
frame of the template; classes that stay between two of its parts are nested
there. What lies between the parts are the slots that each page fills.

A slot belongs to the article unless it lies in an element for menus, notices,
adverts and the like. If some slot lies in an article element, only such slots
count. Outside articles, texts of the frame itself are the template's, not the
page's. Within the kept slots nothing is dropped.

Hosts of any size are handled: pages are sorted by host, and each task works
through them in groups of at most ``group_pages``.

Defined results: a page without text (also null or empty html) gives an empty
text; pages with no usable URL form a host of their own; repeated pages give
equal texts; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chillcast.llm.tables import table
from chillcast.llm.url_rules import host_of

#: Comments, elements without text of their own, tags, text. A tag that another one interrupts is
#: text, and no part is tried twice, so the time is in proportion to the page.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?:script|style|noscript|template|textarea|svg|iframe)\b"
                   r".*?(?:</(?:script|style|noscript|template|textarea|svg|iframe)\s*>|\Z)"
                   r"|<[!?][^<>]*+>|</?[a-zA-Z](?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^<]++|<",
                   re.S | re.I)
NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9:-]*)")
LABEL = re.compile(r"\s(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
                   re.I)
HIDDEN = re.compile(r"\shidden(?=[\s>=])|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold no article text.
ASIDE = frozenset("nav footer aside form head menu dialog button select title".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose ids are made from headings, to link to a place in the text.
LINKED = frozenset("h1 h2 h3 h4 h5 h6 section p a span li dt dd".split())
#: Words in an element's class, id or role that say it holds no article text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted promotion recommended related replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget widgets".split())
#: Words that may stand beside those without changing what they say.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content form global group icons "
    "inner item items left link links list main message outer page panel posts primary region right "
    "secondary section site stories top wrap wrapper".split())


def _named_aside(name: str, tag: str) -> bool:
    """Whether a class, id or role as a whole says that the element isn't the article's."""
    if name in ("body", "html", "article", "main") or len(tag) < len(name) + 4:
        return False
    for kind, *values in LABEL.findall(tag):
        kind, value = kind.lower(), "".join(values)
        if kind == "id" and name in LINKED:
            continue
        for label in [value] if kind == "aria-label" else value.split():
            words = {w.lower() for w in WORDS.findall(label)}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | LAYOUT_WORDS:
                return True
    return False


def _aside(name: str, tag: str, in_article: bool) -> bool:
    """Whether an element is hidden, or of a kind that holds something other than the article."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    return name not in ("body", "html", "article", "main") and HIDDEN.search(tag) is not None


def parse(html: str) -> list[tuple[str, str, bool, bool]]:
    """The page as (kind, token, in the article, aside) in page order.

    Kinds: ``tag``, ``text`` (references decoded) and ``break`` for tags that end a block.
    An element that is never closed ends with the one around it; an article
    always begins outside menus and notices. An element that holds most of the
    page's text isn't left out for its name.
    """
    held, total = _walk(html, None)[1:]
    spared = {at for at, size in held.items() if 2 * size > total}
    return _walk(html, spared)[0]


def _walk(html: str, spared: set[int] | None
          ) -> tuple[list[tuple[str, str, bool, bool]], dict[int, int], int]:
    """The page's parts, the text held by elements whose name says aside, and all text outside others.

    Elements are known by their places. Those in ``spared`` aren't left out for their names; with
    None, no element is.
    """
    out: list[tuple[str, str, bool, bool]] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]
    inside: Counter[str] = Counter()
    # open elements with such a name: depth, place, text before them
    named: list[tuple[int, int, int]] = []
    held: dict[int, int] = {}
    total = 0

    def close(depth: int) -> None:
        while named and named[-1][0] >= depth:
            _, at, before = named.pop()
            held[at] = total - before
        for name, _, _ in stack[depth:]:
            inside[name] -= 1
        del stack[depth:]

    for m in TOKEN.finditer(html):
        token = m[0]
        if token[0] != "<" or len(token) == 1:
            text = unescape(token)
            out.append(("text", text, stack[-1][1], stack[-1][2]))
            if not stack[-1][2]:
                total += len(text.strip())
            continue
        found = NAME.match(token)
        if not found:
            continue
        name = found[1].lower()
        if name in ("script", "style", "noscript", "template", "textarea", "svg", "iframe"):
            continue
        kind = "break" if name in BLOCKS else "tag"
        _, article, aside = stack[-1]
        if token[1] == "/":
            out.append((kind, f"</{name}>", article, aside))
            if inside[name]:
                close(next(at for at in range(len(stack) - 1, 0, -1) if stack[at][0] == name))
            continue
        label = False
        if name in ("article", "main") and not article:
            article, aside = True, any(s[2] for s in stack if s[1])
        elif name == "body":
            article, aside = False, False
        elif not aside:
            aside = _aside(name, token, article)
            if not aside and (spared is None or m.start() not in spared):
                label = _named_aside(name, token)
                aside = label and spared is not None
        out.append((kind, token, article, aside))
        if name not in VOID and not token.endswith("/>"):
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack[-1][0] == name:
                close(len(stack) - 1)
            if label:
                named.append((len(stack), m.start(), total))
            stack.append((name, article, aside))
            inside[name] += 1
    close(1)
    return out, held, total


def frame(pages: list[list[str]]) -> set[str]:
    """Tokens of the class that occurs once on each page, where their order agrees.

    Tokens are grouped by their occurrence vectors. Of the class of ones,
    those are kept that stand in the same order everywhere; of other classes
    that occur on all pages, those that stay within one slot of that order.
    """
    vectors: dict[str, list[int]] = {}
    for i, page in enumerate(pages):
        for token, n in Counter(page).items():
            vectors.setdefault(token, [0] * len(pages))[i] = n
    classes: dict[tuple[int, ...], set[str]] = {}
    for token, vector in vectors.items():
        if min(vector):
            classes.setdefault(tuple(vector), set()).add(token)
    once = classes.pop((1,) * len(pages), set())
    orders = [[t for t in page if t in once] for page in pages]
    ranks = [{t: k for k, t in enumerate(order)} for order in orders]
    kept, last = set(), [-1] * len(pages)
    for token in orders[0]:
        at = [r[token] for r in ranks]
        if all(a > b for a, b in zip(at, last)):
            kept.add(token)
            last = at
    slots: dict[str, set[int]] = {}
    for page in pages:
        slot = 0
        for token in page:
            if token in kept:
                slot += 1
            else:
                slots.setdefault(token, set()).add(slot)
    for tokens in classes.values():
        if len(set.union(*(slots[t] for t in tokens))) == 1:
            kept |= tokens
    return kept


def main_texts(pages: list[str], min_pages: int = 3) -> list[str]:
    """The article text of each page of one group."""
    parsed = [parse(html) for html in pages]
    template: set[str] = set()
    if len(parsed) >= min_pages:
        template = frame([[t.strip() for _, t, _, aside in page if not aside and t.strip()]
                          for page in parsed])
    texts = []
    for page in parsed:
        wanted = any(article and not aside and kind == "text" and token.strip()
                     for kind, token, article, aside in page)
        texts.append(_join(page, wanted, template) or _join(page, wanted, set()))
    return texts


def _join(page: list[tuple[str, str, bool, bool]], wanted: bool, template: set[str]) -> str:
    """The page's slots as text, one line a block."""
    blocks, block = [], []
    for kind, token, article, aside in page:
        if kind == "break":
            blocks.append("".join(block))
            block = []
        elif kind == "tag":
            if token[:3].lower() == "<br":
                block.append(" ")
        elif not aside and article >= wanted and (article or token.strip() not in template):
            block.append(token)
    blocks.append("".join(block))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html", group_pages: int = 64, group_chars: int = 8_000_000
                 ) -> DataFrame:
    """Id, URL, ``text`` and ``n_chars`` of every page."""
    kept = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (id_col, url_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        host, chars, types = None, 0, None

        def out() -> pa.RecordBatch:
            texts = main_texts([html for _, _, html in group])
            ids, urls = zip(*((i, u) for i, u, _ in group))
            group.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, type=types[0]), pa.array(urls, type=types[1]), pa.array(texts),
                 pa.array([len(t) for t in texts], type=pa.int64())],
                names=[id_col, url_col, "text", "n_chars"])

        for batch in batches:
            types = batch.schema.types[1:3]
            for at, page, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                if group and (at != host or len(group) >= group_pages or chars >= group_chars):
                    yield out()
                    chars = 0
                host = at
                group.append((page, url, html or ""))
                chars += len(html or "")
        if group:
            yield out()

    sorted_pages = pages.select(host_of(F.col(url_col)).alias("_host"), F.col(id_col),
                                F.col(url_col), F.col(html_col)
                                ).repartitionByRange("_host", id_col).sortWithinPartitions(
                                    "_host", id_col)
    return sorted_pages.mapInArrow(extract, ", ".join(kept) + ", text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(table(spark, root, "pages"))
