"""Main text of web pages by wrappers that are inferred per host.

A page is read as a stream of blocks: an element path and a text.  The streams of one host's pages
are aligned one after the other into a wrapper, a union-free regular expression.  A run that
follows itself becomes a repeated group, blocks that only some pages have become optional, and
where texts differ a text slot takes their place.  What stays constant is the host's template.

The main text of a page is its article.  A page without one is read by what lies in no menu, header,
footer or the like and isn't template.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from .tables import hinted, kept

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[/!?a-z][^>]*>|[^<]+|<", re.S | re.I)
#: Elements that run inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end where the next of the same name starts.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements that hold no main text.
ASIDE = frozenset("nav footer aside button menu dialog head".split())
#: Class, id and role names of such elements that may hold articles of their own.
LIST_NAMES = frozenset("comment comments reply replies related related-posts".split())
#: Further class, id and role names without main text, unless the page's article lies inside.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies cookie-banner cookie-notice footer "
    "main-nav menu modal nav navbar navigation newsletter notice notices popup promo share share-buttons sharing sidebar "
    "site-footer site-nav social sponsor sponsored subscribe toolbar widget".split())
#: Elements whose names say nothing about the text inside.
WHOLE = frozenset("html body main article".split())
#: Pages of different main text that must agree before a text outside the article counts as template.
TEMPLATE_PAGES = 5
#: Longest run of blocks that is recognised as repeated.
LONGEST_GROUP = 6


def _step(name: str, attributes: str) -> str:
    """Path step of an element: its name, with ``!`` if it holds no main text, or ``?`` if it only may around an article."""
    if name in ASIDE:
        return f"{name}!"
    if name in WHOLE:
        return name
    names = {w for m in NAMED.findall(attributes) for w in m.lower().strip("\"'").split()} if "=" in attributes else frozenset()
    if not LIST_NAMES.isdisjoint(names):
        return f"{name}!"
    return f"{name}?" if name == "form" or not ASIDE_NAMES.isdisjoint(names) else name


def blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """Element path and text of every block of a page, in page order.

    Character references are decoded and white space is one blank.  Scripts, styles, titles and
    comments in the markup are skipped; missing end tags are tolerated.
    """
    stack, path, text = [], "", []

    def ended() -> Iterator[tuple[str, str]]:
        whole = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if whole:
            yield path, whole

    for token in TOKEN.finditer(page or ""):
        name = token[3]
        if name is None:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
            continue
        name = name.lower()
        if name in INLINE:
            if name in ("br", "img"):
                text.append(" ")
            continue
        yield from ended()
        if token[2]:
            names = [n for n, _ in stack]
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name) :]
        elif name not in EMPTY:
            if name in SIBLINGS and stack and stack[-1][0] == name:
                stack.pop()
            stack.append((name, _step(name, token[4])))
        path = "/".join(step for _, step in stack)
    yield from ended()


ARTICLE = re.compile(r"(?:^|/)(?:article|main)(?=/|$)")


def main_text(found: list[tuple[str, str]], template: frozenset[str] = frozenset()) -> str:
    """Main text of a page from its blocks; ``template`` are paths to leave out if it has no article.

    An article inside a form or an element named like an aside counts if it is longer than the text
    outside, and so does a form that holds most of a page without an article.
    """
    inside, around, outside, with_form = [], [], [], []
    for path, text in found:
        if "!" in path:
            continue
        article = ARTICLE.search(path)
        if article:
            if "?" not in path[article.end() :]:
                (around if "?" in path else inside).append(text)
        elif "header" not in path.split("/") and path not in template:
            if "?" not in path:
                outside.append(text)
            if "?" not in path.replace("form?", "form"):
                with_form.append(text)
    if not inside:
        length = sum(map(len, outside))
        if sum(map(len, around)) > length:
            inside = around
        else:
            inside = with_form if sum(map(len, with_form)) > 2 * length else outside
    return "\n".join(inside)


#: One element of a wrapper: path, constant text or None for a slot, optional, repeated, and hashes of
#: the main texts of its pages, :data:`TEMPLATE_PAGES` at most.  Copies of a page count once.
Part = tuple[str, "str | None", bool, bool, tuple[int, ...]]


def _page(found: list[tuple[str, str]]) -> tuple[int, ...]:
    return (int.from_bytes(hashlib.blake2b(main_text(found).encode(), digest_size=8).digest(), "big", signed=True),)


def _pages(a: tuple[int, ...], b: tuple[int, ...]) -> tuple[int, ...]:
    return a if a == b or len(a) >= TEMPLATE_PAGES else tuple(sorted({*a, *b})[:TEMPLATE_PAGES])


def _folded(parts: list[Part]) -> list[Part]:
    """Turn runs of blocks that follow themselves into repeated groups."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        for n in range(1, min(LONGEST_GROUP, len(out) // 2) + 1):
            if [p[0] for p in out[-n:]] == [p[0] for p in out[-2 * n : -n]]:
                for i in range(n):
                    a, b = out[-2 * n + i], out[-n + i]
                    out[-2 * n + i] = (a[0], a[1] if a[1] == b[1] else None, a[2] or b[2], True, _pages(a[4], b[4]))
                del out[-n:]
                break
    return out


def merged(wrapper: list[Part], other: list[Part]) -> list[Part]:
    """Align two wrappers: differing texts become slots, blocks that one side lacks become optional."""
    if not wrapper or not other:
        return wrapper or other
    paths = [[p[0] for p in side] for side in (wrapper, other)]
    same = [("equal", 0, len(wrapper), 0, len(other))] if paths[0] == paths[1] else SequenceMatcher(
        None, *paths, autojunk=False).get_opcodes()
    out: list[Part] = []
    for kind, a, b, c, d in same:
        if kind == "equal":
            out += [(x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3], _pages(x[4], y[4]))
                    for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            out += [(*x[:2], True, *x[3:]) for x in [*wrapper[a:b], *other[c:d]]]
    return out if paths[0] == paths[1] else _folded(out)


def expression(wrapper: list[Part]) -> str:
    """The wrapper as a regular expression over element paths and texts."""
    return " ".join(f"({path} {'#text' if text is None else text!r})" + "+" * repeated + "?" * optional
                    for path, text, optional, repeated, _ in wrapper)


def template_paths(wrapper: list[Part]) -> list[str]:
    """Paths whose texts are the same on all pages that have them, and on enough different ones."""
    return sorted({p[0] for p in wrapper} - {p[0] for p in wrapper if p[1] is None or len(p[4]) < TEMPLATE_PAGES})


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


_PARTS = "array<struct<path:string,text:string,optional:boolean,repeated:boolean,pages:array<long>>>"


def wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` from all pages: first per task, then over groups of tasks, then over all."""

    def inferred(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[Part]] = {}
        for frame in frames:
            for host, page in zip(frame["host"], frame["html"]):
                read = list(blocks(page))
                own = _folded([(path, text, False, False, of) for of in [_page(read)] for path, text in read])
                found[host] = merged(found.get(host, []), own)
        if found:
            yield pd.DataFrame({"host": list(found), "wrapper": list(found.values())})

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        whole: list[Part] = []
        for parts in frame["wrapper"]:
            whole = merged(whole, [(p["path"], p["text"], p["optional"], p["repeated"], tuple(p["pages"])) for p in parts])
        return pd.DataFrame({"host": frame["host"].iloc[:1], "wrapper": [whole]})

    kind = f"host string, wrapper {_PARTS}"
    partial = pages.select(_host().alias("host"), "html").mapInPandas(inferred, kind)
    partial = partial.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    return partial.groupBy("host", "part").applyInPandas(joined, kind).groupBy("host").applyInPandas(joined, kind)


def main_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every page: its blocks joined by line feeds.

    Pages are grouped by the host of ``url``; each page without one is read by itself.  Null or empty html
    gives an empty text.  Repeated rows are kept, an empty table stays empty, and a column called
    ``text`` is replaced.
    """

    @F.pandas_udf("array<string>")
    def constant(parts: pd.Series) -> pd.Series:
        return parts.map(lambda own: template_paths(
            [(p["path"], p["text"], p["optional"], p["repeated"], tuple(p["pages"])) for p in own]))

    @F.pandas_udf("string")
    def read(page: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(list(blocks(one)), frozenset(() if p is None else p)) for one, p in zip(page, paths)])

    template = kept(wrappers(pages.where(_host() != "")).select(
        F.col("host").alias("__host"), constant("wrapper").alias("__paths")), "wrappers")
    return pages.withColumn("__of", _host()).join(hinted(template), F.col("__of") == F.col("__host"), "left").select(
        *[f"`{c}`" for c in pages.columns if c.lower() != "text"], read("html", "__paths").alias("text"))
