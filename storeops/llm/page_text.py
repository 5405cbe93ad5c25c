"""The main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of tokens: container tags with their names, and texts.  Aligning the
streams of a host's pages of one layout, one after another, gives a wrapper without unions: tokens
that all pages share, optional ones that some lack, groups that repeat, and slots where
the text differs.  The container that holds nearly all their text is the article.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Iterator
from difflib import SequenceMatcher
from functools import reduce
from html import unescape
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from storeops.llm.storage import written

#: Wrappers that a task holds before it passes them on.
HELD = 2000
#: Groups in which the wrappers of a layout are merged first.
PARTS = 1024
#: Pages a layout must have before a text that all of them share counts as part of it.
FEWEST = 3
#: Share of the text outside menus and the like that the article's container must hold.
NEARLY_ALL = 0.98
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
#: Elements that are left out with all they hold, by the pattern of their end.
_SKIPPED = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I)
            for tag in "script style noscript template svg title select textarea button".split()}
#: Those that last to the end of the page if they have no end tag; of the others only the tag is left out.
_UNENDING = frozenset("script style textarea".split())
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol table dialog figure".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong"
    " sub sup time tt u var wbr".split())
_OUTSIDE = frozenset("nav header footer aside form dialog".split())
#: Words for containers that hold no article text.
_ASIDE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header login"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related replies responses share sharing"
    " sidebar social sponsored sponsor subscribe toolbar widget".split())
#: Words that may stand beside them in a name, as they only say where or what kind of container it is.
_BESIDE = frozenset(
    "area articles bar block bottom box btn button buttons container content count dialog first fixed footer form global google home icons"
    " inner items last left link links list main media mobile outer overlay page panel posts primary right row secondary section signup site"
    " slot small sticky stories text thread top unit wrap wrapper".split())
#: Containers whose names describe the page's layout, not what they hold.
_WHOLE = frozenset("html body main article".split())
#: Names of the readers' replies, which may be longer than the article.
_REPLIES = re.compile(r"(?:^|\s)(?:comments?(?:[_-]?(?:area|list|section|thread|wrapper))?|replies|responses|disqus[\w-]*)(?:$|\s)", re.I)


def names_aside(name: str) -> bool:
    """Whether a class, id or role calls its container a menu, advert or the like.

    All words of one name must say so: ``related-posts`` does, ``related-work`` does not.
    """
    for one in name.split():
        words = {w for w in re.split(r"[\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", one).lower()) if w}
        if words & _ASIDE and words <= _ASIDE | _BESIDE:
            return True
    return False


def _parts(html: str) -> Iterator[tuple[str, str, str, str]]:
    """(slash, tag, attributes, text) of each tag and text outside skipped elements."""
    at, unclosed = 0, set()
    while at < len(html):
        match = _TOKEN.match(html, at)
        at = match.end()
        tag = (match[2] or "").lower()
        if tag not in _SKIPPED:
            yield match[1], tag, match[3], match[4]
        elif not match[1] and not match[3].endswith("/") and tag not in unclosed:
            if end := _SKIPPED[tag].search(html, at):
                at = end.end()
            elif tag in _UNENDING:
                return
            else:
                unclosed.add(tag)


def tokens(html: str) -> Iterator[tuple[str, tuple[int, ...] | None, str]]:
    """(path, doubts, text) per run of text; an empty text ends a block.

    The path names the open containers.  ``doubts`` is None inside a menu, form or the like;
    otherwise it has the numbers of the open containers that only their names call so.
    """
    stack: list[tuple[str, str, tuple[int, ...] | None]] = [("", "", ())]
    for number, (closing, tag, attributes, text) in enumerate(_parts(html)):
        if text:
            yield stack[-1][1], stack[-1][2], text
        elif tag:
            if tag in _CONTAINERS:
                if closing:
                    depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                    del stack[depth or len(stack):]
                else:
                    name = " ".join(a or b or c for a, b, c in _NAME.findall(attributes)).replace("/", "|")
                    _, path, doubts = stack[-1]
                    if tag in _OUTSIDE or tag not in _WHOLE and _REPLIES.search(name):
                        doubts = None
                    elif doubts is not None and tag not in _WHOLE and names_aside(name):
                        doubts += (number,)
                    stack.append((tag, f"{path}/{tag}{'.' + name if name else ''}", doubts))
            if tag not in _INLINE:
                yield stack[-1][1], stack[-1][2], ""


def blocks(html: str) -> list[tuple[str, bool, str]]:
    """(path, outside, text) of each block, references decoded and white space made single.

    ``outside`` tells that the block is in a menu, form, advert or the like.  The name of a
    container does not count if it holds most of the page's text.
    """
    found, open_block = [], []
    for path, doubts, text in tokens(html):
        if text:
            open_block.append(text)
            place = path, doubts
        elif open_block:
            found.append((*place, " ".join(unescape("".join(open_block)).split())))
            open_block = []
    if open_block:
        found.append((*place, " ".join(unescape("".join(open_block)).split())))
    sizes: Counter[int] = Counter()
    for _, doubts, text in found:
        for doubt in doubts or ():
            sizes[doubt] += len(text)
    most = sum(len(text) for _, _, text in found) / 2
    return [(path, doubts is None or any(sizes[d] <= most for d in doubts), text) for path, doubts, text in found if text]


def layout(page: list[tuple[str, bool, str]]) -> str:
    """A digest of the containers of a page's text, down to its article; lists, tables and figures do not count."""
    paths = {re.sub(r"(/(?:article|main)\b|/(?:ul|ol|table|figure)\b).*", lambda m: m[1] if m[1] in ("/article", "/main") else "", b[0])
             for b in page if not b[1]}
    return xxhash.xxh3_128_hexdigest("\n".join(sorted(paths)))


def merge_wrappers(old: list[dict], new: list[dict]) -> list[dict]:
    """The wrapper of the pages of both; a page's own items are a wrapper too.

    Optional items of a container that came before count as its repetitions, so a wrapper
    does not grow with the number of pages.
    """
    merged = []
    match = SequenceMatcher(None, [w["path"] for w in old], [i["path"] for i in new], autojunk=False)
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            for one, other in zip(old[a:b], new[c:d]):
                merged.append(one | dict(text=one["text"] if one["text"] == other["text"] else None, optional=one["optional"] or other["optional"],
                                         repeated=one["repeated"] or other["repeated"], size=one["size"] + other["size"],
                                         pages=one["pages"] + other["pages"]))
        else:
            merged += [w | dict(optional=True) for w in old[a:b] + new[c:d]]
    wrapper, first = [], {}
    for item in merged:
        before = first.setdefault(item["path"], item)
        if item["optional"] and before is not item:
            before.update(repeated=True, text=None, size=before["size"] + item["size"], pages=before["pages"] + item["pages"])
        else:
            wrapper.append(item)
    return wrapper


def runs(page: list[tuple[str, bool, str]]) -> list[tuple[str, bool, str]]:
    """The blocks of ``page``, with neighbours in the same container joined."""
    return [(*place, " ".join(b[2] for b in part)) for place, part in groupby(page, key=lambda b: b[:2])]


def infer_wrapper(pages: list[list[tuple[str, bool, str]]]) -> list[dict]:
    """Items of the wrapper in page order: ``path``, ``text`` (a digest; None for a slot), ``optional``, ``repeated``, ``size``, ``pages``."""
    wrappers = [[dict(path=path, outside=outside, text=xxhash.xxh3_64_hexdigest(text), optional=False, repeated=False, size=len(text), pages=1)
                 for path, outside, text in runs(page)] for page in pages]
    return reduce(merge_wrappers, wrappers) if wrappers else []


def fixed_texts(wrapper: list[dict], path: str | None) -> list[str]:
    """Digests, after their paths, of the texts in the article that all pages of the layout have.

    A text that some pages lack is the authors' choice and stays.  There are no such texts where
    they would be most of the article: those pages are copies of one.
    """
    inside = [w for w in wrapper if not w["outside"] and path is not None and (w["path"] + "/").startswith(path + "/")]
    fixed = [w for w in inside if w["text"] is not None and not w["optional"] and w["pages"] >= FEWEST]
    return [f"{w['path']} {w['text']}" for w in fixed] if 2 * sum(w["size"] for w in fixed) < sum(w["size"] for w in inside) else []


def article_path(wrapper: list[dict]) -> str | None:
    """The container that holds the article: an ``article`` or ``main``, or else the lowest with nearly all text.

    A list, table or figure is part of an article and never the whole of it.
    """
    sizes: Counter[str] = Counter()
    for item in wrapper:
        if not item["outside"]:
            sizes[item["path"]] += item["size"] * (1 if item["text"] is None else 0.5)
    named = {path: n for path, n in sizes.items() if re.search(r"/(article|main)\b", path)}
    best = max(named or sizes, key=(named or sizes).get, default=None)
    if named:
        return re.match(r".*?/(?:article|main)\b[^/]*", best)[0]
    while best and (re.search(r"/(?:ul|ol|table|figure)\b[^/]*$", best) or sum(
            n for path, n in sizes.items() if (path + "/").startswith(best + "/")) < NEARLY_ALL * sizes.total()):
        best = best.rpartition("/")[0]
    return best


def main_text(page: list[tuple[str, bool, str]], path: str | None, fixed: Collection[str] = ()) -> str:
    """The text of the blocks in the article, less the ``fixed`` ones; of the page's own article if it has no ``path``."""
    page = runs([b for b in page if not b[1]])
    inside = [b for b in page if path is not None and (b[0] + "/").startswith(path + "/")]
    if not inside and page:
        own = article_path(infer_wrapper([page]))
        inside = [b for b in page if (b[0] + "/").startswith(own + "/")]
    own = [b for b in inside if f"{b[0]} {xxhash.xxh3_64_hexdigest(b[2])}" not in fixed] if len(fixed) else inside
    return " ".join(b[2] for b in own or inside)


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wrappers of the pages of one task, by host and layout."""
    found: dict[tuple[str, str], list[dict]] = {}
    frame = lambda: pd.DataFrame([(*key, json.dumps(w)) for key, w in found.items()], columns=["_host", "_layout", "wrapper"])
    for rows in batches:
        for host, kind, paths, texts in zip(rows["host"], rows["layout"], rows["paths"], rows["texts"]):
            items = infer_wrapper([[(p, False, t) for p, t in zip(paths, texts)]])
            found[host, kind] = merge_wrappers(found[host, kind], items) if (host, kind) in found else items
        if len(found) > HELD:
            yield frame()
            found.clear()
    yield frame()


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper = reduce(merge_wrappers, map(json.loads, sorted(rows["wrapper"])))
    return rows.head(1)[["_host", "_layout"]].assign(wrapper=json.dumps(wrapper))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each page; the text is empty if there is none.

    Each layout of a host has a wrapper of its own, inferred from all its pages: within each
    task first, then from those wrappers in two steps.  Pages without a usable address count
    as one host.
    """
    @F.pandas_udf("layout string, paths array<string>, texts array<string>")
    def parse(html: pd.Series) -> pd.DataFrame:
        found = [[b for b in blocks(h or "") if not b[1]] for h in html]
        return pd.DataFrame({"layout": [layout(p) for p in found], "paths": [[b[0] for b in p] for p in found],
                             "texts": [[b[2] for b in p] for p in found]})

    host = F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")).alias("host")
    parsed = written(pages.select("page_id", "url", host, parse("html").alias("page")), "parsed-pages")
    schema = "_host string, _layout string, wrapper string"
    wrappers = parsed.select("host", "page.*").mapInPandas(_learn, schema)
    wrappers = wrappers.groupBy("_host", "_layout", F.pmod(F.xxhash64("wrapper"), F.lit(PARTS))).applyInPandas(
        lambda key, rows: _merge(rows), schema).groupBy("_host", "_layout").applyInPandas(_merge, schema)

    @F.pandas_udf("path string, fixed array<string>")
    def article(wrapper: pd.Series) -> pd.DataFrame:
        found = [(w, article_path(w)) for w in map(json.loads, wrapper)]
        return pd.DataFrame({"path": [p for _, p in found], "fixed": [fixed_texts(w, p) for w, p in found]})

    @F.pandas_udf("string")
    def text(paths: pd.Series, texts: pd.Series, path: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text([(p, False, t) for p, t in zip(*page)], at, () if known is None else known)
                          for *page, at, known in zip(paths, texts, path, fixed)], dtype=object)

    known = written(wrappers.select("_host", "_layout", article("wrapper").alias("_article")), "wrappers")
    return parsed.join(known, (F.col("host") == F.col("_host")) & (F.col("page.layout") == F.col("_layout")), "left").select(
        "page_id", "url", text("page.paths", "page.texts", "_article.path", "_article.fixed").alias("text"))
