"""Main text of web pages: tags and texts that occur alike on the pages of a host
are its templates, and the text is taken from the slots between them."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Set
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import ready_workers
from mailplan.session import cut_lineage

MIN_PAGES = 10
MIN_SHARE = 0.1
MAX_BROADCAST_TOKENS = 2_000_000
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN = re.compile(r"(?<![^\s])hidden(?![^\s=])", re.IGNORECASE)
_UNSEEN = re.compile(r"display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

# Elements that start a new block of text.
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre search section summary table tbody td "
    "tfoot th thead tr ul").split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold an article's text only if they hold all of a marked article.
ASIDE = frozenset("nav header footer aside menu dialog button search head".split())
# Words in class, id and role names that speak for something else than the article.
ASIDE_NAMES = frozenset((
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget").split())


@lru_cache(maxsize=1 << 14)
def _label(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role names."""
    names = " ".join(x for found in _NAMES.findall(attributes) for x in found if x)
    words = set(re.findall(r"[a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))
    hidden = _HIDDEN.search(names) or _HIDDEN.search(_QUOTED.sub('""', attributes)) or _UNSEEN.search(attributes)
    return ".".join([tag, *sorted(words - {"hidden"})]) + (".hidden" if hidden else "")


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """(path, text) of each block of text, and (path, "") of each element that
    starts one, in page order.

    The path names the open elements with their classes.  Character references
    are decoded, white space becomes one space, and unclosed paragraphs and
    list items end where the next one begins."""
    open_tags: list[tuple[str, str]] = []  # with the path to each
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[str, str]]:
        line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if line:
            yield open_tags[-1][1] if open_tags else "", line

    for m in _MARKUP.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag in BLOCKS:
            yield from flush()
        if m[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None and (tag in BLOCKS or not any(t in BLOCKS for t, _ in open_tags[depth + 1:])):
                del open_tags[depth:]
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in BLOCKS:  # inline elements and paragraphs left open end here
                while open_tags and (open_tags[-1][0] not in BLOCKS or open_tags[-1][0] == "p"
                                     or open_tags[-1][0] == tag and tag in ("li", "dt", "dd", "td", "th", "tr", "option")):
                    open_tags.pop()
            label = _label(tag, m[4]) if m[4] else tag
            open_tags.append((tag, f"{open_tags[-1][1]}/{label}" if open_tags else label))
            if tag in BLOCKS:
                yield open_tags[-1][1], ""
    text.append(page[at:])
    yield from flush()


def token_key(path: str, text: str) -> int:
    """A 64-bit hash of a token."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=1 << 14)
def _elements(path: str) -> tuple[tuple[str, ...], tuple[str, ...], str]:
    """The paths to the open elements that are side matter by their tag, to those
    that may be by their names, and to the outermost marked article or main part."""
    by_tag, by_name, article, at = [], [], "", ""
    for label in path.split("/"):
        tag, *names = label.split(".")
        at = f"{at}/{label}" if at else label
        named = "hidden" in names or not ASIDE_NAMES.isdisjoint(names)
        if tag in ASIDE and not (tag == "header" and "/article" in f"/{path.split('/header')[0]}"):
            by_tag.append(at)
        elif tag == "form" or named and tag not in ("html", "body", "article", "main"):
            by_name.append(at)
        if tag in ("article", "main") and not named and not article:
            article = at
    return tuple(by_tag), tuple(by_name), article


def side_paths(blocks: list[tuple[str, str]]) -> set[str]:
    """The paths of a page's blocks that lead into a menu, header, footer, advert,
    form, comment or the like.

    No element that holds the page's marked article (of several, that with the most
    text) is one of these.  Names alone make none of an element with most of the page's
    text; they do if the page's only main heading stands with other text in an article elsewhere."""
    chars: Counter[str] = Counter()
    for path, text in blocks:
        chars[path] += len(text)
    if not any(by_tag or by_name for by_tag, by_name, _ in map(_elements, chars)):
        return set()
    articles: Counter[str] = Counter()
    for path, n in chars.items():
        if article := _elements(path)[2]:
            articles[article] += n
    main = max(articles, key=articles.__getitem__) + "/" if articles else ""
    out = {path for path in chars if any(not main.startswith(x + "/") for x in _elements(path)[0])}
    heads = [path for path, _ in blocks if "/h1" in path]
    headed = _elements(heads[0])[2] + "/" if len(heads) == 1 else "/"
    if headed != "/" and any(path not in heads and f"{path}/".startswith(headed) for path in chars):
        out |= {path for path in chars if any(not f"{x}/".startswith(headed) and not headed.startswith(f"{x}/") for x in _elements(path)[1])}
    held: Counter[str] = Counter()
    for path in chars.keys() - out:
        for x in _elements(path)[1]:
            held[x] += chars[path]
    most = sum(chars[path] for path in chars.keys() - out) / 2
    return out | {path for path in chars if any(held[x] <= most and not main.startswith(x + "/") for x in _elements(path)[1])}


def article_paths(blocks: list[tuple[str, str]]) -> tuple[set[str], set[str], bool]:
    """The paths outside side matter; of these the ones in marked articles, or else in
    the main part, alone if they have most of the text; and whether that is so."""
    aside = side_paths(blocks)
    chars: Counter[str] = Counter()
    for path, text in blocks:
        if path not in aside:
            chars[path] += len(text)
    for mark in ("article", "main"):
        inside = {x for x in chars if any(y.split(".")[0] == mark for y in x.split("/"))}
        if 2 * sum(chars[x] for x in inside) > chars.total():
            return set(chars), inside, True
    return set(chars), set(chars), False


class Page(NamedTuple):
    """A page's distinct tokens in order of appearance, for each the place in that
    list of the innermost element around it (-1: none), and the page as such places."""

    tokens: list[tuple[str, str]]
    around: list[int]
    at: list[int]


def read_page(source: str) -> Page:
    known: dict[tuple[str, str], int] = {}
    at = [known.setdefault(t, len(known)) for t in tokens(source)]
    around = []
    for path, text in known:
        outer = path if text else path.rpartition("/")[0]
        while outer and (outer, "") not in known:  # inline elements are no tokens
            outer = outer.rpartition("/")[0]
        around.append(known.get((outer, ""), -1))
    return Page(list(known), around, at)


def text_slots(keys: list[int], is_text: list[bool], around: list[int], at: list[int], template: Set[int]) -> Iterator[tuple[int, int]]:
    """(place among the distinct tokens, slot) of each text of a page that is not
    part of ``template``, in page order.

    A slot is named by the template's innermost element around the text and the
    template's last token before it."""
    inner: list[int] = []
    for key, text, outer in zip(keys, is_text, around):
        inner.append(key if key in template and not text else inner[outer] if 0 <= outer < len(inner) else 0)
    last = 0
    for i in at:
        if keys[i] in template:
            last = keys[i]
        elif is_text[i]:
            yield i, hash((inner[i], last))


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, page, tokens, is_text, times, sizes, lengths, around, at, chars) of each distinct page
    that has tokens.  Pages with the same article, as each page by itself shows it, are copies, and one of
    them, named by a hash of that text, stands for all.  The columns hold the distinct tokens as in
    :class:`Page`, whether each is a text, how often it stands there, its length in the
    article and at all, and the length of the article."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for host, source in zip(b["host"], b["html"]):
                page = read_page(source)
                if not page.at:
                    continue
                blocks = [page.tokens[i] for i in page.at if page.tokens[i][1]]
                _, main, _ = article_paths(blocks)
                sizes = [len(text) if path in main else 0 for path, text in page.tokens]
                times = Counter(page.at)
                out.append((host, token_key("", "\n".join(text for path, text in blocks if path in main)),
                            [token_key(*t) for t in page.tokens], [bool(t) for _, t in page.tokens],
                            [times[i] for i in range(len(page.tokens))], sizes, [len(t) for _, t in page.tokens],
                            page.around, page.at, sum(sizes[i] for i in page.at)))
            yield pd.DataFrame(out, columns=["host", "page", "tokens", "is_text", "times", "sizes", "lengths", "around", "at", "chars"])

    each = pages.select("host", "html").mapInPandas(
        read, "host string, page long, tokens array<long>, is_text array<boolean>, times array<int>, sizes array<int>, "
              "lengths array<int>, around array<int>, at array<int>, chars long")
    rest = [c for c in each.columns if c not in ("host", "page")]
    return each.groupBy("host", "page").agg(F.min(F.struct(*rest)).alias("one")).select("host", "page", "one.*")


def token_classes(found: DataFrame, least: int) -> DataFrame:
    """(host, classes): each host's classes of tokens with equal occurrence
    vectors, as (pages, tokens in page order, whether each is a text), the widest first.

    A vector is summed up as the XOR of a hash of each page and count, so pages
    are combined where they lie and a host of any size needs no memory of its own.
    Tokens of a class stand in the same pages, so the places in any one of these give their order."""
    each = found.select("host", "page", "chars", F.posexplode(F.arrays_zip("tokens", "is_text", "times", "sizes")).alias("place", "t"))
    vectors = (each.groupBy("host", F.col("t.tokens").alias("token"))
               .agg(F.bit_xor(F.xxhash64("page", "t.times")).alias("vector"), F.count(F.lit(1)).alias("pages"),
                    F.min(F.struct("page", "place")).alias("first"), F.first("t.is_text").alias("is_text"),
                    F.sum(F.col("t.sizes") * F.col("t.times")).alias("size"), F.sum("chars").alias("chars"))
               .where(F.col("pages") >= least))
    total = found.groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    member = F.struct("first", "token", "is_text")
    classes = (vectors.groupBy("host", "vector", "pages")
               .agg(F.sort_array(F.collect_list(member)).alias("members"), F.sum("size").alias("size"), F.first("chars").alias("chars"))
               .join(total, "host")
               .where((F.col("pages") >= MIN_SHARE * F.col("total")) & (F.col("size") * 2 <= F.col("chars"))
                      & ((F.size("members") > 1) | (F.col("pages") * 2 > F.col("total")))))
    return classes.groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
        "pages", F.size("members").alias("width"), F.col("members.token").alias("tokens"), F.col("members.is_text").alias("is_text"))),
        asc=False).alias("classes"))


def token_slots(at: list[int], classes: list[list[int]]) -> Iterator[tuple[int, int | None]]:
    """(token, slot) for each token of the classes on a page, whose tokens are ``at``;
    the slot is None if the token's class is not in its order there.

    The slots are those of the first class, the host's
    skeleton: each is named by the skeleton's token before it.  A token that stands
    in several slots gets one number for all of them."""
    owner = {t: c for c, members in enumerate(classes) for t in members}
    seen: dict[int, list[int]] = {}
    slots: dict[int, set[int]] = {}
    slot = 0
    for t in at:
        c = owner.get(t)
        if c is None:
            continue
        seen.setdefault(c, []).append(t)
        if c == 0:
            slot = t
        slots.setdefault(t, set()).add(slot)
    for c, order in seen.items():
        ordered = order == classes[c] * (len(order) // len(classes[c]))
        for t in classes[c]:
            if t in slots:
                yield t, hash(tuple(sorted(slots[t]))) if ordered else None


def host_templates(found: DataFrame, least: int = MIN_PAGES) -> DataFrame:
    """(host, template): the tokens of each host's template, as hashes.

    ``found`` comes from :func:`page_tokens`.  Tokens, tags as well as texts, whose
    occurrence vectors over the host's pages are equal form a class.  A class
    counts if ``least`` pages and a share of MIN_SHARE of the host's pages hold it (what
    fewer share may be chance), if it has several tokens or stands in most pages,
    if it is not most of its pages' text (then these are copies of one article),
    and if its tokens follow each other in the same order in every page.  The widest
    class is the host's skeleton.  The others are nested in its slots, and a
    token that changes its slot from page to page is not part of the template."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for host, keys, at, classes in zip(b["host"], b["tokens"], b["at"], b["classes"]):
                keys = keys.tolist()
                out += [(host, *x) for x in token_slots([keys[i] for i in at], [list(c["tokens"]) for c in classes])]
            yield pd.DataFrame({"host": [x[0] for x in out], "token": [x[1] for x in out],
                                "slot": pd.array([x[2] for x in out], "Int64")})

    places = (found.select("host", "tokens", "at").join(token_classes(found, least), "host")
              .mapInPandas(check, "host string, token long, slot long"))
    fixed = places.groupBy("host", "token").agg(F.min("slot").alias("low"), F.max("slot").alias("high"),
                                                F.count_if(F.col("slot").isNull()).alias("unordered"))
    return (fixed.where((F.col("low") == F.col("high")) & (F.col("unordered") == 0))
            .groupBy("host").agg(F.collect_list("token").alias("template")))


def host_slots(found: DataFrame, templates: DataFrame) -> DataFrame:
    """(host, slots): each slot of a host's template that holds text, and whether it is one for the article.

    It is if most of its text, over all pages of the host, lies in what each
    page by itself shows as its article."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            main, chars = Counter(), Counter()
            for host, keys, is_text, around, at, sizes, lengths, template in b.itertuples(index=False):
                for i, slot in text_slots(keys.tolist(), is_text.tolist(), around.tolist(), at.tolist(), set(template.tolist())):
                    main[host, slot] += int(sizes[i])
                    chars[host, slot] += int(lengths[i])
            yield pd.DataFrame([(*x, main[x], n) for x, n in chars.items()], columns=["host", "slot", "main", "chars"])

    pages = found.select("host", "tokens", "is_text", "around", "at", "sizes", "lengths").join(templates, "host")
    names = ["host", "tokens", "is_text", "around", "at", "sizes", "lengths", "template"]
    return (pages.select(*names).mapInPandas(weigh, "host string, slot long, main long, chars long")
            .groupBy("host", "slot").agg((F.sum("main") * 2 > F.sum("chars")).alias("article"))
            .groupBy("host").agg(F.collect_list(F.struct("slot", "article")).alias("slots")))


def page_text(source: str, template: Set[int], slots: Mapping[int, bool]) -> str:
    """The text in a page's slots for the article, without side matter inside them.

    What the page itself marks as its article stays in any case.  Where the host has no
    template, or no other page has text in a slot, the page alone decides."""
    page = read_page(source)
    blocks = [page.tokens[i] for i in page.at if page.tokens[i][1]]
    outside, main, marked = article_paths(blocks)
    if not template:
        return "\n\n".join(text for path, text in blocks if path in main)
    keys = [token_key(*t) for t in page.tokens]
    found = {i for i, slot in text_slots(keys, [bool(t) for _, t in page.tokens], page.around, page.at, template)
             if page.tokens[i][0] in outside and slots.get(slot, page.tokens[i][0] in main)}
    return "\n\n".join(page.tokens[i][1] for i in page.at if i in found or marked and page.tokens[i][1] and page.tokens[i][0] in main)


def extract_text(pages: DataFrame, least: int = MIN_PAGES) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    The text comes from the slots for the article in the template of the page's host; see
    :func:`host_templates`, :func:`host_slots` and :func:`page_text`.  Blocks are joined by an empty
    line.  A null or empty page has an empty text; pages without a url form one host; repeated
    rows each have their text."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.lower(F.coalesce(F.regexp_extract("url", r"//([^/?#]*)", 1), F.lit(""))).alias("host"))
    ready_workers()
    found = cut_lineage(page_tokens(rows))
    templates = cut_lineage(host_templates(found, least))
    known = cut_lineage(templates.join(host_slots(found, small(templates, "template")), "host"))

    @F.pandas_udf("string")
    def cut(html: pd.Series, host: pd.Series, template: pd.Series, slots: pd.Series) -> pd.Series:
        hosts: dict[str, tuple[Set[int], Mapping[int, bool]]] = {}
        out = []
        for source, name, tokens_, slots_ in zip(html, host, template, slots):
            if name not in hosts:
                hosts[name] = (frozenset(), {}) if tokens_ is None else (frozenset(tokens_.tolist()), {x["slot"]: x["article"] for x in slots_})
            out.append(page_text(source, *hosts[name]))
        return pd.Series(out, dtype=object)

    return (rows.join(small(known, "template", "slots"), "host", "left")
            .select("page_id", "url", cut("html", "host", "template", "slots").alias("text")))


def small(templates: DataFrame, *columns: str) -> DataFrame:
    """``templates`` sent to all executors if these columns have at most MAX_BROADCAST_TOKENS
    entries; else pages move to their host's template."""
    size = templates.agg(F.sum(sum((F.size(c) for c in columns), F.lit(8)))).first()[0] or 0
    return F.broadcast(templates) if size <= MAX_BROADCAST_TOKENS else templates


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of each page and its length."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
