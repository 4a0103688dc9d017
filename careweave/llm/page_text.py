"""Main text of web pages, found with a template deduced from all pages of a host.

Tokens are tags and whole blocks of text, told apart by the elements around
them. Tokens with the same occurrence vector, so as often on each page of the
host, form an equivalence class. Because a token knows its surroundings, the
tags and texts of a class nest. A block of text in one class with
the tag around it belongs to the template: that element says the same wherever it
stands. What remains are slots, which pages fill in their own way. Slots that mostly
hold links are menus; the others, or those of the article where a host marks
one, are the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careweave.session import materialize

# Pages a class must span before its texts count as template, and the share of
# a slot's characters within links from which it is a menu.
LEAST_PAGES = 20
LINK_PERCENT = 50
# Template entries up to which templates are broadcast (about 16 MB).
_BROADCAST_ENTRIES = 1_000_000
_SALTS = 64

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"<]*"|'[^'<]*'|["'])*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_UNREAD = ("script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp", "svg")
_UNREAD_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in _UNREAD}
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that never have an end, or whose end is usually left out.
_LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody hr meta link input img br base col option html body head".split())
_ASIDE = set("nav header footer aside form button select menu dialog".split())
_ARTICLE = set("article main".split())
# Words in class, id and role attributes that name what a part of a page is for.
_ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising alert alerts banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disqus footer header login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pager pagination popup promo promotion related replies reply respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = set("article main".split())
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_ARTICLE_PART, _PLAIN_PART, _ASIDE_PART = 1, 0, -1


@dataclass
class TextPart:
    """A block of text: its token, that of the tag around it, its slot and what the slot is for."""

    token: int
    tag: int
    own_element: bool
    slot: int
    part: int
    text: str
    linked: int


def _token(around: int, name: str) -> int:
    """Hash of a token and its surroundings, as a signed number."""
    return xxhash.xxh3_64_intdigest(name.encode("utf-8", "replace"), around & (2**64 - 1)) - 2**63


def _attributes(text: str) -> str:
    """Class, id and role names without their numbers, which differ from page to page."""
    names = " ".join("".join(found) for found in _NAMES.findall(text)) if text else ""
    return re.sub(r"\d+", "", names).lower()


def _purpose(name: str, names: str, around: int) -> int:
    """What a part of a page is for, by its tag, its names and the part around it."""
    words = set(re.split(r"[^a-z]+", names)) if names and name not in ("html", "body") else set()
    if around == _ASIDE_PART or name in _ASIDE or words & _ASIDE_WORDS:
        return _ASIDE_PART
    return _ARTICLE_PART if name in _ARTICLE or words & _ARTICLE_WORDS else around


def read_page(page: str) -> tuple[Counter, list[TextPart]]:
    """How often each tag token stands on a page, and its blocks of text in order."""
    tags: Counter = Counter()
    parts: list[TextPart] = []
    # Open elements as name, token and purpose; leaves are never opened, as their ends may be missing.
    opened = [("", 0, _PLAIN_PART)]
    tag, own_element, purpose = 0, False, _PLAIN_PART
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            parts.append(TextPart(_token(tag, text), tag, own_element, opened[-1][1], purpose, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    while found := _TAG.search(page, at):
        text = page[at : found.start()]
        pieces.append(text)
        linked += len(text) if in_link else 0
        at = found.end()
        if not found[2]:
            continue
        name, closing = found[2].lower(), bool(found[1])
        if name in _INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                pieces.append(" ")
            continue
        if name in _UNREAD_END:
            end = None if closing else _UNREAD_END[name].search(page, at)
            at = at if closing else end.end() if end else len(page)
            continue
        finish()
        if closing:
            depth = next((k for k in range(len(opened) - 1, 0, -1) if opened[k][0] == name), 0)
            if depth:
                del opened[depth:]
                in_link = False
            _, tag, purpose = opened[-1]
            own_element = True
            continue
        names = _attributes(found[3])
        _, around, outer = opened[-1]
        tag, purpose = _token(around, f"<{name} {names}>"), _purpose(name, names, outer)
        own_element = bool(names) or name not in _LEAVES
        if name in _HEADINGS and opened[-1][0] == "header" and opened[-2][2] == _ARTICLE_PART:
            purpose = _ARTICLE_PART  # the title of the article itself
        tags[tag] += 1
        if name not in _LEAVES:
            opened.append((name, tag, purpose))
    pieces.append(page[at:])
    finish()
    return tags, parts


_TOKENS = "host string, kind string, token long, tag long, vector long, pages long, chars long, linked long"


def _read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of (host, html) rows: their share of the occurrence vectors and the lengths of slots, added up by batch."""
    names = [field.split()[0] for field in _TOKENS.split(", ")]
    kinds = [pa.string(), pa.string(), *[pa.int64()] * 6]
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        found: dict[tuple, list[int]] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            number += 1
            tags, parts = read_page(page)
            parts = [p for p in parts if p.part != _ASIDE_PART]
            texts = Counter((p.token, p.tag) for p in parts if p.own_element)
            rows = [(host, "text", token, tag, n, 0, 0) for (token, tag), n in texts.items()]
            rows += [(host, "tag", tag, 0, tags[tag], 0, 0) for tag in {tag for _, tag in texts}]
            rows += [(host, "slot", p.slot, 0, 0, len(p.text), p.linked) for p in parts if p.part == _PLAIN_PART]
            for *key, n, chars, linked in rows:
                total = found.setdefault(tuple(key), [0, 0, 0, 0])
                total[0] ^= _token(number, str(n)) if n else 0
                total[1] += 1
                total[2] += chars
                total[3] += linked
        columns = list(zip(*[(*key, *total) for key, total in found.items()])) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=names)


def host_templates(pages: DataFrame) -> DataFrame:
    """host, fixed (tokens of template texts) and menus (slots that mostly hold links), from (host, html) rows."""
    tokens = materialize(
        pages.mapInArrow(_read_tokens, _TOKENS).groupBy("host", "kind", "token", "tag").agg(
            F.bit_xor("vector").alias("vector"), *[F.sum(c).alias(c) for c in ("pages", "chars", "linked")]
        ).where(f"kind = 'slot' and 100 * linked >= {LINK_PERCENT} * chars or kind <> 'slot' and pages >= {LEAST_PAGES}")
    )
    # A text and the tag around it in one equivalence class: the element never says anything else.
    tags = tokens.where("kind = 'tag'").select("host", F.col("token").alias("tag"), "vector")
    fixed = tokens.where("kind = 'text'").join(tags, ["host", "tag", "vector"], "left_semi").select("host", "token", "kind")
    entries = fixed.union(tokens.where("kind = 'slot'").select("host", "token", "kind"))
    of_kind = lambda kind: F.collect_list(F.when(F.col("kind") == kind, F.col("token")))
    return entries.groupBy("host").agg(of_kind("text").alias("fixed"), of_kind("slot").alias("menus"))


def main_text(page: str, fixed: set[int], menus: set[int]) -> str:
    """Text of the slots that hold the article, or of all that are no menus if the page marks none."""
    _, parts = read_page(page)
    article = [p for p in parts if p.part == _ARTICLE_PART]
    chosen = article or [p for p in parts if p.part == _PLAIN_PART and p.slot not in menus]
    return "\n".join(p.text for p in chosen if p.token not in fixed)


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page with its host's template without sending a large host to one task."""
    entries = templates.agg(F.sum(1 + F.size("fixed") + F.size("menus"))).first()[0] or 0
    if entries <= _BROADCAST_ENTRIES:
        return pages.join(F.broadcast(templates), "host", "left")
    salted = templates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    own = F.pmod(F.xxhash64("page_id", "url"), F.lit(_SALTS)).cast("int")
    return pages.withColumn("salt", own).join(salted, ["host", "salt"], "left").drop("salt")


def host_of(url: Column) -> Column:
    """Host name of an address in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page.

    The text is that of the article without menus, headers, footers, sidebars,
    notices, adverts, forms, comments and whatever the host's template repeats. White
    space within a block becomes one space, blocks are joined by line breaks,
    and character references are decoded. Pages of a host that mark no article give
    all text outside such parts and outside slots that mostly hold links.

    Null and empty pages have an empty text. Pages without a host share one
    template. Repeated rows and ids stay as they are, an empty table gives no
    rows, and other columns are ignored. Pages are read whole, one at a time.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    templates = materialize(host_templates(rows.select("host", "html")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [[set(value or ()) for value in batch.column(k).to_pylist()] for k in (3, 4)]
            texts = [main_text(page, *own) for page, *own in zip(batch.column(2).to_pylist(), *known)]
            lengths = pa.array([len(text) for text in texts], type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, type=pa.string()), lengths], names=["page_id", "url", "text", "n_chars"]
            )

    joined = _with_templates(rows, templates).select("page_id", "url", "html", "fixed", "menus")
    return joined.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
