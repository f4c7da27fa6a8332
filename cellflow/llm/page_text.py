"""Main text of web pages by deducing each site's template.

Pages of one host come from one template, filled with different text. A token
is a tag or a block of text, together with the tags around it. Tokens that
occur equally often on the same pages of a host form an equivalence class.
Classes with tags on most pages are the template. Its tokens nest as the tags
do, and between them lie slots. Text that is itself part of the template is
dropped, as are slots inside menus, headers, forms and the like; what the
other slots hold is the page's own text. Inside an article, text is part of
the template only if it occurs exactly where its tags do; a sentence that
every page has among others stays.

Occurrence vectors are never built: the exclusive or of one hash per page and
count identifies each of them and can be merged in any order. So a host may
have any number of pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.scratch import Scratch

# Text is template only if this many of its host's pages have it, and this share of them:
# most outside articles, nearly all inside, where pages may quote each other.
MIN_PAGES = 4
SHARE = 0.5
ARTICLE_SHARE = 0.8
FLUSH_TOKENS = 300_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on in the line; all others end a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
             "ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is never a page's main text.
APART = set("aside button canvas datalist dialog fieldset footer form head iframe input menu nav "
            "noframes noscript object option script select style svg template textarea title".split())
# Words in class, id or role that mark menus, notices, adverts, comments and the like.
APART_WORDS = set("""ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice
notices pagination popup promo promotion related replies reply respond share sharing sidebar signup
social sponsor sponsored subscribe toolbar widget""".split())
# The same outside an article; inside one they name parts of it.
OUTER_WORDS = APART_WORDS | set("alert banner copyright disclaimer form header masthead".split())
# An element with one of these words holds the page's text, whatever else it is called.
HOLDER_WORDS = set("article content has main no page with wrapper".split())
ARTICLE = {"article", "main"}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                  r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {name: re.compile(rf"</{name}\s*(?:>|\Z)|\Z", re.I) for name in
        ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
_WORDS = re.compile(r"[a-z]+")


def blocks(page: str) -> list[tuple[str, str, bool, bool]]:
    """The page's blocks of text: (path of tags around it, text, apart, in an article)."""
    found: list[tuple[str, str, bool, bool]] = []
    stack: list[tuple[str, bool, bool]] = []
    parts: list[str] = []

    def state() -> tuple[bool, bool]:
        return (stack[-1][1], stack[-1][2]) if stack else (False, False)

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(("/".join(s[0] for s in stack if s[0] not in INLINE), text, *state()))

    at = 0
    while match := _TAG.search(page, at):
        parts.append(page[at:match.start()])
        at = match.end()
        if match[1]:
            parts.append(html.escape(match[1], quote=False))
        if not match[3]:
            continue
        name = match[3].lower()
        if name in _RAW and not match[2]:
            at = _RAW[name].search(page, at).end()
            continue
        if name not in INLINE:
            end_block()
        if match[2]:
            names = [s[0] for s in stack]
            if name in names:
                cut = len(names) - 1 - names[::-1].index(name)
                if name in INLINE and any(n not in INLINE for n in names[cut:]):
                    continue
                if stack[-1][1]:
                    end_block()
                del stack[cut:]
        elif name not in VOID:
            if name in ("p", "li", "td", "tr", "dt", "dd", "option"):
                while stack and (stack[-1][0] == name or stack[-1][0] in INLINE) \
                        and any(s[0] == name for s in stack):
                    stack.pop()
            apart, article = state()
            marks = {w for m in _MARKS.findall(match[4]) for w in _WORDS.findall("".join(m).lower())}
            inside = article or name in ARTICLE
            marked = marks & (APART_WORDS if inside else OUTER_WORDS) and not marks & HOLDER_WORDS
            away = (apart or name in APART or name == "header" and not inside
                    or bool(marked) and name not in ("html", "body", *ARTICLE))
            if away != apart:
                end_block()
            stack.append((name, away, inside))
    parts.append(page[at:])
    end_block()
    return found


def _token(path: str, text: str = "", article: bool = False) -> int:
    """A positive hash; the last two bits are 0 for tags, 1 for text, 3 for text in an article."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}") >> 3 << 2 | bool(text) * (3 if article else 1)


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per host and token: its pages, and what identifies its occurrence vector."""
    seen: dict[tuple[str, int], list[int]] = {}

    def flush() -> pd.DataFrame:
        rows = [(host, token, n, vector) for (host, token), (n, vector) in seen.items()]
        seen.clear()
        return pd.DataFrame(rows, columns=["host", "token", "pages", "vector"])

    for batch in batches:
        for host, key, page in zip(batch["host"], batch["page_key"], batch["html"]):
            found = Counter((path, text, article) for path, text, _, article in blocks(page or ""))
            tags: Counter[str] = Counter()
            for (path, _, _), n in found.items():
                tags[path] += n
            counts = Counter({0: 1, **{_token(path): n for path, n in tags.items()}})
            # Tags in an article that hold other text too are a slot, not the template.
            counts.update({_token(*block): n for block, n in found.items() if not block[2] or n == tags[block[0]]})
            for token, n in counts.items():
                entry = seen.setdefault((host, token), [0, 0])
                entry[0] += 1
                entry[1] ^= xxhash.xxh64_intdigest(f"{key}:{n}") >> 1
            if len(seen) >= FLUSH_TOKENS:
                yield flush()
    yield flush()


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the text tokens of each host's template.

    ``pages`` has host, page_key and html. A class belongs to the template if
    it has a tag and most of the host's pages. As a page cannot hold more
    template text than it is long, templates stay small.
    """
    tokens = (pages.mapInPandas(_occurrences, "host string, token long, pages long, vector long")
              .groupBy("host", "token").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector")))
    shared = tokens.where(f"pages >= {MIN_PAGES}")
    # Token 0 is on every page once.
    hosts = shared.where("token = 0").select("host", F.col("pages").alias("all_pages"))
    share = F.when(F.col("token") % 4 == 3, ARTICLE_SHARE).otherwise(SHARE)
    return (shared.where("token <> 0").join(hosts, "host").where(F.col("pages") >= share * F.col("all_pages"))
            .groupBy("host", "pages", "vector")
            .agg(F.collect_list(F.when(F.col("token") % 2 == 1, F.col("token"))).alias("text"),
                 F.max((F.col("token") % 2 == 0)).alias("has_tag"))
            .where("has_tag").groupBy("host").agg(F.flatten(F.collect_list("text")).alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each whole page, as ``page_id, url, text, n_chars``.

    White space inside a block becomes one space, and so does the gap between
    blocks. Where an article element holds template text alone, its pages are
    copies of each other and keep it. A null or empty page has an empty text;
    pages without a host share one template. Repeated rows each give a row.
    """
    scratch = Scratch(pages.sparkSession)
    hosted = pages.select("page_id", "url", "html", F.xxhash64("page_id", "html").alias("page_key"),
                          F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z]+://([^/?#]*)", 1))
                          .alias("host"))
    templates = scratch.save(site_templates(hosted.select("host", "page_key", "html")), "templates")

    @F.pandas_udf("string")
    def main_text(htmls: pd.Series, template: pd.Series) -> pd.Series:
        texts = []
        for page, known in zip(htmls, template):
            known = set() if known is None else set(known.tolist())
            found = [(text, article, _token(path, text, article) in known)
                     for path, text, apart, article in blocks(page or "") if not apart]
            copied = all(shared for _, article, shared in found if article)
            texts.append(" ".join(text for text, article, shared in found if not shared or article and copied))
        return pd.Series(texts, dtype=object)

    return (hosted.join(templates, "host", "left")
            .select("page_id", "url", main_text("html", "template").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
