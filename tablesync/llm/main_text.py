"""The main text of web pages: the article without menus, notices, adverts and the like.

A page is read into a tree of block elements.  Boosted trees judge each element by the
density of text and links below it, words in its attributes, its depth and its siblings.
The judgements are then made consistent: an element is kept or dropped with all below it,
whichever adds up to more, so no text is kept under a dropped ancestor.

No labelled pages exist, so the classifier learns from pages that mark their article as such.
Its marks are changed at random and blocks of other pages' text are put in as menus, notices,
comments and so on, which gives elements of known kind in many forms.
"""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesync.llm.boosted_trees import BoostedTrees
from tablesync.llm.tables import quoted, replacing

SAMPLE_PAGES = 400  # pages that the classifier is fitted on, at most
SAMPLE_CHARS = 20_000  # longer pages aren't used for fitting
UNSEEN = "script|style|title|noscript|template|textarea|svg|iframe|select|button"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({UNSEEN})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)""",
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta source track wbr br".split())
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
SIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li table figure figcaption".split())
MAIN_TAGS = frozenset("article main".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments reply replies respond discussion consent cookie cookies copyright disclaimer footer "
    "foot form gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promotion related recommended search share "
    "sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget alert reader warning".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text".split())
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
SUBJECTS = ("The town council", "A group of students", "Our neighbour", "The museum", "An old sailor", "The new bakery")
ACTIONS = ("opened the doors to visitors", "wrote a long letter about the harbour", "planted apple trees along the road", "repaired the wooden bridge", "told the story once more")
TIMES = ("last spring", "before the first snow fell", "while the rain went on", "on a quiet morning in May")
# Own kind and words, then those of the ancestors, then size, density and place.
FEATURES = 17


class Page:
    """Block elements in page order with features, and the text blocks of each."""

    def __init__(self, source: str):
        self.parent, self.tag, own = [-1], ["#page"], [(0, 0, 0, 0, 0)]
        self.blocks: list[tuple[int, str]] = []
        chars, linked, inline = [0], [0], [0]
        open_, text, last, links = [0], [], 0, 0

        def end_block() -> None:
            words = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if words:
                self.blocks.append((open_[-1], words))
                chars[open_[-1]] += len(words)

        for token in TOKEN.finditer(source):
            if token.start() > last:
                part = source[last : token.start()]
                text.append(part)
                if links:
                    linked[open_[-1]] += len(part)
            last = token.end()
            name = (token[3] or "").lower()
            if not name:
                continue
            if name in INLINE:
                inline[open_[-1]] += 1
                if name == "a":
                    links = 0 if token[2] else 1
                elif name == "br":
                    text.append(" ")
                continue
            end_block()
            links = 0
            if token[2]:
                at = next((k for k in range(len(open_) - 1, 0, -1) if self.tag[open_[k]] == name), 0)
                if at:
                    del open_[at:]
                continue
            while self.tag[open_[-1]] == "p" or (name in CLOSES_ITSELF and self.tag[open_[-1]] == name):
                open_.pop()
            if name in VOID:
                continue
            words = {w.lower() for a in ATTRIBUTE.findall(token[4]) for w in WORD.findall("".join(a))} if token[4] else ()
            own.append((name in SIDE_TAGS, name in TEXT_TAGS, name in MAIN_TAGS, len(SIDE_WORDS.intersection(words)), len(MAIN_WORDS.intersection(words))))
            self.parent.append(open_[-1])
            self.tag.append(name)
            open_.append(len(self.tag) - 1)
            for counts in (chars, linked, inline):
                counts.append(0)
        if last < len(source):
            text.append(source[last:])
        end_block()
        self.features = self._features(own, chars, linked, inline)

    def _features(self, own: list, chars: list, linked: list, inline: list) -> np.ndarray:
        n, parent = len(self.tag), self.parent
        size, below, depth, children, place = list(chars), [1] * n, [0] * n, [0] * n, [0] * n
        above = [(0, 0, 0, 0, 0)] * n
        for k in range(1, n):
            up = parent[k]
            depth[k], place[k] = depth[up] + 1, children[up]
            children[up] += 1
            above[k] = tuple(map(max, above[up], own[up]))
        for k in range(n - 1, 0, -1):
            up = parent[k]
            size[up] += size[k]
            linked[up] += linked[k]
            below[up] += below[k]
        share = [size[k] / max(size[parent[k]], 1) for k in range(n)]
        sizes = np.array(size, float)
        rest = [np.log1p(sizes), np.array(linked) / np.maximum(sizes, 1), sizes / below, depth, np.array(place) / np.maximum(np.array([children[p] for p in parent]), 1), share, children]
        return np.column_stack([np.array(own, float), np.array(above, float), *rest])

    def main_text(self, score: np.ndarray) -> str:
        """Text blocks of the elements kept; ``score`` is each element's log-odds of being kept."""
        worth = score * np.isin(np.arange(len(score)), [k for k, _ in self.blocks])
        for k in range(len(worth) - 1, 0, -1):
            worth[k] = max(worth[k], 0.0)
            worth[self.parent[k]] += worth[k]
        kept = worth > 0
        for k in range(1, len(kept)):
            kept[k] &= kept[self.parent[k]]
        return "\n\n".join(text for k, text in self.blocks if kept[k])


MARKED = re.compile(r"(?s)(.*?)<(?:article|main)\b[^>]*>(.*)</(?:article|main)>(.*)")


def _examples(sources: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Elements of changed pages with their labels: 1 in the article, 0 elsewhere."""
    choice = random.Random(7)
    texts = [text for source in sources for _, text in Page(source).blocks][:5000] or [""]
    rows, labels = [np.zeros((0, FEATURES))], [np.zeros(0)]

    def side_block() -> str:
        """A block of a kind that isn't main text, of another page's words."""
        inner = "".join(choice.choice(("<p>{}</p>", "<li><a href='/'>{}</a></li>", "<div>{}</div>")).format(html.escape(choice.choice(texts)[: choice.choice((20, 80, 400))])) for _ in range(choice.randint(1, 5)))
        if choice.random() < 0.4:
            tag = choice.choice(sorted(SIDE_TAGS))
            return f"<{tag} data-side>{inner}</{tag}>"
        return f'<div data-side {choice.choice(("class", "id"))}="{choice.choice(sorted(SIDE_WORDS))}{choice.choice(("", "-1", " box", "-list"))}">{inner}</div>'

    for source in sources:
        for _ in range(2):
            start, inner, end = MARKED.match(source).groups()
            blocks = re.split(r"(?=<p>)", inner)
            for _ in range(choice.randint(0, 2)):
                blocks.insert(choice.randint(1, len(blocks)), side_block())
            tag, mark = choice.choice((("article", ""), ("main", ""), ("div", ' class="content"'), ("div", ' id="post-body"'), ("div", ""), ("section", "")))
            around = [side_block() if choice.random() < 0.5 else "" for _ in range(2)]
            page = f"{start}{around[0]}<{tag}{mark} data-main>{''.join(blocks)}</{tag}>{around[1]}{end}"
            parsed, label = Page(page), [0]
            marks = [t[4] or "" for t in TOKEN.finditer(page) if t[3] and not t[2] and t[3].lower() not in INLINE | VOID]
            for k, mark in enumerate(marks, 1):
                label.append(1 if "data-main" in mark else 0 if "data-side" in mark else label[parsed.parent[k]])
            rows.append(parsed.features)
            labels.append(np.array(label, float))
    return np.concatenate(rows), np.concatenate(labels)


def _built_in_pages() -> list[str]:
    """Plain pages with a marked article, for tables in which no page marks its own."""
    choice = random.Random(11)
    sentences = [f"{who} {what} {when}." for who in SUBJECTS for what in ACTIONS for when in TIMES]

    def page() -> str:
        body = "".join(f"<p>{' '.join(choice.sample(sentences, choice.randint(2, 7)))}</p>" for _ in range(choice.randint(2, 8)))
        menu = "".join(f"<li><a href='/'>{name}</a></li>" for name in choice.sample(("Home", "News", "About", "Contact", "Archive", "Help"), 4))
        return f"<html><body><nav><ul>{menu}</ul></nav><article><h1>{choice.choice(sentences)}</h1>{body}</article><footer>All rights reserved</footer></body></html>"

    return [page() for _ in range(60)]


def fit_classifier(pages: DataFrame, text: str = "html") -> BoostedTrees:
    """Fit on at most 400 pages of up to 20,000 characters that mark their article.

    Without any such page, built-in ones are used.  Pages with a broken article tag don't count.
    """
    source = F.col(quoted(text))
    marked = pages.where(source.rlike(r"(?s)<(article|main)\b.*</(article|main)>") & (F.length(source) <= SAMPLE_CHARS))
    # Only hashes are ordered, so tasks don't all send pages to the driver.
    order = F.xxhash64(source)
    last = marked.select(order.alias("order")).orderBy("order").limit(SAMPLE_PAGES).agg(F.max("order")).first()[0]
    sample = marked.where(order <= last).select(source.alias("html")).limit(SAMPLE_PAGES).collect()
    return BoostedTrees(*_examples([row["html"] for row in sample if MARKED.match(row["html"])] or _built_in_pages()))


def extract_text(pages: DataFrame, text: str = "html", classifier: BoostedTrees | None = None) -> DataFrame:
    """Add the main text of each page as ``text``, replacing a column of that name.

    White space within a block becomes one space, and blocks are joined by two line breaks.
    Null or empty html, and pages without an article, give empty text.
    """
    held = pages.sparkSession.sparkContext.broadcast(classifier or fit_classifier(pages, text))

    @F.arrow_udf(StringType())
    def extracted(sources: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(sources), 200):
            parsed = [Page(s.as_py() or "") for s in sources[start : start + 200]]
            scores = held.value.log_odds(np.concatenate([p.features for p in parsed]))
            ends = np.cumsum([len(p.tag) for p in parsed])
            out += [p.main_text(scores[end - len(p.tag) : end]) for p, end in zip(parsed, ends, strict=True)]
        return pa.array(out, pa.string())

    return replacing(pages, text=extracted(F.col(quoted(text))))
