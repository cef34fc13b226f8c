"""Main text of web pages by a conditional random field over their leaf blocks.

A page is cut into blocks, the runs of text between block-level tags.  Each block
is described by the elements it stands in and by its text; the chain of blocks
is labelled main text or not by a linear-chain conditional random field, whose
transitions carry the knowledge that both kinds come in runs.  The field is
trained on labelled pages and decoded with the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkglm.llm.labelled_pages import labelled_pages

#: Comments, svg elements closed in their own tag, elements whose content is not
#: text, other declarations, and tags.  A slash that ends a bare value closes nothing.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++)|[^=>/"']++|/(?!>))*+/>"""
    r"""|<(script|style|template|title|textarea|noscript|iframe|svg)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_NAME_WORD = re.compile(r"[a-z]+")
_BLOCK = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol optgroup option p pre section select summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of the second set starts, unless a container stands between.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_CONTAINER = frozenset("ul ol dl table select menu".split())


@lru_cache(1 << 14)
def element_features(tag: str, attributes: str) -> frozenset[str]:
    """The tag and the words of its class, id and role."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
    return frozenset([f"<{tag}>", *(f".{w}" for w in _NAME_WORD.findall(names))])


def blocks(html: str) -> list[tuple[frozenset[str], float, str]]:
    """Leaf blocks of a page: features of all elements around it, linked share and text.

    Character references are decoded and white space is one space.  Tags may be
    missing, crossed or cut off.
    """
    found: list[tuple[frozenset[str], float, str]] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    open_tags: dict[str, int] = {}
    parts: list[str] = []
    linked = at = 0

    def close(tag: str) -> None:
        while True:
            name, _ = stack.pop()
            open_tags[name] -= 1
            if name == tag:
                return

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append((stack[-1][1], min(1.0, linked / len(text)), text))
            parts.clear()
            linked = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            if open_tags.get("a"):
                linked += m.start() - at
        at = m.end()
        tag = m[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            if open_tags.get(tag):
                close(tag)
        elif tag not in _VOID:
            if tag in _BLOCK and open_tags.get("p"):
                close("p")
            if tag in _ENDED_BY:
                for name, _ in reversed(stack[1:]):
                    if name in _CONTAINER:
                        break
                    if tag in _ENDED_BY.get(name, ()):
                        close(name)
                        break
            around, own = stack[-1][1], element_features(tag, m[4])
            stack.append((tag, around if own <= around else around | own))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    if at < len(html):
        parts.append(html[at:])
    end_block()
    return found


def text_features(linked: float, text: str) -> tuple[str, ...]:
    """Length, links, punctuation and marks of ownership."""
    size = len(text)
    features = ["short" if size < 25 else "line" if size < 80 else "passage" if size < 250 else "long"]
    if linked > 0.5:
        features.append("linked")
    if text[-1] in ".!?…:;\"'”»。":
        features.append("sentence")
    if "," in text:
        features.append("comma")
    if size < 250 and "©" in text:
        features.append("copyright")
    return tuple(features)


class Field:
    """Linear-chain conditional random field with two labels.

    `weights` favours main text for each feature; `change` holds the scores of a
    label after another.
    """

    def __init__(self, weights: dict[str, float], change: list[list[float]]):
        self.weights, self.change = weights, change
        self._seen: dict[object, float] = {}

    def score(self, features: frozenset[str] | tuple[str, ...]) -> float:
        known = self._seen.get(features)
        if known is None:
            if len(self._seen) > 1 << 16:
                self._seen.clear()
            known = self._seen[features] = sum(self.weights.get(f, 0.0) for f in features)
        return known

    def decode(self, scores: list[float]) -> list[bool]:
        """Labels of the likeliest path; `scores` favour main text at each block."""
        (stay, enter), (leave, go_on) = self.change
        other, main, came = 0.0, 0.0, []
        for i, s in enumerate(scores):
            if i:
                from_main = (main + leave > other + stay, main + go_on >= other + enter)
                other, main = max(other + stay, main + leave), max(other + enter, main + go_on)
                came.append(from_main)
            main += s
        labels = [main >= other]
        for from_main in reversed(came):
            labels.append(from_main[labels[-1]])
        return labels[::-1][: len(scores)]


@lru_cache(1)
def train(steps: int = 400, penalty: float = 0.02, rate: float = 0.2) -> Field:
    """Fit the field to the labelled pages by gradient ascent on the penalised likelihood."""
    pages = []
    for page in labelled_pages():
        rows = []
        for label, path, linked, text in page:
            around = frozenset().union(*(element_features(tag, f'class="{" ".join(words)}"') for tag, words in path))
            rows.append((label, [*around, *text_features(linked, text), "any"]))
        pages.append(rows)
    names = sorted({f for page in pages for _, features in page for f in features})
    place = {f: i for i, f in enumerate(names)}
    x = [np.array([[float(f in set(features)) for f in names] for _, features in page]) for page in pages]
    y = [np.array([label for label, _ in page]) for page in pages]
    w, change = np.zeros(len(names)), np.zeros((2, 2))
    speed_w, speed_c = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        slope_w, slope_c = -penalty * w, -penalty * change
        for xs, ys in zip(x, y):
            emit = np.stack([np.zeros(len(xs)), xs @ w], 1)
            ahead, back = emit.copy(), np.zeros_like(emit)
            for t in range(1, len(xs)):
                ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + change, axis=0)
            for t in range(len(xs) - 2, -1, -1):
                back[t] = np.logaddexp.reduce(change + emit[t + 1] + back[t + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            slope_w += xs.T @ (ys - np.exp(ahead[:, 1] + back[:, 1] - total))
            pairs = np.exp(ahead[:-1, :, None] + change + (emit + back)[1:, None, :] - total)
            slope_c -= pairs.sum(axis=0)
            np.add.at(slope_c, (ys[:-1], ys[1:]), 1)
        speed_w += slope_w**2
        speed_c += slope_c**2
        w += rate * slope_w / np.sqrt(speed_w)
        change += rate * slope_c / np.sqrt(speed_c)
    return Field(dict(zip(names, w.tolist())), change.tolist())


def main_text(html: str, field: Field) -> str:
    """Blocks of main text in page order, one per line."""
    found = blocks(html)
    if not found:
        return ""
    always = field.weights.get("any", 0.0)
    scores = [always + field.score(around) + field.score(text_features(linked, text)) for around, linked, text in found]
    return "\n".join(text for (_, _, text), keep in zip(found, field.decode(scores)) if keep)


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """Main text of every page.

    `pages` has page_id, url and html; other columns are ignored.  Returns
    page_id, url and text, one row per input row; NULL or empty pages and pages
    without main text give the empty string.
    """
    field = field or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", field) for html in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.select("page_id", "url").schema
    return pages.select("page_id", "url", "html").mapInArrow(run, kind.add("text", "string"))


def main_text_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages with its length in code points."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
