"""Main text of web pages: a recurrent network labels every block of a page in the light of all others.

A page is cut into blocks, the runs of text between block-level tags. Each block becomes a vector of
its hashed tag path, hashed words and a few measures, and a bidirectional LSTM decides which blocks
belong to the article. The network is trained here, on page layouts composed from the blocks of a
bounded sample of pages: the texts are real, and their places in the layout are the labels.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 300
PATH_BUCKETS, WORD_BUCKETS, MEASURES = 128, 32, 5
INPUT = PATH_BUCKETS + WORD_BUCKETS + MEASURES
HIDDEN = 16
#: Blocks that run together, padding included; a longer page runs alone.
BLOCKS_A_STEP = 4096
CACHED = 200_000

INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                    "strike strong sub sup time tt u var wbr").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style template noscript".split())
NAME_PARTS = re.compile(r"[^a-z]+")

#: Typical element, class and id names of the parts of a page.
ARTICLE = ("article", "main", "div content", "div post", "div entry content", "section article body", "div story", "div main text")
FURNITURE = {
    "menu": ("nav", "nav menu", "div navbar", "ul menu", "div navigation", "div breadcrumb"),
    "header": ("header", "div header", "div site header", "div masthead", "div top bar"),
    "footer": ("footer", "div footer", "div site footer", "div copyright", "div bottom"),
    "sidebar": ("aside", "div sidebar", "aside widget", "div related", "div side column", "section recommended"),
    "notice": ("div notice", "div cookie", "div cookie banner", "div consent", "div alert", "section message"),
    "advert": ("div ad", "div ads", "div advert", "div sponsored", "aside promo", "div banner"),
    "form": ("form", "form search", "form newsletter", "div subscribe form", "form login"),
    "comments": ("section comments", "div comments", "div comment", "ol comment list", "div reader comments", "div replies"),
}
#: The usual order of the parts, with the chance that a page has each.
LAYOUT = (("notice", 0.3), ("header", 0.5), ("menu", 0.8), ("advert", 0.5), ("sidebar", 0.3), ("article", 1.0), ("form", 0.3),
          ("comments", 0.5), ("sidebar", 0.4), ("advert", 0.3), ("notice", 0.2), ("footer", 0.8))


@lru_cache(CACHED)
def name_bit(name: str) -> int:
    """A number whose only bit stands for the bucket of ``name``."""
    return 1 << zlib.crc32(name.encode("utf-8", "surrogatepass")) % PATH_BUCKETS


def path_bits(names: Iterable[str]) -> int:
    """The buckets of all names on a tag path, however long it is."""
    bits, last = 0, ""
    for last in names:
        bits |= name_bit(last)
    return bits | (name_bit(f"last {last}") if last else 0)


@dataclass
class Block:
    """A run of text with the buckets of its tag path; ``linked`` is the share of its characters in links."""

    text: str
    path: int
    linked: float = 0.0


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Open tags, each with the buckets of all names down to it and its own last name.
        self._open: list[tuple[str, int, str]] = []
        self._times_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._in_link, self._linked, self._unseen, self._depth = False, 0, "", 0

    def _close(self, at: int) -> None:
        self._times_open.subtract(tag for tag, _, _ in self._open[at:])
        del self._open[at:]

    def flush(self) -> None:
        if text := " ".join("".join(self._text).split()):
            bits = self._open[-1][1] | name_bit(f"last {self._open[-1][2]}") if self._open else 0
            self.blocks.append(Block(text, bits, self._linked / len(text)))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self._unseen = self._unseen or tag
            self._depth += tag == self._unseen
        elif tag == "br":
            self._text.append(" ")
        elif tag in INLINE:
            self._in_link = self._in_link or tag == "a"
        else:
            self.flush()
            if tag in ("p", "li", "td", "tr", "option", "dt", "dd") and self._open and self._open[-1][0] == tag:
                self._close(len(self._open) - 1)
            if tag not in VOID:
                named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
                names = [tag, *filter(None, NAME_PARTS.split(named))]
                bits = self._open[-1][1] if self._open else 0
                for name in names:
                    bits |= name_bit(name)
                self._open.append((tag, bits, names[-1]))
                self._times_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == self._unseen:
            self._depth -= 1
            if not self._depth:
                self._unseen = ""
        elif tag == "a":
            self._in_link = False
        elif tag not in INLINE and tag not in UNSEEN:
            self.flush()
            if self._times_open[tag]:
                self._close(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data.strip())


def page_blocks(html: str | None) -> list[Block]:
    """Blocks of a page in order: character references decoded, runs of white space one blank, trimmed, none empty."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


class BlockFeatures:
    """One vector per block of a page."""

    def __init__(self) -> None:
        self._known: dict[str, int] = {}

    def _bucket(self, word: str) -> int:
        if word not in self._known:
            if len(self._known) > CACHED:
                self._known.clear()
            self._known[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return self._known[word]

    def __call__(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), INPUT), np.float32)
        for row, block in zip(out, blocks, strict=True):
            bits = np.frombuffer(block.path.to_bytes(PATH_BUCKETS // 8, "little"), np.uint8)
            row[:PATH_BUCKETS] = np.unpackbits(bits, bitorder="little")
            words = Counter(block.text.split())
            total = sum(words.values())
            for word, n in words.items():
                row[PATH_BUCKETS + self._bucket(word) % WORD_BUCKETS] += n / total
            row[-MEASURES:] = (np.log1p(total) / 5, min(block.linked, 1), block.text[-1] in ".!?:\"", len(blocks) < 3, 1)
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class BlockLabeller:
    """Bidirectional LSTM over the blocks of a page, with one probability per block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> BlockLabeller:
        weights = {"out": np.zeros(2 * HIDDEN + INPUT)}
        for way in ("on", "back"):
            weights[f"{way} x"] = rng.normal(0, INPUT ** -0.5, (INPUT, 4 * HIDDEN))
            weights[f"{way} h"] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 4 * HIDDEN))
        return cls(weights)

    def _run(self, way: str, x: np.ndarray, real: np.ndarray, traced: bool = True) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what training needs of each step; padding leaves the state as it is."""
        pages, steps = real.shape
        gates_x = x @ self.weights[f"{way} x"]
        h, c = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN))
        states, trace = np.zeros((pages, steps, HIDDEN)), []
        for t in range(steps) if way == "on" else range(steps - 1, -1, -1):
            gates = gates_x[:, t] + h @ self.weights[f"{way} h"]
            keep, write, show = (_sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            new, on = np.tanh(gates[:, 3 * HIDDEN:]), real[:, t, None]
            before = (t, h, c, keep, write, show, new, on)
            c = np.where(on, keep * c + write * new, c)
            h = np.where(on, show * np.tanh(c), h)
            states[:, t] = h
            if traced:
                trace.append((*before, c))
        return states, trace

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        on, trace_on = self._run("on", x, real)
        back, trace_back = self._run("back", x, real)
        joined = np.concatenate([on, back, x], axis=2)
        return _sigmoid(joined @ self.weights["out"]), joined, [("on", trace_on), ("back", trace_back)]

    def gradients(self, x: np.ndarray, real: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss, by back-propagation through both directions."""
        chance, joined, traces = self.forward(x, real)
        error = (chance - truth) * real / real.sum()
        slopes = {"out": np.einsum("pt,ptk->k", error, joined)}
        for k, (way, trace) in enumerate(traces):
            into = error[:, :, None] * self.weights["out"][k * HIDDEN:(k + 1) * HIDDEN]
            dh, dc = np.zeros((len(x), HIDDEN)), np.zeros((len(x), HIDDEN))
            to_x, to_h = np.zeros_like(self.weights[f"{way} x"]), np.zeros_like(self.weights[f"{way} h"])
            for t, h, c, keep, write, show, new, on, after in reversed(trace):
                dh = dh + into[:, t]
                bent = np.tanh(after)
                through = dc + dh * show * (1 - bent ** 2)
                gates = np.concatenate([through * c * keep * (1 - keep), through * new * write * (1 - write),
                                        dh * bent * show * (1 - show), through * write * (1 - new ** 2)], axis=1) * on
                to_x += x[:, t].T @ gates
                to_h += h.T @ gates
                dh = np.where(on, gates @ self.weights[f"{way} h"].T, dh)
                dc = np.where(on, through * keep, dc)
            slopes |= {f"{way} x": to_x, f"{way} h": to_h}
        return slopes

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the probability that each block belongs to the article. Pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: -len(pages[i]))
        while order:
            n = max(1, BLOCKS_A_STEP // len(pages[order[0]]))
            some, order = order[:n], order[n:]
            x, real = _padded([pages[k] for k in some])
            weights = np.split(self.weights["out"], (HIDDEN, 2 * HIDDEN))
            sums = self._run("on", x, real, False)[0] @ weights[0] + self._run("back", x, real, False)[0] @ weights[1] + x @ weights[2]
            for k, chance in zip(some, _sigmoid(sums), strict=True):
                out[k] = chance[:len(pages[k])]
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), INPUT), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[i, :len(page)], real[i, :len(page)] = page, True
    return x, real


def compose_page(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A page layout filled with ``texts``, and for each block whether it belongs to the article."""
    blocks, truth = [], []
    frame = ["html", "body", *(["div"] if rng.random() < 0.5 else [])]

    def put(names: str, tags: list[str], text: str, linked: float, is_article: bool) -> None:
        blocks.append(Block(text, path_bits([*frame, *names.split(), *tags]), linked))
        truth.append(is_article)

    def some_text(most_words: int) -> str:
        words = texts[rng.integers(len(texts))].split()
        return " ".join(words[:rng.integers(1, most_words + 1)])

    if rng.random() < 0.7:
        blocks.append(Block(some_text(12), path_bits(["html", "head", "title"])))
        truth.append(False)
    for part, chance in LAYOUT:
        if rng.random() >= chance:
            continue
        if part == "article":
            names = ARTICLE[rng.integers(len(ARTICLE))]
            if rng.random() < 0.8:
                put(names, [["h1"], ["h2"], ["header", "h1"]][rng.integers(3)], some_text(14), 0, True)
            for _ in range(rng.integers(1, 14)):
                tags = [["p"], ["p"], ["p"], ["h2"], ["ul", "li"], ["blockquote", "p"], ["div"], []][rng.integers(8)]
                put(names, tags, texts[rng.integers(len(texts))], rng.random() * 0.2, True)
                if rng.random() < 0.04:
                    inner = FURNITURE["advert"][rng.integers(6)]
                    put(f"{names} {inner}", [], some_text(15), rng.random(), False)
            continue
        names = FURNITURE[part][rng.integers(len(FURNITURE[part]))]
        many = part in ("menu", "sidebar", "comments", "footer", "form")
        for _ in range(rng.integers(1, 8) if many else 1):
            tags = {"menu": ["ul", "li"], "form": [["label"], ["button"], ["p"]][rng.integers(3)]}.get(
                part, [["p"], ["div"], [], ["li"], ["h3"]][rng.integers(5)])
            text = some_text(3) if part in ("menu", "form") else some_text(60 if part in ("comments", "sidebar") else 25)
            put(names, tags, text, 1.0 if part == "menu" else rng.random() * 0.6, False)
    return blocks, truth


def train_labeller(texts: list[str], steps: int = 300, seed: int = 5) -> BlockLabeller:
    """Fit a labeller on layouts composed from ``texts``."""
    rng = np.random.default_rng(seed)
    model, features = BlockLabeller.fresh(rng), BlockFeatures()
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.weights.items()}
    for t in range(1, steps + 1):
        pages = [compose_page(texts, rng) for _ in range(24)]
        x, real = _padded([features(blocks) for blocks, _ in pages])
        x[:, :, :PATH_BUCKETS] *= rng.random((*real.shape, PATH_BUCKETS)) > 0.1
        truth = np.zeros(real.shape)
        for i, (_, labels) in enumerate(pages):
            truth[i, :len(labels)] = labels
        for k, slope in model.gradients(x, real, truth).items():
            mean, square = moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            model.weights[k] -= 0.01 * mean / (1 - 0.9 ** t) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return model


def sample_texts(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> list[str]:
    """Distinct block texts of about ``sample_pages`` pages, the same ones on every run."""
    share = sample_pages / max(1, pages.count())
    chosen = pages.where(F.pmod(F.xxhash64(F.lit("page"), "page_id"), F.lit(1 << 20)) < share * (1 << 20)).select("html")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"text": [b.text for html in batch["html"] for b in page_blocks(html)]}, dtype=object)

    return [r["text"] for r in chosen.mapInPandas(cut, "text string").distinct().orderBy("text").collect()]


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """Main text of each of ``pages`` (page_id, url, html): page_id, url, text, blocks, n_chars.

    The blocks of the article are joined by line breaks. Null html counts as empty, and a page without
    article blocks has empty text. Repeated rows are pages like all others, and other columns are ignored. Without a ``model``, one is trained on texts of the pages.
    """
    if model is None:
        model = train_labeller(sample_texts(pages) or ["Text"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = BlockFeatures()
        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch.iloc[i:i + 64]
                cut = [page_blocks(html) for html in part["html"]]
                chances = model.probabilities([features(blocks) for blocks in cut])
                kept = [[b.text for b, p in zip(blocks, chance, strict=True) if p >= 0.5] for blocks, chance in zip(cut, chances, strict=True)]
                yield pd.DataFrame({"page_id": part["page_id"].astype("Int64"), "url": part["url"],
                                    "text": ["\n".join(k) for k in kept], "blocks": [len(k) for k in kept]})

    found = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html")).mapInPandas(
        extract, "page_id long, url string, text string, blocks long")
    return found.withColumn("n_chars", F.length("text").cast("long"))
