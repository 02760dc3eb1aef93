"""Main text of web pages: a recurrent labeller decides on every text block of a page.

A page is read into its sequence of text blocks. Each block becomes a vector of its hashed tag
path, its hashed words and a few lengths; a bidirectional LSTM reads the whole sequence, so the
rest of the page is context for every decision. The labeller learns from pages whose markup
names the article, and from others by the signs of what is no article: named parts such as
``nav`` or ``footer``, and lists of links. Most training pages have the article's own tag hidden,
and other names are left out at random, so that words, links, lengths and order count as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 400
TRAINING_BLOCKS = 120
TRAINING_CHARS = 200_000
PATH_SLOTS = 48
WORD_SLOTS = 24
WIDTH = PATH_SLOTS + WORD_SLOTS + 5
HIDDEN = 20
EPOCHS = 12
SEED = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]+)""", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Names of page parts that are not the article, as markup spells them in tags, classes and ids.
_OTHER_PARTS = re.compile(
    r"^(?:nav|navbar|menu|breadcrumbs?|header|masthead|footer|aside|sidebar|form|button|select|option|textarea|title|ad|ads|advert\w*|"
    r"banner|promo|sponsor\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|replies|discussion|share|social|related)$"
)
_ARTICLE_PARTS = frozenset({"article", "main"})
# Stands on the path of a block whose text is mostly links.
_LINKS = "a"


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order: names on the path to the block, and its text.

    Character references are decoded and white space becomes single spaces. Inline markup does
    not part a block; scripts, styles and comments have no text. The path of a block whose text is
    mostly links ends with ``a``.
    """
    out: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    at = linked = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        raw = "".join(text)
        words = " ".join(html.unescape(raw).split())
        if words:
            links = (_LINKS,) if 2 * linked > len(raw) else ()
            out.append(((*(n for _, names in stack for n in names), *links), words))
        text.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        text.append(page[at:m.start()])
        if in_link:
            linked += m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        if not tag or tag in _INLINE:
            continue
        close_block()
        if tag in _VOID:
            continue
        if m[2]:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if opened is not None:
                del stack[opened:]
            continue
        if tag in ("p", "li") and stack and stack[-1][0] == tag:
            stack.pop()
        named = re.split(r"[\s_-]+", " ".join(_NAMES.findall(m[4])).lower().strip()) if "=" in m[4] else []
        stack.append((tag, (tag, *(n for n in named if n))))
    text.append(page[at:])
    close_block()
    return out


@lru_cache(maxsize=10_000)
def _slot(name: str) -> int:
    return crc32(name.encode("utf-8", "replace")) % PATH_SLOTS


def _word_shares(text: str) -> np.ndarray:
    """Shares of the words by slot; a word is hashed from its first and last letters and its length."""
    raw = np.frombuffer(f" {text} ".encode("utf-8", "replace").lower(), dtype=np.uint8)
    gaps = np.flatnonzero(raw == 0x20)
    starts, ends = gaps[:-1] + 1, gaps[1:]
    key = raw[starts].astype(np.int64) * 7919 + raw[starts + 1].astype(np.int64) * 104729 + raw[ends - 1].astype(np.int64) * 1299709 + (ends - starts) * 15485863
    return np.bincount((key >> 4) % WORD_SLOTS, minlength=WORD_SLOTS) / len(starts)


def vectors(page: list[tuple[tuple[str, ...], str]], hide: np.random.Generator | None = None) -> np.ndarray:
    """One row for each block: hashed path, hashed words, and figures on length and ending.

    With ``hide``, names on the paths are left out at random, on some pages all of them.
    """
    x = np.zeros((len(page), WIDTH), dtype=np.float32)
    hidden = 0.0 if hide is None else 1.0 if hide.random() < 0.3 else 0.15
    for row, (path, text) in zip(x, page):
        for name in path:
            if not hidden or hide.random() >= hidden:
                row[_slot(name)] = 1.0
        row[PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] = _word_shares(text)
        row[-5:] = np.log1p(text.count(" ") + 1) / 5, np.log1p(len(text)) / 7, text[-1] in ".!?", len(path) / 10, 1.0
    return x


def part_labels(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """1 for blocks of the article, 0 for others, as far as the markup tells.

    Where it names no article, every block counts that is outside other named parts and is not
    mostly links.
    """
    named = any(_ARTICLE_PARTS & set(path) for path, _ in page)

    def is_article(path: tuple[str, ...]) -> bool:
        if any(map(_OTHER_PARTS.match, path)):
            return False
        return bool(_ARTICLE_PARTS & set(path)) if named else _LINKS not in path

    return np.array([float(is_article(path)) for path, _ in page])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights of the two reading directions and of the decision."""

    forward: np.ndarray
    backward: np.ndarray
    decide: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Labeller:
        def gates() -> np.ndarray:
            w = rng.normal(size=(WIDTH + HIDDEN, 4 * HIDDEN)) / np.sqrt(WIDTH / 4)
            w[:PATH_SLOTS] = 0.0  # names that no training page has stay without effect
            w[WIDTH - 1, HIDDEN:2 * HIDDEN] += 1.0  # remember at first
            return w

        return cls(gates(), gates(), rng.normal(size=2 * HIDDEN + 1) * 0.1)

    @staticmethod
    def _read(w: np.ndarray, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        steps, n, _ = x.shape
        h, c = np.zeros((n, HIDDEN), dtype=w.dtype), np.zeros((n, HIDDEN), dtype=w.dtype)
        states, tape = np.zeros((steps, n, HIDDEN), dtype=w.dtype), []
        drive = x @ w[:WIDTH]
        for t in range(steps):
            z = drive[t] + h @ w[WIDTH:]
            gate = _sigmoid(z[:, :3 * HIDDEN])
            i, f, o = gate[:, :HIDDEN], gate[:, HIDDEN:2 * HIDDEN], gate[:, 2 * HIDDEN:]
            g = np.tanh(z[:, 3 * HIDDEN:])
            m = mask[t][:, None]
            c_new = np.where(m, f * c + i * g, c)
            tanh_c = np.tanh(c_new)
            h_new = np.where(m, o * tanh_c, h)
            tape.append((h, c, i, f, o, g, tanh_c, m))
            h, c = h_new, c_new
            states[t] = h
        return states, tape

    @staticmethod
    def _unread(w: np.ndarray, x: np.ndarray, tape: list, d_states: np.ndarray) -> np.ndarray:
        steps, n, _ = x.shape
        grad = np.zeros_like(w)
        dh, dc = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN))
        for t in range(steps - 1, -1, -1):
            h, c, i, f, o, g, tanh_c, m = tape[t]
            dh = dh + d_states[t]
            d_cell = dc + dh * o * (1 - tanh_c ** 2)
            dz = np.concatenate(
                (d_cell * g * i * (1 - i), d_cell * c * f * (1 - f), dh * tanh_c * o * (1 - o), d_cell * i * (1 - g ** 2)), axis=1
            ) * m
            grad[:WIDTH] += x[t].T @ dz
            grad[WIDTH:] += h.T @ dz
            dh = np.where(m, dz @ w[WIDTH:].T, dh)
            dc = np.where(m, d_cell * f, dc)
        return grad

    def _both(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, tape = self._read(self.forward, x, mask)
        back, back_tape = self._read(self.backward, x[::-1], mask[::-1])
        return np.concatenate((ahead, back[::-1], np.ones((*mask.shape, 1), dtype=ahead.dtype)), axis=2), tape, back_tape

    def light(self) -> Labeller:
        """The same labeller in single precision, for labelling many pages."""
        return Labeller(*(w.astype(np.float32) for w in (self.forward, self.backward, self.decide)))

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For every page, the probability of each block to be main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            # Pages of similar length go together, and the padded batch stays small.
            take = max(1, min(256, 40_000 // len(pages[order[min(255, len(order) - 1)]])))
            part, order = order[:take], order[take:]
            x, mask = _padded([pages[i] for i in part])
            p = _sigmoid(self._both(x, mask)[0] @ self.decide)
            for column, i in enumerate(part):
                out[i] = p[:len(pages[i]), column]
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), WIDTH), dtype=np.float32), np.zeros((steps, len(pages)), dtype=bool)
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, True
    return x, mask


def train(pages: list[str]) -> Labeller | None:
    """Fits the labeller to the ``part_labels`` of some pages, by back-propagation through the blocks.

    Parts that real pages often have (notices, forms, sidebars, reader comments) are mixed into
    the sequences under their usual names. None if no page has text.
    """
    rng = np.random.default_rng(SEED)
    model = Labeller.fresh(rng)
    read = [seq for seq in map(blocks, pages) if seq]
    if not read:
        return None
    examples = []
    for seq in read:
        start = int(rng.integers(0, max(1, len(seq) - TRAINING_BLOCKS + 1)))
        examples.append((seq[start:start + TRAINING_BLOCKS], part_labels(seq)[start:start + TRAINING_BLOCKS]))
    others = ["header", "aside", "form", "section comments", "div comment", "div cookie notice", "div sidebar", "div related",
              "div banner", "div newsletter", "div share", "ul menu", "div promo"]
    weights = [model.forward, model.backward, model.decide]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(examples))
        for lo in range(0, len(order), 32):
            xs, ys = [], []
            for i in order[lo:lo + 32]:
                seq, labels = list(examples[i][0]), list(examples[i][1])
                around = "article" if any("article" in path for path, _ in seq) else "div"
                for _ in range(int(rng.integers(0, 4))):
                    donor = examples[int(rng.integers(len(examples)))][0]
                    part = others[int(rng.integers(len(others)))]
                    inside = rng.random() < 0.3 and 1.0 in labels
                    at = labels.index(1.0) + 1 if inside else int(rng.choice([0, len(seq)]))
                    path = ("html", "body", *((around,) if inside else ()), *part.split())
                    seq.insert(at, (path, donor[int(rng.integers(len(donor)))][1]))
                    labels.insert(at, 0.0)
                if rng.random() < 0.7:
                    seq = [(tuple("div" if n in _ARTICLE_PARTS else n for n in path), text) for path, text in seq]
                xs.append(vectors(seq, rng))
                ys.append(np.array(labels))
            x, mask = _padded(xs)
            y = np.zeros(mask.shape)
            for i, labels in enumerate(ys):
                y[:len(labels), i] = labels
            states, tape, back_tape = model._both(x, mask)
            error = (_sigmoid(states @ model.decide) - y) * mask / mask.sum()
            d_states = error[:, :, None] * model.decide
            grads = [
                model._unread(model.forward, x, tape, d_states[:, :, :HIDDEN]),
                model._unread(model.backward, x[::-1], back_tape, d_states[::-1, :, HIDDEN:2 * HIDDEN]),
                np.einsum("tn,tnh->h", error, states),
            ]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def extract(df: DataFrame, carry: tuple[str, ...] = ("page_id", "url"), html_col: str = "html", training_pages: int = TRAINING_PAGES) -> DataFrame:
    """(carried columns, text, n_chars): the main text of every whole page, its blocks joined by single spaces.

    The labeller is trained first, on at most ``training_pages`` different pages chosen by a hash
    of their html; up to ``TRAINING_BLOCKS`` blocks from the first ``TRAINING_CHARS`` characters of
    each are used. Pages without main text (or null) have an empty text. Further columns are left
    out, also those named like a result. An empty table gives no rows.
    """
    names = [f"c{i}" for i in range(len(carry))]
    source = df.select(*(F.col(c).alias(n) for c, n in zip(carry, names)), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    # Only hashes are sorted; the few chosen pages are fetched afterwards.
    hashed = source.where("html != ''").select(F.xxhash64("html").alias("hash"), "html")
    chosen = [row[0] for row in hashed.select("hash").distinct().orderBy("hash").limit(training_pages).collect()]
    sample = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min(F.left("html", F.lit(TRAINING_CHARS))).alias("html"))
    trained = train([row["html"] for row in sorted(sample.collect())])
    model = source.sparkSession.sparkContext.broadcast(trained and trained.light())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lo in range(0, len(pdf), 500):
                part = pdf.iloc[lo:lo + 500]
                pages = [blocks(page) for page in part["html"]]
                chances = model.value.label([vectors(page) for page in pages]) if model.value else map(part_labels, pages)
                texts = [" ".join(text for (_, text), p in zip(page, ps) if p >= 0.5) for page, ps in zip(pages, chances)]
                yield part[names].assign(text=texts, n_chars=[len(t) for t in texts])

    types = ", ".join(f"{n} {source.schema[n].dataType.simpleString()}" for n in names)
    return source.mapInPandas(run, f"{types}, text string, n_chars long").withColumnsRenamed(dict(zip(names, carry)))
