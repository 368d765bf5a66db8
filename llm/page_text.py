"""Main text of web pages: a recurrent network labels every block with the whole page in view.

A page is cut into its leaf blocks. Each is a vector of its tag path and of its words, both
hashed. A bidirectional LSTM, in numpy, reads the row of blocks forwards and backwards and
tells which belong to the article. It learns from pages whose markup names their parts;
in training, parts are also renamed, moved into the article and hidden, so that words,
lengths and neighbours count as well as names.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import long_texts

PATH, WORDS, HIDDEN = 96, 32, 24  # width of the hashed tag path and words, and of each direction's state
SAMPLE = 300  # pages that the network learns from
EPOCHS, RATE = 12, 0.02
CELLS = 20_000  # blocks, padding included, that are labelled at once

INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = ("script", "style", "template", "noscript", "svg", "textarea", "select", "title", "iframe", "object")
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
#: Names of page parts that aren't the article's text.
OTHER_PARTS = ("nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "advertisement", "banner", "promo",
               "sponsored", "cookie", "notice", "consent", "newsletter", "subscribe", "comment", "comments", "reply", "related", "share",
               "social", "breadcrumb", "pagination", "login", "search", "copyright", "button", "dialog", "popup", "widget", "toolbar")
ARTICLE_PARTS = ("article", "main")

_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN_TAGS)})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WHITE = re.compile(r"\s+")
Block = tuple[tuple[str, ...], str, bool]  # names on its tag path, text, whether all of it is links


def blocks(page: str | None) -> list[Block]:
    """The page's leaf blocks in order: runs of text between block-level tags, references decoded, white space made even."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    run: list[str] = []
    linked, plain, at, in_link = 0, 0, 0, 0
    page = page or ""

    def end() -> None:
        nonlocal linked, plain
        text = _WHITE.sub(" ", html.unescape("".join(run))).strip()
        if text:
            found.append((tuple(n for _, names in stack for n in names), text, linked > 0 and not plain))
        run.clear()
        linked = plain = 0

    for m in _MARKUP.finditer(page):
        text = page[at:m.start()]
        at = m.end()
        if text:
            run.append(text)
            if text.strip():
                linked, plain = linked + (in_link > 0), plain + (in_link == 0)
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if m[2] else 1
            elif tag == "br":
                run.append(" ")
            continue
        end()
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in CLOSED_BY_NEXT and stack and stack[-1][0] == tag:
                stack.pop()
            names = re.split(r"[^a-z0-9]+", " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower()) if m[4] else []
            stack.append((tag, (tag, *filter(None, names))))
    run.append(page[at:])
    plain += bool(page[at:].strip())
    end()
    return found


def _slot(word: str, width: int) -> int:
    return zlib.crc32(word.encode()) % width


def vectors(found: list[Block], slots: dict[str, int]) -> np.ndarray:
    """One row for each block. `slots` keeps the slots of names between calls."""
    out = np.zeros((len(found), PATH + WORDS + 4), np.float32)
    for i, (names, text, linked) in enumerate(found):
        for n in names:
            at = slots.get(n)
            if at is None:
                at = slots[n] = _slot(n, PATH)
            out[i, at] = 1
        words = text.split(" ")
        out[i, PATH:PATH + WORDS] = np.bincount([hash_word(w) for w in words], minlength=WORDS) / len(words)
        out[i, -4:] = linked, min(len(words), 100) / 50, text[-1] in ".!?…", 1
    return out


def hash_word(word: str) -> int:
    """A word's slot, by its lower-cased ends and its length."""
    word = word.lower()
    return (ord(word[0]) * 31 + ord(word[-1]) * 7 + len(word)) % WORDS


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        width = PATH + WORDS + 4 + HIDDEN
        self.w = [rng.normal(0, width**-0.5, (2, width, 4 * HIDDEN)).astype(np.float32), np.zeros((2, 4 * HIDDEN), np.float32),
                  rng.normal(0, 0.2, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32)]
        self.w[1][:, HIDDEN:2 * HIDDEN] = 1  # remember, to begin with

    def _read(self, x: np.ndarray, mask: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, kept = np.zeros((len(x), x.shape[1], HIDDEN), np.float32), []
        for t in range(len(x))[::-1 if way else 1]:
            z = np.concatenate([x[t], h], axis=1)
            g = z @ self.w[0][way] + self.w[1][way]
            i, f, o = (1 / (1 + np.exp(-g[:, k * HIDDEN:(k + 1) * HIDDEN])) for k in range(3))
            u, m = np.tanh(g[:, 3 * HIDDEN:]), mask[t][:, None]
            kept.append((t, z, i, f, o, u, c, m))
            c = m * (f * c + i * u)
            h = o * np.tanh(c)
            out[t] = h
        return out, kept

    def __call__(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Each block's probability of being article text; x is blocks by pages by features."""
        both = np.concatenate([self._read(x, mask, way)[0] for way in (0, 1)], axis=2)
        return 1 / (1 + np.exp(-(both @ self.w[2] + self.w[3])))

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, by going back through the steps of both directions."""
        reads = [self._read(x, mask, way) for way in (0, 1)]
        both = np.concatenate([r[0] for r in reads], axis=2)
        off = (1 / (1 + np.exp(-(both @ self.w[2] + self.w[3]))) - wanted) * mask / mask.sum()
        found = [np.zeros_like(w) for w in self.w]
        found[2][:], found[3][:] = np.tensordot(off, both, 2), off.sum()
        for way, (_, kept) in enumerate(reads):
            own = self.w[2][way * HIDDEN:(way + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, z, i, f, o, u, c, m in reversed(kept):
                dh = dh + off[t][:, None] * own
                now = np.tanh(m * (f * c + i * u))
                dc = (dc + dh * o * (1 - now**2)) * m
                g = np.concatenate([dc * u * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - u**2)], axis=1)
                found[0][way] += z.T @ g
                found[1][way] += g.sum(0)
                dh, dc = (g @ self.w[0][way].T)[:, -HIDDEN:], dc * f
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different length side by side, blocks first, and which places are real."""
    x = np.zeros((max(map(len, pages)), len(pages), PATH + WORDS + 4), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, p in enumerate(pages):
        x[:len(p), k], mask[:len(p), k] = p, 1
    return x, mask


def _told(names: tuple[str, ...]) -> bool | None:
    """Whether markup alone names a block as article text; None if it doesn't say."""
    if not set(names).isdisjoint(OTHER_PARTS):
        return False
    return True if not set(names).isdisjoint(ARTICLE_PARTS) else None


def _varied(found: list[Block], other: list[Block], rng: np.random.Generator) -> list[tuple[Block, bool]]:
    """A training page: `found` with its parts renamed, and a part of another page put in somewhere."""
    rename = {n: str(rng.choice(OTHER_PARTS)) for n in OTHER_PARTS}
    body = ("div", str(rng.choice(["content", "post", "entry", "story", "text", "body"]))) if rng.random() < 0.3 else None
    rows = []
    for names, text, linked in found:
        label = _told(names)
        if label is not None:
            changed: list[str] = []
            for n in names:
                other_name = ("div", rename[n]) if n in rename and rng.random() < 0.5 else None
                changed += other_name or (body if body and n in ARTICLE_PARTS else None) or (n,)
            names = tuple(changed)
            rows.append(((names, text, linked), label))
    if other and rows:
        at, part = int(rng.integers(len(rows) + 1)), ("div", str(rng.choice(OTHER_PARTS)))
        near = rows[min(at, len(rows) - 1)][0][0][:3]
        k = int(rng.integers(len(other)))
        rows[at:at] = [(((*near, *part, "p"), text, linked), False) for _, text, linked in other[k:k + int(rng.integers(1, 5))]]
    return rows


def learn_labeller(pages: list[str], seed: int = 0) -> BlockLabeller:
    """A labeller trained on the parts that these pages' markup names."""
    rng, net = np.random.default_rng(seed), BlockLabeller(seed)
    parsed = [b for b in map(blocks, pages) if b]
    steps, mean, square = 0, [np.zeros_like(w) for w in net.w], [np.zeros_like(w) for w in net.w]
    for _ in range(EPOCHS if parsed else 0):
        order = rng.permutation(len(parsed))
        for a in range(0, len(order), 25):
            rows = [r for i in order[a:a + 25] if (r := _varied(parsed[i], parsed[int(rng.integers(len(parsed)))], rng))]
            if not rows:
                continue
            x, mask = padded([vectors([b for b, _ in r], {}) for r in rows])
            x[..., :PATH] *= rng.random(x[..., :PATH].shape) > 0.1
            wanted = np.zeros_like(mask)
            for k, r in enumerate(rows):
                wanted[:len(r), k] = [label for _, label in r]
            steps += 1
            for w, g, m, v in zip(net.w, net.gradients(x, mask, wanted), mean, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                w -= RATE * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-6)
    return net


def main_texts(pages: list[str | None], net: BlockLabeller) -> list[str]:
    """The article text of each page, a line for each block."""
    found, slots, out = [blocks(p) for p in pages], {}, [""] * len(pages)
    order, a = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i])), 0
    while a < len(order):
        z = a + 1
        while z < len(order) and z - a < 512 and (z - a + 1) * len(found[order[z]]) <= CELLS:
            z += 1
        some = order[a:z]
        told = net(*padded([vectors(found[i], slots) for i in some])) > 0.5
        for k, i in enumerate(some):
            out[i] = "\n".join(text for (_, text, _), yes in zip(found[i], told[:, k]) if yes)
        a = z
    return out


def extract_pages(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """`pages` (page_id, url, html) as page_id, url, text and n_chars.

    The labeller learns from the `sample` pages whose page_id hashes lowest. Null and empty
    pages, and pages without article text, have an empty text. Repeated rows stay.
    """
    long_texts(pages.sparkSession)
    picked = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    texts = pages.where("html is not null").join(F.broadcast(picked), "page_id", "semi").select("page_id", "html").toPandas()
    net = learn_labeller(texts.sort_values(["page_id", "html"])["html"].tolist())

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([t for a in range(0, len(html), 500) for t in main_texts(html[a:a + 500].tolist(), net)], dtype=object)

    found = pages.select("page_id", "url", text("html").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
