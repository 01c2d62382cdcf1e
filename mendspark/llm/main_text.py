"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks.  Each is read as two vectors, the mean of learned vectors for the tags above it and
that for its hashed words, and a few numbers for its shape.  A bidirectional LSTM in numpy passes over the whole sequence, so a block's label also
depends on what surrounds it, and labels every block as article or not.

Pages rarely say which blocks are the article, so the model learns from examples made of real ones.  In a bounded sample
of pages, those that mark their article with a tag of its own are examples as they are, and tell article texts from others.
The layouts in ``ARTICLE`` and ``AROUND`` arrange both kinds anew.  Half of these pages get names that say nothing, so that
length, links, wording and position must tell.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendspark.llm.page_blocks import Block, blocks
from mendspark.llm.text import or_empty

# Tag paths that hold an article, and those of menus, headers, footers, sidebars, notices, adverts, forms and comments.
ARTICLE = ("article", "main", "main article", "div .content", "div .post .body", "div .entry .content",
           "div .article .text", "section .story", "div .main div .text", "td .content")
AROUND = ("nav ul li", "nav", "div .menu ul li", "div .navigation", "div .breadcrumb", "header", "div .header", "footer",
          "div .footer", "aside", "div .sidebar", "div .sidebar ul li", "div .widget", "div .cookie .notice", "div .consent",
          "div .notice", "div .banner", "div .ad", "div .ads", "div .advert", "div .promo", "div .sponsored",
          "div .popup", "form", "div .login form", "div .newsletter", "div .search", "section .comments",
          "div .comments div .comment", "ol .comment .list li", "div .replies", "div .related", "div .share",
          "div .disqus .thread", "div .discussion", "div .responses", "div .reactions")
COMMENTS = tuple(path for path in AROUND if any(word in path for word in ("comment", "replies", "disqus", "discussion", "responses", "reactions")))
# Tags that mean the article, and those that mean its surroundings.
MARKED_ARTICLE, MARKED_AROUND = frozenset({"article", "main"}), frozenset({"nav", "header", "footer", "aside", "form"})
SAMPLE = 400
STRETCH = 200  # blocks that training reads in a row
PATH_BUCKETS, WORD_BUCKETS, WIDTH, HIDDEN = 1 << 11, 1 << 11, 16, 24
SHAPE = 5  # numbers that the output reads too
INPUTS = 2 * WIDTH + SHAPE
EPOCHS, PAGES_AT_ONCE, RATE = 10, 32, 0.01
PADDED_BLOCKS = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _path_buckets(path: str) -> list[int]:
    return sorted(zlib.crc32(word.encode()) % PATH_BUCKETS for word in {*path.split(), "page"})


def _shapes(found: list[Block]) -> np.ndarray:
    """How much of each block is links, how long it is, whether it ends like a sentence, and what its tags mean."""
    def tagged(block: Block) -> tuple[bool, bool]:
        tags = block.path.split()
        return not MARKED_ARTICLE.isdisjoint(tags), not MARKED_AROUND.isdisjoint(tags)

    return np.array([(3 * min(1.0, b.linked / len(b.text)), np.log2(len(b.text)) / 8, b.text[-1] in ".!?:\"”", *tagged(b)) for b in found], np.float32)


def _word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of the texts in a row, and where each text's words begin."""
    letters = np.frombuffer((" " + "\n".join(texts)).encode("utf-8", "replace"), np.uint8)
    breaks = np.flatnonzero((letters == 32) | (letters == 10))
    place = np.arange(len(letters), dtype=np.uint64) - np.repeat(breaks, np.diff(np.r_[breaks, len(letters)])).astype(np.uint64)
    hashes = np.add.reduceat((letters.astype(np.uint64) + (place << np.uint64(8))) ** np.uint64(2) * (place > 0), breaks)
    first = np.r_[0, np.flatnonzero(letters[breaks] == 10)]
    return (hashes * _ODD >> np.uint64(64 - 11)).astype(np.int64), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lstm(x: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (pages, blocks, HIDDEN) for inputs (pages, blocks, n); ``keep`` collects what training needs."""
    n, states = x.shape[2], np.empty((*x.shape[:2], HIDDEN), np.float32)
    inputs = x @ weights[:n] + weights[-1]
    h = c = np.zeros((len(x), HIDDEN), np.float32)
    for t in range(x.shape[1]):
        z = inputs[:, t] + h @ weights[n:-1]
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        before, enter, forget = c, gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN]
        c = forget * before + enter * new
        if keep is not None:
            keep.append((h, before, c, gates, new))
        h = states[:, t] = gates[:, 2 * HIDDEN:] * np.tanh(c)
    return states


def _lstm_gradient(x: np.ndarray, weights: np.ndarray, kept: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and the weights, given those of the hidden states."""
    n, to_x, to_weights = x.shape[2], np.empty_like(x), np.zeros_like(weights)
    next_h = next_c = np.zeros((len(x), HIDDEN), np.float32)
    for t in range(x.shape[1] - 1, -1, -1):
        h, before, c, gates, new = kept[t]
        enter, forget, leave = np.split(gates, 3, axis=1)
        bent, h_error = np.tanh(c), error[:, t] + next_h
        c_error = next_c + h_error * leave * (1 - bent ** 2)
        z = np.concatenate([c_error * new * enter * (1 - enter), c_error * before * forget * (1 - forget),
                            h_error * bent * leave * (1 - leave), c_error * enter * (1 - new ** 2)], axis=1)
        next_c, next_h = c_error * forget, z @ weights[n:-1].T
        to_x[:, t] = z @ weights[:n].T
        to_weights[:n] += x[:, t].T @ z
        to_weights[n:-1] += h.T @ z
        to_weights[-1] += z.sum(0)
    return to_x, to_weights


class BlockLabeller:
    """The model: vectors of path and word buckets, one LSTM per direction, and a linear output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.normal(size=shape) * 0.2).astype(np.float32)
        # Tags and words that training never sees say nothing.
        self.weights = {"path": np.zeros((PATH_BUCKETS, WIDTH), np.float32), "word": np.zeros((WORD_BUCKETS, WIDTH), np.float32),
                        "ahead": normal(INPUTS + HIDDEN + 1, 4 * HIDDEN), "back": normal(INPUTS + HIDDEN + 1, 4 * HIDDEN),
                        "out": normal(2 * HIDDEN + SHAPE + 1)}
        self.paths: dict[str, np.ndarray] = {}

    def _place(self, pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and column of every block in the padded batch, and each cell's column when its page is read backwards."""
        size = np.array([len(page) for page in pages])
        row = np.repeat(np.arange(len(pages)), size)
        column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        cells = np.arange(size.max())[None, :]
        return row, column, np.where(cells < size[:, None], size[:, None] - 1 - cells, cells)

    def scores(self, pages: list[list[Block]]) -> np.ndarray:
        """Log odds of being article text for all blocks of the (non-empty) pages in a row."""
        w, (row, column, backwards) = self.weights, self._place(pages)
        x = np.zeros((*backwards.shape, INPUTS), np.float32)
        found = [block for page in pages for block in page]
        buckets, first = _word_buckets([block.text for block in found])
        n_words = np.diff(np.r_[first, len(buckets)])[:, None]
        x[row, column, WIDTH:2 * WIDTH] = np.add.reduceat(w["word"][buckets], first) / n_words
        x[row, column, 2 * WIDTH:] = _shapes(found)
        for k, block in enumerate(found):
            if block.path not in self.paths:
                if len(self.paths) > 100_000:
                    self.paths.clear()
                self.paths[block.path] = w["path"][_path_buckets(block.path)].mean(0)
            x[row[k], column[k], :WIDTH] = self.paths[block.path]
        rows = np.arange(len(pages))[:, None]
        both = np.concatenate([_lstm(x, w["ahead"]), _lstm(x[rows, backwards], w["back"])[rows, backwards], x[..., 2 * WIDTH:]], axis=2)
        return (both @ w["out"][:-1] + w["out"][-1])[row, column]

    def train(self, examples: list[tuple[list[Block], list[int]]], seed: int = 0) -> BlockLabeller:
        """Fit to pages with one label per block, by gradient descent with Adam's step sizes."""
        random, w = np.random.default_rng(seed), self.weights
        mean, square = ({name: np.zeros_like(v) for name, v in w.items()} for _ in range(2))
        examples = sorted(examples, key=lambda example: len(example[0]))  # pages of a batch are padded to one length
        step, batches = 0, -(-len(examples) // PAGES_AT_ONCE)
        for _ in range(EPOCHS):
            for k in random.permutation(batches):
                chosen = examples[PAGES_AT_ONCE * k:PAGES_AT_ONCE * (k + 1)]
                gradient = self._gradient([page for page, _ in chosen], np.concatenate([labels for _, labels in chosen]))
                step += 1
                rate = RATE * (1 - step / (EPOCHS * batches + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for name, g in gradient.items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.001 * (g * g - square[name])
                    w[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-8)
        self.paths = {}
        return self

    def _gradient(self, pages: list[list[Block]], labels: np.ndarray) -> dict[str, np.ndarray]:
        w, (row, column, backwards) = self.weights, self._place(pages)
        found, rows = [block for page in pages for block in page], np.arange(len(pages))[:, None]
        paths = [_path_buckets(block.path) for block in found]
        path, path_first = np.concatenate(paths), np.cumsum([0, *map(len, paths[:-1])])
        word, word_first = _word_buckets([block.text for block in found])
        x = np.zeros((*backwards.shape, INPUTS), np.float32)
        x[row, column, 2 * WIDTH:] = _shapes(found)
        sizes = {}
        for part, name, buckets, first in ((slice(0, WIDTH), "path", path, path_first), (slice(WIDTH, 2 * WIDTH), "word", word, word_first)):
            sizes[name] = np.diff(np.r_[first, len(buckets)])
            x[row, column, part] = np.add.reduceat(w[name][buckets], first) / sizes[name][:, None]
        ahead, back = [], []
        reverse = x[rows, backwards]
        both = np.concatenate([_lstm(x, w["ahead"], ahead), _lstm(reverse, w["back"], back)[rows, backwards], x[..., 2 * WIDTH:]], axis=2)
        error = np.zeros(backwards.shape, np.float32)
        error[row, column] = (_sigmoid(both @ w["out"][:-1] + w["out"][-1])[row, column] - labels) / len(labels)
        to_states = error[..., None] * w["out"][:-1]
        to_x, to_ahead = _lstm_gradient(x, w["ahead"], ahead, to_states[..., :HIDDEN])
        to_reverse, to_back = _lstm_gradient(reverse, w["back"], back, to_states[..., HIDDEN:2 * HIDDEN][rows, backwards])
        to_x += to_reverse[rows, backwards]
        gradient = {"ahead": to_ahead, "back": to_back,
                    "out": np.r_[np.einsum("bt,bth->h", error, both), error.sum()].astype(np.float32)}
        for part, name, buckets in ((slice(0, WIDTH), "path", path), (slice(WIDTH, 2 * WIDTH), "word", word)):
            order = np.argsort(buckets, kind="stable")
            own, first = np.unique(buckets[order], return_index=True)
            of_block = np.repeat(np.arange(len(found)), sizes[name])[order]
            gradient[name] = np.zeros_like(w[name])
            gradient[name][own] = np.add.reduceat((to_x[row, column, part] / sizes[name][:, None])[of_block], first)
        return gradient


def examples_from(pages: list[list[Block]], seed: int = 0) -> list[tuple[list[Block], list[int]]]:
    """Labelled pages: those that mark their article, and as many again laid out anew from the same blocks."""
    random = np.random.default_rng(seed)
    marked = [(page, [int(not MARKED_ARTICLE.isdisjoint(block.path.split())) for block in page]) for page in pages if page]
    examples = [(page, labels) for page, labels in marked if any(labels)]
    every = [block for page in pages for block in page] or [Block("", "text", 0)]
    prose = [block for page, labels in examples for block, label in zip(page, labels) if label] or [b for b in every if not b.linked] or every
    other = [block for page, labels in examples for block, label in zip(page, labels) if not label] or [b for b in every if b.linked] or every
    headings, menus = [block for block in prose if len(block.text) < 100] or prose, [block for block in other if block.linked] or other
    pick = lambda values: values[random.integers(len(values))]

    def shortened(text: str, often: float = 0.15) -> str:
        """Now and then only the first word: short paragraphs belong to an article too."""
        return text.split()[0] + "." if random.random() < often else text

    examples += [([block._replace(text=shortened(block.text, often), linked=0) if label and block.path[-1] == "p" else block for block, label in zip(page, labels)], labels)
                 for page, labels in examples for often in (0.15, pick((0.15, 0.15, 0.9)))]

    def unnamed(path: str) -> str:
        """The path with its names exchanged for ones that say nothing, and telling tags for plain ones."""
        plain = MARKED_AROUND | MARKED_ARTICLE | {"section"}
        return " ".join(f".{chr(97 + random.integers(26))}" if step[0] == "." else "div" if step in plain else step for step in path.split())

    for _ in range(5 * max(len(pages), SAMPLE // 4)):
        page, labels = [], []
        outer = pick(("html body", "html body div .page", "html body div .wrapper", "body", "html body table tr"))
        named = unnamed if random.random() < 0.5 else str

        def around(above: str, paths: tuple[str, ...] = AROUND, named=named) -> None:
            path = pick(paths)
            # Comments read like articles, so only names can tell them.
            named, texts = (str, prose) if path in COMMENTS and random.random() < 0.7 else (named, menus if random.random() < 0.5 else other)
            path = named(path)
            for _ in range(random.integers(1, 7)):
                block = pick(texts)
                page.append(Block(f"{above} {path}{pick(('', ' p', ' div'))}", block.text, block.linked))
                labels.append(0)

        for _ in range(random.integers(0, 4)):
            around(outer)
        article = f"{outer} {named(pick(ARTICLE))}"
        for k in range(random.integers(1, 15)):
            heading = k == 0 and random.random() < 0.7
            tag = " h1" if heading else pick((" p", " p", " p", "", " h2", " ul li", " blockquote"))
            text = pick(headings if heading or tag == " h2" else prose).text
            page.append(Block(article + tag, text if heading else shortened(text), 0))
            labels.append(1)
            if random.random() < 0.1:
                around(article, AROUND if random.random() < 0.5 else COMMENTS, str)
        for _ in range(random.integers(0, 4)):
            around(outer)
        examples.append((page, labels))
    return examples


def fit(pages: DataFrame, sample: int = SAMPLE) -> BlockLabeller:
    """Train on up to ``sample`` pages, drawn by a hash of their page_id; long ones count as several."""
    drawn = (pages.where("html IS NOT NULL AND page_id IS NOT NULL").select("page_id").distinct()
             .orderBy(F.xxhash64("page_id"), "page_id").limit(sample))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page_id, page in zip(batch["page_id"], batch["html"]):
                found = blocks(page)
                yield pd.DataFrame({"page_id": page_id, "path": [b.path for b in found], "linked": [b.linked for b in found],
                                    "text": [b.text for b in found], "k": range(len(found))})

    rows = (pages.select("page_id", or_empty(F.col("html")).alias("html")).join(F.broadcast(drawn), "page_id")
            .mapInPandas(split, "page_id long, path string, linked int, text string, k int")
            .orderBy("page_id", "k", "path", "text").toPandas())
    sampled = [list(map(Block, page["path"], page["text"], page["linked"]))
               for _, page in rows.groupby(["page_id", rows["k"] // STRETCH])]
    return BlockLabeller().train(examples_from(sampled))


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id, url, text``: the blocks of each page that are article text, in order, with empty lines between.

    Whole pages are read.  NULL and empty pages, and pages without an article, have an empty text.  Every row is returned.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model.weights)

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labeller = BlockLabeller()
        labeller.weights = shared.value
        for batch in batches:
            texts = [""] * len(batch)
            found = sorted(((len(page), k, page) for k, page in enumerate(map(blocks, batch)) if page), key=lambda f: f[:2])
            while found:
                together = max(1, min(len(found), PADDED_BLOCKS // found[-1][0], 256))
                group, found = found[-together:], found[:-together]
                labels = iter(labeller.scores([page for _, _, page in group]) > 0)
                for _, k, page in group:
                    texts[k] = "\n\n".join(block.text for block, label in zip(page, labels) if label)
            yield pd.Series(texts, dtype=object)

    return pages.select("page_id", "url", article(or_empty(F.col("html"))).alias("text"))
