"""Removal of benchmark passages from training documents.

A suffix automaton over the words of all benchmark items is run along each
document; at every word it knows the longest passage of any item that ends
there.  Passages as long as the window are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.words import WORD_BYTES
from starmart.sources.tables import read_table

WINDOW = 13
MIN_COVERAGE = 0.05  # share of a document's words from which on shorter hits are cut out too
MAX_COVERAGE = 0.5  # share from which on the whole document goes
# The items are sent to every task; test sets are small, and more is refused.
MAX_ITEM_CHARS = 64_000_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and characters outside ASCII."""
    return (text or "").encode().translate(WORD_BYTES).split()


class PassageAutomaton:
    """Generalised suffix automaton over word sequences, each with an id.

    A window is ``window`` consecutive words of an item; an item of fewer words,
    but not none, is one window.
    """

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.parent, self.length = [-1], [0]
        items = [(key, words) for key, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.owners: list[set] = [set() for _ in self.length]
        self.whole: list[list[tuple[int, object]]] = [[] for _ in self.length]
        for key, words in items:
            self._own(key, words)
        # Nearest state on the way to the root that ends a whole short item.
        self.short = [-1] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.short[state] = state if self.whole[state] else self.short[self.parent[state]]

    def _add(self, length: int, steps: dict[bytes, int], parent: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.parent.append(parent)
        return len(self.length) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """State of the passage read so far plus ``word``."""
        known = self.steps[last].get(word)
        if known is not None:
            return self._exact(last, word, known)
        state = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.parent[last]
        if last >= 0:
            self.parent[state] = self._exact(last, word, self.steps[last][word])
        return state

    def _exact(self, source: int, word: bytes, target: int) -> int:
        """``target``, or a split-off state when it also stands for longer passages."""
        if self.length[target] == self.length[source] + 1:
            return target
        split = self._add(self.length[source] + 1, dict(self.steps[target]), self.parent[target])
        self.parent[target] = split
        while source >= 0 and self.steps[source].get(word) == target:
            self.steps[source][word] = split
            source = self.parent[source]
        return split

    def _own(self, key: object, words: list[bytes]) -> None:
        state = 0
        for word in words:
            state = self.steps[state][word]
            at = state
            while self.length[at] >= self.window and key not in self.owners[at]:
                self.owners[at].add(key)
                at = self.parent[at]
        if len(words) < self.window:
            self.whole[state].append((len(words), key))

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Runs [start, end) of words inside windows, and the ids of their items."""
        steps, parent, lengths, short = self.steps, self.parent, self.length, self.short
        root, window = steps[0], self.window
        runs: list[list[int]] = []
        keys: set = set()
        state = matched = 0
        for at, word in enumerate(words):
            if word not in root:
                state = matched = 0
                continue
            step = steps[state].get(word)
            while step is None:
                state = parent[state]
                matched = lengths[state]
                step = steps[state].get(word)
            state = step
            matched += 1
            if matched >= window:
                self._mark(runs, at + 1 - window, at + 1)
                top = state
                while lengths[parent[top]] >= window:
                    top = parent[top]
                keys |= self.owners[top]
            if short[state] >= 0:
                self._mark_short(runs, keys, state, matched, at + 1)
        return runs, keys

    def _mark_short(self, runs, keys, state, matched, end) -> None:
        """Whole items of fewer words than the window that end here."""
        state = self.short[state]
        while state >= 0:
            for size, key in self.whole[state]:
                if size <= matched:
                    self._mark(runs, end - size, end)
                    keys.add(key)
            state = self.short[self.parent[state]]

    @staticmethod
    def _mark(runs: list[list[int]], start: int, end: int) -> None:
        while runs and runs[-1][1] >= start:
            start = min(start, runs.pop()[0])
        runs.append([start, end])


def _items(benchmark: DataFrame, id_column: str, text_column: str) -> list:
    rows = benchmark.select(F.col(id_column).cast("string").alias("id"),
                            F.col(text_column).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_ITEM_CHARS:
        raise ValueError(f"benchmark items have {size} characters, more than {MAX_ITEM_CHARS}")
    return [(row.id, words_of(row.text)) for row in rows.collect()]


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Per document: its id, n_words, n_hit and item_ids.

    n_hit counts the words inside any occurrence of a benchmark window, item_ids
    (strings) are the items with such windows; equal item ids count once.  Rows
    keep their ids as they are, repeated or null; a text without words has no hits.
    """
    items = _items(benchmark, item_id, item_text)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = PassageAutomaton(items, window)
        for batch in batches:
            sizes, hits, keys = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                runs, found = passages.hits(words)
                sizes.append(len(words))
                hits.append(sum(end - start for start, end in runs))
                keys.append(list(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()),
                 pa.array(keys, pa.list_(pa.string()))],
                ["id", "n_words", "n_hit", "item_ids"],
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([
        rows.schema["id"], T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()), T.StructField("item_ids", T.ArrayType(T.StringType())),
    ])
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_column)


def without_passages(
    text: str, passages: PassageAutomaton, min_coverage: float, max_coverage: float
) -> str | None:
    """``text`` without its benchmark passages; None if they cover too much of it.

    Passages as long as the window always go; those of shorter items only if all hits
    together cover ``min_coverage`` of the words.
    """
    while True:
        spans = [m.span() for m in _WORD.finditer(text.encode().translate(WORD_BYTES))]
        runs, _ = passages.hits(words_of(text))
        hit = sum(end - start for start, end in runs)
        if hit < min_coverage * len(spans):
            runs = [run for run in runs if run[1] - run[0] >= passages.window]
        if not runs:
            return text
        if hit >= max_coverage * len(spans):
            return None
        data, kept, done = text.encode(), [], 0
        for start, end in runs:
            kept.append(data[done : spans[start][0]])
            done = spans[end - 1][1]
        text = b"".join([*kept, data[done:]]).decode()


def remove_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    min_coverage: float = MIN_COVERAGE,
    max_coverage: float = MAX_COVERAGE,
) -> DataFrame:
    """The documents with benchmark passages cut out, all other columns as they are.

    A document goes when passages cover ``max_coverage`` of its words.  Items shorter than
    the window are cut out only where passages cover at least ``min_coverage``.
    """
    items = _items(benchmark, item_id, item_text)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = PassageAutomaton(items, window)
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = [
                None if x is None else without_passages(x, passages, min_coverage, max_coverage)
                for x in batch.column(at).to_pylist()
            ]
            kept = [new is not None or not old.is_valid
                    for new, old in zip(texts, batch.column(at), strict=True)]
            column = pa.array(texts, batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), column).filter(pa.array(kept, pa.bool_()))

    return documents.mapInArrow(remove, documents.schema)


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a verdict per document."""
    found = find_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words")))
        .alias("contaminated"),
    )
