"""Toxicity scores from a weighted lexicon.

Texts and terms are folded first: lower case, look-alike letters of other
scripts and digits that stand for letters become the plain letter; numbers
stay.  One Aho-Corasick pass finds all terms of the lexicon; those inside an
exception phrase do not count, and of those that overlap the strongest does.
The score follows from the sum of their weights per word.

The lexicon is learned from labelled texts: words and word beginnings that
toxic texts use far more often than clean ones, with their log ratio as weight.
Exceptions are phrases with a term that clean texts use and toxic ones do not.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.labels import is_held_out, known_labels
from starmart.sources.tables import read_table

# Letters of other scripts that look like Latin ones, and digits written for letters.
# l and 1 count as i, since 1 stands for either.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k",
    "м": "m", "н": "h", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ԝ": "w",
    "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "l": "i",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
_LETTERS, _DIGITS = str.maketrans(LOOKALIKES), str.maketrans(DIGITS)
_NUMBER = re.compile(r"[0-9]+")
_WORD = re.compile(r"[^\W_]+")
# Harmless phrases that may hold a term, besides those that are learned.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pond scum")

PREFIXES = (4, 5, 6)  # lengths of word beginnings that may become terms
MIN_TEXTS = 3  # toxic texts that use a term
MIN_WEIGHT = 2.5  # a term's log ratio, less 1.5 standard errors
MIN_CLEAN = 3  # clean texts that use an exception phrase
TOXIC = 0.7
FOLDS, HELD_OUT = 3, 1


class Term(NamedTuple):
    text: str  # folded
    begins: bool  # whether it matches any word that begins with it
    weight: float | None  # None for a phrase whose terms are harmless


def _fold_number(number: re.Match[str]) -> str:
    """Digits next to a letter are folded; a number by itself stays."""
    text, start, end = number.string, *number.span()
    within = text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
    return number[0].translate(_DIGITS) if within else number[0]


def fold_text(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return _NUMBER.sub(_fold_number, text.lower().translate(_LETTERS))


def _terms(text: str) -> set[str]:
    """Words of a folded text, and their beginnings marked by a star."""
    words = set(_WORD.findall(text))
    return words | {f"{w[:n]}*" for n in PREFIXES for w in words if len(w) > n}


def _use(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each text, with a key that most near copies of the text share."""
    for batch in batches:
        for text in batch.column("text").to_pylist():
            terms = list(_terms(fold_text(text or "")))
            key = min((zlib.crc32(x.encode()) for x in terms), default=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array([key] * len(terms), pa.int64())],
                ["term", "text_key"],
            )


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each batch a term occurs; the empty term counts all texts."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for text in batch.column("text").to_pylist():
            counts.update(_terms(fold_text(text or "")))
            counts[""] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
            ["term", "n"],
        )


def learn_lexicon(texts: DataFrame) -> list[Term]:
    """Terms from rows of text and label (1 toxic, 0 clean); others are ignored.

    Near copies of a toxic text count about once.  No toxic text, no terms.  Only
    terms of clear weight leave the executors.  A term goes only if another one finds
    what it finds: a beginning of it, or one that begins with it in as many toxic texts.
    """
    used = texts.where("label = 1").select("text").mapInArrow(_use, "term string, text_key long")
    used = used.distinct().checkpoint()
    toxic = used.select("text_key").distinct().count()
    clean = (
        texts.where("label = 0").select("text").mapInArrow(_count, "term string, n long")
        .groupBy("term").agg(F.sum("n").alias("other")).checkpoint()
    )
    every = clean.where("term = ''").first()
    total = every["other"] if every else 0
    n, other = F.col("n") + 0.5, F.coalesce("other", F.lit(0)) + 0.5
    weight = F.log(n / (toxic + 1)) - F.log(other / (total + 1))
    clear = (
        used.groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_TEXTS)
        .join(clean, "term", "left").withColumn("weight", weight)
        .where(F.col("weight") - 1.5 * F.sqrt(1 / n + 1 / other) >= MIN_WEIGHT)
    )
    found = [(row.n, Term(row.term.rstrip("*"), row.term.endswith("*"), row.weight)) for row in clear.collect()]
    found.sort(key=lambda x: (-x[0] * x[1].weight, x[1].begins, -len(x[1].text), x[1].text))
    lexicon: list[Term] = []
    beginnings: set[str] = set()
    same: set[tuple[str, int]] = set()  # beginnings of kept terms, with the number of their texts
    for n_texts, term in found:
        starts = [term.text[:k] for k in range(1, len(term.text) + 1)]
        if beginnings.isdisjoint(starts) and not (term.begins and (term.text, n_texts) in same):
            lexicon.append(term)
            same.update((start, n_texts) for start in starts)
            if term.begins:
                beginnings.add(term.text)
    return lexicon + _harmless_phrases(texts, lexicon) if lexicon else []


def _harmless_phrases(texts: DataFrame, terms: list[Term]) -> list[Term]:
    """Phrases of two words, one a term, that several clean texts use and no toxic one does."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms, ())
        for batch in batches:
            for text, label in zip(*(batch.column(x).to_pylist() for x in ("text", "label")), strict=True):
                phrases = list(lexicon.phrases(fold_text(text or "")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrases, pa.string()), pa.array([label] * len(phrases), pa.int64())],
                    ["phrase", "label"],
                )

    used = texts.where("label IN (0, 1)").select("text", "label").mapInArrow(find, "phrase string, label long")
    harmless = used.groupBy("phrase").agg(F.count("*").alias("n"), F.max("label").alias("toxic")).where(
        (F.col("n") >= MIN_CLEAN) & (F.col("toxic") == 0))
    return sorted(Term(row.phrase, False, None) for row in harmless.collect())


class Lexicon:
    """Finds weighted terms in one pass over a text."""

    def __init__(self, terms: Iterable[Term], exceptions: Iterable[str] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        entries: dict[str, list] = {}  # a word and a beginning may be spelled alike
        for phrase in map(fold_text, exceptions):
            entries.setdefault(phrase, []).append((len(phrase), False, None))
        for term in terms:
            entries.setdefault(term.text, []).append((len(term.text), term.begins, term.weight))
        for text, values in entries.items():
            self.automaton.add_word(text, values)
        self.automaton.make_automaton()

    def _found(self, text: str) -> tuple[list, list]:
        """Terms and harmless phrases in a folded text: start, end, weight."""
        found, harmless = [], []
        for last, values in self.automaton.iter(text):
            for size, begins, weight in values:
                start, end = last - size + 1, last + 1
                if start and text[start - 1].isalnum() or (
                    not begins and end < len(text) and text[end].isalnum()
                ):
                    continue
                (harmless if weight is None else found).append((start, end, weight))
        return found, harmless

    def phrases(self, text: str) -> set[str]:
        """Every term in a folded text with the word before it, and with the word after it."""
        found, out = self._found(text)[0], set()
        if found:
            words = [m.span() for m in _WORD.finditer(text)]
            starts = [start for start, _ in words]
            for start, _, _ in found:
                at = bisect_right(starts, start) - 1
                pairs = zip(words[max(at - 1, 0) : at + 1], words[max(at, 1) : at + 2], strict=False)
                out |= {text[a:d] for (a, b), (c, d) in pairs if text[b:c] == " "}
        return out

    def weight(self, text: str) -> float:
        """Summed weight of the terms in a folded text, overlapping ones counted once."""
        found, harmless = self._found(text)
        total = strongest = reached = 0
        for start, end, weight in sorted(found):
            if any(a <= start and end <= b for a, b, _ in harmless):
                continue
            if start >= reached:
                total, strongest = total + strongest, 0
            strongest, reached = max(strongest, weight), max(reached, end)
        return total + strongest

    def score(self, text: str | None) -> float:
        """0 for a text without terms, towards 1 the more weight there is per word."""
        folded = fold_text(text or "")
        weight = 100 * self.weight(folded)
        return weight / (weight + len(_WORD.findall(folded))) if weight else 0.0


def score_toxicity(
    documents: DataFrame, terms: list[Term], text_column: str = "text", score_column: str = "score"
) -> DataFrame:
    """The documents with a toxicity score from 0 to 1; a null text scores 0.

    A column already named ``score_column`` is replaced.
    """
    kept = documents.drop(score_column)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column)).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lexicon.score(x) for x in texts], pa.float64())],
                [*batch.schema.names, score_column],
            )

    return kept.mapInArrow(score, kept.withColumn(score_column, F.lit(0.0)).schema)


def lexicon_from_labels(documents: DataFrame, labels: DataFrame) -> list[Term]:
    """Terms learned from the documents that have a label outside the held-out third."""
    known = known_labels(labels, "toxic", FOLDS, HELD_OUT)
    return learn_lexicon(documents.select("doc_id", "text").join(known, "doc_id"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned outside the held-out third."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    terms = lexicon_from_labels(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, terms).select(
        "doc_id", is_held_out("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
