"""Rule-based cleaning that judges lines first and documents afterwards.

Each line is checked for punctuation that prose would not have, for the look of a
navigation bar or menu and for boilerplate phrases; failing lines are removed.  A document
that loses too much of its text that way is rejected, as is one that is very short
or mostly repeats itself.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]++"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in three-word windows that occur again
MIN_KEPT = 0.5  # share of a document's characters that its good lines must hold

# Symbols and exclamation marks that a line may have for each of its words.
MAX_ODD = 0.2
# Separators between links, of which a line of prose has fewer than three.
SEPARATORS = "|»›·•"
# A menu is a run of lines this short that do not end like a sentence or part of one.
MENU_LINES, MENU_WORDS, MENU_CHARS = 5, 3, 40
SENTENCE_ENDS = tuple(".!?…:;,\"”’')")
# In a text with 1 for each such line and 0 for others, every 1 in a long enough run.
_IN_MENU = "|".join(f"(?<=1{{{k}}})1(?=1{{{MENU_LINES - 1 - k}}})" for k in range(MENU_LINES))
BOILERPLATE = (
    "all rights reserved", "cookie policy", "we use cookies", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "click here", "sign up for", "subscribe to our",
    "copyright ©", "released under the", "licensed under the",
)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _SPACES))


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(_without(text, characters))


def _has_boilerplate(text: Column) -> Column:
    lower, found = F.lower(text), F.lit(False)
    for phrase in BOILERPLATE:
        found |= F.contains(lower, F.lit(phrase))
    return found


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    return (
        (_count(line, SYMBOLS + "!") <= MAX_ODD * (_count(line, " ") + 1))
        & (_count(line, SEPARATORS) < 3)
        & ~_has_boilerplate(line)
    )


def _menu_lines(lines: Column) -> Column:
    """For each line '-' if it belongs to a menu, else another character."""
    def bare(line: Column) -> Column:
        text = F.btrim(line, F.lit(_SPACE))
        return (F.char_length(text) <= MENU_CHARS) & (_count(text, " ") < MENU_WORDS) & ~F.right(
            text, F.lit(1)).isin(*SENTENCE_ENDS)

    flags = F.array_join(F.transform(lines, lambda line: F.when(bare(line), "1").otherwise("0")), "")
    return F.when(F.contains(flags, F.lit("1" * MENU_LINES)), F.split(F.regexp_replace(flags, _IN_MENU, "-"), ""))


def _covered(starts: Column) -> Column:
    """How many words three-word windows cover that begin at ``starts``, in order."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, k: F.struct(
            (k + 3).alias("end"), (done["n"] + k + 3 - F.greatest(done["end"], k)).alias("n")
        ),
        lambda done: done["n"],
    )


def judge(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with measures of their texts, the cleaned text and a verdict.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, cleaned (the good lines) and kept.  They replace columns of the
    same name.  A null text has no words, so it fails.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "cleaned", "kept")
    rows = documents.drop(*(c for c in made if c != text_column))
    others = rows.columns
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    hashes = F.transform(_words(text), lambda word: F.xxhash64(word))
    odd = _count(text, "".join(dict.fromkeys(SYMBOLS + "!" + SEPARATORS)))
    rows = rows.select(
        *others, lines.alias("_lines"), hashes.alias("_hashes"), odd.alias("_odd"),
        (F.char_length(text) - _count(text, _SPACE)).cast("long").alias("word_chars"),
        F.when(odd == 0, 0).otherwise(_count(text, SYMBOLS)).cast("long").alias("n_symbols"),
        # Only lines of texts with a sign of trouble are looked at one by one.
        ((odd > 0) | _has_boilerplate(text)).alias("_doubtful"), _menu_lines(lines).alias("_menu"),
    )
    in_prose = F.when(F.col("_menu").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda line, k: F.get("_menu", k) != "-"))
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
        lambda h, k: F.xxhash64(h, F.get("_hashes", k + 1), F.get("_hashes", k + 2)),
    )
    rows = rows.select(
        *others, "_lines", "word_chars", "n_symbols", windows.alias("_windows"),
        F.size("_hashes").cast("long").alias("n_words"),
        F.when(F.col("_doubtful"), F.filter(in_prose, good_line)).otherwise(in_prose)
        .alias("_good"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    # Windows by hash, where a text has equal ones: those then stand side by side.
    placed = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda w, k: F.struct(w.alias("w"), k.alias("k")))),
    )
    rows = rows.withColumn("_placed", placed)
    repeated = F.filter("_placed", lambda x, k: (
        F.get("_placed", k + 1)["w"].eqNullSafe(x["w"])
        | F.get("_placed", k - 1)["w"].eqNullSafe(x["w"])
    ))
    starts = F.sort_array(F.transform(repeated, lambda x: x["k"]))
    rows = rows.withColumn("n_repeat_words", F.coalesce(_covered(starts), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    )
    size = F.char_length(_without(F.array_join("_good", ""), _SPACE))
    return rows.select(
        *others, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.array_join("_good", "\n").alias("cleaned"),
        (~failed & (size >= MIN_KEPT * F.col("word_chars"))).alias("kept"),
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text", "cleaned")
