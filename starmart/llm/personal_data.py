"""Personal data in texts, and the terms that would give it away once it is gone.

Addresses and numbers are found by pattern.  Over the whole corpus it is then
counted in how many texts terms stand near a protected value, and in how many they
occur at all.  Copies and near copies count as one text.  A term discloses a value to the degree that
seeing the term makes the value expected: their pointwise mutual information over
the information of the value itself, which is 1 for a term found only with it.
Terms above a threshold are generalised along with the value, and also where they
stand without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import checkpoint_root
from starmart.llm import spans as S
from starmart.sources.tables import read_table

# \G: an address may begin right where the one before it ended.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
TERM = "term"

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NEAR = 120  # characters on either side of a value in which terms count as near
MIN_TEXTS = 3  # different texts in which a value, and a term with it, must occur
SHORT = 50  # words of a text below which one other word makes it a different text
FEW_TERMS = 100_000  # so many are sent to every task
DISCLOSURE = 0.9  # share of a value's information that a term may not reach
_WORD = r"[\p{L}\p{N}]{3,}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum to a multiple of 10."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, k: F.when(k % 2 == 0, digit.cast("int"))
        .otherwise(digit.cast("int") * 2 - F.when(digit >= "5", 9).otherwise(0)),
    )
    return F.aggregate(each, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.char_length(digits).between(12, 19) & _passes_luhn(digits)


def patterned_spans(text: Column) -> Column:
    """Spans of email addresses, IP addresses, card numbers and phone numbers, in order."""
    found = F.concat(
        S.of_kind("email", S.matches(text, EMAIL, F.contains(text, F.lit("@")))),
        S.of_kind("ip", S.matches(text, IP),
                  lambda value: F.regexp_like(value, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$"))),
        S.of_kind("card", S.matches(text, CARD), _is_card),
        S.of_kind("phone", S.matches(text, PHONE, F.contains(text, F.lit("+"))),
                  lambda value: F.char_length(_digits(value)).between(9, 15)),
    )
    return S.in_order(found, KINDS)


def _with_words(texts: DataFrame) -> DataFrame:
    """The texts with their words and a key that most near copies of a text share.

    The key is the least hash of three words in a row, or for short texts that of all words.
    """
    rows = texts.withColumn("words", F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, k: F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)),
    )
    return rows.withColumn("copy_key", F.when(F.size("words") < SHORT, F.xxhash64("words"))
                           .otherwise(F.array_min(windows)))


def _mentions(texts: DataFrame) -> DataFrame:
    """A row per protected value of a text, with the terms near it."""
    start, end = F.col("span.start"), F.col("span.end")
    before = F.substring("text", F.greatest(start - NEAR, F.lit(0)) + 1, F.least(start, F.lit(NEAR)))
    after = F.substring("text", end + 1, F.lit(NEAR))
    terms = [F.regexp_extract_all(side, F.lit(_WORD), F.lit(0)) for side in (before, after)]
    return (
        _with_words(texts).select("text_key", "copy_key", "text", F.explode("spans").alias("span"))
        .select(
            "text_key", "copy_key", F.concat_ws(":", "span.kind", "span.value").alias("value"),
            F.array_distinct(F.concat(*terms)).alias("terms"),
        )
    )


def _among(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """The rows whose term is one of ``terms``."""
    return rows.join(F.broadcast(terms) if terms.count() <= FEW_TERMS else terms, "term", "left_semi")


def disclosing_terms(documents: DataFrame, mentions: DataFrame, text_column: str) -> DataFrame:
    """Values and the terms that disclose them: value, term, disclosure."""
    values = (
        mentions.groupBy("value").agg(F.count_distinct("copy_key").alias("n_value"))
        .where(F.col("n_value") >= MIN_TEXTS)
    )
    together = (
        mentions.join(values, "value")
        .select("value", "n_value", "copy_key", F.explode("terms").alias("term"))
        .groupBy("value", "n_value", "term").agg(F.count_distinct("copy_key").alias("n_both"))
        .where(F.col("n_both") >= MIN_TEXTS)
        .checkpoint()
    )
    if together.isEmpty():
        return together.select("value", "term", F.lit(0.0).alias("disclosure"))
    texts = _with_words(documents.select(F.coalesce(F.col(text_column), F.lit("")).alias("text")))
    total = float(texts.agg(F.count_distinct("copy_key")).first()[0])
    information = F.log2(total / F.col("n_value"))
    shared = F.log2(F.col("n_both") * total / (F.col("n_term") * F.col("n_value")))
    disclosure = F.when(information > 0, shared / information)

    def disclosing(counts: DataFrame) -> DataFrame:
        return together.join(counts, "term").withColumn("disclosure", disclosure).where(
            F.col("disclosure") >= DISCLOSURE
        ).select("value", "term", "disclosure")

    # A term stands in at least the texts that have it near a value: that rules out common words.
    near = mentions.select("copy_key", F.explode("terms").alias("term"))
    possible = disclosing(near.groupBy("term").agg(F.count_distinct("copy_key").alias("n_term")))
    used = texts.select("copy_key", F.explode(F.array_distinct("words")).alias("term"))
    overall = _among(used, possible.select("term").distinct().checkpoint())
    return disclosing(overall.groupBy("term").agg(F.count_distinct("copy_key").alias("n_term")))


def find_personal_data(
    documents: DataFrame, text_column: str = "text", spans_column: str = "spans"
) -> DataFrame:
    """The documents with spans of personal data and of terms that disclose it.

    Kinds are email, ip, card, phone and term; a null text has no spans.  A column
    already named ``spans_column`` is replaced.
    """
    checkpoint_root(documents.sparkSession)
    kept = documents.drop(spans_column).withColumn("_text_key", S.text_key(text_column))
    text = F.coalesce(F.col(text_column), F.lit(""))
    scanned = kept.select(F.col("_text_key").alias("text_key"), text.alias("text")).select(
        "text_key", "text", patterned_spans(F.col("text")).alias("spans")
    )
    with_data = scanned.where(F.size("spans") > 0).dropDuplicates(["text_key"]).checkpoint()
    mentions = _mentions(with_data).checkpoint()
    terms = disclosing_terms(documents, mentions, text_column).select("term").distinct().checkpoint()
    marked = with_data.select(F.col("text_key").alias("_marked_key"), F.col("spans").alias("_spans"))
    none = F.array().cast(marked.schema["_spans"].dataType)
    found = kept.join(marked, F.col("_text_key") == F.col("_marked_key"), "left").withColumn(
        spans_column, F.coalesce("_spans", none)
    ).drop("_marked_key", "_spans")
    if terms.isEmpty():
        return found.drop("_text_key")
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))
    used = _among(kept.select(F.col("_text_key").alias("_term_key"), F.explode(words).alias("term")), terms)
    patterns = used.groupBy("_term_key").agg(F.concat(
        F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.collect_set("term"), "|"), F.lit(r")(?![\p{L}\p{N}])")
    ).alias("_pattern"))
    free = F.filter(
        S.of_kind(TERM, S.matches(text, F.col("_pattern"))),
        lambda term: ~F.exists(
            spans_column, lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"])),
    )
    both = S.in_order(F.concat(spans_column, free), (*KINDS, TERM))
    return (
        found.join(patterns, F.col("_text_key") == F.col("_term_key"), "left")
        .withColumn(spans_column, F.when(F.col("_pattern").isNotNull(), both).otherwise(F.col(spans_column)))
        .drop("_text_key", "_term_key", "_pattern")
    )


def sanitise(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with personal data and disclosing terms generalised to their kind.

    ``a@b.example`` becomes ``<EMAIL>``; a disclosing term becomes ``<TERM>``.
    """
    found = find_personal_data(documents, text_column, "_found")
    clean = S.replaced(
        F.col(text_column), F.col("_found"), lambda s: F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))
    )
    return found.withColumn(text_column, clean).select(*documents.columns)


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the patterned kinds and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    patterned = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select(
        "doc_id",
        *(S.count_of(kind, F.col("spans")).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(S.listed(patterned), 256).alias("base_sha256"),
        S.listed(F.col("spans")).alias("spans"),
    )
