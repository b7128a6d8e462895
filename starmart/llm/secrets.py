"""Credentials in texts, with parts that only mean something together.

Strong patterns are reported as they are.  Weak candidates, such as a long random
token or a value named ``pwd``, are reported only when a complementary part stands
in the same scope: a secret near an access identifier or an endpoint, an identifier
near a secret.  Candidates and parts are rows joined by text and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.context import checkpoint_root
from starmart.llm import spans as S
from starmart.llm.columns import set_aside
from starmart.sources.tables import read_table

_VALUE = r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ASSIGN = r"(?i:password|passwd|secret|token|api_?key)" + _VALUE
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
STRONG = ("assign", "access", "hex")

# Weak candidates: what names an account, a value that is likely a secret, a place to use it.
IDENTIFIER = r"(?i:\b(?:user(?:name|_?id)?|login|account|client_?id|access_?key_?id))" + _VALUE
SECRET = (
    r"(?i:\b(?:pwd|pass|passphrase|private_?key|access_?key|auth|credentials?))" + _VALUE
    + r"|(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
    r"[A-Za-z0-9+/_-]{20,}+={0,2}"
)
ENDPOINT = (
    r"(?i:\b(?:https?|ftps?|sftp|ssh|jdbc:[a-z]++|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://)[^\s\"'<>]++"
    r"|(?i:\b(?:host(?:name)?|endpoint|server|bucket))" + _VALUE
)
SCOPE = 400  # characters between complementary parts

KINDS = (*STRONG, "identifier", "secret")


def _named_value(value: Column) -> Column:
    return F.char_length(F.regexp_extract(value, ASSIGN, 1)) >= 6


def _linked(parts: DataFrame) -> DataFrame:
    """Weak candidates with a complementary part within ``SCOPE``, as spans per text.

    A complement ends at most ``SCOPE`` before the candidate starts, or starts at most
    ``SCOPE`` behind its end.  Those positions are cut into blocks of ``SCOPE``, and each
    candidate looks into the two blocks on either side that can hold them, however long
    the parts are; so a text full of candidates makes no pairs of all.
    """

    def block(position: str, further: int = 0) -> Column:
        return F.floor(F.col(position) / SCOPE) + further

    def place(behind: bool, number: Column) -> Column:
        return F.struct(F.lit(behind).alias("behind"), number.alias("block"))

    rows = parts.select("text_key", F.explode("parts").alias("part"))
    weak = rows.where(F.col("part.kind").isin("identifier", "secret")).select(
        "text_key", "part",
        F.explode(F.array(
            place(False, block("part.start", -1)), place(False, block("part.start")),
            place(True, block("part.end")), place(True, block("part.end", 1)),
        )).alias("place"),
    )
    role = F.when(F.col("part.kind").isin("assign", "hex", "secret"), "secret").when(
        F.col("part.kind") == "endpoint", "endpoint").otherwise("identifier")
    others = rows.select(
        F.col("text_key").alias("other_key"), role.alias("role"),
        F.col("part.start").alias("from"), F.col("part.end").alias("to"),
        F.explode(F.array(place(False, block("part.end")), place(True, block("part.start"))))
        .alias("other_place"),
    )
    near = (
        (F.col("text_key") == F.col("other_key"))
        & (F.col("place.behind") == F.col("other_place.behind"))
        & (F.col("place.block") == F.col("other_place.block"))
        & F.when(F.col("place.behind"), (F.col("from") - F.col("part.end")).between(0, SCOPE))
        .otherwise((F.col("part.start") - F.col("to")).between(0, SCOPE))
        & F.when(F.col("part.kind") == "secret", F.col("role") != "secret")
        .otherwise(F.col("role") == "secret")
    )
    return weak.join(others, near, "left_semi").groupBy("text_key").agg(
        F.collect_set("part").alias("linked")
    )


def find_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with ``spans`` of their secrets in place of the texts.

    Kinds: assign (a named value of 6 or more characters), access (a key id), hex
    (a long hexadecimal run), and the weak kinds identifier and secret.  A null
    text has no spans.  A column already named ``spans`` or ``text_key`` is replaced.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    # Every complementary part is named or a key id.
    linkable = named | F.contains(text, F.lit("AKIA"))
    strong = F.concat(
        S.of_kind("assign", S.matches(text, ASSIGN, named), _named_value),
        S.of_kind("access", S.matches(text, ACCESS)),
        S.of_kind("hex", S.matches(text, HEX)),
    )
    weak = F.concat(
        S.of_kind("identifier", S.matches(text, IDENTIFIER, named)),
        S.of_kind("secret", S.matches(text, SECRET, linkable)),
        S.of_kind("endpoint", S.matches(text, ENDPOINT, named)),
    )
    others, named_again = set_aside(documents, text_column, "spans", "text_key")
    found = (
        documents.select(*others, S.text_key(text_column).alias("text_key"), strong.alias("strong"), weak.alias("weak"))
        .checkpoint()
    )
    # A weak match of what a strong pattern has found says nothing new.
    fresh = F.filter("weak", lambda w: ~F.exists(
        "strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    parts = (
        found.where(F.size("weak") > 0).select("text_key", F.concat("strong", fresh).alias("parts"))
        .dropDuplicates(["text_key"])
    )
    spans = F.concat("strong", F.coalesce("linked", F.slice("strong", 1, 0)))
    return found.join(_linked(parts), "text_key", "left").select(
        *named_again, S.in_order(spans, KINDS).alias("spans")
    )


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds and all spans."""
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_secrets(documents).select(
        "doc_id",
        *(S.count_of(kind, F.col("spans")).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(S.listed(strong), 256).alias("base_sha256"),
        S.listed(F.col("spans")).alias("spans"),
    )
