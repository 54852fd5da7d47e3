"""Conversations as training text, from turns with typed content parts.

A turn's parts (text, image, audio, document) are visited in order: texts are
escaped and joined, other parts leave a placeholder, a reference to their file
and the number of tokens that a model will expand them to.  The template marks turns
with control strings.  The same strings inside texts are escaped and can be
read back, so no text can end its turn or start another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Tokens for each unit: an image tile, a second of audio, a page.
TOKENS = {"image": 256, "audio": 25, "document": 800}
PART = "struct<kind: string, text: string, ref: string, units: double>"


def escape(text: Column) -> Column:
    """Put one more backslash between "<" and "|", however many there are."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: str = "text") -> Column:
    """Content of a turn that is only a text."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def _written(part: Column) -> Column:
    """What a part leaves in the text."""
    return F.when(part["kind"].isin(*TOKENS), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def _tokens(part: Column) -> Column:
    rate = F.lit(0)
    for kind, n in TOKENS.items():
        rate = F.when(part["kind"] == kind, n).otherwise(rate)
    return F.ceil(F.coalesce(part["units"], F.lit(1.0)) * rate).cast("long")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row a conversation of ``turns`` (conv_id, turn, role, parts).

    ``formatted`` is the training text.  ``loss_spans`` says where the texts of assistant turns
    are in it (start and length in code points).  ``attachments`` lists the files behind the placeholders in
    order, with kind and token count, and ``attachment_tokens`` is their sum.  Turns go by
    number, then role and text; null roles are empty, and a part of an unknown kind counts as text.
    """
    # Role names are encoded like a URL, so that none contains a line end or a control string.
    head = F.concat(F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    pieces = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"),
        F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts")).withColumn(
        "pieces", F.transform("parts", _written))
    whole = pieces.withColumn("piece", F.concat("head", F.array_join("pieces", "\n"), F.lit(TURN_END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "piece")
    placed = whole.withColumn("nth", F.row_number().over(order)).withColumn(
        "before", F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece"))

    def span(piece: Column, i: Column) -> Column:
        ahead = F.aggregate(F.slice("pieces", F.lit(1), i), F.lit(0), lambda n, p: n + F.length(p) + 1)
        return F.struct((F.col("before") + F.length("head") + ahead).alias("start"), F.length(piece).cast("long").alias("length"),
                        F.col("parts")[i]["kind"].isin(*TOKENS).alias("placeholder"))

    spans = F.when(F.col("role") == TRAINED_ROLE, F.filter(
        F.transform("pieces", span), lambda s: ~F.coalesce(s["placeholder"], F.lit(False))))
    files = F.transform(F.filter("parts", lambda p: p["kind"].isin(*TOKENS)), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    turn = F.struct("nth", "piece", spans.alias("spans"), files.alias("files"))
    lists = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    present = F.filter(F.col("t")["spans"], lambda s: s.isNotNull())
    return lists.select(
        "conv_id", F.array_join(F.col("t")["piece"], "").alias("formatted"),
        F.transform(F.flatten(present), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.col("t")["files"]).alias("attachments")).withColumn(
        "attachment_tokens", F.aggregate(F.col("attachments")["tokens"], F.lit(0).cast("long"), lambda a, b: a + b))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""
    def read(turn: Column) -> Column:
        name = F.substring_index(turn, "\n", 1)
        return F.struct(F.url_decode(F.substring(name, F.lit(len(TURN_START) + 1), F.length(name))).alias("role"),
                        unescape(F.substring(turn, F.length(name) + 2, F.length(turn))).alias("text"))

    parts = F.split(formatted, TURN_END.replace("|", r"\|"), -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), read)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text that the loss mask covers, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
