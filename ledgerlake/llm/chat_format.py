"""Format conversations as training text with a loss mask, and read them back; Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import prepare

# The template: a block is OPEN, a role, TEXT, the texts of its turns with NEXT between them, END.  Inside roles and
# texts every "<|" is written "<||", so none of them can hold a mark.
OPEN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def stretches(items: Column) -> Column:
    """The list cut into lists of about the square root of its length.  Passing over each of them and then over their
    totals keeps the work on long lists far below the square of their length."""
    n = F.size(items)
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(n)).cast("int"))
    return F.transform(F.sequence(F.lit(0), F.floor(F.greatest(n - 1, F.lit(0)) / width).cast("int")),
                       lambda i: F.slice(items, i * width + 1, width))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", learn_from: str = "assistant") -> DataFrame:
    """One row for each conversation of ``turns`` (``id_col``, ``turn``, ``role``, ``text``): ``formatted``, and ``loss``,
    a list of (start, length) in code points: the text of every turn with the role ``learn_from``.

    Turns go by number; a missing number comes last, and ties go by role, then text.  Repeated rows all stay.
    Neighbouring turns of one role form one block.  A null role or text is empty; rows without an id form one
    conversation.  Other columns of ``turns`` are ignored.
    """
    prepare(turns.sparkSession)
    whole = turns.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("_turns"))
    own = F.col("_turns")

    def write(turn: Column, i: Column) -> Column:
        begins = (i == 0) | (F.get(own, i - 1)["role"] != turn["role"])
        ends = (i == F.size(own) - 1) | (F.get(own, i + 1)["role"] != turn["role"])
        return F.struct(
            F.when(begins, F.concat(F.lit(OPEN), escape(turn["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT)).alias("before"),
            escape(turn["text"]).alias("text"), F.when(ends, F.lit(END)).otherwise(F.lit("")).alias("after"),
            (turn["role"] == learn_from).alias("learn"))

    span = "struct<start:int,length:int>"
    begin = lambda at: F.struct(at.alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    size = lambda part: F.length(part["before"]) + F.length(part["text"]) + F.length(part["after"])

    def starts(stretch: Column) -> Column:
        sizes = F.transform(stretch, lambda parts: F.aggregate(parts, F.lit(0), lambda n, p: n + size(p)))
        return F.aggregate(sizes, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))

    def mark(state: Column, part: Column) -> Column:
        start, length = state["at"] + F.length(part["before"]), F.length(part["text"])
        return F.struct((start + length + F.length(part["after"])).alias("at"), F.when(
            part["learn"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), length.alias("length")))))
            .otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
    spans = F.transform(F.arrays_zip("_stretches", starts(F.col("_stretches")).alias("at")), lambda z: F.when(
        z["_stretches"].isNotNull(), F.aggregate(z["_stretches"], begin(z["at"]), mark, lambda s: s["spans"]))
        .otherwise(F.array().cast(f"array<{span}>")))
    return (whole.select(id_col, F.transform(own, write).alias("_parts"))
            .select(id_col, text.alias("formatted"), stretches(F.col("_parts")).alias("_stretches"))
            .select(id_col, "formatted", F.flatten(spans).alias("loss")))


def read_conversations(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The inverse, from ``formatted`` and ``loss`` alone: ``turns``, a list of (role, text), and ``loss_text``, all text
    under the loss mask, unescaped."""
    def read(block: Column) -> Column:
        halves = F.split(F.substr(block, F.lit(len(OPEN) + 1)), r"<\|text\|>")
        return F.transform(F.split(F.get(halves, F.lit(1)), r"<\|next\|>"), lambda t: F.struct(
            unescape(F.get(halves, F.lit(0))).alias("role"), unescape(t).alias("text")))

    def cut(spans: Column) -> Column:
        first, last = F.get(spans, F.lit(0)), F.element_at(spans, -1)
        return F.struct(spans.alias("spans"), F.substr("formatted", first["start"] + 1, last["start"] + last["length"] - first["start"])
                        .alias("text"))

    def said(piece: Column) -> Column:
        begin = F.get(piece["spans"], F.lit(0))["start"]
        return F.array_join(F.transform(piece["spans"], lambda s: unescape(
            F.substr(piece["text"], s["start"] - begin + 1, s["length"]))), "")

    pieces = F.transform(F.filter(stretches(F.col("loss")), lambda s: F.size(s) > 0), cut)
    blocks = F.filter(F.split("formatted", r"<\|end\|>"), lambda b: b != "")
    return formatted.select(
        id_col, "formatted", F.flatten(F.transform(blocks, read)).alias("turns"),
        F.array_join(F.transform(pieces, said), "").alias("loss_text"))


def digest(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Sizes and digests of what ``read_conversations`` gives back."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return conversations.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
