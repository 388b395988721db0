"""Chat transcripts as training text, checked by parsing the text back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Opening and closing marker of a turn by role. Other roles are named in their marker, in hexadecimal.
MARKERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s>", "</s>"),
}
#: One whole turn: the text up to the first closing marker.
_TURN = (r"(?s)<<SYS>>\n.*?\n<</SYS>>\n|\[INST\] .*? \[/INST\]|<s>.*?</s>|\[ROLE [0-9A-F]*\].*?\[/ROLE\]")
#: Characters that begin a marker or an escape, and what stands for them in an escaped text.
_ESCAPES = {"\\": "\\0", "[": "\\1", "<": "\\2"}


def _escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.concat(F.lit("\\"), text)


def _unescape(content: Column) -> Column:
    """The text of a turn's content; an escaped one begins with a backslash."""
    text = F.substring(content, F.lit(2), F.length(content))
    for plain, escaped in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return F.when(content.startswith("\\"), text).otherwise(content)


def _by_role(role: Column, known: dict[str, Column], other: Column) -> Column:
    for name, value in known.items():
        other = F.when(role == name, value).otherwise(other)
    return other


def _opening(role: Column) -> Column:
    return _by_role(role, {r: F.lit(m[0]) for r, m in MARKERS.items()}, F.concat(F.lit("[ROLE "), F.hex(role), F.lit("]")))


def _closing(role: Column) -> Column:
    return _by_role(role, {r: F.lit(m[1]) for r, m in MARKERS.items()}, F.lit("[/ROLE]"))


def _parse_turn(turn: Column) -> Column:
    """Role and text of one rendered turn."""
    named = F.decode(F.unhex(F.regexp_extract(turn, r"^\[ROLE ([0-9A-F]*)\]", 1)), "utf-8")
    role = named
    for name, (opening, _) in MARKERS.items():
        role = F.when(turn.startswith(opening), F.lit(name)).otherwise(role)
    begin, end = F.length(_opening(role)), F.length(_closing(role))
    content = F.substring(turn, begin + 1, F.length(turn) - begin - end)
    return F.struct(role.alias("role"), _unescape(content).alias("text"))


def parse_transcript(formatted: str) -> Column:
    """Turns (role, text) of a formatted transcript, by its grammar alone."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), _parse_turn)


def loss_text(formatted: str, spans: str) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substring(F.col(formatted), s["start"] + 1, s["length"]))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation as one training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by number (null first), then role, then text, so
    repeated rows stay and have a fixed place. Null role or text is empty text; rows with
    a null ``conv_id`` form one conversation.

    Each turn is rendered plainly and parsed back. Where that does not give the
    same role and text, the text is escaped. Returns ``conv_id``, ``formatted``,
    ``loss_spans`` (offset and length in characters of what the assistant says) and
    ``same``, whether the whole text parses back to the source.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.struct("role", "text")
    plain = F.concat(_opening(F.col("role")), "text", _closing(F.col("role")))
    escaped = F.concat(_opening(F.col("role")), _escape(F.col("text")), _closing(F.col("role")))
    rendered = (rows.withColumn("plain", plain)
                .withColumn("piece", F.when(parse_transcript("plain") == F.array(source), F.col("plain")).otherwise(escaped)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opening, closing = F.length(_opening(F.col("role"))), F.length(_closing(F.col("role")))
    placed = (rendered.withColumn("place", F.row_number().over(order)).withColumn("before", F.coalesce(before, F.lit(0)))
              .withColumn("span", F.when(F.col("role") == "assistant", F.struct(
                  (F.col("before") + opening).cast("int").alias("start"),
                  (F.length("piece") - opening - closing).alias("length")))))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "piece", "span", source.alias("source")))).alias("turns"))
    return (whole.withColumn("formatted", F.array_join("turns.piece", ""))
            .select("conv_id", "formatted", F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
                    (parse_transcript("formatted") == F.col("turns.source")).alias("same")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests per conversation, read back from the formatted text and its loss mask."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (format_conversations(turns).withColumn("turns", parse_transcript("formatted"))
            .withColumn("loss", loss_text("formatted", "loss_spans"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "same"))
