"""Chat formatting with any template, and the spans of every turn in its output.

The template is a black box: a function from the turns so far to one string.
Successive prefixes of a conversation are rendered, and what each new turn
appends to the previous output is that turn's span.  A template that changes
what it had already written is noticed.  Nothing needs to be known about the
template's marks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Marks of the plain template; inside texts their first character is doubled by an escape.
OPEN, CLOSE, END, ESCAPE = "[INST] ", " [/INST]", "</s>", "\\"


def escape(text: str) -> str:
    """``text`` with an escape before every character that could begin a mark."""
    for char in (ESCAPE, "[", "<"):
        text = text.replace(char, ESCAPE + char)
    return text


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    if ESCAPE not in text:
        return text
    parts = text.split(ESCAPE + ESCAPE)
    return ESCAPE.join(p.replace(ESCAPE, "") for p in parts)


def plain_template(turns: list[Turn]) -> str:
    """Each turn as an opening mark, the role, a closing mark, the text and an end mark; role and text are escaped."""
    return "".join(f"{OPEN}{escape(role)}{CLOSE}{escape(text)}{END}" for role, text in turns)


def read_plain(formatted: str) -> tuple[str, str, int, int]:
    """Role and text of one formatted turn, and where its escaped text begins and ends."""
    middle = formatted.index(CLOSE, len(OPEN))
    start, end = middle + len(CLOSE), len(formatted) - len(END)
    return unescape(formatted[len(OPEN):middle]), unescape(formatted[start:end]), start, end


@dataclass
class Span:
    """Where a turn lies in the output, and whether rendering it changed earlier output."""

    start: int
    end: int
    rewrote: bool


def turn_spans(turns: list[Turn], template: Template) -> tuple[str, list[Span]]:
    """The conversation as formatted, and each turn's span in it.

    Only two outputs are held at a time.  Where a turn rewrites history, its span
    begins at the first character that changed and earlier spans end there.
    """
    before, spans = "", []
    for n in range(1, len(turns) + 1):
        now = template(turns[:n])
        rewrote = not now.startswith(before)
        start = _common(before, now) if rewrote else len(before)
        if rewrote:
            for s in spans:
                s.start, s.end = min(s.start, start), min(s.end, start)
        spans.append(Span(start, len(now), rewrote))
        before = now
    return before, spans


def _common(a: str, b: str) -> int:
    """Length of the common beginning of two strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


_SPAN = T.StructType([T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()),
                      T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                      T.StructField("rewrote", T.BooleanType()), T.StructField("loss", T.BooleanType())])


def format_conversations(turns: DataFrame, template: Template = plain_template, learned: tuple[str, ...] = ("assistant",),
                         conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted``, and ``spans`` of its turns.

    ``turns`` has one row per turn.  A span gives turn, role, start and end in the
    output (code points, end exclusive), whether the template rewrote earlier
    output for it, and whether the turn counts for the loss (roles in ``learned``).

    Turns are taken by number; equal numbers by role and text, null numbers first.
    Null roles and texts count as empty.  Rows with a null id form one
    conversation.  Other columns are ignored.
    """
    rows = turns.select(turns[conv_id].alias("id"), F.struct(
        turns[turn].cast("long").alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
        F.coalesce(turns[text], F.lit("")).alias("text")).alias("t"))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    out = T.StructType([T.StructField("formatted", T.StringType()), T.StructField("spans", T.ArrayType(_SPAN))])

    def one(turns: list[dict]) -> dict:
        formatted, spans = turn_spans([(t["role"], t["text"]) for t in turns], template)
        return {"formatted": formatted, "spans": [
            {"turn": t["turn"], "role": t["role"], "start": s.start, "end": s.end, "rewrote": s.rewrote,
             "loss": t["role"] in learned} for t, s in zip(turns, spans)]}

    kind = pa.struct([("formatted", pa.string()), ("spans", pa.list_(pa.struct(
        [("turn", pa.int64()), ("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
         ("rewrote", pa.bool_()), ("loss", pa.bool_())])))])

    @F.arrow_udf(out)
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            yield pa.array((one(c.as_py()) for c in conversations), kind)

    return whole.select(F.col("id").alias(conv_id), render("turns").alias("f")).select(conv_id, "f.*")


def read_turns(formatted: str, spans: Iterable[dict]) -> list[tuple[str, str, bool]]:
    """Role, text and loss flag of every turn, read back from a plain-template output."""
    out = []
    for s in spans:
        role, text, _, _ = read_plain(formatted[s["start"]:s["end"]])
        out.append((role, text, s["loss"]))
    return out


def conversation_digests(formatted: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Digests of what a plain-template output holds, read back from it.

    Columns: n_turns, turns_sha256 (role and text of every turn, each followed by
    a line feed), loss_chars and loss_sha256 (all text that counts for the loss,
    end to end), formatted_chars.
    """
    import hashlib

    out = T.StructType([T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
                        T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
                        T.StructField("formatted_chars", T.LongType())])

    def one(text: str, spans: list[dict]) -> dict:
        turns = read_turns(text, spans)
        loss = "".join(t for _, t, counts in turns if counts)
        said = "".join(f"{r}\n{t}\n" for r, t, _ in turns)
        return {"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                "formatted_chars": len(text)}

    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    @F.arrow_udf(out)
    def digest(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for text, spans in batches:
            yield pa.array((one(t.as_py(), s.as_py()) for t, s in zip(text, spans)), kind)

    return formatted.select(conv_id, digest("formatted", "spans").alias("d")).select(conv_id, "d.*")
