"""Chat records of many layouts as canonical turns, and turns as training text.

A record's layout is known by a fingerprint: the hash of the nested field paths that it
fills.  The fingerprint selects a declared mapping to turns of role and text.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
# What chat models read as control strings, behind the character that each begins with. A
# text gets a backslash between the two, or one more where it has some.
_CONTROL = r"(\||/?s>|<SYS>>|</SYS>>|/?INST\]|(?:start|end)_of_turn>|bos>|eos>)"
_PLAIN = r"([<\[])(\\*)" + _CONTROL
_ESCAPED = r"([<\[])\\(\\*)" + _CONTROL

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


class Layout(NamedTuple):
    """``needs`` and ``may`` are field paths; ``turns`` builds the turns from the columns."""

    name: str
    needs: tuple[str, ...]
    may: tuple[str, ...]
    turns: Callable[[set[str]], Column]


def _turn(role: str | Column, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _listed(column: str, role: str, text: str) -> Callable[[set[str]], Column]:
    def turns(_: set[str]) -> Column:
        known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(column, lambda m: _turn(F.coalesce(known[m[role]], m[role]), m[text]))

    return turns


def _pair(ask: str, answer: str, more: str | None = None, system: str | None = None) -> Callable[[set[str]], Column]:
    def turns(there: set[str]) -> Column:
        asked = F.concat_ws("\n\n", ask, more) if more in there else F.col(ask)
        both = F.array(_turn("user", asked), _turn("assistant", F.col(answer)))
        if system not in there:
            return both
        return F.when(F.col(system).isNull(), both).otherwise(F.concat(F.array(_turn("system", F.col(system))), both))

    return turns


LAYOUTS = (
    Layout("messages", ("messages[].role", "messages[].content"), (), _listed("messages", "role", "content")),
    Layout("conversations", ("conversations[].from", "conversations[].value"), (), _listed("conversations", "from", "value")),
    Layout("instruction", ("instruction", "output"), ("input", "system"), _pair("instruction", "output", "input", "system")),
    Layout("prompt_response", ("prompt", "response"), ("system",), _pair("prompt", "response", None, "system")),
    Layout("prompt_completion", ("prompt", "completion"), ("system",), _pair("prompt", "completion", None, "system")),
    Layout("question", ("question", "answer"), ("system",), _pair("question", "answer", None, "system")),
)


def field_paths(kind: T.DataType, above: str = "") -> list[str]:
    """The paths of all plain fields of a schema; ``[]`` stands for the items of an array."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{above}[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{above}.{f.name}" if above else f.name)]
    return [above]


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.sort_array(paths), "\n"))


def with_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns``, an array of ``(role, text)``; columns so named are replaced.

    A record fills a path if the column that the path begins with isn't null. Paths that no
    layout uses don't count, so extra columns do no harm. Null texts and roles become empty.
    A record that fits no layout, or two, has a null ``layout`` and null ``turns``.
    """
    used = {p for each in layouts for p in (*each.needs, *each.may)}
    there = sorted(used & set(field_paths(records.schema)))
    filled = [F.when(F.col(p.split("[")[0].split(".")[0]).isNotNull(), F.lit(p)) for p in there]
    own = _fingerprint(F.array_compact(F.array(*filled))) if filled else F.lit(None).cast("long")
    names, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for each in layouts:
        if set(each.needs) <= set(there):
            may = [p for p in each.may if p in there]
            forms = [(*each.needs, *some) for n in range(len(may) + 1) for some in combinations(may, n)]
            fits = F.array_contains(F.array(*[_fingerprint(F.array(*map(F.lit, f))) for f in forms]), own)
            names, turns = F.when(fits, each.name).otherwise(names), F.when(fits, each.turns(set(there))).otherwise(turns)
    return records.select(
        *[c for c in map(_quoted, records.columns) if c not in ("`layout`", "`turns`")], names.alias("layout"), turns.alias("turns")
    )


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def with_training_text(rows: DataFrame, learned: str = "assistant") -> DataFrame:
    """Add ``segments`` and ``formatted`` to rows with ``turns``.

    ``segments`` is an array of ``(text, loss)``; a model learns those with ``loss``, which are
    the texts of the role ``learned``. ``formatted`` joins them. Markers can't be forged: roles
    and texts are escaped, and ``turns_of`` reads them back. Null turns stay null.
    """

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)), F.lit(False)),
                piece(escaped(t["text"]), t["role"] == learned),
                piece(F.lit(END), F.lit(False)),
            ),
        )
    )
    return rows.withColumn("segments", segments).withColumn("formatted", F.array_join("segments.text", ""))


def turns_of(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    marks = r"<\|(?:text|end)\|>"
    parts = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda p: F.struct(unescaped(F.split(p, marks, -1)[0]).alias("role"), unescaped(F.split(p, marks, -1)[1]).alias("text")),
    )


def learned_text(segments: Column) -> Column:
    """All text that the loss covers, unescaped, without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def messages_by_turn(rows: DataFrame) -> DataFrame:
    """Records of ``(conv_id, messages)`` from rows of ``(conv_id, turn, role, text)``.

    Turns are in order of ``turn``, null first, then of role and text. A conversation is one
    training example, so its turns meet in one row.
    """
    turn = F.struct("turn", "role", F.col("text").alias("content"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and account for what the formatted text holds.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``; all are
    read back from the output. Repeated rows are repeated turns.
    """
    done = with_training_text(with_turns(messages_by_turn(rows))).select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("loss"), "formatted"
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
