r"""Bring chats of many layouts into one text per conversation that a model can learn from.

Which of the known fields a record fills makes up its fingerprint: a hash of their
nested paths.  A table of all fingerprints that the input's schema allows names the
layout of each, and a layout says where roles and texts stand.  New layouts are new
lines in ``LAYOUTS``.

Every turn becomes ``<|start|>role<|message|>text<|end|>``.  A ``<|`` inside a text would look like
such a mark, so it gets a backslash, and ``<\|`` another one, which can be undone.

The loss mask tells a trainer which characters the model shall learn to write.  It
holds, per turn, how many characters to skip and how many to take after them.
"""

from __future__ import annotations

import hashlib
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


class Listed(NamedTuple):
    """Turns with a field each for role and text: the elements of the array ``within``, or one turn a row."""

    within: str | None
    role: str
    text: str
    #: Other names of roles.
    names: dict[str, str] = {}

    def paths(self) -> tuple[str, ...]:
        return tuple(f"{self.within}.{f}" if self.within else f for f in (self.role, self.text))

    def turns(self) -> Column:
        def turn(of) -> Column:
            role = of(self.role)
            for name, usual in self.names.items():
                role = F.when(of(self.role) == name, usual).otherwise(role)
            return _turn(role, of(self.text))

        if self.within is None:
            return F.array(turn(_column))
        return F.transform(_column(self.within), lambda element: turn(element.__getitem__))


class Fixed(NamedTuple):
    """One field or more for the text of each role; several are joined by an empty line."""

    texts: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> tuple[str, ...]:
        return tuple(chain.from_iterable(fields for _, fields in self.texts))

    def turns(self) -> Column:
        return F.array(*(_turn(F.lit(role), F.concat_ws("\n\n", *map(_column, fields))) for role, fields in self.texts))


#: Where several fit a record equally well, the first one counts.
LAYOUTS = (
    Listed(None, "role", "text"),
    Listed("messages", "role", "content"),
    Listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fixed((("user", ("prompt",)), ("assistant", ("completion",)))),
    Fixed((("user", ("prompt",)), ("assistant", ("response",)))),
    Fixed((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Fixed((("user", ("question",)), ("assistant", ("answer",)))),
)


def _column(name: str) -> Column:
    return F.col(f"`{name}`")


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))


def _string_paths(schema: StructType) -> set[str]:
    """Paths of string fields: columns, and fields of the structs in an array."""

    def nested(name: str, kind: DataType) -> set[str]:
        if isinstance(kind, StringType):
            return {name}
        if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
            return {f"{name}.{f.name}" for f in kind.elementType if isinstance(f.dataType, StringType)}
        return set()

    return set().union(*(nested(f.name, f.dataType) for f in schema))


def _filled(path: str) -> Column:
    column, _, field = path.partition(".")
    return F.exists(_column(column), lambda e: e[field].isNotNull()) if field else _column(column).isNotNull()


def _fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.md5(",".join(paths).encode()).hexdigest()


def canonical_turns(schema: StructType) -> Column:
    """The turns of a record with this schema, as an array of ``role`` and ``text``.

    A record has the layout whose fields it fills completely, or else the one of
    which it fills most.  NULL roles and texts count as empty.
    """
    known = _string_paths(schema)
    layouts = [layout for layout in LAYOUTS if known.issuperset(layout.paths())]
    if not layouts:
        raise ValueError(f"no known chat layout among the columns {schema.names}")
    paths = sorted(set(chain.from_iterable(layout.paths() for layout in layouts)))
    prints: list[list[str]] = [[] for _ in layouts]
    for filled in chain.from_iterable(combinations(paths, n) for n in range(len(paths) + 1)):
        fit = [(set(filled).issuperset(own), len(set(filled).intersection(own))) for own in (la.paths() for la in layouts)]
        prints[fit.index(max(fit))].append(_fingerprint(filled))
    found = F.md5(F.concat_ws(",", *(F.when(_filled(path), path) for path in paths)).cast("binary"))
    turns = layouts[0].turns()
    for layout, own in zip(layouts[1:], prints[1:]):
        turns = F.when(found.isin(own), layout.turns()).otherwise(turns)
    return F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(records: DataFrame, key: str = "conv_id", order: str | None = "turn") -> DataFrame:
    """``key``, ``formatted`` and ``loss_mask`` of every conversation in ``records``.

    A conversation is all records with one ``key``, by ``order`` (NULL last) and then by their turns;
    a NULL key is one too.  A record holds one turn or several, in any of ``LAYOUTS``.  Records that
    repeat are repeated turns.  ``loss_mask`` lists ``skip`` and ``take`` for each turn, in code points; only
    texts of ``assistant`` are taken.  An empty table gives no rows.
    """
    place = _column(order) if order else F.lit(None)
    record = F.struct(place.isNull().alias("last"), place.alias("place"), canonical_turns(records.schema).alias("turns"))
    conversations = records.select(_column(key).alias("key"), record.alias("record")).groupBy("key")
    turns = F.flatten(F.sort_array(F.collect_list("record"))["turns"])
    marked = F.transform(turns, lambda t: F.struct(_escaped(t["role"]).alias("role"), _escaped(t["text"]).alias("text")))
    texts = F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(MESSAGE), t["text"], F.lit(END)))

    def mask(turn: Column, number: Column) -> Column:
        marks = F.when(number > 0, len(END)).otherwise(0) + len(START + MESSAGE)
        before, text = marks + F.char_length(turn["role"]), F.char_length(turn["text"])
        learned = turn["role"] == "assistant"
        return F.struct(
            F.when(learned, before).otherwise(before + text).alias("skip"), F.when(learned, text).otherwise(0).alias("take")
        )

    return conversations.agg(marked.alias("turns")).select(
        F.col("key").alias(key), F.array_join(texts, "").alias("formatted"), F.transform("turns", mask).alias("loss_mask")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, as they were."""
    marked = F.split(formatted, r"<\|end\|>")
    parts = F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), lambda turn: F.split(turn, r"<\|message\|>"))
    role = lambda part: F.substring(part[0], len(START) + 1, 1 << 30)
    return F.transform(parts, lambda part: F.struct(_plain(role(part)).alias("role"), _plain(part[1]).alias("text")))


def learned_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under a conversation's loss mask, as they were."""
    # What the mask counts for a turn begins with the end mark of the one before.
    parts = F.split(formatted, r"(?=<\|end\|>)")
    taken = F.zip_with(parts, loss_mask, lambda part, m: F.when(m["take"] > 0, _plain(F.substr(part, m["skip"] + 1, m["take"]))))
    return F.filter(taken, lambda text: text.isNotNull())
