"""Conversations as training text with loss flags.

A template states how a turn is marked, which roles' texts are learned from and
which role may follow which. Each conversation becomes a list of segments, each
with a loss flag: markup is never learned, a text is if its role says so. A
finite-state machine over the roles tells whether the turns are in order.

Inside roles and texts the first character of the markers is escaped, and so is
the escape character, so a text can't end a turn or start one, and the exact
text can be read back. Only built-in Spark functions are used.

Edge cases: null roles and texts are empty; turns with equal numbers are ordered
by role, then text, and repeated rows are repeated turns; turns without a number
come first; an unknown role makes a conversation invalid but is still formatted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers around a turn's role and text; they start with ``<`` and have no
    other ``<``. ``follows`` gives the roles that may come after each state, from
    ``start`` on, and ``last`` the roles that may end a conversation."""

    open: str = "<|turn|>"
    middle: str = "<|text|>"
    close: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)


CHAT = Template()

_WRONG = "wrong"


def escaped(text: Column) -> Column:
    """``text`` without any ``<``, so that no marker can appear in it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("<"), F.lit("\\l"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\e"), F.lit("\\"))


def _in_order(roles: Column, template: Template) -> Column:
    steps = F.create_map(
        *[F.lit(x) for state, after in template.follows.items() for role in after for x in (f"{state}>{role}", role)]
    )
    state = F.aggregate(
        roles,
        F.lit("start"),
        lambda state, role: F.coalesce(F.element_at(steps, F.concat(state, F.lit(">"), role)), F.lit(_WRONG)),
    )
    return state.isin(*template.last)


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """``(conv_id, in_order, segments)`` from ``(conv_id, turn, role, text)``.

    ``segments`` is an array of ``struct(text, loss)`` in reading order.
    """
    empty = F.lit("")
    ordered = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63))).alias("turn"),
                    F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"),
                )
            )
        ).alias("turns")
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return ordered.select(
        "conv_id",
        _in_order(F.col("turns.role"), template).alias("in_order"),
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.array(
                    segment(
                        F.concat(F.lit(template.open), escaped(t["role"]), F.lit(template.middle)), F.lit(False)
                    ),
                    segment(escaped(t["text"]), t["role"].isin(*template.learned)),
                    segment(F.lit(template.close), F.lit(False)),
                ),
            )
        ).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """What stands under the loss flags, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted text: an array of ``struct(role, text)``."""
    parts = F.split(formatted, "\\Q" + template.close + "\\E")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    marked = lambda t: F.substring_index(t, template.middle, 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.replace(marked(t), F.lit(template.open), F.lit(""))).alias("role"),
            unescaped(F.substring_index(t, template.middle, -1)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted
    text: ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, in_order)``."""
    formatted = format_conversations(turns, template).select(
        "conv_id", "in_order",
        formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"),
    )
    back = formatted.withColumn("turns", read_turns(F.col("formatted"), template))
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "in_order",
    )
