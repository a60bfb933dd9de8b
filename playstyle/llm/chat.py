"""Format conversations for training, with a mask of the text that counts in the loss.

A template declares how a turn looks, whose text is learned and which role may
follow which.  The turns of a conversation run through it as through a
finite-state machine that emits text segments, each with a loss flag.  Texts that
contain the template's control strings are escaped, so the formatted
conversation can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every control string starts so.  In a text a further bar follows, which no control string has.
CONTROL, ESCAPED = "<|", "<||"
#: A line break inside a role's name.
ROLE_BREAK = "<|n"


@dataclass(frozen=True)
class Template:
    """``start`` role ``\\n`` text ``end`` for each turn.

    ``follows`` maps a state (``start`` before the first turn, then the last role)
    to the roles that may come next; ``last`` names the states in which a
    conversation may end; ``learned`` names the roles whose texts count in the loss.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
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


def escape(text: Column) -> Column:
    return F.replace(text, F.lit(CONTROL), F.lit(ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit(CONTROL))


def _role_name(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK))


def _role(name: Column) -> Column:
    return unescape(F.replace(name, F.lit(ROLE_BREAK), F.lit("\n")))


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """(conv_id, segments, formatted, broken_at) from rows (conv_id, turn, role, text), one row per conversation.

    ``segments`` is an array of (text, loss) whose texts, joined, are ``formatted``.
    ``broken_at`` is the position, from 1, of the first turn that the template does
    not allow there, the number of turns plus 1 if the conversation ends too early,
    and null for a valid conversation.  Invalid ones are formatted too; the caller
    decides what to do with them.

    A conversation is one row of output, so its turns meet in one task; the number
    of conversations is not bounded.  Turns are ordered by ``turn``, ties by role and
    text, so repeated rows stay repeated turns.  Null turns come first, null roles
    and texts count as empty, and rows without ``conv_id`` form one conversation.
    An empty table gives no rows; further columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def emit(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.start), _role_name(t["role"]), F.lit("\n")), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    allowed = F.create_map(*(F.lit(x) for state, roles in template.follows.items() for x in (state, list(roles))))

    def step(state: Column, t: Column) -> Column:
        fits = F.coalesce(F.array_contains(F.get(F.array(allowed[state["role"]]), F.lit(0)), t["role"]), F.lit(False))
        at = state["at"] + 1
        return F.struct(t["role"].alias("role"), at.alias("at"), F.coalesce(state["broken"], F.when(~fits, at)).alias("broken"))

    begin = F.struct(F.lit("start").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("broken"))
    finish = lambda s: F.coalesce(s["broken"], F.when(~s["role"].isin(*template.last), s["at"] + 1))
    return (
        grouped.withColumn("segments", F.flatten(F.transform("turns", emit)))
        .withColumn("broken_at", F.aggregate("turns", begin, step, finish))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .select("conv_id", "segments", "formatted", "broken_at")
    )


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turn = lambda t: F.substr(t, F.lit(len(template.start) + 1))
    parts = lambda t: F.struct(
        _role(F.substring_index(t, "\n", 1)).alias("role"), unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")
    )
    whole = F.split(formatted, r"\Q" + template.end + r"\E", -1)
    return F.transform(F.transform(F.slice(whole, 1, F.size(whole) - 1), turn), parts)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
