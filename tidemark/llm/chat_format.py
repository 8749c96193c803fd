"""Format conversations into training text with a loss mask, from a declarative template.

The template maps a role to its opening mark, closing mark and loss flag. A finite-state machine
over the roles says whether a conversation keeps a valid order. Every conversation is formatted,
valid or not, into segments of (text, loss); only the texts of roles with the loss flag are under
the loss mask, marks never are.

Marks that occur inside a text are escaped by a backslash after their first character; a text that
already has backslashes there gets one more, so escaping is reversible and :func:`read_turns` gives
back every turn. A role the template does not know is written out between the ``other`` marks.

Rows are ordered by turn, ties by role and text; repeated rows are repeated turns; a null text or
role is empty; rows without a conversation id form one conversation. An empty table gives an
empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Marks(NamedTuple):
    opening: str
    closing: str
    loss: bool = False


class Template(NamedTuple):
    roles: dict[str, Marks]
    other: Marks
    role_end: str
    # state machine: state -> {role: next state}; a conversation starts in "start"
    moves: dict[str, dict[str, str]]
    final: tuple[str, ...]


INSTRUCTION = Template(
    roles={"system": Marks("<<SYS>>", "<</SYS>>"), "user": Marks("[INST]", "[/INST]"),
           "assistant": Marks("<s>", "</s>", loss=True)},
    other=Marks("<turn>", "</turn>"), role_end="<role>",
    moves={"start": {"system": "briefed", "user": "asked"}, "briefed": {"user": "asked"},
           "asked": {"assistant": "answered"}, "answered": {"user": "asked"}},
    final=("asked", "answered"))


def _literal(text: str) -> str:
    return "".join(f"\\x{{{ord(c):x}}}" for c in text)


def _all_marks(template: Template) -> list[str]:
    marks = [m for r in (*template.roles.values(), template.other) for m in (r.opening, r.closing)]
    return [*marks, template.role_end]


def _inside_mark(template: Template, what: str) -> str:
    """Pattern: ``what`` right after a mark's first character, then backslashes and the mark's rest."""
    rests: dict[str, list[str]] = {}
    for mark in _all_marks(template):
        rests.setdefault(_literal(mark[0]), []).append(_literal(mark[1:]))
    return "|".join(f"(?<={first}){what}(?=\\\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())


def escape(text: Column, template: Template) -> Column:
    """Put a backslash after the first character of each mark, before any backslashes already there."""
    return F.regexp_replace(text, _inside_mark(template, ""), r"\\")


def unescape(text: Column, template: Template) -> Column:
    """Take away the backslash that :func:`escape` put in."""
    return F.regexp_replace(text, _inside_mark(template, r"\\"), "")


def _valid_order(roles: Column, template: Template) -> Column:
    """Run the state machine over the roles; a missing move leads to a state that has no way out."""
    def step(state: Column, role: Column) -> Column:
        following = F.lit("invalid")
        for source, moves in template.moves.items():
            for wanted, target in moves.items():
                following = F.when((state == source) & (role == wanted), target).otherwise(following)
        return following

    return F.aggregate(roles, F.lit("start"), step).isin(*template.final)


def _segments(turn: Column, template: Template) -> Column:
    """The (text, loss) segments of one turn: opening mark, text, closing mark."""
    def parts(opening: Column, closing: str, loss: bool) -> Column:
        return F.array(*[F.struct(text.alias("text"), F.lit(flag).alias("loss"))
                         for text, flag in ((opening, False), (escape(turn["text"], template), loss), (F.lit(closing), False))])

    other = template.other
    found = parts(F.concat(F.lit(other.opening), escape(turn["role"], template), F.lit(template.role_end)),
                  other.closing, other.loss)
    for role, marks in template.roles.items():
        found = F.when(turn["role"] == role, parts(F.lit(marks.opening), marks.closing, marks.loss)).otherwise(found)
    return found


def format_conversations(turns: DataFrame, template: Template = INSTRUCTION, conversation_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, valid_order, segments (text, loss) and the formatted text."""
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                   F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conversation_col).alias(conversation_col)).agg(F.sort_array(F.collect_list(row)).alias("_turns"))
    return (grouped.withColumn("segments", F.flatten(F.transform("_turns", lambda t: _segments(t, template))))
            .select(conversation_col, _valid_order(F.col("_turns.role"), template).alias("valid_order"), "segments",
                    F.array_join(F.col("segments.text"), "").alias("formatted")))


def read_turns(formatted: Column, template: Template = INSTRUCTION) -> Column:
    """Read the turns, as an array of (role, text), back from formatted text."""
    opening = "|".join(_literal(r.opening) for r in (*template.roles.values(), template.other))
    closing = "|".join(_literal(r.closing) for r in (*template.roles.values(), template.other))
    turn = f"(?s)({opening})(.*?)(?:{closing})"
    openings = F.regexp_extract_all(formatted, F.lit(turn), F.lit(1))
    bodies = F.regexp_extract_all(formatted, F.lit(turn), F.lit(2))

    def read(opened: Column, body: Column) -> Column:
        role = F.substring_index(body, template.role_end, 1)
        end = F.instr(body, template.role_end) + len(template.role_end)
        text = F.substring(body, end, F.length(body))
        for name, marks in template.roles.items():
            role = F.when(opened == marks.opening, name).otherwise(role)
            text = F.when(opened == marks.opening, body).otherwise(text)
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.zip_with(openings, bodies, read)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTION) -> DataFrame:
    """Format conversations and digest what can be read back from the output.

    Digests cover the turns (role, newline, text, newline each) and the text under the loss mask.
    """
    out = format_conversations(turns, template)
    read = out.withColumns({"_read": read_turns(F.col("formatted"), template),
                            "_loss": F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                              lambda s: unescape(s["text"], template)), "")})
    lines = F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("_read").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
