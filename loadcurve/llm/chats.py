"""Chat formatting: conversations of typed content parts as marked-up training text.

A turn's content is a list of parts: text, images, audio clips, documents. A visitor
walks them in order and flattens them into the turn's text, with a placeholder where
an attachment stands. Which file each placeholder means, and how many tokens it takes
once its encoder has run, is listed beside the text in the same order.

    <turn>user<text>What is this? <image></turn>
    <turn>assistant<text>A meter.</turn>

A conversation is a list of segments whose texts joined are the whole. A segment is
marked ``learn`` if the model is trained on it: the contents of assistant turns.

Marks never occur inside a role or a text: there, ``</turn>`` reads ``<\\/turn>``, and what
already reads so gets one more backslash, so that taking one away restores every text.
Only texts that hold a mark change. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLES = ("assistant",)
# Pixels of an image's side per token, tokens of a second of sound, tokens of a document's page.
IMAGE_PATCH = 28
AUDIO_RATE = 25
PAGE_TOKENS = 1024

PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
# The tokens that each kind of attachment stands for. Attachments of other kinds are files of none.
ATTACHMENTS = {
    "image": f"cast(ceil(part.width / {IMAGE_PATCH}) * ceil(part.height / {IMAGE_PATCH}) as long)",
    "audio": f"cast(ceil(part.seconds * {AUDIO_RATE}) as long)",
    "document": f"cast(part.pages as long) * {PAGE_TOKENS}",
}
_MARK = "(/?(?:turn|text|file|" + "|".join(ATTACHMENTS) + ")>)"
_IS_TEXT = "coalesce(part.kind, 'text') = 'text'"
_NAME = "if(part.kind in (" + ", ".join(f"'{kind}'" for kind in ATTACHMENTS) + "), part.kind, 'file')"


def _escaped(text: str) -> str:
    return rf"regexp_replace({text}, r'<(\\*){_MARK}', r'<\\$1$2')"


def _restored(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*){_MARK}', r'<$1$2')"


def text_parts(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))))


def _flattened(parts: str) -> Column:
    """The text of a list of parts. Neighbouring texts are joined first, as a mark may begin in one and end in the next."""
    return F.expr(f"""
        aggregate({parts}, struct('' as done, '' as open),
          (all, part) -> if({_IS_TEXT}, struct(all.done as done, concat(all.open, coalesce(part.text, '')) as open),
                                        struct(concat(all.done, {_escaped('all.open')}, '<', {_NAME}, '>') as done, '' as open)),
          all -> concat(all.done, {_escaped('all.open')}))""")


def _attachments(parts: str) -> Column:
    tokens = " ".join(f"when '{kind}' then {count}" for kind, count in ATTACHMENTS.items())
    return F.expr(f"""
        transform(filter({parts}, part -> not ({_IS_TEXT})),
          part -> struct({_NAME} as kind, part.ref as ref, coalesce(case part.kind {tokens} end, 0L) as tokens))""")


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One row per conversation: ``id``, ``segments`` (text, learn) and ``attachments`` (kind, ref, tokens).

    ``turns`` has one row per turn, whose content is a list of parts as in ``PART_TYPE``.
    Turns are ordered by number, those without one first; equal numbers by role, then
    content. Repeated rows are turns of their own. A null role, content or text is empty;
    an attachment of unknown size has 0 tokens. Turns without a conversation id form one
    conversation. Other columns are left out, and an empty table gives no rows. A whole
    conversation is one value, which Spark limits to 2 GB.
    """
    read = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(parts_col, F.array().cast(f"array<{PART_TYPE}>")).alias("parts"))
    flat = read.select("id", F.struct("turn", "role", _flattened("parts").alias("text"), _attachments("parts").alias("attachments"),
                                      F.expr(_escaped("role")).alias("name")).alias("turn"))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        F.struct(F.concat(F.lit("<turn>"), turn["name"], F.lit("<text>")).alias("text"), F.lit(False).alias("learn")),
        F.struct(turn["text"].alias("text"), turn["role"].isin(*learned_roles).alias("learn")),
        F.struct(F.lit("</turn>\n").alias("text"), F.lit(False).alias("learn")))))
    return flat.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "id", segments.alias("segments"), F.flatten("turns.attachments").alias("attachments"))


def whole_text(segments: str = "segments") -> Column:
    """A conversation as one text."""
    return F.array_join(F.col(segments)["text"], "")


def learned_text(segments: str = "segments") -> Column:
    """What the model is trained on, as it was before formatting."""
    return F.array_join(F.expr(f"transform(filter({segments}, x -> x.learn), x -> {_restored('x.text')})"), "")


def read_turns(text: str) -> Column:
    """The turns (role, text) that a column of whole texts holds, as they were before formatting."""
    return F.expr(f"""
        transform(filter(split({text}, '</turn>\n'), x -> x != ''), x -> struct(
          {_restored("substring(substring_index(x, '<text>', 1), 7)")} as role,
          {_restored("substring(x, locate('<text>', x) + 6)")} as text))""")
