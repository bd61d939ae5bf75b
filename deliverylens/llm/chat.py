r"""Formatting conversations as training text, and reading them back.

A turn's content is a list of typed parts. A visitor for each type turns a part into
text: text parts into themselves, images, audio and documents into placeholders in
the same order, with a reference to the attachment and the number of tokens that the
placeholder will expand to.

A formatted turn is ``<|turn|>role<|says|>content<|end|>``. Wherever a role or text
itself holds a control string, of this template or another usual one, a backslash
goes after its first character; there may be backslashes already, then one more
follows them. So no text can pass for a control string, and reading takes exactly
one backslash away again.

A conversation is its turns' pieces in a row. Each turn is a row of its own, so a
conversation may have any number of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows the first character, and any backslashes, of a control string.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>|/?(?:system|user|assistant|think|tool_call|tool_response)>)"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Tokens for each unit of an attachment's size: pixels, seconds, pages.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 600.0}
PARTS = "array<struct<type: string, text: string, uri: string, size: double>>"
#: The role whose texts are learned.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{CONTROL}", "$1$2")


def _visit_text(part: Column) -> Column:
    return F.replace(F.coalesce(part["text"], F.lit("")), F.lit("\x00"), F.lit("\x000"))


def _visit_attachment(part: Column) -> Column:
    return F.concat(F.lit("\x00"), part["type"], F.lit(";"))


def _join(visited: Column) -> Column:
    """Join visited parts and escape their text as a whole, as a control string may begin in one part and end in the next.

    Until then a null character and a name stand for a placeholder, and one with a 0 for a null character of a text.
    """
    escaped = escape(F.array_join(visited, ""))
    return F.replace(F.regexp_replace(escaped, r"\x00([a-z]+);", r"<|$1|>"), F.lit("\x000"), F.lit("\x00"))


#: How each type of part becomes text. Parts of other types have no place in a text model's input and are refused.
VISITORS: dict[str, Callable[[Column], Column]] = {
    "text": _visit_text,
    **dict.fromkeys(TOKENS_PER_UNIT, _visit_attachment),
}


def _visit(part: Column) -> Column:
    content = F.raise_error(F.concat(F.lit("unknown type of content part: "), F.coalesce(part["type"], F.lit("null"))))
    for kind, visitor in VISITORS.items():
        content = F.when(part["type"] == kind, visitor(part)).otherwise(content)
    return content


def _attachment(part: Column) -> Column:
    tokens = F.lit(0.0)
    for kind, rate in TOKENS_PER_UNIT.items():
        tokens = F.when(part["type"] == kind, F.coalesce(part["size"], F.lit(0.0)) * rate).otherwise(tokens)
    return F.struct(part["type"].alias("type"), part["uri"].alias("uri"), F.greatest(F.ceil(tokens), F.lit(1)).alias("n_tokens"))


def text_parts(text: Column) -> Column:
    """A plain text as a turn's content."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("uri"), none.alias("size"))
    return F.array(part).cast(PARTS)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``), one row each; other columns are ignored.

    Returns ``conv_id``, ``turn``, ``formatted``, the loss mask as ``loss_start`` and
    ``loss_length`` in characters of ``formatted`` (length 0 unless the role is the
    assistant's), and ``attachments`` (type, reference, expanded tokens) in the order
    of their placeholders. Null roles, contents and texts count as empty.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    content = _join(F.transform(parts, _visit))
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    pieces = turns.select("conv_id", "turn", "role", head.alias("head"), content.alias("content"), parts.alias("parts"))
    learned = F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))
    return pieces.select(
        "conv_id",
        "turn",
        F.concat("head", "content", F.lit(END)).alias("formatted"),
        F.char_length("head").alias("loss_start"),
        F.when(learned, F.char_length("content")).otherwise(0).alias("loss_length"),
        F.transform(F.filter("parts", lambda part: part["type"] != "text"), _attachment).alias("attachments"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``loss_text``, read from ``formatted`` and its loss mask alone."""
    inner = F.substring_index(F.substring("formatted", len(TURN) + 1, 1 << 30), END, 1)
    loss = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.select(
        "conv_id",
        "turn",
        unescape(F.substring_index(inner, SAYS, 1)).alias("role"),
        unescape(F.substring_index(inner, SAYS, -1)).alias("text"),
        unescape(loss).alias("loss_text"),
        F.char_length("formatted").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digest each conversation of :func:`read_turns`, its turns in order (ties by role, then text).

    Turns pass in a stream that is sorted on disk if need be, so a conversation of any
    length takes little memory.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, pa.int64()
        whole, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def rows(done: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*done, strict=True) if done else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        def finished() -> tuple:
            return (current[0], counts[0], whole.hexdigest(), counts[1], loss.hexdigest(), counts[2])

        for batch in batches:
            kind, done = batch.column(0).type, []
            for conv, role, text, learned, chars in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current != (conv,):
                    if current:
                        done.append(finished())
                    current, whole, loss, counts = (conv,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                whole.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + chars]
            yield rows(done)
        if current:
            yield rows([finished()])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = ordered.select("conv_id", "role", "text", "loss_text", F.col("formatted_chars").cast("long"))
    schema = f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(digest, schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format plain-text ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), read them back and digest each conversation."""
    typed = turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    return conversation_digests(read_turns(format_turns(typed)))
