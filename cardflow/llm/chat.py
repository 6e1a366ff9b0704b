"""Conversations as one marked-up text with a loss mask, from typed content parts.

A turn's content is a plain string or a list of parts: text, image, audio or document. A
visitor flattens the parts in order. Text is escaped, so that nothing in it can pass for a
control string; other parts become placeholders, and the visitor records which attachment
each stands for and how many tokens it will take up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n\Z", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")

#: Tokens that an attachment takes up: per 28 x 28 pixel patch, per second and per page.
PATCH_PIXELS = 28 * 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1500

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<type:string,ref:string,at:long,tokens:long>"
FORMATTED = (f"conv_id long, position long, role string, formatted string, loss_from long, loss_to long, "
             f"attachments array<{ATTACHMENT}>")


def escape(text: str) -> str:
    """Put one backslash into every ``<|``, and one more into those that have some already."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.DOTALL)


class PartVisitor:
    """Flattens content parts into text, keeping the place and size of each attachment."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part.get("type") or "text"
        getattr(self, f"visit_{kind}", self.visit_unknown)(part)

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def _attach(self, part: dict, tokens: float) -> None:
        self.attachments.append({"type": part["type"], "ref": part.get("ref"), "at": self.length, "tokens": max(1, -int(-tokens // 1))})
        self._add(f"<|{part['type']}|>")

    def visit_text(self, part: dict) -> None:
        self._add(escape(part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, (part.get("width") or 0) * (part.get("height") or 0) / PATCH_PIXELS)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, (part.get("seconds") or 0) * TOKENS_PER_SECOND)

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 0) * TOKENS_PER_PAGE)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part: {part['type']!r}")


def _flatten(content: str | list[dict] | None) -> PartVisitor:
    visitor = PartVisitor()
    for part in [{"text": content}] if isinstance(content, str) else content or []:
        visitor.visit(part or {})
    return visitor


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 content_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """Marked-up turns of every conversation, in order; put together they are its formatted text.

    ``content_col`` is a string or an array of ``PART`` structs. Returns one row per turn:
    conv_id, position (0, 1, ...), role, formatted, the half-open range of characters of
    ``formatted`` under the loss mask (the content of ``trained_role`` turns, else empty)
    and the attachments with their place in ``formatted``. Turns are sorted by turn number,
    null ones last, then by role and content. A null role or content is empty. Repeated rows
    are repeated turns. A part of an unknown type is an error, since its content would be lost.
    An empty table gives no rows; other columns are ignored.

    A conversation is streamed through one task, a turn at a time, whatever its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, position = object(), 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                position = position + 1 if row["conv_id"] == last else 0
                last, role = row["conv_id"], row["role"] or ""
                head, visitor = f"{START}{_escape_role(role)}\n", _flatten(row["content"])
                end = len(head) + visitor.length
                rows.append({"conv_id": last, "position": position, "role": role,
                             "formatted": head + "".join(visitor.pieces) + END,
                             "loss_from": len(head) if role == trained_role else end, "loss_to": end,
                             "attachments": [a | {"at": a["at"] + len(head)} for a in visitor.attachments]})
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"),
             F.col("content").isNotNull(), F.to_json(F.struct("content"))]
    return (turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                         F.col(role_col).cast("string").alias("role"), F.col(content_col).alias("content"))
            .repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "content").mapInArrow(run, FORMATTED))


_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
    ("loss_from", pa.int64()), ("loss_to", pa.int64()),
    ("attachments", pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())])))])


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn; attachments are left out of the text."""
    role, text = _TURN.match(formatted).groups()
    return _unescape_role(role), unescape(_PLACEHOLDER.sub("", text))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Checksums per conversation of what can be read back from its formatted turns.

    Takes the rows of ``format_chats`` as they come. Returns conv_id, n_turns, turns_sha256
    (over role, newline, text, newline of each turn), loss_chars and loss_sha256 (length and
    hash of the unescaped text under the loss mask) and formatted_chars.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None

        def closed(s: dict) -> dict:
            return s | {"turns_sha256": s["turns_sha256"].hexdigest(), "loss_sha256": s["loss_sha256"].hexdigest()}

        names = [f.split()[0] for f in schema.split(", ")]
        types = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if state:
                        done.append(closed(state))
                    state = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                             "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                text = row["formatted"]
                loss = unescape(_PLACEHOLDER.sub("", text[row["loss_from"]:row["loss_to"]]))
                state["n_turns"] += 1
                state["formatted_chars"] += len(text)
                state["loss_chars"] += len(loss)
                state["loss_sha256"].update(loss.encode("utf-8", "surrogatepass"))
                state["turns_sha256"].update("{}\n{}\n".format(*read_turn(text)).encode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_pylist(done, types)
        if state:
            yield pa.RecordBatch.from_pylist([closed(state)], types)

    return formatted.select("conv_id", "position", "formatted", "loss_from", "loss_to").mapInArrow(run, schema)
