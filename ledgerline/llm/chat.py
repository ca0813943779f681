"""Chat records of any known layout as one format for training.

Data sets keep conversations in different ways: a prompt with its response, an instruction with an input, or a list of
messages.  A record's layout shows in its nested field paths.  Their hash, the record's schema fingerprint, selects a
declarative mapping that turns the record into canonical turns of role and text.  Records without a mapping are
returned with their fingerprint and no turns, so that a mapping can be added for them.

The template marks where a turn starts and ends.  Strings that control a model are escaped inside texts, so no text can end
its own turn or start another one, and the escape can be undone: ``read_chats`` returns the turns as they were.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``fields`` pairs a role with each top-level field, in order (fields of one role in a row form one turn), or
    ``each`` names a list of messages whose fields ``role`` and ``text`` hold the turn.  ``paths`` are the field paths that
    every record of this layout has, ``optional`` those that it may have; optional ones without a role are ignored.
    """

    name: str
    paths: tuple[str, ...]
    optional: tuple[str, ...] = ()
    fields: tuple[tuple[str, str], ...] = ()
    each: str = ""
    role: str = "role"
    text: str = "content"


LAYOUTS = (
    Layout("prompt", ("prompt", "response"), ("system", "id"), (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("completion", ("prompt", "completion"), ("system", "id"), (("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout(
        "instruction", ("instruction", "output"), ("input", "system", "id"),
        (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
    ),
    Layout("messages", ("messages[].role", "messages[].content"), ("id",), each="messages"),
    Layout("no messages", ("messages[0]",), ("id",), each="messages"),
    Layout(
        "message parts", ("messages[].role", "messages[].content[].type", "messages[].content[].text"), ("messages[].content", "id"), each="messages"
    ),
    Layout("conversations", ("conversations[].from", "conversations[].value"), ("id",), each="conversations", role="from", text="value"),
)

# Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant"}

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that some chat format or tokenizer treats as control; each begins with < or [.
CONTROL = (
    TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)


def _control_pattern(slash: str) -> re.Pattern:
    """First character of a control string and ``slash``, if backslashes or nothing part them from the rest."""
    rests = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in "<["}
    return re.compile("|".join(rf"{re.escape(first)}{slash}(?=\\*(?:{rest}))" for first, rest in rests.items()))


_PLAIN, _ESCAPED = _control_pattern(""), _control_pattern(r"\\")


def escape(text: str) -> str:
    """``text`` with one more backslash inside every control string."""
    return _PLAIN.sub(lambda m: f"{m[0]}\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda m: m[0][0], text)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves of a JSON value: ``a.b`` for fields, ``a[]`` for elements of a list, ``a[0]`` for an empty one."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(inner, f"{path}.{name}" if path else name) for name, inner in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(inner, f"{path}[]") for inner in value)) or {f"{path}[0]"}
    return {path}


def schema_fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, as 16 hexadecimal digits."""
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def known_fingerprints(layouts: Iterable[Layout]) -> dict[str, Layout]:
    """Every fingerprint that a record of ``layouts`` can have, with each choice of optional fields."""
    return {
        schema_fingerprint({*layout.paths, *some}): layout
        for layout in layouts
        for some in chain.from_iterable(combinations(layout.optional, n) for n in range(len(layout.optional) + 1))
    }


def _text(value: object) -> str:
    """A text field as a string: null is empty, and a list of parts is joined."""
    if isinstance(value, list):
        return "".join(_text(part.get("text")) if isinstance(part, dict) else _text(part) for part in value)
    return "" if value is None else str(value)


def turns_of(record: dict, layout: Layout) -> list[Turn]:
    """Canonical turns of a record."""
    if layout.each:
        found = [(_text(message.get(layout.role)), _text(message.get(layout.text))) for message in record[layout.each]]
        return [(ROLES.get(role, role), text) for role, text in found]
    turns: list[Turn] = []
    for role, name in layout.fields:
        if name not in record:
            continue
        text = _text(record[name])
        if turns and turns[-1][0] == role:
            turns[-1] = (role, f"{turns[-1][1]}\n\n{text}" if text else turns[-1][1])
        else:
            turns.append((role, text))
    return turns


def format_turns(turns: list[Turn], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the texts of the role ``learned`` lie in it (code points, end exclusive)."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        line = role.replace("\\", "\\\\").replace("\n", "\\n")
        head, body = f"{TURN_START}{escape(line)}\n", escape(text)
        if role == learned:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, TURN_END, "\n"]
        length += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``format_turns`` was given."""
    turns = []
    for turn in formatted.split(f"{TURN_END}\n")[:-1]:
        role, text = turn.removeprefix(TURN_START).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Every record (``conv_id`` and ``record``, a JSON object) in the chat template.

    Returns ``conv_id``, ``fingerprint``, ``layout``, ``formatted`` and ``loss``, the spans to learn from.  Where no layout has
    the record's fingerprint, ``layout`` and the columns after it are null; where the record is null or no JSON object, the
    fingerprint is null too.  A record without turns gives an empty text.  Repeated rows stay; other columns are ignored.
    """

    def format_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_fingerprints(layouts)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            prints, names, texts, losses = [], [], [], []
            for written in batch["record"].to_pylist():
                try:
                    record = json.loads(written or "null")
                except json.JSONDecodeError:
                    record = None
                mark = schema_fingerprint(field_paths(record)) if isinstance(record, dict) else None
                layout = known.get(mark)
                text, spans = format_turns(turns_of(record, layout)) if layout else (None, None)
                prints.append(mark)
                names.append(layout and layout.name)
                texts.append(text)
                losses.append(None if spans is None else [{"start": start, "end": end} for start, end in spans])
            columns = [batch["conv_id"], pa.array(prints, pa.string()), pa.array(names, pa.string()), pa.array(texts, pa.string()), pa.array(losses, span)]
            yield pa.record_batch(columns, ["conv_id", "fingerprint", "layout", "formatted", "loss"])

    rows = records.select(F.col("conv_id").cast("long"), F.col("record").cast("string"))
    return rows.mapInArrow(format_records, "conv_id long, fingerprint string, layout string, formatted string, loss array<struct<start:int,end:int>>")


def read_chats(chats: DataFrame) -> DataFrame:
    """``conv_id`` and ``formatted`` of ``chats`` (as ``format_chats`` returns them) with ``turns`` (role and text) and ``learned``, all text under the loss spans.

    Both are read back from the formatted text; rows without one are left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, losses = batch["formatted"].to_pylist(), batch["loss"].to_pylist()
            turns = [[{"role": role, "text": said} for role, said in read_turns(text)] for text in texts]
            learned = ["".join(unescape(text[span["start"] : span["end"]]) for span in loss) for text, loss in zip(texts, losses)]
            columns = [batch["conv_id"], batch["formatted"], pa.array(turns, turn), pa.array(learned, pa.string())]
            yield pa.record_batch(columns, ["conv_id", "formatted", "turns", "learned"])

    rows = chats.filter("formatted is not null").select("conv_id", "formatted", "loss")
    return rows.mapInArrow(read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned string")


def chat_digests(records: DataFrame) -> DataFrame:
    """What the formatted chats hold when read back: digests of the turns and of the text to learn from, with their lengths."""
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read_chats(format_chats(records)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
