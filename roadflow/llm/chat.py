"""Chat records of any known layout, written as one text with marked turns.

Records come with different schemas: lists of messages, prompt and response, instruction and
output. A record's field paths, as far as any layout declares them, are hashed; the hash selects a
declared mapping that turns the record into turns (role, text). New layouts are added as data, not as code.

The template writes ``<s>``, then each turn as ``[role]text</s>``. In roles and texts the characters
``[``, ``]`` and ``<`` are written as ``\\(``, ``\\)`` and ``\\{``, and a backslash as two. So no text can
hold a control string, and everything can be read back.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPES = {"\\": "\\\\", "[": "\\(", "]": "\\)", "<": "\\{"}
_PLAIN = {escaped: plain for plain, escaped in _ESCAPES.items()}
_TO_ESCAPE = str.maketrans(_ESCAPES)
_ESCAPED = re.compile(r"\\.")
_TURN = re.compile(r"\[([^\]]*)\]([^<]*)</s>")

Turn = tuple[str, str]

FORMATTED = "schema string, turns array<struct<role:string,text:string>>, formatted string, loss array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    Either ``items`` names a list whose entries hold a role and a text, or ``fields``
    gives, in order, the role of each turn and the fields its text is joined from. Fields
    under ``optional`` may be missing. ``roles`` gives the usual names of roles that the layout names otherwise;
    all others stay as they are.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    items: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("turns[]",), ("turns[].role", "turns[].text"), items=("turns", "role", "text")),
    Layout(("messages[]",), ("messages[].role", "messages[].content"), items=("messages", "role", "content")),
    Layout(("conversations[]",), ("conversations[].from", "conversations[].value"), items=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(("prompt", "response"), ("system",), fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("prompt", "completion"), ("system",), fields=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("instruction", "output"), ("input", "system"), fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of all fields that hold a value; entries of a list share the path ``name[]``."""
    if isinstance(value, dict):
        return {p for name, part in value.items() for p in field_paths(part, f"{path}.{name}" if path else name)}
    if isinstance(value, list):
        return {f"{path}[]"}.union(*(field_paths(part, f"{path}[]") for part in value if isinstance(part, dict)))
    return {path} if value is not None else set()


def fingerprint(paths: set[str]) -> str:
    """The hash of a schema: equal for records with the same field paths, in any order."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def layout_table(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[str, Layout]:
    """The layout for the fingerprint of every choice of its optional fields."""
    return {
        fingerprint({*layout.required, *chosen}): layout
        for layout in layouts
        for n in range(len(layout.optional) + 1)
        for chosen in combinations(layout.optional, n)
    }


def canonical_turns(record: dict, layout: Layout) -> list[Turn] | None:
    """Roles and texts of a record; a missing role or text is empty.

    None if one of them isn't text, or is missing where an entry has other fields, as these
    may hold it under another name.
    """
    if layout.items:
        items, role, text = layout.items
        pairs = []
        for entry in record[items]:
            held = {name for name, part in entry.items() if part is not None} if isinstance(entry, dict) else {""}
            if held - {role, text} and not held >= {role, text}:
                return None
            pairs.append(tuple(entry[name] if name in held else "" for name in (role, text)))
        parts = [part for pair in pairs for part in pair]
    else:
        present = [(role, [record[f] for f in fields if record.get(f) is not None]) for role, fields in layout.fields]
        parts = [part for _, said in present for part in said]
        pairs = [(role, "\n".join(map(str, said))) for role, said in present if said]
    if not all(isinstance(part, str) for part in parts):
        return None
    usual = dict(layout.roles)
    return [(usual.get(role, role), text) for role, text in pairs]


def unescaped(text: str) -> str:
    """Text as it was before it was written into the template."""
    return _ESCAPED.sub(lambda m: _PLAIN[m[0]], text)


def write_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the code points in it that a model learns from: what assistants say."""
    out, loss, at = ["<s>"], [], 3
    for role, text in turns:
        before, body = f"[{role.translate(_TO_ESCAPE)}]", text.translate(_TO_ESCAPE)
        at += len(before)
        if role == "assistant":
            loss.append((at, at + len(body)))
        out += [before, body, "</s>"]
        at += len(body) + 4
    return "".join(out), loss


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted text."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def format_records(df: DataFrame, record: str, into: str = "chat", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add the struct ``into`` for a column of JSON records: schema, turns, formatted text and loss spans.

    Fields that no layout declares are ignored, but count for the schema's hash. A record
    that matches no layout keeps its schema's hash, so that a layout can
    be declared for it, and has null turns and text. So do null records and text that isn't
    JSON, with a null schema. Rows and other columns stay.
    """

    def convert(records: pd.Series) -> pd.DataFrame:
        known, rows = layout_table(layouts), []
        declared = {path for layout in layouts for path in (*layout.required, *layout.optional)}
        for text in records:
            try:
                value = json.loads(text or "")
            except ValueError:
                value = None
            paths = field_paths(value) if isinstance(value, dict) else None
            schema = fingerprint(paths) if paths is not None else None
            layout = known.get(fingerprint(paths & declared)) if paths else None
            turns = canonical_turns(value, layout) if layout else None
            if turns is None:
                rows.append((schema, None, None, None))
                continue
            formatted, loss = write_turns(turns)
            rows.append((schema, [{"role": r, "text": t} for r, t in turns], formatted, [{"start": a, "end": b} for a, b in loss]))
        return pd.DataFrame(rows, columns=["schema", "turns", "formatted", "loss"])

    convert.__annotations__ = {"records": pd.Series, "return": pd.DataFrame}
    return df.withColumn(into, F.pandas_udf(convert, FORMATTED)(F.col(record)))


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record per conversation, from rows (conv_id, turn, role, text).

    Turns are in order of their number, then role and text; null numbers come first.
    Repeated rows are repeated turns. Null texts are empty.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))))
    plain = F.transform(turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(plain.alias("turns"))).alias("record"))


def _digests(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss):
        turns = read_turns(text)
        learned = "".join(unescaped(text[s["start"] : s["end"]]) for s in spans)
        every = "".join(f"{role}\n{said}\n" for role, said in turns)
        rows.append((len(turns), sha256(every.encode("utf-8", "replace")).hexdigest(), len(learned), sha256(learned.encode("utf-8", "replace")).hexdigest(), len(text)))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and describe what can be read back from the result."""
    chats = format_records(conversation_records(rows), "record").select("conv_id", "chat.formatted", "chat.loss")
    digests = F.pandas_udf(_digests, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return chats.select("conv_id", digests("formatted", "loss").alias("d")).select("conv_id", "d.*")
