"""Chat formatting of records that lay out their turns in different ways.

Training sets keep conversations as a list of messages, as an instruction with
an optional input, or as a prompt with its completion, each under several
names.  Instead of guessing from values, every record is fingerprinted: the
paths of its nested fields, sorted and hashed.  The fingerprint selects a
declared mapping that turns the record into canonical turns of role and text.

The turns are written as one training string.  Markers stand around each turn,
and any control string inside a role or a text is defused by a backslash in a
way that can be undone exactly, so nobody can forge a turn.  Spans of
characters tell which parts the loss covers: the assistant's texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.packed import id_and, slices
from riverbend.session import ship_package

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that chat models in wide use treat as control tokens.
CONTROL_STRINGS = (OPEN, CLOSE, "<|endoftext|>", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>",
                   "<|begin_of_text|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]",
                   "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>", "<bos>", "<eos>")
#: A control string with any number of backslashes after its first character.
_CONTROL = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL_STRINGS))
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + "\n", re.DOTALL)
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How to read the turns of one layout.

    Either ``turns`` names a list whose items hold ``role`` and ``text``, or
    ``fields`` names single fields and the role each one speaks for, fields of
    the same role in a row being joined by a blank line.  ``optional`` paths
    may be missing from a record.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.turns:
            return [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"]
        return [name for name, _ in self.fields]


LAYOUTS: dict[str, Layout] = {
    "messages": Layout("messages", "role", "content"),
    "conversations": Layout("conversations", "from", "value"),
    "turns": Layout("turns", "role", "text", optional=("turns[].turn",)),
    "instruction": Layout(fields=(("system", "system"), ("instruction", "user"), ("input", "user"),
                                    ("output", "assistant")), optional=("system", "input")),
    "prompt": Layout(fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant")),
                       optional=("system",)),
    "question": Layout(fields=(("question", "user"), ("answer", "assistant"))),
}
#: Top-level fields that say nothing about the layout.
DETAILS = ("id", "source", "lang")


def field_paths(value: Any, at: str = "") -> set[str]:
    """The paths of all single values in a record; items of a list share theirs."""
    if isinstance(value, dict):
        found = {p for key, inner in value.items() if at or key not in DETAILS
                 for p in field_paths(inner, f"{at}.{key}" if at else key)}
        return found or {at}
    if isinstance(value, list):
        return {p for inner in value for p in field_paths(inner, f"{at}[]")} or {f"{at}[]"}
    return {at}


def fingerprint(paths: Sequence[str] | set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def known_fingerprints(layouts: dict[str, Layout]) -> dict[str, str]:
    """The layout name for every fingerprint its records can have."""
    known = {}
    for name, layout in layouts.items():
        always = set(layout.paths()) - set(layout.optional)
        for n in range(len(layout.optional) + 1):
            for extra in combinations(layout.optional, n):
                known[fingerprint(always | set(extra))] = name
        if layout.turns:
            known[fingerprint({f"{layout.turns}[]"})] = name
    return known


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of each turn; null reads as empty, and known role names are unified."""
    if layout.turns:
        pairs = [(turn.get(layout.role), turn.get(layout.text)) for turn in record[layout.turns]]
        return [(ROLE_NAMES.get(role, role) or "", text or "") for role, text in pairs]
    turns: list[tuple[str, str]] = []
    for name, role in layout.fields:
        text = record.get(name)
        if text and turns and turns[-1][0] == role:
            turns[-1] = role, f"{turns[-1][1]}\n\n{text}"
        elif text or name not in layout.optional:
            turns.append((role, text or ""))
    return turns


def defuse(text: str) -> str:
    """Put one more backslash after the first character of every control string."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def restore(text: str) -> str:
    """Undo ``defuse``."""
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def write_turns(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training string and the character spans that the loss covers."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = OPEN + defuse(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = defuse(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE, "\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``write_turns`` wrote."""
    line_break = re.compile(r"\\(.)")
    return [(line_break.sub(lambda m: "\n" if m[1] == "n" else m[1], restore(role)), restore(text))
            for role, text in _TURN.findall(formatted)]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_chats(records: DataFrame, id_col: str = "id", record_col: str = "record",
                 layouts: dict[str, Layout] | None = None) -> DataFrame:
    """Format records given as JSON objects in ``record_col``.

    Returns ``id_col``, ``fingerprint``, ``layout``, ``formatted`` and
    ``loss_spans`` (start and end of each assistant text in ``formatted``, in
    characters).  A record whose fingerprint no layout declares keeps its
    fingerprint, so that the missing mapping can be added, and has null for the
    rest; so has a record that isn't a JSON object, its fingerprint being null.
    Rows come back one for one.
    """
    ship_package(records.sparkSession)
    layouts = LAYOUTS if layouts is None else layouts
    known = known_fingerprints(layouts)

    def one(text: str | None) -> tuple:
        try:
            record = json.loads(text or "")
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return None, None, None, None
        mark = fingerprint(field_paths(record))
        name = known.get(mark)
        if name is None:
            return mark, None, None, None
        formatted, spans = write_turns(canonical_turns(record, layouts[name]))
        return mark, name, formatted, [{"start": a, "end": b} for a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            marks, names, texts, spans = zip(*[one(text.as_py()) for text in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.string()), pa.array(names, pa.string()),
                 pa.array(texts, pa.string()), pa.array(spans, _SPANS)],
                names=["id", "fingerprint", "layout", "formatted", "loss_spans"])

    rows = records.select(F.col(id_col).alias("id"), F.col(record_col).alias("record"))
    out = rows.mapInArrow(run, id_and(rows.schema["id"], "fingerprint string, layout string, formatted string, "
                                      "loss_spans array<struct<start: bigint, end: bigint>>"))
    return out.withColumnRenamed("id", id_col)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One JSON record per conversation from rows of ``conv_id, turn, role, text``.

    Turns are ordered by ``turn`` (null first), rows of the same turn by role
    and text.  A conversation is one training example, so its turns come
    together in one row.
    """
    turn = F.struct("turn", "role", "text")
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.to_json(F.struct("turns"), {"ignoreNullFields": "false"}).alias("record"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the training strings alone.

    Per ``conv_id``: the number of turns, a SHA-256 over role and text of every
    turn (a line break after each), the number of characters under the loss and
    their SHA-256, and the length of the training string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or ""
                whole = hashlib.sha256()
                turns = read_turns(text)
                for role, said in turns:
                    whole.update(f"{role}\n{said}\n".encode())
                learned = "".join(restore(text[s["start"]:s["end"]]) for s in spans.as_py() or [])
                out.append((len(turns), whole.hexdigest(), len(learned),
                            hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given row by row and return the digests of what was written."""
    return read_back(format_chats(conversation_records(rows), id_col="conv_id"))
