"""Conversations as training text that can be read back exactly.

Each turn is written between the markers of its role. The text is then parsed again
by the grammar in ``parsed``, which accepts no marker inside a turn; turns that don't
come back as they were are escaped, and the whole is parsed once more. Escaping puts a
backslash behind the first character of a marker, or one more where there are some.

Turns are ordered by ``turn`` (null first), then role and text. Null roles and texts
are empty, and rows with a null ``conv_id`` make up one conversation. Repeated rows
are repeated turns. A conversation longer than ``PIECE`` characters is written in
several pieces, so no task holds a whole one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.session import ship_package

# What comes before and after the text of each role; other roles are named between bars.
MARKS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n"),
    "user": ("<s>[INST] ", " [/INST]"),
    "assistant": (" ", " </s>"),
}
OTHER_OPEN, OTHER_NAMED, OTHER_CLOSE = "<|", "|>", "<|end|>"
CONTROL = ("<<SYS>>", "<</SYS>>", "<s>", "</s>", "[INST]", "[/INST]", "<|", "|>")
TRAINED = "assistant"  # the role whose texts are under the loss mask
PIECE = 1_000_000

# The first character of a marker with any backslashes behind it; markers may overlap, as in "<|>".
_MARKER = re.compile("|".join(re.escape(c[0]) + r"\\*(?=" + re.escape(c[1:]) + ")" for c in CONTROL))
_BARE = re.compile("|".join(map(re.escape, CONTROL)))

Turn = tuple[str, str]  # role and text


def escaped(text: str) -> str:
    return _MARKER.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescaped(text: str) -> str:
    return _MARKER.sub(lambda m: m[0].replace("\\", "", 1), text)


def written(role: str, text: str) -> tuple[str, int]:
    """A turn with its markers, and where its text starts."""
    if role in MARKS:
        before, after = MARKS[role]
    else:
        before, after = OTHER_OPEN + role + OTHER_NAMED, OTHER_CLOSE
    return before + text + after, len(before)


def parsed(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text and span (before unescaping) of each turn; ValueError where the grammar doesn't hold."""
    at = 0
    while at < len(text):
        role = next((r for r, (before, _) in MARKS.items() if text.startswith(before, at)), None)
        if role is not None:
            start, after = at + len(MARKS[role][0]), MARKS[role][1]
        elif text.startswith(OTHER_OPEN, at):
            named = text.index(OTHER_NAMED, at)
            role, start, after = text[at + len(OTHER_OPEN) : named], named + len(OTHER_NAMED), OTHER_CLOSE
        else:
            raise ValueError(f"no turn begins at character {at}")
        stop = text.index(after, start)
        if _BARE.search(text, start, stop) or _BARE.search(role):
            raise ValueError(f"a marker stands inside the turn at character {at}")
        yield unescaped(role), unescaped(text[start:stop]), start, stop
        at = stop + len(after)


def _comes_back(text: str, turns: list[Turn]) -> bool:
    try:
        return [found[:2] for found in parsed(text)] == turns
    except ValueError:
        return False


def formatted_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The text of some turns, and the spans under the loss mask."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        part, start = written(role, text)
        if not _comes_back(part, [(role, text)]):
            text = escaped(text)
            part, start = written(role if role in MARKS else escaped(role), text)
        if role == TRAINED:
            spans.append((length + start, length + start + len(text)))
        parts.append(part)
        length += len(part)
    whole = "".join(parts)
    if not _comes_back(whole, turns):
        raise ValueError("a conversation can't be read back from its text")
    return whole, spans


def _rows(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from frame.itertuples(index=False, name=None)


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, number, turns, size = None, 0, [], 0

    def piece() -> pd.DataFrame:
        text, spans = formatted_turns(turns)
        starts, stops = [a for a, _ in spans], [b for _, b in spans]
        row = {"conv_id": conversation, "piece": number, "text": text, "loss_starts": starts, "loss_stops": stops}
        return pd.DataFrame({k: pd.Series([v], dtype=object) for k, v in row.items()})

    for conv_id, role, text in _rows(frames):
        if turns and (conv_id != conversation or size > PIECE):
            yield piece()
            number = number + 1 if conv_id == conversation else 0
            turns, size = [], 0
        conversation = conv_id
        turns.append((role, text))
        size += len(text)
    if turns:
        yield piece()


def formatted(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``piece``, ``text`` and the starts and stops of what is under the loss mask, for every conversation."""
    ship_package(conversations.sparkSession)
    # the id travels as text: pandas would turn integers into floats beside a null
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = conversations.select(F.to_json(F.struct("conv_id")).alias("conv"), "turn", role.alias("role"), text.alias("text"))
    rows = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").drop("turn")
    schema = "conv_id string, piece int, text string, loss_starts array<int>, loss_stops array<int>"
    conv_id = F.from_json("conv_id", "conv_id long")["conv_id"]
    return rows.mapInPandas(_pieces, schema).withColumn("conv_id", conv_id)


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conversation, open_ = None, False
    n_turns = loss_chars = size = 0
    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
    done = []
    for conv, text, starts, stops in _rows(frames):
        if open_ and conv != conversation:
            done.append((conversation, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), size))
            n_turns = loss_chars = size = 0
            turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
            if len(done) == 1000:
                yield pd.DataFrame(done, columns=names)
                done = []
        conversation, open_ = conv, True
        for role, turn, _, _ in parsed(text):
            n_turns += 1
            turns_hash.update(f"{role}\n{turn}\n".encode())
        for start, stop in zip(starts, stops):
            learned = unescaped(text[start:stop])
            loss_chars += len(learned)
            loss_hash.update(learned.encode())
        size += len(text)
    if open_:
        done.append((conversation, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), size))
    if done:
        yield pd.DataFrame(done, columns=names)


def read_back(pieces: DataFrame) -> DataFrame:
    """Turns and loss mask of each formatted conversation as counts and digests, read from its text."""
    rows = pieces.select(F.to_json(F.struct("conv_id")).alias("conv"), "piece", "text", "loss_starts", "loss_stops")
    rows = rows.repartition("conv").sortWithinPartitions("conv", "piece").drop("piece")
    schema = "conv string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    found = rows.mapInPandas(_digests, schema)
    return found.withColumn("conv", F.from_json("conv", "conv_id long")["conv_id"]).withColumnRenamed("conv", "conv_id")
