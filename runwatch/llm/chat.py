"""Chat formatting with exact spans of what a model should learn, for any template.

A template is a function from a list of (role, text) turns to a string and is not looked into.
Successive prefixes of a conversation are rendered, from its first turn on; what an output adds to the
one before is the new turn's span. An output that does not continue the one before shows a template
that rewrites history; texts are then looked up in the output of the whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.batches import map_lists

Template = Callable[[list[tuple[str, str]]], str]

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# A private-use character that stands for a turn's text to find where the template puts it.
PROBE = "\ue000"
PART_CHARS = 1_000_000
OUTPUT = "conv_id long, part int, formatted string, learned array<struct<start int, end int>>, turns int, rewrites boolean"


def escape(text: str) -> str:
    """Break up control strings: a backslash goes between < and |, after any that are there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The default template: each turn between control strings that no text can contain."""
    return "".join(f"{START}{role_line(role)}\n{escape(text)}{END}\n" for role, text in turns)


def role_line(role: str) -> str:
    """A role on one line, without control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def spans(turns: Iterable[tuple[str, str]], template: Template) -> Iterator[tuple[str, tuple[int, int] | None, bool]]:
    """For each turn what it adds to the output, where its text lies therein, and whether history changed.

    The first turn's addition includes what the template writes before it. A text's place is None if
    the role is not learned or the template does not show the text once.
    """
    history: list[tuple[str, str]] = []
    before = ""
    for role, text in turns:
        history.append((role, text))
        now = template(history)
        if not now.startswith(before):
            yield now, None, True
        else:
            place = text_place(history, len(history) - 1, now, template)
            inside = place is not None and place[0] >= len(before)
            yield now[len(before) :], (place[0] - len(before), place[1] - len(before)) if inside else None, False
        before = now


def text_place(turns: list[tuple[str, str]], at: int, rendered: str, template: Template) -> tuple[int, int] | None:
    """Where the text of turn ``at`` lies in the rendered conversation, if its role is learned and it is shown once."""
    role, _ = turns[at]
    if role != LEARNED_ROLE:
        return None
    mark = PROBE
    while mark in rendered:
        mark += PROBE
    probe = template([*turns[:at], (role, mark), *turns[at + 1 :]])
    start = probe.find(mark)
    if start < 0 or probe.count(mark) != 1:
        return None
    after = probe[start + len(mark) :]
    end = len(rendered) - len(after)
    return (start, end) if start <= end and rendered[:start] == probe[:start] and rendered[end:] == after else None


def parts(turns: list[tuple[str, str]], template: Template) -> list[tuple[str, list[dict], int, bool]]:
    """A rendered conversation in parts: text, learned places, number of turns, and whether history was rewritten."""
    done, text, size, learned, n = [], [], 0, [], 0
    for added, place, changed in spans(turns, template):
        if changed:
            whole = template(turns)
            places = (text_place(turns, at, whole, template) for at in range(len(turns)))
            return [(whole, [{"start": p[0], "end": p[1]} for p in places if p], len(turns), True)]
        if n and size + len(added) > PART_CHARS:
            done.append(("".join(text), learned, n, False))
            text, size, learned, n = [], 0, [], 0
        if place:
            learned.append({"start": size + place[0], "end": size + place[1]})
        text.append(added)
        size, n = size + len(added), n + 1
    return [*done, ("".join(text), learned, n, False)]


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Render every conversation of ``turns`` (conv_id, turn, role, text).

    Returns rows of conv_id, part, formatted, learned (start and end of each assistant text in
    ``formatted``, in characters), turns and rewrites (true if the template changes earlier output as a
    conversation grows). Parts after the first only occur in conversations of over a million
    characters and continue the part before. The output of a template that rewrites is the whole
    conversation's, in one part. A conversation is held in memory, since templates see all of it.
    Turns are in order of turn, then role and text; null roles and texts are empty, repeated rows are
    separate turns, and turns without a conv_id form one conversation.
    """

    def rows(batches):
        for batch in batches:
            yield from zip(*batch)

    def run(batches):
        out = []
        for conv, own in _runs(rows(batches)):
            turns = [(role, text) for _, role, text in own]
            out += [(conv, number, *part) for number, part in enumerate(parts(turns, template))]
            if sum(len(r[2]) for r in out[-100:]) > PART_CHARS or len(out) >= 1000:
                yield columns(out, 6)
                out = []
        yield columns(out, 6)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *text)
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_lists(ordered.select("conv_id", "role", "text"), run, OUTPUT)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` with the default template holds.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (length and digest of all text under the learned spans, without
    escapes) and formatted_chars. Everything is read from the formatted text and its spans.
    """
    turn = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)

    def rows(batches):
        for batch in batches:
            yield from zip(*batch)

    def run(batches):
        out = []
        for conv, parts in _runs(rows(batches)):
            n, loss, size, whole, learned = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for _, text, places in parts:
                size += len(text)
                for found in turn.finditer(text):
                    n += 1
                    whole.update(f"{role_of(found[1])}\n{unescape(found[2])}\n".encode("utf-8", "replace"))
                for place in places:
                    plain = unescape(text[place["start"] : place["end"]])
                    loss += len(plain)
                    learned.update(plain.encode("utf-8", "replace"))
            out.append((conv, n, whole.hexdigest(), loss, learned.hexdigest(), size))
            if len(out) >= 10_000:
                yield columns(out, 6)
                out = []
        yield columns(out, 6)

    ordered = formatted.select("conv_id", "part", "formatted", "learned").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "part").drop("part")
    return map_lists(
        ordered, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _runs(rows: Iterator[tuple]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Consecutive rows of equal first value, as a stream each; each must be read before the next."""
    return groupby(rows, key=lambda row: row[0])


def columns(rows: list[tuple], n: int) -> list[list]:
    return [[row[i] for row in rows] for i in range(n)]
