"""Reconstruct conversations from messages that quote each other, such as emails or forum posts.

Quoted lines start with one ``>`` per quote level. Their passages are normalised, hashed and joined
to the messages where they first appeared, which identifies each message's parent. The reply trees
are then split into linear threads, in which every message replies to the previous one.

The input is read and parsed once, and quoted text is never shuffled. No step collects a whole
conversation, so conversation size is not limited.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.functions.dates import floor_div
from tillhouse.llm.batches import map_groups, kernel_column
from tillhouse.operators.joins import lookup
from tillhouse.operators.neighbours import with_next_value
from tillhouse.sources.scratch import Materializer, materialize, short_lived

_TURN = ["conv_id", "turn"]
_PARSED = "text string, passages array<struct<level: int, passage: long, length: int>>"
_TURNS_PER_BLOCK = 1024
# Shorter sentences, such as "Thanks.", are too generic to identify the source of a quote.
_LEAST_SENTENCE = 16

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb\b.{0,80}|a écrit|escribió) ?:\s*$"
)
# First line of a wrapped attribution: a date with a year and no terminal punctuation.
_DATED = re.compile(r"\s*(?:On|Am|Le|El) .{0,40}\b\d{4}\b.{0,120}[^.!?\s]\s*$")
# Separator that email clients put above an earlier message appended without quote markers.
_APPENDED = re.compile(
    r"\s*-{2,} ?(?:Original Message|Ursprüngliche Nachricht|Message d'origine|Mensaje original)"
    r" ?-{2,}\s*$",
    re.IGNORECASE,
)
_HEADER = re.compile(
    r"\s*(?:From|Sent|Date|To|Cc|Subject|Von|Gesendet|An|Betreff|De|Envoyé|À|Objet"
    r"|Enviado el|Para|Asunto) ?:"
)
_SENTENCE = re.compile(r"[^.!?。 ][^.!?。]*")
_CHATML_MARKER = r"<\|(im_start|im_end)\|>"


def link_replies(messages: DataFrame) -> DataFrame:
    """Assign each ``(conv_id, turn, role, text)`` row to a thread and strip its quoted text.

    ``reply_to`` is the earlier turn in the conversation that contributes the most text to the
    message's shallowest matched quote, with ties going to the latest turn; ``by_quote`` is then
    true. If no quote matches, it falls back to the previous turn. The first reply to a message
    continues its ``thread`` at the next ``position``. Each later reply starts a new thread, using
    its own turn as the thread ID.

    Null texts and roles stay null. Messages with a null ``conv_id`` or ``turn`` get nulls in all
    four added columns. Different messages in the same turn are linked as one, and only one of them,
    chosen by hash, is assigned to the thread. Duplicate rows are preserved, other columns are
    dropped, and empty input produces empty output.
    """
    messages = messages.select(
        *(F.col(key).cast("long") for key in _TURN),
        "role",
        F.xxhash64("role", "text").alias("print"),
        kernel_column(_parse_messages, _PARSED, F.make_valid_utf8("text")).alias(
            "parsed"
        ),
    )
    with short_lived(messages.sparkSession) as materialize_temp:
        parsed = materialize_temp(messages.select(*_TURN, "role", "print", "parsed.*"))
        valid = parsed.dropna(subset=_TURN)
        replies = materialize_temp(_resolve_replies(valid, _find_quoted_turns(valid)))
        threads = materialize_temp(
            replies.join(_assign_threads(replies, materialize_temp), _TURN)
        )
        return materialize(
            parsed.join(threads, [*_TURN, "print"], "left").drop("print", "passages")
        )


def conversations(linked: DataFrame, part_messages: int = 256) -> DataFrame:
    """Return one row per thread from ``link_replies``, with its ``turns`` and ChatML ``text``.

    Threads longer than ``part_messages`` are split into multiple rows, numbered by ``part``.
    ``reply_to`` is the turn that the row's first message replies to. A message with no thread gets
    its own row, messages are deduplicated, and a null role or text is rendered as an empty string.
    ChatML markers inside a message are escaped with spaces, as in ``<| im_end |>``, so that a
    message cannot inject a turn.
    """

    def sanitize(value: Column) -> Column:
        return F.regexp_replace(
            F.coalesce(value, F.lit("")), _CHATML_MARKER, "<| $1 |>"
        )

    def to_chatml(message: Column) -> Column:
        role = sanitize(message["role"])
        text = sanitize(message["text"])
        return F.concat(
            F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n")
        )

    message = F.struct("position", "turn", "role", "text", "reply_to", "by_quote")
    messages = F.col("messages")
    return (
        linked.groupBy(
            "conv_id",
            "thread",
            floor_div("position", part_messages).alias("part"),
            F.when(F.col("thread").isNull(), message).alias("alone"),
        )
        .agg(F.sort_array(F.collect_set(message)).alias("messages"))
        .select(
            "conv_id",
            "thread",
            "part",
            messages[0]["reply_to"].alias("reply_to"),
            messages["turn"].alias("turns"),
            F.size(F.filter(messages, lambda msg: msg["by_quote"])).alias(
                "n_linked_by_quote"
            ),
            F.array_join(F.transform(messages, to_chatml), "").alias("text"),
        )
    )


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return ``(quote level, content)`` for each line, with quote markers stripped.

    Inside fenced code blocks, ``>`` is not a quote marker. An attribution such as "Ann wrote:" that
    introduces a deeper level is dropped, even if it is line-wrapped. Everything after a separator
    such as "--- Original Message ---" is nested one level deeper, and the separator and the email
    headers below it are dropped.
    """
    lines, last_nonblank = [], None
    for level, content in _iter_quote_levels(text):
        if content.strip():
            if last_nonblank is not None and lines[last_nonblank][0] < level:
                del lines[_find_attribution_start(lines, last_nonblank) :]
            last_nonblank = len(lines)
        lines.append((level, content))
    return lines


def _iter_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(level, content)``. Appended messages end when the level drops below their separator's."""
    in_fence = False
    in_headers = False
    separator_levels = []
    for line in text.split("\n"):
        prefix = "" if in_fence else _QUOTE_MARKS.match(line)[0]
        level = prefix.count(">")
        content = line[len(prefix) :]
        in_fence ^= not level and content.lstrip().startswith("```")
        while separator_levels and separator_levels[-1] > level:
            separator_levels.pop()
            in_headers = False
        if not in_fence and _APPENDED.match(content):
            separator_levels.append(level)
            in_headers = True
        elif not (in_headers := in_headers and _HEADER.match(content)):
            yield level + len(separator_levels), content


def _find_attribution_start(lines: list[tuple[int, str]], last: int) -> int:
    """Return the start index of the attribution ending on line ``last``, or ``len(lines)`` if none."""
    level, content = lines[last]
    if not _ATTRIBUTION.search(content):
        return len(lines)
    prev_level, prev_line = lines[last - 1]
    is_wrapped = (
        last
        and prev_level == level
        and _DATED.match(prev_line)
        and not _DATED.match(content)
    )
    return last - 1 if is_wrapped else last


def _parse_messages(texts: pa.Array) -> tuple:
    """Return each text with quotes stripped, and its passage hashes at every quote level."""
    unquoted_texts, passages = [], []
    for text in texts.to_pylist():
        lines = parse_quote_levels(text or "")
        unquoted = [line for level, line in lines if not level]
        unquoted_texts.append(
            text if len(unquoted) == len(lines) else "\n".join(unquoted).strip()
        )
        passages.append(list(_hash_passages(lines)))
    return unquoted_texts, passages


def _hash_passages(
    parsed_lines: list[tuple[int, str]],
) -> Iterator[tuple[int, int, int]]:
    """Hash both lines (to match trimmed quotes) and sentences (to match rewrapped quotes)."""
    for level, group in groupby(parsed_lines, key=lambda line: line[0]):
        normalized = (
            unicodedata.normalize("NFKC", line).casefold() for _, line in group
        )
        lines = [" ".join(line.split()) for line in normalized]
        sentences = _SENTENCE.findall(" ".join(line or "." for line in lines))
        passages = {line.rstrip(".!?。") for line in lines}
        passages.update(
            sentence for sentence in sentences if len(sentence) >= _LEAST_SENTENCE
        )
        for passage in passages - {""}:
            yield level, xxh3_64_intdigest(passage.encode()) >> 1, len(passage)


def _find_quoted_turns(parsed: DataFrame) -> DataFrame:
    """Find the turn each message quotes. Passages map to their first turn to avoid join fan-out."""
    passages = parsed.select(*_TURN, F.inline("passages"))
    originals = (
        passages.filter(F.col("level") == 0)
        .groupBy("conv_id", "passage")
        .agg(F.min("turn").alias("quoted"))
    )
    return (
        lookup(
            passages.filter(F.col("level") > 0),
            originals,
            ["conv_id", "passage"],
            "inner",
        )
        .filter(F.col("quoted") < F.col("turn"))
        .groupBy(*_TURN, "level", "quoted")
        .agg(F.sum("length").alias("length"))
        .groupBy(*_TURN)
        .agg(
            F.max(F.struct(-F.col("level"), "length", "quoted"))["quoted"].alias(
                "quoted"
            )
        )
    )


def _resolve_replies(messages: DataFrame, quoted_turns: DataFrame) -> DataFrame:
    turns = messages.groupBy(*_TURN).agg(F.min("print").alias("print"))
    block = floor_div("turn", _TURNS_PER_BLOCK)
    with_previous = with_next_value(
        turns, "before", F.col("turn"), ["conv_id"], [F.desc("turn")], block
    )
    return with_previous.join(quoted_turns, _TURN, "left").select(
        *_TURN,
        "print",
        F.coalesce("quoted", "before").alias("reply_to"),
        F.col("quoted").isNotNull().alias("by_quote"),
    )


def _assign_threads(replies: DataFrame, materialize_temp: Materializer) -> DataFrame:
    """Compute each turn's ``thread`` and ``position`` by following first-reply links to the root.

    Links within a block of turns are resolved in a single task. Cross-block links are resolved by
    pointer jumping with self-joins, so the number of iterations is logarithmic in the number of
    blocks a thread spans.
    """
    first_replies = replies.groupBy("conv_id", "reply_to").agg(
        F.min("turn").alias("turn")
    )
    links = (
        replies.select(*_TURN)
        .unionByName(first_replies.dropna(), allowMissingColumns=True)
        .withColumn("block", floor_div("turn", _TURNS_PER_BLOCK))
    )
    schema = "conv_id long, turn long, thread long, position long, settled boolean"
    state = materialize_temp(
        map_groups(links, ["conv_id", "block"], _resolve_links_within_blocks, schema)
    )
    while not state.filter(~F.col("settled")).isEmpty():
        ancestors = state.toDF("conv_id", "thread", "start", "further", "at_start")
        updated = (
            state.filter(~F.col("settled"))
            .join(ancestors, ["conv_id", "thread"])
            .select(*_TURN, "start", F.col("position") + F.col("further"), "at_start")
        )
        state = materialize_temp(state.filter("settled").union(updated))
    return state.drop("settled")


def _resolve_links_within_blocks(
    blocks: np.ndarray,
    conv_ids: pa.Array,
    turns: pa.Array,
    parent_turns: pa.Array,
    _: pa.Array,
) -> tuple:
    conv_ids, rows = conv_ids.to_pylist(), []
    links = list(zip(turns.to_pylist(), parent_turns.to_pylist()))
    for start, end in pairwise(blocks):
        states = {turn: (turn, 0, True) for turn, _ in links[start:end]}
        for turn, parent in sorted(
            link for link in links[start:end] if link[1] is not None
        ):
            thread, position, is_resolved = states.get(parent, (parent, 0, False))
            states[turn] = thread, position + 1, is_resolved
        rows += [(conv_ids[start], turn, *state) for turn, state in states.items()]
    return tuple(zip(*rows))
