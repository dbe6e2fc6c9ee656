"""Exact token counts at the prefixes of a text, stored to answer any budget of tokens.

A tokenizer that splits at white space encodes each chunk between white space by itself. So the
count of a prefix that ends inside a chunk is that of the chunks before plus the chunk's own tokens up
to there, and each distinct chunk is encoded once. There is a prefix at the end of every token, so the
table of prefixes tells totals and exact cuts without encoding a text again.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.storage import stored

CHUNKS_KEPT = 400_000
SLICE_BYTES = 2_000_000
# Neighbouring prefixes differ by little, which this layout stores in a few bits each.
LAYOUT = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class ChunkCounter:
    """Token ends of chunks under a serialised tokenizer; those seen lately are not encoded again."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def points(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The prefixes of some distinct chunks, one row (characters, tokens) each, and where each chunk's rows begin."""
        known = self.known
        found = [known.get(chunk) for chunk in chunks]
        new = [i for i, rows in enumerate(found) if rows is None]
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            texts = [chunks[i].decode("utf-8") for i in part]
            for i, text, encoding in zip(part, texts, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
                found[i] = known[chunks[i]] = token_ends(encoding.offsets, len(text))
        if len(known) > CHUNKS_KEPT:
            for chunk in list(islice(known, len(known) // 2)):  # the oldest
                del known[chunk]
        rows = np.frombuffer(b"".join(found), np.int32).reshape(-1, 2)
        return rows, np.cumsum([0, *(len(own) // 8 for own in found)])


def token_ends(offsets: list[tuple[int, int]], length: int) -> bytes:
    """Pairs of characters and tokens for each prefix of a chunk that ends with a whole token, the last being the chunk."""
    points, reached = {}, 0
    for n, (_, end) in enumerate(offsets, 1):
        reached = max(reached, end)
        points[reached] = n  # tokens can share a character
    ends = [*list(points)[:-1], length]
    return np.array([ends, list(points.values()) or [0]], np.int32).T.tobytes()


@lru_cache(maxsize=1)
def counter_of(tokenizer_json: str) -> ChunkCounter:
    """One counter for all tasks that a Python worker runs."""
    return ChunkCounter(tokenizer_json)


def prefixes(texts: pa.Array, counter: ChunkCounter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The prefixes of all texts one after another: ends (characters), token counts, and where each text's begin."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    dark = ~SPACE[data]
    starts = dark.copy()
    starts[1:] &= ~dark[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = dark[edges]
    cuts = np.append(np.flatnonzero(starts[dark]), dark.sum()).astype(np.int32)
    chunks = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data[dark])])
    coded = chunks.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    rows, row_of = counter.points(distinct)

    at, codes = np.flatnonzero(starts), coded.indices.to_numpy()
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
    n_rows = np.diff(row_of)[codes]
    until = np.append(0, np.cumsum(n_rows))
    own = rows[np.repeat(row_of[codes] - until[:-1], n_rows) + np.arange(until[-1])]
    tokens = np.append(0, np.cumsum(rows[row_of[codes + 1] - 1, 1], dtype=np.int64))
    points, counts = np.repeat(letters[at], n_rows) + own[:, 0], np.repeat(tokens[:-1], n_rows) + own[:, 1]
    first = until[np.searchsorted(at, bounds)]
    n = np.diff(first)
    base = np.append(0, counts)[first[:-1]]  # tokens of the texts before
    return points - np.repeat(letters[bounds[:-1]], n), counts - np.repeat(base, n), first


def prefix_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """A stored table of the token count of every whole text at its prefixes.

    ``tokenizer_json`` is the content of a tokenizer file whose pre-tokenizer splits at white
    space. Counts are without begin and end tokens; special strings inside a text count as the
    tokenizer takes them by default. Returns doc_id, n_bytes (UTF-8), ends (in characters) and
    counts, two arrays of equal length. A null text is empty, and texts without tokens have no
    prefixes. A repeated row gives a repeated result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        counter = counter_of(shared.value)
        for batch in batches:
            texts = batch["text"]
            bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
                ends, counts, first = prefixes(texts[at:to], counter)
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x, pa.int32())) for x in (ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][at:to], pa.array(np.diff(bounds[at : to + 1])), *lists], ["doc_id", "n_bytes", "ends", "counts"]
                )
                at = to

    kind = f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, ends array<int>, counts array<int>"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInArrow(run, kind), "prefix-counts", **LAYOUT)


def within_budget(counted: DataFrame, limit: int) -> DataFrame:
    """What a budget of ``limit`` tokens means for each text, from the table of ``prefix_counts``.

    Returns doc_id, n_bytes, n_tokens, over_limit and cut_chars: null unless over the limit, else
    the characters of the longest prefix of whole tokens within it.
    """
    fitting = F.size(F.filter("counts", lambda n: n <= limit))
    n_tokens = F.coalesce(F.get("counts", F.size("counts") - 1), F.lit(0)).cast("long")
    cut = F.coalesce(F.get("ends", fitting - 1), F.lit(0)).cast("long")
    return counted.select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"),
        F.when(n_tokens > limit, cut).alias("cut_chars"),
    )
