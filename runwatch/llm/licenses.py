"""License texts in documents by diagonal voting.

Every run of a few words of a document is hashed and joined with the places where the same run
stands in a license template. The difference of the two places is a diagonal, which an unbroken copy
stays on; a word added or left out moves it to the next one. Votes are counted by diagonal,
neighbouring diagonals merged to one span, and the words of the span compared with the template.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.batches import map_lists
from runwatch.llm.storage import broadcast_if_small, stored

# ASCII letters and digits in lower case and all bytes beyond ASCII make words; the rest separates them.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
RUN_WORDS = 5
# Shorter templates must stand in a text word for word.
TOLERANT_WORDS = 20
PIECE_WORDS = 100_000
BASE = 0x9E3779B97F4A7C15


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@cache
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse, modulo 2**64."""
    ones = np.ones(1 << bits, np.uint64)
    return tuple(np.cumprod(np.append(ones[:1], ones[1:] * np.uint64(b))) for b in (BASE, pow(BASE, -1, 1 << 64)))


def rolling_hashes(own: list[bytes], widths: list[int]) -> list[np.ndarray]:
    """For each width a hash of every run of so many words, from one pass over the bytes."""
    data = np.frombuffer(b" ".join(own), np.uint8)
    up, down = powers(max(12, len(data).bit_length()))
    sums = np.cumsum(np.append(np.uint64(0), data * up[: len(data)]))
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    hashes = []
    for width in widths:
        n = max(0, len(own) - width + 1)
        first = starts[:n]
        hashes.append(((sums[ends[width - 1 :][:n]] - sums[first]) * down[first]).view(np.int64))
    return hashes


def template_runs(templates: list[list[bytes]]) -> list[tuple[int, int, int]]:
    """(hash, template, place) of every run; a template shorter than a run is one run."""
    found = []
    for i, own in enumerate(templates):
        (hashes,) = rolling_hashes(own, [min(RUN_WORDS, len(own))])
        found += [(h, i, place) for place, h in enumerate(hashes.tolist())]
    return found


def allowed_edits(length: int, similarity: float) -> int:
    return int(length * (1 - similarity) + 1e-9) if length >= TOLERANT_WORDS else 0


def aligned(template: list[bytes], region: list[bytes]) -> tuple[int, int, int]:
    """Edits, start and end of the part of ``region`` that is nearest to the template."""
    edits, end = _nearest_end(template, region)
    _, length = _nearest_end(template[::-1], region[:end][::-1])
    return edits, end - length, end


def _nearest_end(template: list[bytes], region: list[bytes]) -> tuple[int, int]:
    numbers = {word: i for i, word in enumerate(dict.fromkeys(template))}
    row, places = np.zeros(len(region) + 1, np.int64), np.arange(len(region) + 1)
    found = np.array([numbers.get(word, -1) for word in region], np.int64)
    for i, word in enumerate(template):
        best = np.append(i + 1, np.minimum(row[:-1] + (found != numbers[word]), row[1:] + 1))
        row = np.minimum.accumulate(best - places) + places
    end = int(row.argmin())
    return int(row[end]), end


def candidate_spans(texts: DataFrame, templates: list[list[bytes]], similarity: float) -> DataFrame:
    """(key, spans): the merged diagonals of each text of ``texts`` (key, text), as template, low and high."""
    runs = template_runs(templates)
    widths = sorted({min(RUN_WORDS, len(own)) for own in templates})

    def hashed(batches):
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                own = words(text.as_py())
                for at in range(0, len(own), PIECE_WORDS):
                    parts = rolling_hashes(own[at : at + PIECE_WORDS + widths[-1] - 1], widths)
                    parts = [part[:PIECE_WORDS] for part in parts if len(part)]
                    if parts:
                        yield [key] * len(parts), [at] * len(parts), parts

    def run(batches):
        held = [[], [], []]
        for columns in hashed(batches):
            for column, new in zip(held, columns):
                column.extend(new)
            if len(held[0]) >= 3000 or len(columns[2][0]) > 10_000:
                yield packed(*held)
                held = [[], [], []]
        if held[0]:
            yield packed(*held)

    def packed(keys, starts, parts):
        offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
        hashes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(starts, pa.int64()), hashes], ["key", "first", "hashes"])

    table = texts.sparkSession.createDataFrame(runs, "hash long, template int, place int")  # the given templates only
    slack = [allowed_edits(len(own), similarity) for own in templates]
    found = texts.mapInArrow(run, "key long, first long, hashes array<long>")
    found = found.select("key", "first", F.posexplode("hashes").alias("at", "hash")).join(F.broadcast(table), "hash")
    diagonal = F.col("first") + F.col("at") - F.col("place")
    votes = found.groupBy("key", "template", diagonal.alias("diagonal")).agg(F.count("*").alias("votes"))

    of_template = Window.partitionBy("key", "template").orderBy("diagonal")
    reach = F.element_at(F.array(*map(F.lit, slack)), F.col("template") + 1)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(of_template) > reach, F.lit(True))
    merged = votes.withColumn("span", F.sum(apart.cast("long")).over(of_template)).groupBy("key", "template", "span")
    merged = merged.agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
    # Spans lie at different words, so those of a text take no more than a few times its own size.
    return merged.groupBy("key").agg(F.collect_list(F.struct("template", "low", "high")).alias("spans"))


def find_licenses(docs: DataFrame, templates: list[str], similarity: float = 0.8) -> DataFrame:
    """Where license templates stand in every whole text.

    Returns doc_id, n_words and found, an array of template (its number in ``templates``), start
    and end (words from 0, end not included) and similarity (the share of the template's words
    that need no edit), in order of start. Templates of under 20 words must stand word for word,
    longer ones with at least the given similarity; of these, five words in a row must be intact
    somewhere. A null or empty text has no words. Repeated rows give repeated results; other
    columns are ignored. Templates without words are never found.
    """
    parsed = [words(t) for t in templates]
    usable = [i for i, own in enumerate(parsed) if own]
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    if usable:
        # Texts that share a key only share candidates, which are compared with each text itself.
        spans = candidate_spans(rows.select("key", "text").filter("text is not null"), [parsed[i] for i in usable], similarity)
        rows = rows.join(broadcast_if_small(stored(spans, "license-spans")), "key", "left")
    else:
        rows = rows.withColumn("spans", F.array().cast("array<struct<template int, low long, high long>>"))

    def verified(own: list[bytes], span: dict):
        number = usable[span["template"]]
        template, low = parsed[number], span["low"]
        edits = allowed_edits(len(template), similarity)
        if not edits:
            return (number, low, low + len(template), 1.0) if low >= 0 and own[low : low + len(template)] == template else None
        first = max(0, low - edits)
        needed, start, end = aligned(template, own[first : span["high"] + len(template) + edits])
        return (number, first + start, first + end, 1 - needed / len(template)) if needed <= edits else None

    def run(batches):
        for ids, texts, spans in batches:
            sizes, found = [], []
            for text, candidates in zip(texts, spans):
                own = words(text)
                places = {place for span in candidates or () if (place := verified(own, span))}
                names = ("template", "start", "end", "similarity")
                found.append([dict(zip(names, place)) for place in sorted(places, key=lambda p: (p[1], p[0], p[2]))])
                sizes.append(len(own))
            yield ids, sizes, found

    places = "array<struct<template int, start long, end long, similarity double>>"
    return map_lists(rows.select("doc_id", "text", "spans"), run, f"doc_id {kind}, n_words long, found {places}")
