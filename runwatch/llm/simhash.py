"""Near-duplicates by SimHash fingerprints.

Two fingerprints that differ in at most d bits agree in at least two of any d + 2 blocks. Every
fingerprint is filed under each pair of blocks, and only fingerprints filed together are compared.
Groups of one key are compared inside tasks, which emit links that connect what belongs together
rather than all pairs of it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.components import component_roots
from runwatch.llm.storage import stored

SEED = 42
HASHES_AT_ONCE = 100_000
# Members of a key that one task compares at once; larger groups are compared in tiles.
TILE_ROWS = 4096


def fingerprint(text: str | None, words: int) -> int:
    """SimHash over the 64-bit hashes of all shingles of ``words`` words, repeats included.

    A-Z count as lower case and words are what ASCII white space separates. A text of fewer words
    is one shingle; a text without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    joined = memoryview(b" ".join(tokens))
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[-n:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp): the fingerprint of each whole text as a signed 64-bit integer."""

    def run(batches):
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values.view(np.int64))], ["id", "fp"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fp long")


def block_keys(fp: Column, distance: int) -> Column:
    """One key for each pair of the ``distance + 2`` blocks of a fingerprint."""
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, 2)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that connect all fingerprints (column fp) within ``distance`` bits of each other.

    Every pair within the distance is connected by a path of links between such pairs.
    """
    filed = distinct.select("fp", F.explode(block_keys(F.col("fp"), distance)).alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("long")
    slot = F.pmod(F.xxhash64("fp"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")
    groups = (
        filed.join(shared, "key")
        .select("fp", "key", tiles.alias("tiles"))
        .select("fp", "key", slot.alias("slot"), other)
        .select("fp", F.xxhash64("key", F.least("slot", "other"), F.greatest("slot", "other")).alias("tile"))
    )

    def run(batches):
        """Rows arrive sorted by tile; a tile may continue in the next batch."""
        held_tile, held_fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            tile = np.concatenate([held_tile, batch["tile"].to_numpy()])
            fp = np.concatenate([held_fp, batch["fp"].to_numpy()])
            last = np.searchsorted(tile, tile[-1]) if len(tile) else 0
            yield linked(tile[:last], fp[:last], distance)
            held_tile, held_fp = tile[last:], fp[last:]
        yield linked(held_tile, held_fp, distance)

    parts = groups.repartition("tile").sortWithinPartitions("tile")
    return parts.mapInArrow(run, "a long, b long").distinct()


def linked(tile: np.ndarray, fp: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links between each tile's members and the first member that reaches them through close pairs."""
    found_a, found_b = [], []
    fp = fp.view(np.uint64)  # of signed integers NumPy counts the bits of the absolute value
    cuts = np.flatnonzero(np.diff(tile)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(tile)]):
        rest = fp[a:b]
        while len(rest) > 1:  # grow one cluster at a time from its first member
            root, rest, edge = rest[0], rest[1:], [rest[0]]
            while edge and len(rest):
                near = np.bitwise_count(rest ^ edge.pop()) <= distance
                if near.any():
                    edge.extend(rest[near])
                    found_b.append(rest[near])
                    found_a.append(np.full(near.sum(), root))
                    rest = rest[~near]
    ends = [np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64) for found in (found_a, found_b)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])


def near_duplicates(
    docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits. Returns
    doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that links
    reach, the document's own included. Null and empty texts have fingerprint 0 and link like any
    other. Repeated rows give repeated results; a null id is in a group but never names one unless
    the group has no other. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct, distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
