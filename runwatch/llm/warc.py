"""WARC archives: write pages with repeated payloads as revisits, and read archives back exactly.

Archives are read with Spark's text reader, cut at every occurrence of the record magic, so a
payload that holds the magic is cut as well. Each piece is a candidate record; its header says
where its successor starts. Pointer jumping along these offsets from the start of the file keeps
the records that the chain reaches and rejects pieces that only look like records.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwatch.llm.storage import broadcast_if_small, stored

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as gzipped archives below ``path``.

    The payload is the html in UTF-8, a null one empty. Of the pages with equal payloads of at
    least 100 bytes, the smallest page_id is stored as a response and the others as revisits of
    it, without their payload. Shorter payloads are all responses. Control characters in a URL
    become spaces; other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\x00-\x1F]+", " ").alias("url"),
        html.alias("payload"),
        F.sha2(html, 256).alias("digest"),
    )
    shared = (
        rows.filter(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    rows = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.when(revisit, F.col("first_id")), F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("payload")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    )
    records = rows.select(F.concat(F.lit(MAGIC), header, F.lit(BREAK), body).alias("value"))
    # The writer ends every row with the separator, which is how a record ends.
    records.write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives at ``path``, plain or gzipped.

    Returns file, offset (of the record in the unpacked file), record_type, record_id, refers_to,
    target_uri, payload_bytes and payload_digest (SHA-256 in lower-case hex). A revisit, which has
    no payload of its own, gives the digest and length that its header names. Reading of a file
    stops at a record whose successor is neither a record nor the end of the file, as in an
    archive that was cut off; that record is left out. An empty folder gives no rows.
    """
    pieces = _pieces(spark, path)
    head = F.substring_index("value", BREAK, 1)
    size = F.octet_length("value")
    length = _field(head, "Content-Length").try_cast("long")
    start = F.octet_length(head) + len(BREAK)
    # Spark's substring counts bytes in binary values.
    payload = F.col("value").cast("binary").substr(start + 1, F.least(length, size).cast("int"))
    candidates = pieces.select(
        "file", "block", "piece", size.cast("long").alias("size"), (start + length + len(BREAK)).alias("reach"),
        F.when(start + length <= size, F.sha2(payload, 256)).alias("payload_digest"), length.alias("payload_bytes"),
        _field(head, "WARC-Type").alias("record_type"), _field(head, "WARC-Record-ID").alias("record_id"),
        _field(head, "WARC-Refers-To").alias("refers_to"), _field(head, "WARC-Target-URI").alias("target_uri"),
        F.regexp_replace(_field(head, "WARC-Payload-Digest"), "^sha256:", "").alias("named_digest"),
        _field(head, "WARC-Payload-Length").try_cast("long").alias("named_bytes"),
    )
    kind = f"{', '.join(f'{name} {t}' for name, t in candidates.dtypes)}, offset long"
    records = stored(candidates.groupBy("file").applyInArrow(reachable_records, kind), "archive-records")
    digests = _spanning_digests(pieces, records.filter("payload_digest is null"))
    records = records.join(digests, ["file", "offset"], "left")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "file", "offset", "record_type", "record_id", "refers_to", "target_uri",
        F.when(revisit, F.coalesce("named_bytes", "payload_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.coalesce("named_digest", "payload_digest"))
        .otherwise(F.coalesce("payload_digest", "spanning_digest"))
        .alias("payload_digest"),
    )


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives at ``path`` and list what the archives hold for each page.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to (the page_id that a
    revisit refers to). See ``write_archives`` for nulls, short payloads and repeats.
    """
    write_archives(pages, path)
    record, refers_to = (F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long").alias(c) for c in ("record_id", "refers_to"))
    return read_archives(pages.sparkSession, path).select(
        record.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to
    )


def reachable_records(table: pa.Table) -> pa.Table:
    """The records of one file that the chain of offsets reaches, with their offsets.

    Holds a small row per candidate, never a payload.
    """
    table = table.sort_by([("block", "ascending"), ("piece", "ascending")])
    size = table["size"].to_numpy()
    # The first piece is what precedes the first magic; every other piece follows one.
    offset = np.concatenate([[-len(MAGIC)], np.cumsum(size + len(MAGIC))[:-1] - len(MAGIC)])
    end = offset[-1] + len(MAGIC) + size[-1]
    reach = table["reach"].fill_null(-1).to_numpy()
    successor = np.where(reach >= 0, offset + len(MAGIC) + reach, -1)
    n = len(offset)
    at = np.searchsorted(offset, successor)
    lands = (at < n) & (offset[np.minimum(at, n - 1)] == successor)
    # Node n is the end of the file; n + 1 is where broken chains end.
    jump = np.append(np.where(lands, at, np.where(successor == end, n, n + 1)), [n, n + 1])
    whole = jump[:n] <= n
    reached = np.zeros(n + 2, bool)
    if n > 1 and offset[1] == 0:
        reached[1] = True
    for _ in range(max(1, n).bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    keep = np.flatnonzero(reached[:n] & whole)
    return table.take(pa.array(keep)).append_column("offset", pa.array(offset[keep], pa.int64()))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two occurrences of the magic, in reading order within each split of a file."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"),
    )


def _spanning_digests(pieces: DataFrame, spanning: DataFrame) -> DataFrame:
    """Digests of payloads that contain the magic and so were cut into several pieces.

    Only files with such records are read again.
    """
    files = broadcast_if_small(spanning.select("file").distinct())
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    whole = F.octet_length("value").cast("long") + len(MAGIC)
    owners = spanning.select("file", "offset", F.col("reach").alias("owner_reach"), F.col("payload_bytes").alias("owner_bytes"))
    placed = pieces.join(files, "file", "left_semi").select(
        "file", "block", "piece", "value", (F.sum(whole).over(in_file) - whole - len(MAGIC)).alias("offset")
    )
    owned = placed.join(owners, ["file", "offset"], "left").select(
        "*", F.last(F.when(F.col("owner_reach").isNotNull(), F.struct("offset", "owner_reach", "owner_bytes")), True).over(in_file).alias("owner")
    )
    joined = (
        owned.filter("offset < owner.offset + owner.owner_reach")
        .groupBy("file", "owner")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("parts"))
        .select("file", "owner", F.array_join("parts.value", MAGIC).alias("value"))
    )
    start = F.octet_length(F.substring_index("value", BREAK, 1)) + len(BREAK)
    payload = F.col("value").cast("binary").substr(start + 1, F.col("owner.owner_bytes").cast("int"))
    return joined.select("file", F.col("owner.offset").alias("offset"), F.sha2(payload, 256).alias("spanning_digest"))


def _field(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)
