"""Text quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character from the three before it. Characters stand for themselves, so
texts in any script are told apart, and the model grows with the trusted text. It is a stored table
with a row for each n-gram and never leaves the cluster. Documents are packed into batches; the
distinct n-grams of a batch are joined with the table, and what they find scores its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runwatch.llm.batches import map_lists
from runwatch.llm.storage import broadcast_if_small, stored, stored_by

ORDER = 4
# Stands before, between and after texts.
EDGE = "\n" * (ORDER - 1)
COUNT_CHARS = 2_000_000
# A batch of documents is closed when it has so many characters or different n-grams.
BATCH_CHARS, BATCH_GRAMS = 16_000_000, 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def ngram_counts(texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """The n-grams of all texts and how often each occurs, in parts to be added up."""
    codes = _code_points(EDGE + "".join(text + EDGE for text in texts))
    for at in range(0, len(codes) - ORDER + 1, COUNT_CHARS):
        yield from _counted(codes[at : at + COUNT_CHARS + ORDER - 1])


def _counted(codes: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
    starts = len(codes) - ORDER + 1
    number = np.zeros(0x110000, np.uint64)
    number[codes] = 1
    letters = np.flatnonzero(number).astype(np.uint32)
    if len(letters) > 1 << 16:  # their numbers would not fit into 16 bits each
        yield from _counted(codes[: starts // 2 + ORDER - 1])
        yield from _counted(codes[starts // 2 :])
        return
    number[letters] = np.arange(len(letters))
    numbers = number[codes]
    packed = numbers[:starts]
    for i in range(1, ORDER):
        packed = packed << np.uint64(16) | numbers[i : starts + i]
    packed, n = np.unique(packed, return_counts=True)
    shifts = np.arange(ORDER - 1, -1, -1, dtype=np.uint64) * np.uint64(16)
    joined = letters[packed[:, None] >> shifts & np.uint64(0xFFFF)].tobytes().decode("utf-32-le", "surrogatepass")
    yield [joined[i : i + ORDER] for i in range(0, len(joined), ORDER)], n


def train(trusted: DataFrame, text_col: str = "text") -> DataFrame:
    """Two models, each of the trusted texts of one fold (see ``fold_of``), as one stored table.

    A text is scored by the model that has not seen it, so that trusted and other texts compare.
    Returns fold, gram (up to four characters), kept (the discounted share of its last character
    after the others) and lost (the share left to shorter n-grams after it).
    """

    def count(batches):
        held, size = ([], []), [0, 0]
        for texts, folds in batches:
            for text, fold in zip(texts, folds):
                held[fold].append(text)
                size[fold] += len(text)
                if size[fold] >= COUNT_CHARS:
                    for grams, n in ngram_counts(held[fold]):
                        yield [fold] * len(grams), grams, n
                    held[fold].clear()
                    size[fold] = 0
        for fold in (0, 1):
            if held[fold]:
                for grams, n in ngram_counts(held[fold]):
                    yield [fold] * len(grams), grams, n

    texts = trusted.select(F.col(text_col).alias("text"), fold_of(F.col(text_col)).alias("fold")).filter("text is not null")
    grams = map_lists(texts, count, "fold int, gram string, n long").groupBy("fold", "gram").agg(F.sum("n").alias("n"))
    return estimated(stored(grams, "ngram-counts"))


def fold_of(text: Column) -> Column:
    """0 or 1; equal texts are in one fold."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(2)).cast("int")


def estimated(grams: DataFrame) -> DataFrame:
    """The model (see ``train``) from the counts of the longest n-grams in each fold.

    The empty n-gram keeps an equal share for each known character and one for all others.
    """
    parts = []
    for order in range(ORDER, 0, -1):
        if order < ORDER:  # how many different characters come before the n-gram
            shorter = F.substring("gram", 2, order).alias("gram")
            grams = stored(grams.groupBy("fold", shorter).agg(F.count("*").alias("n")), "ngram-counts")
        parts.extend(discounted(grams, order))
    parts.append(grams.groupBy("fold").agg((1 / (F.count("*") + 1)).alias("kept")).selectExpr("fold", "'' gram", "kept", "null lost"))
    rows = reduce(DataFrame.unionByName, parts).groupBy("fold", "gram").agg(F.max("kept").alias("kept"), F.max("lost").alias("lost"))
    return stored(rows.fillna({"kept": 0.0, "lost": 1.0}), "ngram-shares")


def discounted(grams: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """What n-grams of one order keep, and what the contexts they stand in lose, as rows of the model."""
    ones = [F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5)]
    cut = F.lit(0.5)
    for fold, *n in grams.groupBy("fold").agg(*ones).collect():  # two rows
        n = [max(1, x) for x in n]
        y = n[0] / (n[0] + 2 * n[1])
        d = [min(i - 0.1, max(0.1, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3)]
        own = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        cut = F.when(F.col("fold") == fold, own).otherwise(cut)
    grams = grams.withColumn("context", F.substring("gram", 1, order - 1)).withColumn("cut", cut)
    contexts = grams.groupBy("fold", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cuts"))
    kept = grams.join(contexts, ["fold", "context"]).select("fold", "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("kept"))
    lost = contexts.select("fold", F.col("context").alias("gram"), (F.col("cuts") / F.col("total")).alias("lost"))
    return kept.withColumn("lost", F.lit(None).cast("double")), lost.withColumn("kept", F.lit(None).cast("double"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, lang, text) in stored batches of one fold, each with all n-grams to look up."""

    def run(batches):
        open_ = [Batch(), Batch()]
        for ids, langs, texts, folds in batches:
            for doc_id, lang, text, fold in zip(ids, langs, texts, folds):
                if open_[fold].add(doc_id, lang, text or ""):
                    yield open_[fold].row(1 - fold)
                    open_[fold] = Batch()
        for fold in (0, 1):
            if open_[fold].ids:
                yield open_[fold].row(1 - fold)

    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text", fold_of(F.col("text")).alias("fold"))
    kind = f"batch long, fold int, ids array<{dict(docs.dtypes)['doc_id']}>, langs array<string>, sizes array<long>"
    packed = map_lists(rows, run, f"{kind}, n_bytes long, texts binary, grams array<string>")
    return stored_by(packed, "batch", "packed-documents")


class Batch:
    """Documents to be scored together."""

    def __init__(self):
        self.ids, self.langs, self.texts, self.grams = [], [], [], set()
        self.size = self.counted = self.seen = 0

    def add(self, doc_id, lang: str | None, text: str) -> bool:
        """Whether the batch is full with this document."""
        self.ids.append(doc_id)
        self.langs.append(lang)
        self.texts.append(text)
        self.size += len(text)
        if self.size - self.counted >= COUNT_CHARS:
            self._look()
        return self.size >= BATCH_CHARS or len(self.grams) >= BATCH_GRAMS

    def _look(self) -> None:
        for grams, _ in ngram_counts(self.texts[self.seen :]):
            self.grams.update(grams)
        self.seen, self.counted = len(self.texts), self.size

    def row(self, fold: int) -> list[list]:
        """The batch as columns of one row; ``fold`` is that of the model to use."""
        self._look()
        grams, longer = list(self.grams), self.grams
        for _ in range(ORDER):
            longer = {g[1:] for g in longer} | {g[:-1] for g in longer}
            grams.extend(longer)
        data = "".join(self.texts).encode("utf-8", "surrogatepass")
        packed = pa.Codec("zstd", compression_level=9).compress(data, asbytes=True)
        sizes = [len(text) for text in self.texts]
        return [[x] for x in (uuid4().int >> 65, fold, self.ids, self.langs, sizes, len(data), packed, sorted(grams))]


def hashed(codes: list[np.ndarray]) -> np.ndarray:
    """A 64-bit number for each n-gram, given as one array for each place; those of one batch hardly ever share one."""
    total = np.zeros(len(codes[0]), np.uint64)
    for code in codes:
        total = total * FACTOR + code
    return total


def log_shares(grams: pa.ChunkedArray, kept: np.ndarray, lost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted numbers (see ``hashed``) of the longest n-grams and their interpolated log-probabilities."""
    lengths = pc.utf8_length(grams).to_numpy()
    empty = lengths == 0
    keys, p, left = np.zeros(1, np.uint64), kept[empty], lost[empty]
    for order in range(1, ORDER + 1):
        own = lengths == order
        codes = _code_points("".join(grams.filter(pa.array(own)).to_pylist())).reshape(-1, order).T
        if order == 1:
            context = shorter = np.zeros(codes.shape[1], np.int64)
        else:
            context, shorter = (np.searchsorted(keys, hashed(list(part))) for part in (codes[:-1], codes[1:]))
        p = kept[own] + left[context] * p[shorter]
        keys = hashed(list(codes))
        order_of = np.argsort(keys)
        keys, p, left = keys[order_of], p[order_of], lost[own][order_of]
    return keys, np.log(p)


def score_documents(docs: DataFrame, models: DataFrame) -> DataFrame:
    """doc_id, lang, n_scored (characters) and log_perplexity (natural, a character; 0 for null and empty texts)."""
    packed = packed_documents(docs)
    kind = f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, log_perplexity double, n_scored long"
    schema = to_arrow_schema(StructType.fromDDL(kind))

    def score(batch: pa.Table, found: pa.Table) -> pa.Table:
        keys, shares = log_shares(found["gram"], found["kept"].to_numpy(), found["lost"].to_numpy())
        row = batch.to_pylist()[0]
        texts = pa.decompress(row["texts"], row["n_bytes"], "zstd", asbytes=True).decode("utf-8", "surrogatepass")
        at, scores = 0, []
        for size in row["sizes"]:
            total = 0.0
            for start in range(at, at + size, COUNT_CHARS):
                end = min(start + COUNT_CHARS, at + size)
                before = (EDGE + texts[max(at, start - ORDER + 1) : start])[1 - ORDER :]
                codes = _code_points(before + texts[start:end])
                own, n = np.unique(hashed([codes[i : i + end - start] for i in range(ORDER)]), return_counts=True)
                total -= float(shares[np.searchsorted(keys, own)] @ n)
            scores.append(total / size if size else 0.0)
            at += size
        return pa.table([pa.array(c, f.type) for c, f in zip((row["ids"], row["langs"], scores, row["sizes"]), schema)], schema=schema)

    wanted = packed.select("batch", "fold", F.explode("grams").alias("gram"))
    found = wanted.join(models, ["fold", "gram"], "left").select(
        F.col("batch").alias("of_batch"), "gram", F.coalesce("kept", F.when(F.col("gram") == "", 1 / 0x110000).otherwise(0.0)).alias("kept"),
        F.coalesce("lost", F.lit(1.0)).alias("lost"),
    )
    return packed.drop("fold", "grams").groupBy("batch").cogroup(found.groupBy("of_batch")).applyInArrow(score, kind)


def quality_scores(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995) -> DataFrame:
    """Perplexity of every document and whether it reads like the trusted text of its language.

    ``trusted_ids`` has a column doc_id; the documents with these ids train the model. Short texts
    scatter more than long ones, so what is compared is a text's excess over the median of its
    language times the root of its length. ``accepted`` is false where that lies above the given
    quantile of the trusted documents of the language; languages without trusted documents are
    held to the quantile of all of them. Null and empty texts are accepted, with perplexity 1.
    Without any trusted text everything is accepted. Returns doc_id, lang, perplexity, excess,
    accepted; a repeated row gives a repeated result.
    """
    ids = broadcast_if_small(stored(trusted_ids.select("doc_id").filter("doc_id is not null").distinct(), "trusted"))
    models = train(docs.join(ids, "doc_id", "left_semi"))
    if models.isEmpty():
        return docs.select(
            "doc_id", F.col("lang").cast("string").alias("lang"), F.lit(1.0).alias("perplexity"),
            F.lit(0.0).alias("excess"), F.lit(True).alias("accepted"),
        )
    scored = score_documents(docs, models).join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    scored = stored(scored.withColumn("lang_key", F.coalesce("lang", F.lit(""))), "quality-scores")
    has_text = F.col("n_scored") > 0

    def level(df: DataFrame, value: str, share: float) -> DataFrame:
        """Add ``level``: the quantile of ``value`` among the trusted texts of the row's language."""
        rows, quantile_of = df.filter(has_text & F.col("trusted")), F.percentile_approx(value, share, 10000)
        overall = rows.agg(quantile_of).first()[0]
        by_lang = stored(rows.groupBy("lang_key").agg(quantile_of.alias("level")), "language-levels")
        return df.join(broadcast_if_small(by_lang), "lang_key", "left").fillna({"level": overall})

    excess = (F.col("log_perplexity") - F.col("level")) * F.sqrt("n_scored")
    scored = level(scored, "log_perplexity", 0.5).withColumn("excess", F.when(has_text, excess).otherwise(0.0)).drop("level")
    accepted = ~has_text | (F.col("excess") <= F.col("level"))
    return level(scored, "excess", quantile).select(
        "doc_id", "lang", F.exp("log_perplexity").alias("perplexity"), "excess", accepted.alias("accepted")
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
