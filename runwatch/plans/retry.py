"""Giving quarantined records another chance after the parser or the data was mended."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import decode_payloads


def retry_outcomes(logs: DataFrame, landings: dict[str, DataFrame]) -> DataFrame:
    """``id, source_table, record_id, outcome, error_code`` for every log row.

    ``landings`` are the landing tables by name. The record is the landing row the log points to, as
    it is now: ``recovered`` if it passes all checks, ``rejected`` with the first one it fails,
    ``gone`` if there is no such row, or ``untraceable`` if the log names no landing table or key.
    Only rows that a log points to are parsed.
    """
    place = ["source_table", "record_id"]
    traceable = F.coalesce(F.col("source_table").isin(*landings), F.lit(False)) & F.col("record_id").isNotNull()
    wanted = logs.where(traceable).select(*place).distinct()
    landed = reduce(DataFrame.unionByName, landings.values()).withColumnRenamed("id", "record_id").join(wanted, place, "left_semi")
    checked = decode_payloads(landed).select(*place, "error_code", F.lit(True).alias("_found"))
    outcome = (
        F.when(~traceable, F.lit("untraceable"))
        .when(F.col("_found").isNull(), F.lit("gone"))
        .when(F.col("error_code").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("recovered"))
    )
    return logs.select("id", *place).join(checked, place, "left").select("id", *place, outcome.alias("outcome"), "error_code")
