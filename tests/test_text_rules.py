"""Ordered text rules: steps match in order, each with its own flags, first rule wins."""

from __future__ import annotations

from pyspark.sql import functions as F

from runwatch import jobs
from runwatch.operators.rules import TextRule, flag_text

from .helpers import landing


def test_ordered_steps_and_priority(spark):
    rules = [
        TextRule(1, 1, "BATTERY", ("(?i)battery", "(?i)(overheat|deterioration)")),
        TextRule(2, 2, "OTA", ("OTA package", "(?i)rollback", "checksum")),
        TextRule(3, 3, "EMPTY", ()),
        TextRule(4, 4, "CASE", ("door", "latch fault")),
    ]
    texts = [
        "BATTERY temp\nthen OVERHEAT",
        "overheat before battery",
        "OTA package then ROLLBACK then checksum",
        "OTA package then checksum then rollback",
        "Door latch fault",
        "door\nlatch fault and battery overheat",
    ]
    got = {r["id"]: r["pattern_type"] for r in flag_text(landing(spark, texts), rules).collect()}
    assert got == {1: "BATTERY", 2: None, 3: "OTA", 4: None, 5: None, 6: "BATTERY"}


def test_invalid_rule_is_skipped(spark):
    rules = [TextRule(1, 1, "BROKEN", ("(unclosed",)), TextRule(2, 2, "OK", ("fine",))]
    got = {r["id"]: r["pattern_type"] for r in flag_text(landing(spark, ["fine text", "other"]), rules).collect()}
    assert got == {1: "OK", 2: None}


def test_a_rule_that_exhausts_the_stack_is_an_error_of_the_record(spark):
    rules = [TextRule(1, 1, "DEEP", ("(a|b)*c",)), TextRule(2, 2, "LATER", ("b",))]
    texts = ["ab" * 20_000, "ababc", "b", "x\n\nabc\n"]
    rows = {r["id"]: (r["pattern_type"], r["pattern_error"]) for r in flag_text(landing(spark, texts), rules).collect()}
    assert rows == {1: (None, True), 2: ("DEEP", False), 3: ("LATER", False), 4: ("DEEP", False)}


def test_steps_with_comments_match(spark):
    rules = [TextRule(1, 1, "COMMENT", ("(?x)battery # comment", "low"))]
    assert flag_text(landing(spark, ["battery is low"]), rules).first()["pattern_type"] == "COMMENT"


def test_a_rule_without_bounds_disables_only_itself(spark, small_root, scratch):
    catalog = spark.read.parquet(f"{small_root}/rule_catalog.parquet")
    first = catalog.orderBy("rule_id").first()["rule_id"]
    bound = F.when(F.col("rule_id") != first, F.col("min_duration_us"))
    catalog.withColumn("min_duration_us", bound).write.parquet(f"{scratch}/rule_catalog.parquet")
    for name in ("text_rules", "raw_api_data"):
        spark.read.parquet(f"{small_root}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    counts = {r["pattern_type"]: r["occurrence_count"] for r in jobs.run_rules(spark, scratch, f"{scratch}/report").collect()}
    whole = {r["pattern_type"]: r["occurrence_count"] for r in jobs.run_rules(spark, small_root).collect()}
    assert len(whole) == 2 and len(counts) == 1 and counts.items() <= whole.items()
    failed = spark.read.parquet(f"{scratch}/report").where("status = 'failed'").collect()
    assert [(r["rule_id"], r["message"]) for r in failed] == [(first, "no_min")]


def test_steps_keep_their_own_groups(spark):
    rules = [
        TextRule(1, 1, "REPEATED", ("(code) [(]x", r"(\w)(\w)\2\1")),
        TextRule(2, 2, "NAMED", (r"(?<q>['#])a\k<q>", r"(?<q>['#])b\k<q>")),
    ]
    texts = ["code (x then abba", "code (x then abab", "#a# 'b'", "#a' 'b'"]
    got = {r["id"]: r["pattern_type"] for r in flag_text(landing(spark, texts), rules).collect()}
    assert got == {1: "REPEATED", 2: None, 3: "NAMED", 4: None}
