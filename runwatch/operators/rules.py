"""Rules: duration rules from a catalog, ordered text rules, and their combined counts.

Rule catalogs are small configuration tables. They are read to the driver and turned into column expressions, so evaluating any number of rules is one pass over the runs
or records, with no join. Runs are computed once per distinct gap setting.

A *duration rule* counts runs whose mode equals its ``usage_mode`` exactly and whose duration is
strictly over ``min_duration_us`` and, when ``max_duration_us`` is set, at most that; with
``max_gap_us`` runs are also split at gaps longer than that. A *text rule* matches a record when
its regular-expression steps match in order, each at or after the end of the previous match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_day

COUNTS_SCHEMA = "pattern_type string, occurrence_count bigint"
# Why a record is quarantined on which a text rule failed while matching.
PATTERN_ERROR = "pattern_error"
# A repeated group makes the expression engine recurse, once for every repetition in the text.
_REPEATED_GROUP = re.compile(r"\)[*+{]")
_COMMENTS_ON = re.compile(r"\(\?[a-zA-Z]*x")


@dataclass(frozen=True)
class DurationRule:
    """One rule_catalog row: a mode, duration bounds and an optional gap split."""
    rule_id: int
    pattern_type: str
    usage_mode: str | None
    min_duration_us: int | None
    max_duration_us: int | None = None
    max_gap_us: int | None = None

    def matches(self) -> Column:
        """Condition on a runs DataFrame (``usage_mode``, ``duration_us``)."""
        if self.usage_mode is None:
            return F.lit(False)
        cond = (F.col("usage_mode") == F.lit(self.usage_mode)) & (
            F.col("duration_us") > F.lit(int(self.min_duration_us))
        )
        if self.max_duration_us is not None:
            cond = cond & (F.col("duration_us") <= F.lit(int(self.max_duration_us)))
        return F.coalesce(cond, F.lit(False))


# The parts of a regular expression that matter for its groups: quoted text, escapes (group
# references among them), character classes, named groups and plain capturing groups.
_GROUP_PARTS = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\k<(?P<name_used>\w+)>|\\(?P<number>[1-9]\d*)|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]"
    r"|\(\?<(?P<name>[A-Za-z]\w*)>|(?P<plain>\((?!\?))",
    re.DOTALL,
)


def _own_groups(step: str, position: int, groups_before: int) -> tuple[str, int]:
    """``step`` with its group references pointing at its own groups once other steps stand before
    it, and the number of groups up to its end."""
    groups = 0

    def rewrite(part: re.Match) -> str:
        nonlocal groups
        if part["name"] or part["plain"]:
            groups += 1
        if part["name"]:
            return f"(?<s{position}{part['name']}>"
        if part["name_used"]:
            return rf"\k<s{position}{part['name_used']}>"
        if part["number"]:
            return rf"(?:\{int(part['number']) + groups_before})"
        return part[0]

    return _GROUP_PARTS.sub(rewrite, step), groups_before + groups


@dataclass(frozen=True)
class TextRule:
    """One text_rules row: regular-expression steps that must match in order."""
    rule_id: int
    priority: int
    pattern_type: str
    steps: tuple[str, ...]

    def regex(self) -> str | None:
        """One pattern equivalent to the ordered steps, or None when there are no steps.

        Each step keeps its own inline flags, and its own groups, inside a non-capturing group;
        between steps any text, across lines, is allowed, lazily.
        """
        if not self.steps:
            return None
        parts, groups = [], 0
        for position, step in enumerate(self.steps):
            own, groups = _own_groups(step, position, groups)
            # A comment at the end of a step would swallow the closing bracket.
            parts.append(f"(?:{own}\n)" if _COMMENTS_ON.search(step) else f"(?:{own})")
        return r"[\s\S]*?".join(parts)


@dataclass(frozen=True)
class RuleSet:
    """Duration and text rules run together; ``failed`` maps (source, rule id) to what is wrong."""
    duration: tuple[DurationRule, ...]
    text: tuple[TextRule, ...]
    failed: dict[tuple[str, int], str]

    def usable_text(self) -> list[TextRule]:
        """Text rules that can be evaluated, in the order they are tried."""
        return [r for r in self.text if ("text", r.rule_id) not in self.failed]


def load_duration_rules(catalog: DataFrame, enabled_only: bool = True) -> list[DurationRule]:
    """Duration rules from the catalog (enabled ones by default), in rule order."""
    df = catalog.where(F.col("enabled")) if enabled_only else catalog
    columns = ("rule_id", "pattern_type", "usage_mode", "min_duration_us", "max_duration_us", "max_gap_us")
    rows = df.select(*columns).collect()
    return [DurationRule(*r) for r in sorted(rows, key=lambda r: r[0])]


def load_text_rules(rules: DataFrame, enabled_only: bool = True) -> list[TextRule]:
    """Text rules (enabled ones by default), in the order they are tried."""
    df = rules.where(F.col("enabled")) if enabled_only else rules
    rows = df.select("rule_id", "priority", "pattern_type", "steps").collect()
    out = [TextRule(r[0], r[1], r[2], tuple(r[3] or ())) for r in rows]
    return sorted(out, key=lambda r: (r.priority, r.rule_id))


def duration_rule_problem(rule: DurationRule) -> str | None:
    """Why a duration rule cannot be evaluated, or None."""
    if rule.usage_mode is None:
        return "no_mode"
    if rule.min_duration_us is None:
        return "no_min"
    if rule.min_duration_us < 0:
        return "negative_min"
    if rule.max_duration_us is not None and rule.max_duration_us <= rule.min_duration_us:
        return "empty_range"
    if rule.max_gap_us is not None and rule.max_gap_us <= 0:
        return "bad_gap"
    return None


def catalog_check(catalog: DataFrame, text_rules: DataFrame) -> DataFrame:
    """``catalog, rule_id, error`` for every rule (enabled or not) that cannot be evaluated.

    Duration checks run as column expressions; text steps are compiled with the JVM's own
    regular-expression engine (the one ``rlike`` uses), so a step is valid exactly when matching
    would accept it.
    """
    duration_error = (
        F.when(F.col("usage_mode").isNull(), F.lit("no_mode"))
        .when(F.col("min_duration_us").isNull(), F.lit("no_min"))
        .when(F.col("min_duration_us") < 0, F.lit("negative_min"))
        .when(
            F.col("max_duration_us").isNotNull() & (F.col("max_duration_us") <= F.col("min_duration_us")),
            F.lit("empty_range"),
        )
        .when(F.col("max_gap_us").isNotNull() & (F.col("max_gap_us") <= 0), F.lit("bad_gap"))
    )
    durations = catalog.select(F.lit("duration").alias("catalog"), "rule_id", duration_error.alias("error"))
    compiles = F.expr("try_reflect('java.util.regex.Pattern', 'compile', step)").isNotNull()
    steps = text_rules.select("rule_id", F.explode_outer("steps").alias("step")).withColumn(
        "_compiles", F.when(F.col("step").isNotNull(), compiles)
    )
    per_rule = steps.groupBy("rule_id").agg(
        F.count("step").alias("n_steps"),
        F.coalesce(F.min("_compiles"), F.lit(True)).alias("all_compile"),
    )
    text_error = F.when(F.col("n_steps") == 0, F.lit("no_steps")).when(~F.col("all_compile"), F.lit("bad_regex"))
    texts = per_rule.select(F.lit("text").alias("catalog"), "rule_id", text_error.alias("error"))
    return durations.unionByName(texts).where(F.col("error").isNotNull())


def load_rule_set(catalog: DataFrame, text_rules: DataFrame) -> RuleSet:
    """Every enabled rule of both catalogs, with the reason of each that cannot be evaluated."""
    failed = {(r["catalog"], r["rule_id"]): r["error"] for r in catalog_check(catalog, text_rules).collect()}
    texts = load_text_rules(text_rules)
    for rule in texts:  # steps that compile one by one can still fail together
        if ("text", rule.rule_id) not in failed and not compiles(catalog.sparkSession, rule.regex()):
            failed["text", rule.rule_id] = "bad_regex"
    return RuleSet(tuple(load_duration_rules(catalog)), tuple(texts), failed)


def rule_results(
    spark: SparkSession,
    rules: RuleSet,
    runs_for_gap: Callable[[int | None], DataFrame] | None = None,
    flagged: DataFrame | None = None,
) -> DataFrame:
    """One row per rule: ``rule_source, rule_id, pattern_type, status, message, occurrence_count``.

    A failed rule has its message and no count, and does not touch the others. Without runs and
    flagged records every usable rule counts 0, as over an empty batch.
    """
    listed = [("duration", r.rule_id, r.pattern_type) for r in rules.duration]
    listed += [("text", r.rule_id, r.pattern_type) for r in rules.text]
    rows = spark.createDataFrame(
        [(*rule, rules.failed.get(rule[:2])) for rule in listed],
        "rule_source string, rule_id bigint, pattern_type string, message string",
    )
    found = spark.createDataFrame([], "rule_source string, rule_id bigint, found bigint")
    if runs_for_gap is not None:
        usable = [r for r in rules.duration if ("duration", r.rule_id) not in rules.failed]
        counts, _ = duration_rule_counts(usable, runs_for_gap)
        if counts is not None:
            found = found.unionByName(
                counts.select(F.lit("duration").alias("rule_source"), "rule_id", F.col("occurrence_count").alias("found"))
            )
    if flagged is not None:
        found = found.unionByName(
            text_rule_counts(flagged).select(
                F.lit("text").alias("rule_source"), "rule_id", F.col("occurrence_count").alias("found")
            )
        )
    count = F.when(F.col("message").isNull(), F.coalesce(F.col("found"), F.lit(0)))
    return rows.join(found, on=["rule_source", "rule_id"], how="left").select(
        "rule_source",
        "rule_id",
        "pattern_type",
        F.when(F.col("message").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        "message",
        count.cast("bigint").alias("occurrence_count"),
    )


def duration_rule_counts(
    rules: list[DurationRule], runs_for_gap: Callable[[int | None], DataFrame]
) -> tuple[DataFrame | None, list[tuple[int, str]]]:
    """Per-rule counts ``rule_id, pattern_type, occurrence_count`` (zero counts kept) and a list of
    ``(rule_id, problem)`` for rules skipped as unevaluable.

    ``runs_for_gap(max_gap_us)`` supplies runs with durations; it is called once per distinct gap.
    Every rule's count is one aggregate column, so a rule contributes all its counts or none.
    """
    errors = [(r.rule_id, p) for r in rules if (p := duration_rule_problem(r))]
    valid = [r for r in rules if duration_rule_problem(r) is None]
    by_gap: dict[int | None, list[DurationRule]] = {}
    for r in valid:
        by_gap.setdefault(r.max_gap_us, []).append(r)
    parts = []
    for gap, group in sorted(by_gap.items(), key=lambda kv: (kv[0] is not None, kv[0] or 0)):
        runs = runs_for_gap(gap)
        wide = runs.agg(
            *[F.count(F.when(r.matches(), 1)).alias(f"r{i}") for i, r in enumerate(group)]
        )
        stacked = wide.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                            F.lit(r.pattern_type).alias("pattern_type"),
                            F.col(f"r{i}").alias("occurrence_count"),
                        )
                        for i, r in enumerate(group)
                    ]
                )
            )
        )
        parts.append(stacked)
    if not parts:
        return None, errors
    return reduce(DataFrame.unionByName, parts), errors


def compiles(spark, regex: str) -> bool:
    """Whether the JVM's regular-expression engine (the one ``rlike`` uses) accepts ``regex``."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(regex)
        return True
    except Exception:
        return False


def text_matches(text_col: str, regex: str) -> Column:
    """Whether the text matches; null where matching fails.

    A repeated group can exhaust the stack on a long text, which ends the whole executor. Such a
    pattern is matched through a call that turns the failure into null; all others natively.
    """
    text = F.col(text_col)
    if not _REPEATED_GROUP.search(regex):
        return F.coalesce(text.rlike(regex), F.lit(False))
    whole = F.lit(rf"[\s\S]*?(?:{regex})[\s\S]*")
    result = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("matches"), whole, text) == F.lit("true")
    return F.when(text.isNull(), F.lit(False)).otherwise(result)


def flag_text(records: DataFrame, rules: list[TextRule], text_col: str = "payload") -> DataFrame:
    """Adds ``pattern_detected``, ``pattern_type`` and ``text_rule_id`` from the first matching rule,
    and ``pattern_error``: a rule tried before any that matches failed on this record.

    One ``CASE WHEN`` chain over the rules in priority order. A rule whose pattern does not compile
    is left out (``load_rule_set`` reports it), so one bad rule cannot fail the job.
    """
    found = F.lit(None).cast("struct<id: bigint, type: string, failed: boolean>")
    for rule in reversed(rules):
        regex = rule.regex()
        if regex is None or not compiles(records.sparkSession, regex):
            continue
        hit = text_matches(text_col, regex)

        def outcome(failed: bool, rule: TextRule = rule) -> Column:
            rule_id, kind = (None, None) if failed else (rule.rule_id, rule.pattern_type)
            return F.struct(F.lit(rule_id).cast("bigint").alias("id"), F.lit(kind).cast("string").alias("type"), F.lit(failed).alias("failed"))

        found = F.when(hit, outcome(False)).when(hit.isNull(), outcome(True)).otherwise(found)
    flagged = records.select("*", F.inline(F.array(F.struct(found.alias("_found")))))
    return flagged.withColumns(
        {
            "text_rule_id": F.col("_found.id"),
            "pattern_type": F.col("_found.type"),
            "pattern_detected": F.col("_found.id").isNotNull(),
            "pattern_error": F.coalesce(F.col("_found.failed"), F.lit(False)),
        }
    ).drop("_found")


def text_rule_counts(flagged: DataFrame) -> DataFrame:
    """``rule_id, pattern_type, occurrence_count`` per matching text rule."""
    return (
        flagged.where(F.col("pattern_detected"))
        .groupBy(F.col("text_rule_id").alias("rule_id"), "pattern_type")
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``occurrence_count`` per non-null ``pattern_type``."""
    return (
        counts.where(F.col("pattern_type").isNotNull())
        .groupBy("pattern_type")
        .agg(F.sum("occurrence_count").cast("bigint").alias("occurrence_count"))
    )


def golden_diff(actual: DataFrame, expected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Multiset difference of two count tables, both ways; equal rows cancel, nulls match nulls.

    ``by`` names columns that identify the case a row belongs to; rows of different cases differ.
    """
    cols = [*by, "pattern_type", "occurrence_count"]
    a, e = actual.select(*cols), expected.select(*cols)
    missing = e.exceptAll(a).select(F.lit("missing").alias("side"), *cols)
    unexpected = a.exceptAll(e).select(F.lit("unexpected").alias("side"), *cols)
    return missing.unionByName(unexpected)


def backtest_matches(runs: DataFrame, rules: list[DurationRule]) -> DataFrame:
    """``rule_id, pattern_type, day, occurrence_count``: each run counted once per matching rule,
    on the UTC day of its end; rules are given as one array of conditional ids (no join)."""
    if not rules:
        return runs.sparkSession.createDataFrame([], "rule_id bigint, pattern_type string, day date, occurrence_count bigint")
    matched = F.filter(
        F.array(*[F.when(r.matches(), F.lit(r.rule_id).cast("bigint")) for r in rules]), lambda x: x.isNotNull()
    )
    types = F.create_map(*[x for r in rules for x in (F.lit(r.rule_id).cast("bigint"), F.lit(r.pattern_type))])
    exploded = runs.select(utc_day("end_time").alias("day"), F.explode(matched).alias("rule_id"))
    return exploded.groupBy("rule_id", "day").agg(F.count(F.lit(1)).alias("occurrence_count")).select(
        "rule_id", types[F.col("rule_id")].alias("pattern_type"), "day", "occurrence_count"
    )
