"""Secret scan with an incremental ledger of text versions.

Every text is addressed by its SHA-256. The ledger holds one row per text
version and rule version with the secrets found, so a run scans only pairs it
has not seen, however many paths hold the same text, and joins the findings
back to all of them. All steps are built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_VERSION = "2"
LEDGER_SCHEMA = (
    "blob string, rule_version string, findings array<struct<start:int,rank:int,end:int,kind:string>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count when group ``group`` has ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
MORE_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("forge_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of one rule's matches, in code points, leftmost and not overlapping.

    Matches and the pieces between them alternate through the text, so the
    lengths seen so far give each match's place.
    """
    pattern, none = F.lit(rule.pattern), F.array().cast(SPANS)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x)),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x)),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x)),
    )

    def move(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["0"]
        end = start + F.coalesce(step["1"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(step["2"] >= rule.min_chars, F.array(span).cast(SPANS)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(seen["found"], found).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, move, lambda seen: seen["found"])).otherwise(none)


def find_secrets(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All spans of all rules in a text column, by start and then rule order."""
    return F.sort_array(F.concat(*[_matches(text, rule, rank) for rank, rule in enumerate(rules)]))


def scan_versions(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[SecretRule, ...] = RULES,
    rule_version: str = RULE_VERSION, text: str = "text",
) -> DataFrame:
    """New ledger rows (LEDGER_SCHEMA) for the distinct texts of ``docs`` that
    ``ledger`` does not hold under ``rule_version``. NULL texts count as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.sha2(body, 256).alias("blob"), body.alias("_text")).dropDuplicates(["blob"])
    if ledger is not None:
        texts = texts.join(ledger.where(F.col("rule_version") == rule_version).select("blob"), "blob", "left_anti")
    return texts.select("blob", F.lit(rule_version).alias("rule_version"), find_secrets(F.col("_text"), rules).alias("findings"))


def join_findings(docs: DataFrame, ledger: DataFrame, rule_version: str = RULE_VERSION, text: str = "text") -> DataFrame:
    """``docs`` with a column ``findings``: the ledger's spans for each row's text
    (an empty array where there are none)."""
    found = ledger.where((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
    found = found.select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings"))
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    joined = docs.withColumn("_blob", blob).join(found, "_blob", "left")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "findings"]
    return joined.select(*kept, F.coalesce("_findings", F.array().cast(SPANS)).alias("findings"))


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span (overlapping ones together) replaced by ``mark``."""

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        part = F.when(span["start"] >= seen["at"], F.concat(seen["out"], gap, F.lit(mark))).otherwise(seen["out"])
        return F.struct(part.alias("out"), F.greatest(seen["at"], span["end"]).alias("at"))

    def rest(seen: Column) -> Column:
        return F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text)))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.when(F.size(findings) > 0, F.aggregate(findings, start, step, rest)).otherwise(text)
