"""Entity resolution across source systems using learned matching rules.

A *rule* matches records that agree on one or two fields; the records that agree form a *block*.
Rules are scored against a label, such as a GUID, that some true matches share. Since true matches
may also have different labels, even a perfect rule has only a fraction of its pairs confirmed. That
rate is estimated from the best rule and used to normalize the other scores (Elkan and Noto,
"Learning Classifiers from Only Positive and Unlabeled Data", 2008).

Pair counts are computed from block sizes without enumerating pairs, so the cost is linear
regardless of block size. Blocks are scored separately by *crowding*, the floor of log2 of the
block's largest per-system record count. This filters out placeholder values and other ambiguous
blocks.

Records have a unique ``node``, a ``system``, a nullable ``label`` and the fields to compare.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.names import any_null
from varve.operators.graph import connected_components
from varve.operators.skew import spread_join
from varve.session import collect_control_rows, create_control_table
from varve.sources.scratch import store

LABEL_RULE = "label"
MIN_CONFIDENCE = 0.8

_MIN_AGREEMENT = 0.1
_MIN_CONFIRMED_PAIRS = 3
# Lower bound on the estimated confirmation rate of a perfect rule. Without it, the best of
# several poor rules would be scored as perfect.
_MIN_PERFECT_RATE = 0.1


@dataclass(frozen=True)
class RuleScore:
    """The estimated precision of a rule at one crowding level."""

    rule: str
    crowding: int
    confidence: float


def match_records(
    records: DataFrame, fields: Sequence[str], min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Find records that match a record in another system, by label or by a learned rule.

    Returns ``node``, the minimum node of its entity (``lead``), and the record's best matching
    rule: ``matched_by`` (the rule's fields joined by ``+``) and its ``confidence``.
    ``records`` is read several times, so it should be materialized first.
    """
    match_fields = select_informative_fields(records, fields)
    rules = [
        (LABEL_RULE,),
        *combinations(match_fields, 1),
        *combinations(match_fields, 2),
    ]
    blocks = store(_blocks(_build_blocking_keys(records, rules))).rows
    accepted_scores = [r for r in score_rules(blocks) if r.confidence >= min_confidence]

    confidences = create_control_table(
        records.sparkSession,
        [(score.rule, score.crowding, score.confidence) for score in accepted_scores],
        "rule string, crowding bigint, confidence double",
    )
    accepted_blocks = blocks.join(confidences, ["rule", "crowding"])
    rule_names = {LABEL_RULE, *(score.rule for score in accepted_scores)}
    members = _build_blocking_keys(
        records, [rule for rule in rules if "+".join(rule) in rule_names]
    )
    matches = store(
        spread_join(members, accepted_blocks, ["rule", "value"], "inner")
    ).rows
    components = connected_components(
        matches.selectExpr("node AS source", "lowest AS target")
    )
    best_rules = matches.groupBy("node").agg(
        F.expr(f"max(struct(confidence, rule = '{LABEL_RULE}', rule)) AS best")
    )
    resolved = best_rules.join(components, "node")
    return resolved.selectExpr(
        "node", "lead", "best.rule AS matched_by", "best.confidence"
    )


def select_informative_fields(records: DataFrame, fields: Sequence[str]) -> list[str]:
    """Return the fields that tend to agree among records sharing a label across systems."""
    agreement_flags = [
        F.when(F.count(name) > 1, (F.min(name) == F.max(name)).cast("int")).alias(name)
        for name in fields
    ]
    entities = (
        records.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.expr("min(system) != max(system) AS _spans_systems"), *agreement_flags)
        .filter("_spans_systems")
    )
    agreement_rates = entities.agg(
        *[F.avg(name).alias(name) for name in fields]
    ).first()
    return [name for name in fields if (agreement_rates[name] or 0) >= _MIN_AGREEMENT]


def score_rules(blocks: DataFrame) -> list[RuleScore]:
    """Score each rule and crowding level with enough confirmed pairs. Label matches score 1.0."""
    totals = blocks.groupBy("rule", "crowding").agg(
        F.sum("confirmed"), F.sum("labelled")
    )
    counts = collect_control_rows(totals)
    eligible = [
        row
        for row in counts
        if row.rule != LABEL_RULE and row[2] >= _MIN_CONFIRMED_PAIRS
    ]
    best_rate = max(
        [_MIN_PERFECT_RATE, *(_wilson_lower_bound(row[2], row[3]) for row in eligible)]
    )
    return [
        *(
            RuleScore(row.rule, row.crowding, 1.0)
            for row in counts
            if row.rule == LABEL_RULE
        ),
        *(
            RuleScore(
                rule, crowding, round(min(1.0, confirmed / pair_count / best_rate), 4)
            )
            for rule, crowding, confirmed, pair_count in eligible
        ),
    ]


def _build_blocking_keys(
    records: DataFrame, rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Build a blocking key (``value``) per record and rule, unless a rule field is null."""
    key_structs = [
        F.struct(
            F.lit("+".join(rule)).alias("rule"),
            F.when(~any_null(rule), F.to_json(F.struct(*rule))).alias("value"),
        )
        for rule in rules
    ]
    exploded = records.select(
        "node", "system", "label", F.inline(F.array(*key_structs))
    )
    return exploded.filter("value IS NOT NULL")


def _blocks(members: DataFrame) -> DataFrame:
    """Return the cross-system blocks with their labelled and confirmed pair counts."""
    cross_system_pairs_sql = "(sum(n) * sum(n) - sum(n * n)) DIV 2"
    block_stats = (
        members.groupBy("rule", "value", "system")
        .agg(
            F.count("*").alias("size"),
            F.count("label").alias("n"),
            F.min("node").alias("node"),
        )
        .groupBy("rule", "value")
        .agg(
            F.count("*").alias("systems"),
            F.floor(F.log2(F.max("size"))).alias("crowding"),
            F.expr(f"{cross_system_pairs_sql} AS labelled"),
            F.min("node").alias("lowest"),
        )
    )
    confirmed = (
        members.filter("label IS NOT NULL")
        .groupBy("rule", "value", "label", "system")
        .agg(F.count("*").alias("n"))
        .groupBy("rule", "value", "label")
        .agg(F.expr(f"{cross_system_pairs_sql} AS pairs"))
        .filter("pairs > 0")
        .groupBy("rule", "value")
        .agg(F.sum("pairs").alias("confirmed"))
    )
    blocks = block_stats.filter("systems > 1").join(
        confirmed, ["rule", "value"], "left"
    )
    return blocks.fillna({"confirmed": 0})


def _wilson_lower_bound(successes: int, trials: int) -> float:
    """Return the Wilson score lower bound (z = 1), which penalizes small samples."""
    return (
        successes + 0.5 - sqrt(successes * (trials - successes) / trials + 0.25)
    ) / (trials + 1)
