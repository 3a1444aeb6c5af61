"""Named row rules: drop failing rows, and count how each rule judges a table.

A rule is a SQL predicate with a name. A row passes when the predicate is
true; a predicate that evaluates to NULL fails, as it would in ``WHERE``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str

    def column(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def drop_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule; one filter Catalyst can push down."""
    if not rules:
        return df
    cond = rules[0].column()
    for rule in rules[1:]:
        cond = cond & rule.column()
    return df.filter(cond)


def rule_counts(df: DataFrame, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """(rule, table_name, passed, failed): each rule judged alone on every row.

    All rules are counted in a single aggregation pass, then turned into one
    row per rule.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(rule.column()).alias(f"_p{i}") for i, rule in enumerate(rules)]
    totals = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.col(f"_p{i}").alias("passed"))
        for i, rule in enumerate(rules)
    ])).alias("r")
    return totals.select("_rows", stacked).select(
        F.col("r.rule").alias("rule"),
        F.lit(table_name).alias("table_name"),
        F.col("r.passed").cast("bigint").alias("passed"),
        (F.col("_rows") - F.col("r.passed")).cast("bigint").alias("failed"),
    )


class RuleLog:
    """Counts how rules judge the rows of each load, in the very run that drops them.

    The counts are observed while the kept rows are written, so nothing is read twice. Call :meth:`counts` after the
    write.
    """

    def __init__(self, table_name: str, rules: Sequence[Rule], loads: Sequence[dt.datetime]):
        self.table_name, self.rules, self.loads = table_name, rules, loads
        self._observation = Observation(f"rules_{table_name}")

    def drop_invalid(self, df: DataFrame, load: str = "load_dt") -> DataFrame:
        """:func:`drop_invalid`, with every row counted before it is judged; ``load`` names the column of its load."""
        counts = []
        for k, time in enumerate(self.loads):
            own = F.col(load) == F.lit(time)
            counts.append(F.count_if(own).alias(f"rows_{k}"))
            counts += [F.count_if(own & rule.column()).alias(f"passed_{k}_{i}") for i, rule in enumerate(self.rules)]
        return drop_invalid(df.observe(self._observation, *counts), self.rules)

    def counts(self) -> list[tuple[dt.datetime, str, str, int, int]]:
        """(load, rule, table_name, passed, failed) for every load and rule."""
        seen = self._observation.get
        return [(time, rule.name, self.table_name, seen[f"passed_{k}_{i}"], seen[f"rows_{k}"] - seen[f"passed_{k}_{i}"])
                for k, time in enumerate(self.loads) for i, rule in enumerate(self.rules)]
