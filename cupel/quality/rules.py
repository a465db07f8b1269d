"""Data quality rule definitions and evaluation, with one scan per table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cupel.schema import AMOUNT, RECEIVER, REGION, SCORE, SENDER, TIME

# The maximum percentage of a table's rows that may violate a rule without failing it.
CRITICAL_TOLERANCE = 1
OTHER_TOLERANCE = 5

# Placeholder values that represent a missing region in silver.
PLACEHOLDER_REGIONS = ("0", "", "nan")


@dataclass(frozen=True)
class Rule:
    """A check on one table. `error_when` is a row-level SQL predicate; a null result does not count as a violation."""

    table: str
    column: str
    name: str
    error_when: str
    message: str | None = None
    critical: bool = True
    rule_id: int | None = None

    def described(self) -> list[Column]:
        """Return the rule's metadata as literal report columns."""
        return [
            lit(self.rule_id).cast("long").alias("rule_id"),
            lit(self.table).alias("tabela"),
            lit(self.column).alias("coluna"),
            lit(self.name).alias("regra"),
            lit(self.critical).alias("critical"),
            lit(self.message).cast("string").alias("descricao_erro"),
        ]


def not_null(table: str, column: str, message: str, *, critical: bool = True) -> Rule:
    return Rule(table, column, "not_null", f"`{column}` IS NULL", message, critical)


def non_negative_and_not_null(
    table: str, column: str, message: str, *, critical: bool = True
) -> Rule:
    return Rule(
        table,
        column,
        "non_negative_and_not_null",
        f"`{column}` IS NULL OR `{column}` < 0",
        message,
        critical,
    )


def valid_region(
    table: str, column: str, message: str, *, critical: bool = True
) -> Rule:
    placeholders = ", ".join(f"'{region}'" for region in PLACEHOLDER_REGIONS)
    return Rule(
        table,
        column,
        "valid_region",
        f"`{column}` IS NULL OR `{column}` IN ({placeholders})",
        message,
        critical,
    )


BUILTIN_RULES = (
    not_null("bronze", TIME, "The transaction has no time"),
    not_null("bronze", AMOUNT, "The transaction has no amount"),
    not_null("bronze", RECEIVER, "The transaction has no receiver", critical=False),
    not_null("silver", TIME, "The transaction has no time"),
    non_negative_and_not_null("silver", AMOUNT, "The amount is missing or below zero"),
    valid_region(
        "silver", REGION, "The region is missing or a placeholder", critical=False
    ),
    not_null("silver", SCORE, "The transaction has no risk score"),
    not_null("silver", SENDER, "The transaction has no sender"),
    not_null("silver", RECEIVER, "The transaction has no receiver"),
)


def load_custom_rules(rules_df: DataFrame) -> list[Rule]:
    """Load user-defined rules from a table. Conditions are executed as SQL, so only trusted users should edit it."""
    columns = (
        "tabela",
        "coluna",
        "regra",
        "error_when",
        "descricao_erro",
        "critical",
        "rule_id",
    )
    return [
        Rule(*row)
        for row in sorted(
            rules_df.select(*columns).collect(), key=lambda row: row.rule_id
        )
    ]


def group_rules_by_table(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    rules_by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_table.setdefault(rule.table, []).append(rule)
    return rules_by_table


def within_tolerance(
    error_count: Column, row_count: Column, max_percent: Column | int
) -> Column:
    """Check that the error rate is at most `max_percent`, using integer arithmetic to avoid rounding errors."""
    return error_count * 100 <= row_count * max_percent


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], per: Sequence[str] = ()
) -> DataFrame:
    """Return each rule's counts, percentages and status, over all of `df` or per group. Empty input yields no results.

    All rules are evaluated in a single aggregation, which also supports streaming DataFrames.
    """
    error_counts = (
        count_if(expr(rule.error_when)).alias(f"_errors_{n}")
        for n, rule in enumerate(rules)
    )
    counts = (
        df.groupBy(*per)
        .agg(count("*").alias("qtd_registros"), *error_counts)
        .filter("qtd_registros > 0")
    )
    results = (
        struct(*rule.described(), col(f"_errors_{n}").alias("qtd_erros"))
        for n, rule in enumerate(rules)
    )

    tolerance = when(col("critical"), CRITICAL_TOLERANCE).otherwise(OTHER_TOLERANCE)
    passes = within_tolerance(col("qtd_erros"), col("qtd_registros"), tolerance)
    error_percent = col("qtd_erros") * 100 / col("qtd_registros")
    return counts.select(*per, "qtd_registros", inline(array(*results))).withColumns(
        {
            "error_percent": error_percent,
            "percentual_erro": bround(error_percent, 2),
            "percentual_conformidade": bround(100 - error_percent, 2),
            "status": when(passes, "PASS").otherwise("FAIL"),
        }
    )


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per rule it violates, prefixed with the rule's table, column, name and critical flag."""
    violates_any = " OR ".join(f"({rule.error_when}\n)" for rule in rules)
    violated_rules = array(
        *(when(expr(rule.error_when), struct(*rule.described())) for rule in rules)
    )
    violations = (
        df.filter(violates_any)
        .select("*", explode(violated_rules).alias("_rule"))
        .filter("_rule IS NOT NULL")
    )
    return violations.select(
        "_rule.tabela", "_rule.coluna", "_rule.regra", "_rule.critical", *df.columns
    )
