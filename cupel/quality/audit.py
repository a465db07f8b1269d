"""Table-level data quality audits: evaluate the rules and save the report before failing the run."""

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    timestamp_micros,
    when,
)

from cupel.quality.rules import (
    BUILTIN_RULES,
    Rule,
    group_rules_by_table,
    evaluate_rules,
)
from cupel.session import run_concurrently, create_small_df
from cupel.sources.tables import AppendLog, Layer

log = logging.getLogger(__name__)

# Each rule adds expressions to a single query plan, which compiles poorly above this limit.
_RULES_PER_SCAN = 500

_reported_failures: ContextVar[list["QualityFailure"]] = ContextVar("reported failures")

_RESULT_TYPES = {
    "rule_id": "long",
    "tabela": "string",
    "coluna": "string",
    "regra": "string",
    "critical": "boolean",
    "qtd_registros": "long",
    "qtd_erros": "long",
    "error_percent": "double",
    "percentual_erro": "double",
    "percentual_conformidade": "double",
    "status": "string",
    "descricao_erro": "string",
}


class QualityFailure(Exception):
    """A critical rule failed or a table could not be audited. `audit` holds all findings."""

    def __init__(self, audit: "Audit"):
        super().__init__("; ".join(audit.problems))
        self.audit = audit


@dataclass(frozen=True)
class Audit:
    """The outcome of an audit run: one result per evaluated rule and one error message per unreadable table."""

    spark: SparkSession
    run_at: int
    rules: Sequence[Rule]
    results: Sequence[Row]
    unreadable: Mapping[str, str]

    @property
    def problems(self) -> list[str]:
        """Messages for the errors that fail the run. Non-critical rule failures appear only in the report."""
        critical_failures = (
            f"{row.tabela}.{row.coluna} breaks {row.regra} in {row.qtd_erros} of {row.qtd_registros} rows"
            for row in self.results
            if row.critical and row.status == "FAIL"
        )
        return [
            *critical_failures,
            *(
                f"{table} could not be audited: {error}"
                for table, error in self.unreadable.items()
            ),
        ]

    def report(self) -> DataFrame:
        """Return the results as a DataFrame, with the run timestamp in `data_execucao`."""
        results = create_small_df(
            self.spark, self.results, ", ".join(map(" ".join, _RESULT_TYPES.items()))
        )
        return results.withColumn("data_execucao", timestamp_micros(lit(self.run_at)))

    def save(self, history: AppendLog) -> DataFrame:
        """Append the report to `history` idempotently and return the stored rows."""
        history.create()
        if not self.results:
            return history.read([])
        history.append(
            self.report().select(*history.schema.names).coalesce(1), entry=self.run_at
        )
        return history.read([self.run_at])

    def verdicts(self) -> DataFrame:
        """Return the status of each table that has rules: 'unreadable', 'empty', 'failed', 'warned' or 'passed'."""
        table_rows = [
            (table, len(rules), table not in self.unreadable)
            for table, rules in group_rules_by_table(self.rules).items()
        ]
        tables = create_small_df(
            self.spark, table_rows, "tabela string, rule_count long, readable boolean"
        )
        failed = col("status") == "FAIL"
        critical = col("critical")
        readable = col("readable")
        table_status = (
            when(~readable, "unreadable")
            .when(count("status") == 0, "empty")
            .when(bool_or(failed & critical), "failed")
            .when(bool_or(failed), "warned")
            .otherwise("passed")
        )
        return (
            tables.join(self.report(), "tabela", "left")
            .groupBy(*tables.columns)
            .agg(
                when(readable, count_if(failed & critical)).alias("critical_failures"),
                when(readable, count_if(failed & ~critical)).alias("other_failures"),
                table_status.alias("verdict"),
            )
            .withColumn("stops_run", col("verdict").isin("unreadable", "failed"))
            .drop("readable")
        )

    def enforce(self) -> None:
        """Raise `QualityFailure` if there are problems. Loaded data and saved reports are not rolled back."""
        if self.problems:
            raise QualityFailure(self)


@contextmanager
def reporting_failure(*, reraise: bool) -> Iterator[None]:
    """Log a `QualityFailure` raised inside the block as an error, and re-raise it only if `reraise` is set."""
    try:
        yield
    except QualityFailure as failure:
        log.error("the audit failed: %s", failure)
        _reported_failures.get([]).append(failure)
        if reraise:
            raise


@contextmanager
def reported_failures() -> Iterator[list[QualityFailure]]:
    """Collect the failures reported inside the block, so callers can get the results and still detect a failure."""
    token = _reported_failures.set([])
    try:
        yield _reported_failures.get()
    finally:
        _reported_failures.reset(token)


def run_audit(
    spark: SparkSession,
    layers: Mapping[str, Layer],
    rules: Sequence[Rule] = BUILTIN_RULES,
    run_at: int | None = None,
) -> Audit:
    """Evaluate `rules`, scanning each table once per 500 rules. `run_at` is in epoch microseconds and defaults to now.

    Tables are audited concurrently and independently. A table that is missing, is corrupt or has a rule condition that
    cannot be evaluated is recorded as unreadable without affecting the others.
    """
    run_at = time.time_ns() // 1000 if run_at is None else run_at
    rules_by_table = group_rules_by_table(rules)
    table_errors = {
        table: "there is no such table"
        for table in rules_by_table
        if table not in layers
    }

    def audit_table(table: str) -> list[Row]:
        try:
            scans = (
                evaluate_rules(layers[table].read(), chunk)
                for chunk in batched(rules_by_table[table], _RULES_PER_SCAN)
            )
            return [
                result
                for scan in scans
                for result in scan.select(*_RESULT_TYPES).collect()
            ]
        except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
            table_errors[table] = " ".join(str(error).splitlines()[:2])
            return []

    table_results = run_concurrently(
        spark, audit_table, [table for table in rules_by_table if table in layers]
    )
    return Audit(
        spark,
        run_at,
        rules,
        [result for results in table_results for result in results],
        table_errors,
    )


def compare_with_history(audit: Audit, history: DataFrame) -> DataFrame:
    """Join each result to the rule's latest saved run and count its current consecutive failures."""
    rule_key = ["tabela", "coluna", "regra"]
    run_timestamp = col("data_execucao")
    last_passing_run = F.max(when(col("status") != "FAIL", run_timestamp)).over(
        Window.partitionBy(*rule_key)
    )
    history_summary = (
        history.select(*rule_key, run_timestamp, "status", "percentual_erro")
        .distinct()
        .withColumn("in_streak", coalesce(run_timestamp > last_passing_run, lit(True)))
        .groupBy(*rule_key)
        .agg(
            F.max(run_timestamp).alias("previous_run"),
            max_by("status", run_timestamp).alias("previous_status"),
            max_by("percentual_erro", run_timestamp).alias("previous_error_percent"),
            count_if("in_streak").alias("streak"),
        )
    )
    consecutive_failures = when(col("status") == "PASS", 0).otherwise(
        coalesce("streak", lit(0)) + 1
    )
    comparison = (
        audit.report()
        .select(*rule_key, "status", "error_percent")
        .join(history_summary, rule_key, "left")
    )
    return comparison.withColumn("failing_runs", consecutive_failures).drop("streak")
