"""Data quality gate: rules that a whole batch must pass before it is summarised.

All rules are evaluated in one scan and results are returned as rows, so one job can check years of
batches. Only ``enforce_rules`` raises an error on a violation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import has_number, is_one_of
from tillroll.schema import STATUSES


@dataclass(frozen=True)
class Rule:
    """A check on a batch's count of rows matching ``offends``, or of all rows if that is None.

    In ``message``, ``%1$d`` is the placeholder for the count and ``%2$s`` for the invalid values of
    the column named by ``listed``.
    """

    name: str
    message: str
    offends: Column | None = None
    passes: Callable[[Column], Column] = lambda observed: observed == 0
    listed: str | None = None

    @property
    def count_column(self) -> str:
        return f"{self.name}_count"

    @property
    def value_column(self) -> str:
        return f"{self.name}_value"


class QualityGateError(ValueError):
    """Raised when a batch violates one or more rules."""


def min_rows(minimum: int = 10) -> Rule:
    return Rule(
        "VOLUME", f"row_count=%1$d < {minimum}", passes=lambda count: count >= minimum
    )


def not_null(column: str = "montant", name: str = "NULLS") -> Rule:
    """Build a rule that rejects null and NaN values in a numeric column."""
    return Rule(name, f"%1$d null values in '{column}'", offends=~has_number(column))


def accepted_values(column: str = "statut", accepted: Sequence[str] = STATUSES) -> Rule:
    """Build a rule that a string column must exactly match an accepted value. Nulls fail."""
    is_invalid = ~is_one_of(column, accepted)
    return Rule(
        column.upper(), "invalid values found: [%2$s]", is_invalid, listed=column
    )


def default_rules() -> list[Rule]:
    """Return the default rules: at least ten rows, no missing amounts and no unknown statuses."""
    return [min_rows(), not_null(), accepted_values()]


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return a predicate matching the rows that violate at least one row-level rule."""
    return reduce(
        or_, [rule.offends for rule in rules if rule.offends is not None], F.lit(False)
    )


def compute_rule_metrics(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each rule's count per batch and invalid value in a single pass.

    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    invalid_values = [
        F.when(rule.offends, F.struct(F.col(rule.listed).alias("text"))).alias(
            rule.value_column
        )
        for rule in rules
        if rule.listed
    ]
    return df.groupBy(*by, *invalid_values).agg(*rule_counts(rules), *extra_aggs)


def rule_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return the aggregates over input rows that compute the count each rule checks."""
    return [
        F.count_if(F.lit(True) if rule.offends is None else rule.offends).alias(
            rule.count_column
        )
        for rule in rules
    ]


def _observed_count(rule: Rule) -> Column:
    return F.coalesce(F.sum(rule.count_column), F.lit(0))


def _rule_result(rule: Rule) -> Column:
    observed = _observed_count(rule)
    invalid_values = F.lit("")
    if rule.listed:
        quoted = F.transform(
            F.sort_array(F.collect_set(rule.value_column)),
            lambda value: F.coalesce(
                F.concat(F.lit("'"), value.text, F.lit("'")), F.lit("null")
            ),
        )
        invalid_values = F.array_join(quoted, ", ")
    message = F.format_string(f"{rule.name}: {rule.message}", observed, invalid_values)
    return F.struct(
        F.lit(rule.name).alias("rule_name"),
        rule.passes(observed).alias("passed"),
        observed.alias("observed"),
        F.when(~rule.passes(observed), message).alias("message"),
    )


def build_rule_results(
    metrics: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule_name``, ``passed``, ``observed`` and ``message`` for each batch and rule."""
    evaluated = metrics.groupBy(*by).agg(
        F.array(*map(_rule_result, rules)).alias("results")
    )
    return evaluated.select(*by, F.inline("results"))


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate every rule on every batch; see ``build_rule_results``."""
    return build_rule_results(compute_rule_metrics(df, rules, by), rules, by)


def rules_violated(rules: Sequence[Rule]) -> Column:
    """Aggregate rule metrics into the number of rules that the batch violates."""
    return reduce(
        add, [(~rule.passes(_observed_count(rule))).cast("int") for rule in rules]
    )


def violated_rule_names(rules: Sequence[Rule]) -> Column:
    """Aggregate rule metrics into the comma-separated names of violated rules; null if none."""
    names = [F.when(~rule.passes(_observed_count(rule)), rule.name) for rule in rules]
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def violations(
    metrics: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return the failed rule results, with a separate row for each invalid value.

    Jobs store violations in this form because a producer that writes error text into a field
    creates too many distinct values for one message. Rules that list no values share one pass.
    """
    results = [
        build_rule_results(metrics, [rule], [*by, rule.value_column]).drop(
            rule.value_column
        )
        for rule in rules
        if rule.listed
    ]
    if count_only_rules := [rule for rule in rules if not rule.listed]:
        results.append(build_rule_results(metrics, count_only_rules, by))
    return reduce(DataFrame.unionByName, results).filter(~F.col("passed"))


def enforce_rules(results: DataFrame, by: Sequence[str] = ()) -> None:
    """Raise one ``QualityGateError`` on any failure, with a full line per batch and failed rule."""
    failed = results.filter(~F.col("passed"))
    lines = failed.select(
        F.concat_ws(" ", *by), F.concat_ws(" ", *by, "message")
    ).collect()
    if lines:
        # A batch's results are already in rule order, which the stable sort preserves.
        messages = [line for _, line in sorted(lines, key=itemgetter(0))]
        heading = f"Quality gate failed, {len(messages)} rule(s) violated:"
        raise QualityGateError("\n  - ".join([heading, *messages]))
