"""Data quality checks. A check passes if it finds no violating rows. NaN is treated as null."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.expressions import (
    aggregate,
    any_of,
    derive,
    literal,
    is_in,
    project,
    union_all,
)
from barloom.functions.rolling import lag_expr
from barloom.operators.sizing import broadcast_if_small, choose_join_strategy
from barloom.operators.staging import nan_to_null
from barloom.sources.literals import literal_frame
from barloom.sources.scratch import materialize

Relations = Mapping[str, DataFrame]
CHECK_KEY = ("kind", "relation", "target")


@dataclass(frozen=True)
class Check:
    """A named check. ``test`` is a SQL predicate that matches violating rows, or a function that returns them.

    ``columns`` lists the columns the test reads, if it only needs a subset. Functions with the same ``search`` key
    return the same rows for the same DataFrame.
    """

    kind: str
    relation: str
    target: str
    test: str | Callable[[Relations], DataFrame]
    columns: tuple[str, ...] = ()
    search: tuple = ()

    def offenders(self, relations: Relations) -> DataFrame:
        if callable(self.test):
            return self.test(relations)
        return nan_to_null(relations[self.relation]).filter(self.test)

    @property
    def labels(self) -> list[str]:
        """SQL expressions for the columns that identify this check in a result."""
        return [f"{literal(getattr(self, column))} AS {column}" for column in CHECK_KEY]


def not_null(relation: str, column: str) -> Check:
    return Check("not_null", relation, column, f"{column} IS NULL", (column,))


def accepted_values(relation: str, column: str, values: Iterable[str]) -> Check:
    return Check(
        "accepted_values", relation, column, f"NOT {is_in(column, values)}", (column,)
    )


def accepted_range(
    relation: str, column: str, low: float, high: float | None = None
) -> Check:
    upper_bound_clause = "" if high is None else f" OR {column} > {literal(high)}"
    return Check(
        "accepted_range",
        relation,
        column,
        f"{column} < {literal(low)}{upper_bound_clause}",
        (column,),
    )


def unique(relation: str, *keys: str, usual_endings: Sequence[str] = ()) -> Check:
    def find_duplicates(relations: Relations) -> DataFrame:
        return find_duplicate_keys(relations[relation], keys, usual_endings)

    return Check(
        "unique", relation, ",".join(keys), find_duplicates, keys, ("unique", *keys)
    )


def ticker_relationship_check(relation: str, column: str, dimension: str) -> Check:
    def find_orphans(relations: Relations) -> DataFrame:
        return orphans(relations[relation], column, relations[dimension])

    return Check(
        "relationships",
        relation,
        column,
        find_orphans,
        (column,),
        ("orphans", column, dimension),
    )


def orphans(df: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Return rows whose ``column`` references a ticker missing from the dimension, without shuffling ``df``."""
    non_null_rows = df.filter(f"{column} IS NOT NULL")
    dimension_keys, is_broadcast = choose_join_strategy(
        dimension.selectExpr(f"ticker AS {column}")
    )
    if is_broadcast:
        return non_null_rows.join(dimension_keys, column, "left_anti").select(
            df.columns
        )
    unmatched_keys = (
        non_null_rows.select(column)
        .distinct()
        .join(dimension_keys, column, "left_anti")
    )
    return non_null_rows.join(
        broadcast_if_small(unmatched_keys), column, "left_semi"
    ).select(df.columns)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], usual_endings: Sequence[str] = ()
) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``.

    If the last key column mostly takes a few values (``usual_endings``), rows are first aggregated by the other key
    columns into a count and a bitmask with one bit per value, which shrinks the shuffle by that factor. Full keys
    are then counted only in groups that have more rows than set bits.
    """
    if usual_endings and len(keys) > 1:
        *prefix_keys, last_key = keys
        bit_cases = " ".join(
            f"WHEN {literal(value)} THEN {index}"
            for index, value in enumerate(usual_endings, 1)
        )
        bitmask = f"shiftleft(1L, CASE {last_key} {bit_cases} ELSE 0 END)"
        groups = aggregate(
            df, prefix_keys, _crowded=f"count(*) > bit_count(bit_or({bitmask}))"
        ).filter("_crowded")
        candidates = materialize(
            project(groups, **{f"_crowded_{key}": key for key in prefix_keys}),
            "crowded-keys",
        )
        condition = F.expr(
            " AND ".join(f"{key} <=> _crowded_{key}" for key in prefix_keys)
        )
        df = (
            df.limit(0)
            if candidates.isEmpty()
            else df.join(broadcast_if_small(candidates), condition, "left_semi")
        )
    return aggregate(df, keys, copies="count(*)").filter("copies > 1")


def future_dated(relations: Relations, names: Iterable[str], today: date) -> DataFrame:
    """Return the relation, date and ticker of every row dated after ``today``."""
    return union_all(
        relations[name]
        .filter(f"date > {literal(today)}")
        .selectExpr(f"{literal(name)} AS relation", "date", "ticker")
        for name in names
    )


def calendar_gaps(bars: DataFrame, max_days: int) -> DataFrame:
    """Return bars dated more than ``max_days`` calendar days after the ticker's previous bar."""
    with_prev_date = project(bars, "ticker", prev_date=lag_expr("date"), date="date")
    return derive(with_prev_date, gap_days="datediff(date, prev_date)").filter(
        f"gap_days > {max_days}"
    )


def find_violations(relations: Relations, checks: Iterable[Check]) -> DataFrame:
    """Return each check's violating rows as JSON, with the row count of duplicate keys as ``copies``.

    Several relations may refer to the same DataFrame. All row predicates on a DataFrame share a single scan, and
    checks that differ only in relation name are evaluated once.
    """
    checks_by_scan = defaultdict(list)
    for check in checks:
        search_key = (check.search or check.test) if callable(check.test) else None
        checks_by_scan[id(relations[check.relation]), search_key].append(check)
    return union_all(
        _evaluate_row_checks(relations, check_group)
        for check_group in checks_by_scan.values()
    )


def _evaluate_row_checks(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    first_check = checks[0]
    conditions = ["true" if callable(check.test) else check.test for check in checks]
    combined_check = (
        first_check
        if callable(first_check.test)
        else replace(first_check, test=any_of(conditions))
    )
    violations = project(
        combined_check.offenders(relations),
        "*",
        offender="to_json(struct(*), map('ignoreNullFields', 'false'))",
        _copies="copies" if first_check.kind == "unique" else "1L",
    )
    result_structs = ", ".join(
        f"struct({condition} AS fails, {', '.join(check.labels)})"
        for check, condition in zip(checks, conditions)
    )
    results = violations.selectExpr(
        f"inline(array({result_structs}))", "offender", "_copies AS copies"
    )
    return results.filter("fails").drop("fails")


def build_check_report(checks: Iterable[Check], violations: DataFrame) -> DataFrame:
    """Return one row per check, including passing checks, with its violation count, surplus rows and status."""
    all_checks = literal_frame(
        violations.sparkSession,
        "kind string, relation string, target string",
        [{column: getattr(check, column) for column in CHECK_KEY} for check in checks],
    )
    violation_counts = aggregate(
        union_all([all_checks, violations]),
        CHECK_KEY,
        violations="count(copies)",
        surplus_rows="coalesce(sum(copies - 1), 0)",
    )
    return derive(violation_counts, status="if(violations = 0, 'pass', 'fail')")


def count_relation_rows(relations: Relations, checks: Iterable[Check]) -> DataFrame:
    """Return the row count of each checked relation as ``rows_checked``."""
    names = dict.fromkeys(check.relation for check in checks)
    return union_all(
        project(relations[name], relation=literal(name), rows_checked="count(*)")
        for name in names
    )
