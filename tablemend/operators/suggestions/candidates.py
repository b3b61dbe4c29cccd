"""Generate candidate data quality rules from column statistics."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, permutations
from typing import NamedTuple

from tablemend.dataset import Dataset
from tablemend.functions.dates import SUPPORTED_DATE_RANGE
from tablemend.functions.names import quoted
from tablemend.functions.numbers import INTEGER_TYPES
from tablemend.operators.checks import (
    Check,
    Condition,
    ForeignKey,
    Parent,
    Summary,
    Unique,
)
from tablemend.operators.inclusion import compute_id_containment
from tablemend.operators.suggestions import distributions
from tablemend.operators.suggestions.columns import TEXT_PATTERNS, ColumnStats

# A column that reaches these ratios is probably intended to be non-null or unique, respectively.
_MIN_NON_NULL_RATIO = 0.9
_MIN_DISTINCT = 0.8

# A foreign key mostly references existing parent IDs (containment) and references a large fraction
# of them (coverage). Small counts and years often match IDs by coincidence, but have low coverage.
_MIN_CONTAINMENT = 0.8
_MIN_COVERAGE = 0.5

# Baseline pass rate assumed for a rule when none can be estimated from the distributions.
_MIN_BASELINE_PROBABILITY = 0.5

Columns = Mapping[str, Sequence[ColumnStats]]


class CandidateRule(NamedTuple):
    """A rule's description, its check, and the pass rate expected by ``chance``."""

    kind: str
    rule: str
    check: Check
    chance: float = _MIN_BASELINE_PROBABILITY


def infer_foreign_keys(dataset: Dataset) -> list[ForeignKey]:
    """Infer which integer columns are foreign keys, choosing the best-matching parent for each."""
    matches = compute_id_containment(dataset).where(
        f"containment >= {_MIN_CONTAINMENT} AND coverage >= {_MIN_COVERAGE}"
    )
    sorted_matches = sorted(
        matches.collect(), key=lambda row: (row.containment * row.coverage, tuple(row))
    )
    parents = {
        (row.child_table, row.child_column): row.parent_table for row in sorted_matches
    }
    return [
        ForeignKey(f"{table}_{name}_fk", table, name, parent)
        for (table, name), parent in sorted(parents.items())
    ]


def generate_candidate_rules(
    column_stats: Columns, foreign_keys: Sequence[ForeignKey]
) -> list[CandidateRule]:
    """Generate all candidate rules, within tables and across foreign keys."""
    key_columns = {(fk.table, fk.column) for fk in foreign_keys} | {
        (table, "id") for table in column_stats
    }
    value_columns = {
        table: [
            column
            for column in columns
            if column.present and (table, column.name) not in key_columns
        ]
        for table, columns in column_stats.items()
    }
    candidates = []
    for table, columns in column_stats.items():
        fk_columns = [fk.column for fk in foreign_keys if fk.table == table]
        candidates += [
            *_suggest_not_null_rules(columns),
            *_unique(columns, fk_columns),
            *_suggest_row_rules(value_columns[table]),
        ]
    for fk in foreign_keys:
        candidates.append(
            CandidateRule("foreign_key", f"{fk.column} is an id of {fk.parent}", fk)
        )
        if fk.parent != fk.table:
            candidates += _suggest_parent_bound_rules(fk, value_columns)
            candidates += _suggest_aggregate_rules(fk, value_columns, foreign_keys)
    return candidates


def _build_condition(
    column: ColumnStats, label: str, predicate: str, *parents: Parent
) -> Condition:
    """Build a check that passes on a null predicate, leaving missing values to not-null checks."""
    name = f"{column.table}_{column.name}_{label}"
    return Condition(name, column.table, predicate, parents, unknown_passes=True)


def _suggest_not_null_rules(columns: Sequence[ColumnStats]) -> Iterator[CandidateRule]:
    for column in columns:
        if column.present >= _MIN_NON_NULL_RATIO * column.rows:
            check = _build_condition(
                column, "filled", f"{quoted(column.name)} IS NOT NULL"
            )
            yield CandidateRule("not_null", f"{column.name} is not null", check)


def _unique(
    columns: Sequence[ColumnStats], fk_columns: Sequence[str]
) -> Iterator[CandidateRule]:
    table = columns[0].table
    single_column_keys = [
        (column.name,)
        for column in columns
        if column.kind in (*INTEGER_TYPES, "string")
        and column.distinct >= _MIN_DISTINCT * column.rows
    ]
    for names in [*single_column_keys, *combinations(fk_columns, 2)]:
        check = Unique(f"{table}_{'_'.join(names)}_unique", table, names)
        yield CandidateRule("unique", f"({', '.join(names)}) is unique", check)


def _suggest_row_rules(columns: Sequence[ColumnStats]) -> Iterator[CandidateRule]:
    for column in columns:
        if column.kind in TEXT_PATTERNS:
            is_parseable = f"isnull({column.value}) = isnull({quoted(column.name)})"
            check = _build_condition(
                column, "format", f"{column.has_shape} AND {is_parseable}"
            )
            yield CandidateRule("format", f"{column.name} is a {column.kind}", check)
        elif column.percentiles:
            low, high = distributions.inlier_range(column.percentiles)
            if low < high:
                check = _build_condition(
                    column, "range", f"{column.value} BETWEEN {low}D AND {high}D"
                )
                sentinel_note = (
                    ""
                    if column.placeholder is None
                    else f", or {column.placeholder} for none"
                )
                yield CandidateRule(
                    "range", f"{low} <= {column.name} <= {high}{sentinel_note}", check
                )
    for low, high in _comparable_pairs(columns):
        check = _build_condition(
            low, f"not_above_{high.name}", f"{low.value} <= {high.value}"
        )
        yield CandidateRule(
            "ordering",
            f"{low.name} <= {high.name}",
            check,
            _baseline_probability(low, None, high),
        )


def _comparable_pairs(
    columns: Sequence[ColumnStats],
) -> Iterator[tuple[ColumnStats, ColumnStats]]:
    return (
        pair for pair in permutations(columns, 2) if pair[0].is_comparable_to(pair[1])
    )


def _baseline_probability(
    column: ColumnStats, low: ColumnStats | None, high: ColumnStats
) -> float:
    if not column.percentiles:
        return _MIN_BASELINE_PROBABILITY
    bounds = (low and low.percentiles, high.percentiles)
    return max(
        distributions.probability_between(column.percentiles, *bounds),
        _MIN_BASELINE_PROBABILITY,
    )


def _suggest_parent_bound_rules(
    fk: ForeignKey, value_columns: Columns
) -> Iterator[CandidateRule]:
    child_column_names = {column.name for column in value_columns[fk.table]}
    for low, high in _comparable_pairs(
        [c for c in value_columns[fk.parent] if c.name not in child_column_names]
    ):
        parent = Parent(fk.parent, fk.column, sorted([low.name, high.name]), once=True)
        for column in value_columns[fk.table]:
            if column.is_comparable_to(low) and column.is_comparable_to(high):
                rule = f"{fk.parent}.{low.name} <= {column.name} <= {fk.parent}.{high.name}"
                predicate = f"{column.value} BETWEEN {low.value} AND {high.value}"
                label = f"within_{low.name}_{high.name}_of_{fk.column}"
                check = _build_condition(column, label, predicate, parent)
                yield CandidateRule(
                    "parent_bounds",
                    rule,
                    check,
                    _baseline_probability(column, low, high),
                )


def _suggest_aggregate_rules(
    fk: ForeignKey, value_columns: Columns, foreign_keys: Sequence[ForeignKey]
) -> Iterator[CandidateRule]:
    """Yield rules for parent columns that may store a count, min or max of their child rows."""
    other_fks = [other for other in foreign_keys if other != fk]
    for parent_column in value_columns[fk.parent]:
        aggregates = [
            (
                f"{agg_func}({column.value})",
                f"{agg_func} of {fk.table}.{column.name}",
                [],
            )
            for column in value_columns[fk.table]
            if column.percentiles and column.is_comparable_to(parent_column)
            for agg_func in ("min", "max")
        ]
        if parent_column.kind in INTEGER_TYPES and _looks_like_years(parent_column):
            aggregates += [
                (
                    f"{agg_func}(year({date_column.value}))",
                    f"{agg_func} year of {date_column.table}.{date_column.name}",
                    join_path,
                )
                for date_column, join_path in _reachable_dates(
                    fk.table, value_columns, other_fks
                )
                for agg_func in ("min", "max")
            ]
        elif parent_column.kind in INTEGER_TYPES:
            aggregates.append(("count(DISTINCT id)", f"count of {fk.table}", []))
        for aggregate, description, join_path in aggregates:
            label = description.replace(" ", "_").replace(".", "_")
            name = f"{fk.parent}_{parent_column.name}_is_{label}_by_{fk.column}"
            check = Summary(
                name,
                fk.parent,
                parent_column.name,
                aggregate,
                fk.table,
                fk.column,
                join_path,
            )
            baseline = distributions.collision_probability(parent_column.percentiles)
            yield CandidateRule(
                "summary", f"{parent_column.name} = {description}", check, baseline
            )


def _looks_like_years(column: ColumnStats) -> bool:
    q1, q3 = distributions.quartiles(column.percentiles)
    return SUPPORTED_DATE_RANGE[0].year <= q1 and q3 <= SUPPORTED_DATE_RANGE[1].year


def _reachable_dates(
    table: str, value_columns: Columns, foreign_keys: Sequence[ForeignKey]
) -> Iterator[tuple[ColumnStats, list[Parent]]]:
    """Yield the date columns of a table and its ancestors, each with its join path."""
    yield from (
        (column, []) for column in value_columns[table] if column.kind == "date"
    )
    remaining_fks = [fk for fk in foreign_keys if table not in (fk.table, fk.parent)]
    child_column_names = {column.name for column in value_columns[table]}
    for fk in foreign_keys:
        if fk.table == table != fk.parent:
            for date_column, join_path in _reachable_dates(
                fk.parent, value_columns, remaining_fks
            ):
                if date_column.name not in child_column_names:
                    required_column = (
                        join_path[0].via if join_path else date_column.name
                    )
                    yield date_column, [
                        Parent(fk.parent, fk.column, [required_column], once=True),
                        *join_path,
                    ]
