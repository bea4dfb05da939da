"""R-style model formulas, such as `ln(y) ~ age + factor(sex) * factor(region)`.

`+` adds terms, `a:b` is an interaction, and `a * b` is short for `a + b + a:b`. The response and
each variable are a column or a Spark SQL expression, in parentheses if it contains one of those
operators. Strings and booleans are factors, and `factor(...)` treats a numeric value as a factor.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from answermill.functions.codes import cell_text_sql

RESPONSE, COPIES = "response", "copies"

_FACTOR_PATTERN = re.compile(r"factor\s*\((.*)\)", re.IGNORECASE | re.DOTALL)
_TOKEN_PATTERN = re.compile(r"`[^`]*`|'[^']*'|.", re.DOTALL)


@dataclass(frozen=True)
class Variable:
    """A model variable, with its `name` in the formula and its `column` in a `ModelFrame`."""

    name: str
    column: str
    is_factor: bool


# A term is the product of its variables.
Term = tuple[Variable, ...]


@dataclass(frozen=True)
class Formula:
    """SQL expressions for the response and each term's variables. Terms keep their written order."""

    response: str
    terms: tuple[tuple[str, ...], ...]

    @classmethod
    def parse(cls, text: str) -> Formula:
        """Parse a formula, deduplicating terms and ignoring the intercept term `1`."""
        sides = _split_top_level(text, "~")
        if len(sides) != 2:
            raise ValueError(
                f"a formula has one ~ between its response and its terms: {text!r}"
            )
        terms = {}
        for summand in _split_top_level(sides[1], "+"):
            crossed_terms = [
                _split_top_level(part, ":") for part in _split_top_level(summand, "*")
            ]
            for size in range(1, len(crossed_terms) + 1):
                for parts in combinations(crossed_terms, size):
                    term = tuple(dict.fromkeys(name for part in parts for name in part))
                    terms.setdefault(frozenset(term), term)
        if any(
            name == "0" or len(_split_top_level(name, "-")) > 1
            for term in terms
            for name in term
        ):
            raise ValueError(
                f"terms cannot be removed; put arithmetic in parentheses: {text!r}"
            )
        return cls(sides[0], tuple(term for term in terms.values() if term != ("1",)))

    @classmethod
    def of(
        cls, response: str, numeric_predictors: Sequence[str], factors: Sequence[str]
    ) -> Formula:
        """Build a formula without interactions from numeric predictors and factors."""
        names = [*numeric_predictors, *(f"factor({name})" for name in factors)]
        return cls(response, tuple((name,) for name in names))


class ModelFrame:
    """The valid input `rows` for a formula, with `RESPONSE`, `COPIES` and one column per variable.

    A row is dropped if any of these is null or a non-finite number. `copies` is a SQL expression for
    the frequency weight: the number of identical observations that a row represents.
    """

    def __init__(self, table: DataFrame, formula: Formula | str, copies: str = "1"):
        formula = Formula.parse(formula) if isinstance(formula, str) else formula
        names = dict.fromkeys(name for term in formula.terms for name in term)
        sql_by_name = {
            name: (match[1] if (match := _FACTOR_PATTERN.fullmatch(name)) else name)
            for name in names
        }
        df = table.select(
            F.expr(formula.response).cast("double").alias(RESPONSE),
            F.expr(copies).cast("bigint").alias(COPIES),
            *(
                F.expr(sql).alias(f"variable_{n}")
                for n, sql in enumerate(sql_by_name.values())
            ),
        )
        variables = {}
        for (name, sql), field in zip(sql_by_name.items(), df.schema[2:]):
            is_factor = name != sql or not isinstance(field.dataType, NumericType)
            variables[name] = Variable(sql.strip(), field.name, is_factor)
        self.terms: list[Term] = [
            tuple(map(variables.get, term)) for term in formula.terms
        ]
        self.factors = [
            variable for variable in variables.values() if variable.is_factor
        ]
        numeric_cols = [
            RESPONSE,
            *(v.column for v in variables.values() if not v.is_factor),
        ]
        conditions = [
            f"{COPIES} > 0",
            *(f"abs({column}) < double('inf')" for column in numeric_cols),
        ]
        df = df.withColumns(
            {column: F.col(column).cast("double") for column in numeric_cols}
        )
        self.rows = df.dropna().where(" AND ".join(conditions))

    def level_sql(self, factor: Variable) -> str:
        """Build SQL that formats a row's factor level as a code string."""
        return cell_text_sql(self.rows.schema[factor.column])


def term_name(term: Term) -> str:
    """Return the display name of a term, such as `a:b`."""
    return ":".join(variable.name for variable in term)


def _split_top_level(text: str, delimiter: str) -> list[str]:
    """Split a string on a delimiter, ignoring occurrences inside parentheses or quotes."""
    parts, depth = [""], 0
    for token in _TOKEN_PATTERN.findall(text):
        depth += (token == "(") - (token == ")")
        if token == delimiter and not depth:
            parts.append("")
        else:
            parts[-1] += token
    parts = [part.strip() for part in parts]
    if depth or not all(parts):
        raise ValueError(f"a formula cannot hold {text.strip()!r}")
    return parts
