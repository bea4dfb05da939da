"""Parse and evaluate SPDX-style licence expressions.

Example: `MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause)`.

Dijkstra's shunting-yard algorithm converts the tokens to postfix order, which is then evaluated
with a stack. Neither step is recursive, so expressions can be nested to any depth.
"""

from __future__ import annotations

from collections.abc import Iterable

from answermill.llm.license_terms import UNKNOWN_LICENSE, License, LicensePolicy

# Operator precedence from the SPDX specification. A higher number binds more tightly.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

Token = License | str


class MalformedExpressionError(ValueError):
    """Raised when the tokens do not form a valid licence expression."""


def to_postfix(tokens: Iterable[Token]) -> list[Token]:
    """Convert infix tokens (licences, operators and parentheses) to postfix order."""
    output, operators, expects_operand = [], [], True
    for token in tokens:
        if expects_operand != (isinstance(token, License) or token == "("):
            raise MalformedExpressionError(f"{token} is out of place")
        if token == "(":
            operators.append(token)
        elif isinstance(token, License):
            output.append(token)
            expects_operand = False
        else:
            precedence = PRECEDENCE.get(token, 0)
            while (
                operators
                and operators[-1] != "("
                and PRECEDENCE[operators[-1]] >= precedence
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif operators:
                operators.pop()
            else:
                raise MalformedExpressionError(
                    "a parenthesis is closed that was never opened"
                )
    if expects_operand or "(" in operators:
        raise MalformedExpressionError("the expression ends early")
    return output + operators[::-1]


def evaluate_restriction(tokens: Iterable[Token], policy: LicensePolicy) -> float:
    """Return an expression's restriction level, choosing the most permissive alternatives.

    `or` takes the minimum restriction and `and` the maximum. `with` applies an exception to a
    single licence, which may lower its restriction; an unknown exception has no effect.
    """

    def resolve(operand: License | float) -> float:
        if operand in policy.exceptions:
            raise MalformedExpressionError(f"{operand.label} is no licence")
        return operand.restriction if isinstance(operand, License) else operand

    operands: list[License | float] = []
    for token in to_postfix(tokens):
        if isinstance(token, License):
            operands.append(token)
            continue
        right, left = operands.pop(), operands.pop()
        if token != "with":
            operands.append(
                (min if token == "or" else max)(resolve(left), resolve(right))
            )
        elif isinstance(left, License) and right in policy.exceptions:
            operands.append(min(resolve(left), right.restriction))
        elif isinstance(left, License) and right == UNKNOWN_LICENSE:
            operands.append(resolve(left))
        else:
            raise MalformedExpressionError("`with` takes one licence and one exception")
    return resolve(operands.pop())
