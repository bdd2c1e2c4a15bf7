"""Rating rules as data: additive weights on exact predicates, and bands.

Each rule tests one column against a literal. String tests are exact, so
'> 2 years' or 'Yes ' earn nothing; numeric tests are strict comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    op: str  # ">" or "=="
    value: object
    weight: object

    def predicate(self) -> Column:
        c = F.col(self.column)
        if self.op == ">":
            return c > F.lit(self.value)
        if self.op == "==":
            return c == F.lit(self.value)
        raise ValueError(f"unsupported rule operator {self.op!r}")


# Premium surcharge rates (fractions of the base premium); they add, never compound.
SURCHARGE_RULES = (
    Rule("Age", ">", 60, Decimal("0.15")),
    Rule("Vehicle_Age", "==", "> 2 Years", Decimal("0.10")),
    Rule("Vehicle_Damage", "==", "Yes", Decimal("0.08")),
    Rule("Previously_Insured", "==", 0, Decimal("0.05")),
)

# Risk points; the premium test uses the base premium, not the surcharged one.
RISK_RULES = (
    Rule("Age", ">", 60, 30),
    Rule("Vehicle_Age", "==", "> 2 Years", 20),
    Rule("Vehicle_Damage", "==", "Yes", 25),
    Rule("Previously_Insured", "==", 0, 15),
    Rule("Annual_Premium", ">", 50000, 10),
)

# Risk level by score: up to and including each bound; None closes the scale.
RISK_BANDS = ((30, "Low"), (60, "Medium"), (None, "High"))

# Premium status: 'High' strictly above this rounded final premium, else 'Normal'.
HIGH_PREMIUM_ABOVE = 60000


def weighted_sum(rules, zero=0) -> Column:
    """Sum of the weights of the rules whose predicate holds (null tests add 0)."""
    terms = [F.when(r.predicate(), F.lit(r.weight)).otherwise(F.lit(zero)) for r in rules]
    return reduce(lambda a, b: a + b, terms)


def band(score: Column, bands=RISK_BANDS) -> Column:
    """Label from the first band whose upper bound (inclusive) holds the score."""
    expr = None
    for bound, label in bands:
        if bound is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        cond = score <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
