"""Compile users' saved screens from JSON rules to Spark columns over a factor snapshot.

A value is ``{"op": "factor", "name": ...}``, ``{"op": "constant", "value": ...}`` or a ``mult`` of
two values. A condition is a ``gt`` or ``lt`` of two values, a ``topk`` of a value and a positive
integer constant, or an ``and`` of one or more conditions. Operands are listed in ``"args"``.

Rules may be nested to any depth. They are parsed iteratively, and a rule that is too large to
inline in the query plan is encoded as a literal and interpreted at runtime.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsieve.functions.numeric import not_nan
from barsieve.operators.ranking import among_top
from barsieve.operators.uptrend import all_of
from barsieve.schemas import BAR_KEY

# Rules evaluated per scan of the snapshot. More would exceed Spark's codegen size limits.
_RULES_PER_PASS = 50

# Maximum number of steps to inline as column expressions.
_MAX_INLINED_STEPS = 100

# A postfix expression. Each step is a factor name, a number, or None to multiply the top two values.
Steps = tuple[str | float | None, ...]
_STEPS_TYPE = "ARRAY<STRUCT<factor: INT, number: DOUBLE>>"


class RuleError(ValueError):
    """Raised when a rule is malformed; the message gives the reason."""


class RuleCompiler:
    """Compiles rules to boolean columns over a ``snapshot`` with the given factor ``names``."""

    def __init__(self, snapshot: DataFrame, names: Sequence[str]):
        self._snapshot = snapshot
        self._names = list(names)
        self._top_rules: dict[tuple[Steps, int], Column] = {}

    def read(self, rule_json: str | None) -> Column:
        """Compile a rule to a column. Raise ``RuleError`` unless it is one valid condition."""
        if rule_json is None:
            raise RuleError("the rule is missing")
        comparisons = []
        top_k_specs = []
        stack = [_load_json(rule_json)]
        while stack:
            match node := stack.pop():
                case {"op": "and", "args": [_, *_] as conditions}:
                    stack.extend(reversed(conditions))
                case {"op": "gt", "args": [high, low]} | {
                    "op": "lt",
                    "args": [low, high],
                }:
                    comparisons.append((self._steps(high), self._steps(low)))
                case {
                    "op": "topk",
                    "args": [value, {"op": "constant", "value": float(k)}],
                }:
                    if k < 1 or not k.is_integer():
                        raise RuleError(
                            f"topk needs a positive whole number, found {k:g}"
                        )
                    top_k_specs.append((self._steps(value), int(k)))
                case _:
                    raise RuleError(
                        f"expected a condition, found {_describe_node(node)}"
                    )
        predicates = self._all_greater(dict.fromkeys(comparisons))
        return all_of(
            [
                *predicates,
                *(self._among_top(*spec) for spec in dict.fromkeys(top_k_specs)),
            ]
        )

    def _steps(self, value: Any) -> Steps:
        steps, stack = [], [value]
        while stack:
            match node := stack.pop():
                case {"op": "factor", "name": str(name)}:
                    if name not in self._names:
                        raise RuleError(f"unknown factor {name!r}")
                    steps.append(name)
                case {"op": "constant", "value": float(number)}:
                    steps.append(number)
                # Swapping operands preserves the result and keeps a chain's operand stack shallow.
                case {
                    "op": "mult",
                    "args": [second, {"op": "mult"} as first] | [first, second],
                }:
                    steps.append(None)
                    stack += [first, second]
                case _:
                    raise RuleError(f"expected a value, found {_describe_node(node)}")
        return tuple(reversed(steps))

    def _all_greater(self, pairs: Collection[tuple[Steps, Steps]]) -> list[Column]:
        if sum(len(high) + len(low) for high, low in pairs) <= _MAX_INLINED_STEPS:
            return [self._value(high) > self._value(low) for high, low in pairs]
        pairs_json = json.dumps(
            [[self._as_data(steps) for steps in pair] for pair in pairs]
        )
        pairs_array = F.from_json(F.lit(pairs_json), f"ARRAY<ARRAY<{_STEPS_TYPE}>>")
        return [
            F.forall(
                pairs_array, lambda pair: self._folded(pair[0]) > self._folded(pair[1])
            )
        ]

    def _among_top(self, steps: Steps, k: int) -> Column:
        if (steps, k) not in self._top_rules:
            self._top_rules[steps, k] = among_top(self._snapshot, self._value(steps), k)
        return self._top_rules[steps, k]

    def _value(self, steps: Steps) -> Column:
        if len(steps) > _MAX_INLINED_STEPS:
            return self._folded(
                F.from_json(F.lit(json.dumps(self._as_data(steps))), _STEPS_TYPE)
            )
        stack = []
        for step in steps:
            if step is None:
                stack.append(stack.pop() * stack.pop())
            else:
                stack.append(F.col(step) if isinstance(step, str) else F.lit(step))
        # An overflow to infinity times 0 is NaN, which must fail comparisons just like null.
        return not_nan(stack[0])

    def _as_data(self, steps: Steps) -> list[dict]:
        return [
            (
                {"factor": self._names.index(step)}
                if isinstance(step, str)
                else {"number": step}
            )
            for step in steps
        ]

    def _folded(self, steps: Column) -> Column:
        """Evaluate an array column of postfix steps, multiplying in the same order as ``_value``."""
        factors = F.array(*self._names).cast("array<double>")

        def apply_step(stack: Column, step: Column) -> Column:
            is_multiply = step["factor"].isNull() & step["number"].isNull()
            operand = F.coalesce(step["number"], factors[step["factor"]])
            top = F.when(is_multiply, F.get(stack, 0) * F.get(stack, 1)).otherwise(
                operand
            )
            rest = F.slice(stack, F.when(is_multiply, 3).otherwise(1), F.size(stack))
            return F.concat(F.array(top), rest)

        return not_nan(
            F.aggregate(steps, F.array().cast("array<double>"), apply_step)[0]
        )


def find_rule_matches(
    snapshot: DataFrame, rules: Mapping[int, Column], factor_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``screen_id``, ``dt``, ``code`` and ``factor_cols`` for each rule's matching rows."""
    match_exprs = [F.when(rule, F.lit(screen_id)) for screen_id, rule in rules.items()]

    def evaluate_batch(start: int) -> DataFrame:
        matched_ids = F.array(*match_exprs[start : start + _RULES_PER_PASS]).cast(
            "array<bigint>"
        )
        return snapshot.select(
            F.explode(matched_ids).alias("screen_id"), *BAR_KEY, *factor_cols
        )

    batch_dfs = map(evaluate_batch, range(0, max(len(match_exprs), 1), _RULES_PER_PASS))
    return reduce(DataFrame.unionByName, batch_dfs).filter(
        F.col("screen_id").isNotNull()
    )


def _load_json(text: str) -> Any:
    """Parse JSON of any depth, replacing inner containers with indexed placeholders bottom-up."""
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    parsed, stack = [], [[]]

    def resolve_placeholder(item: Any) -> Any:
        return parsed[int(item[0])] if isinstance(item, list) else item

    try:
        for token in re.findall(r'(?s)"(?:[^"\\]|\\.)*+"?|[][{}]|[^][{}"]+', text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 1:
                container = decoder.decode("".join(stack.pop()))
                stack[-1].append(f"[{len(parsed)}]")
                if isinstance(container, dict):
                    parsed.append(
                        {
                            key: resolve_placeholder(item)
                            for key, item in container.items()
                        }
                    )
                else:
                    parsed.append(list(map(resolve_placeholder, container)))
        return resolve_placeholder(decoder.decode("".join(stack[-1])))
    except json.JSONDecodeError as error:
        raise RuleError(f"invalid JSON: {error.msg}") from error


def _reject_json_constant(word: str):
    raise RuleError(f"invalid JSON: {word} is not a number")


def _describe_node(node: Any) -> str:
    match node:
        case {"op": str(op), "args": list(args)}:
            return f"{op!r} with {len(args)} argument(s)"
        case {"op": str(op)}:
            return f"a misplaced or incomplete {op!r}"
    return "something without an operator"
