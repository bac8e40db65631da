"""Record a method's type flow symbolically, before any class names are resolved.

A method is compiled into levels of steps. Each step evaluates to one class and depends only on earlier levels, so
Spark can evaluate a whole level at once after names are resolved against a snapshot. The operations are:

``named``    the class that ``expression`` resolves to
``self``     the method's enclosing class
``initial``  the class of step ``source`` of the constructor
``either``   the class of step ``source`` if resolved, otherwise that of step ``other``
``bare``     an unqualified call to ``name``
``member``   a call to ``name`` on step ``source``, or else to the class that ``expression`` resolves to
"""

from __future__ import annotations

import ast
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# A step's position: (level, index within the level).
StepRef = tuple[int, int]
# A possible source of a value's class: the enclosing class ("own"), a "name", or the "result" of a method.
Origin = tuple[str, str]


class Step(NamedTuple):
    operation: str
    name: str | None = None
    expression: str | None = None
    source: StepRef | None = None
    other: StepRef | None = None


def class_expression(node: ast.expr | None) -> str | None:
    """Return ``X`` or ``module.X`` if the expression could refer to a class, ignoring subscripts."""
    while isinstance(node, ast.Subscript):
        node = node.value
    match node:
        case ast.Name(name):
            return name
        case ast.Attribute(ast.Name(module), name):
            return f"{module}.{name}"
    return None


def _get_variable_name(node: ast.AST | None) -> str | None:
    """Return the name of a tracked variable (``x`` or ``self.x``), or None for any other node."""
    if (
        type(node) is ast.Attribute
        and type(node.value) is ast.Name
        and node.value.id == "self"
    ):
        return f"self.{node.attr}"
    return node.id if type(node) is ast.Name else None


@dataclass
class SymbolUsage:
    """The symbols in a file that must be resolved against its snapshot."""

    import_aliases: set[str]
    # Candidate class references, and each called method paired with a possible origin of its receiver.
    expressions: set[str | None] = field(default_factory=set)
    demands: set[tuple[str, str, str]] = field(default_factory=set)

    def as_record(self) -> dict:
        return {
            "expressions": sorted(self.expressions - {None}),
            "demands": sorted(self.demands),
        }


class StepRecorder:
    """Collects and deduplicates the steps of one method."""

    def __init__(
        self,
        usage: SymbolUsage,
        own_class: str,
        constructor: StepRecorder | None = None,
        annotations: Iterable[tuple[str, str]] = (),
    ) -> None:
        self._usage, self._own_class = usage, own_class
        self._initial = constructor._bindings if constructor else {}
        self._initial_origins = constructor._origins if constructor else {}
        self._levels: dict[int, list[Step]] = {}
        self._places: dict[Step, StepRef] = {}
        self._origins: dict[StepRef, set[Origin]] = {}
        self._calls: set[StepRef | None] = set()
        self._bindings = {
            name: self._record(Step("named", expression=expression))
            for name, expression in annotations
        }

    def follow(self, nodes: Iterable[ast.AST]) -> StepRecorder:
        """Record the calls and assignments in ``nodes``, which must be in source order."""
        for node in nodes:
            if isinstance(node, ast.Call):
                self._calls.add(self._value(node))
            elif (
                isinstance(node, (ast.Assign, ast.AnnAssign))
                and (value := self._value(node.value)) is not None
            ):
                targets = (
                    node.targets if isinstance(node, ast.Assign) else [node.target]
                )
                for variable in filter(None, map(_get_variable_name, targets)):
                    self._bindings[variable] = self._record(
                        Step("either", source=value, other=self._read(variable))
                    )
        return self

    def forget_locals(self) -> None:
        """Drop local variable bindings, keeping only attributes of ``self``."""
        self._bindings = {
            variable: step
            for variable, step in self._bindings.items()
            if variable.startswith("self.")
        }

    def program(self) -> dict:
        """Return the steps grouped by level, references to the call steps, and each variable's final binding."""
        calls = sorted(self._calls - {None})
        bindings = [*self._bindings.items()]
        return {
            "levels": [*self._levels.values()],
            "calls": calls,
            "bindings": bindings,
        }

    def _record(self, step: Step) -> StepRef:
        if step not in self._places:
            inputs = (
                set()
                if step.operation == "initial"
                else {step.source, step.other} - {None}
            )
            level = max((level + 1 for level, _ in inputs), default=0)
            level_steps = self._levels.setdefault(level, [])
            self._places[step] = level, len(level_steps)
            level_steps.append(step)
            self._note_usage(step, inputs)
        return self._places[step]

    def _note_usage(self, step: Step, inputs: set[StepRef]) -> None:
        if step.operation == "initial":
            origins = self._initial_origins[step.source]
        elif step.operation in ("self", "bare"):
            origins = {("own", self._own_class)}
        else:
            origins = set().union(*(self._origins[input_ref] for input_ref in inputs))
        if step.name:
            self._usage.demands.update((*origin, step.name) for origin in origins)
            # An unresolved member call falls back to the class of its receiver.
            origins = {
                ("result", step.name),
                *(origins if step.operation == "member" else ()),
            }
        self._usage.expressions.add(step.expression)
        self._origins[self._places[step]] = (
            origins | {("name", step.expression)} if step.expression else origins
        )

    def _read(self, variable: str | None) -> StepRef | None:
        if (
            variable not in self._bindings
            and variable in self._initial
            and variable.startswith("self.")
        ):
            return self._record(Step("initial", source=self._initial[variable]))
        return self._bindings.get(variable)

    def _value(self, node: ast.expr | None) -> StepRef | None:
        """Return the step for a call or variable, or None if it cannot resolve to a class in any snapshot."""
        if not isinstance(node, ast.Call):
            return self._read(_get_variable_name(node))
        chain = []
        while (
            isinstance(node, ast.Subscript)
            or isinstance(node, ast.Call)
            and isinstance(node.func, ast.Attribute)
        ):
            chain.append(node)
            node = node.value if isinstance(node, ast.Subscript) else node.func.value
        if type(node) is ast.Call and type(node.func) is ast.Name:
            step = self._record(Step("bare", node.func.id, expression=node.func.id))
        elif (
            type(node) is ast.Name and node.id == "self" and type(chain[-1]) is ast.Call
        ):
            step = self._record(Step("self"))
        else:
            step = self._read(_get_variable_name(node))
        for chain_node in reversed(chain):
            step = self._apply(chain_node, step)
        return step

    def _apply(
        self, chain_node: ast.Call | ast.Subscript, receiver: StepRef | None
    ) -> StepRef | None:
        if isinstance(chain_node, ast.Subscript):
            return (
                None
                if receiver is None
                else self._record(Step("either", source=receiver))
            )
        expression = (
            class_expression(chain_node.func)
            if _get_variable_name(chain_node.func.value) in self._usage.import_aliases
            else None
        )
        if receiver is None and expression is None:
            return None
        return self._record(Step("member", chain_node.func.attr, expression, receiver))
