"""Parse a single Python file with the standard parser and flatten its AST into plain records.

Analysis is limited to the file itself, and source code is never executed. Names are resolved later in Spark.
"""

from __future__ import annotations

import ast
import warnings
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

from treering.analysis.python.steps import StepRecorder, SymbolUsage, class_expression

FunctionNode = ast.FunctionDef | ast.AsyncFunctionDef

# Node types that each add one to a method's cyclomatic complexity.
_BRANCH_NODE_TYPES = (ast.If, ast.IfExp, ast.For, ast.AsyncFor, ast.While, ast.Match)
# Apart from calls and attributes of self, only these node types contribute to a metric or a recorded step.
_METRIC_NODE_TYPES = frozenset(
    (*_BRANCH_NODE_TYPES, ast.Try, ast.BoolOp, ast.Assign, ast.AnnAssign)
)
_LEAF_NODE_TYPES = frozenset((ast.Name, ast.Constant, str, type(None)))
_BLOCK_FIELDS = ("body", "handlers", "orelse", "finalbody", "cases")


def _parse(text: str) -> ast.Module | None:
    if text.startswith("\N{BYTE ORDER MARK}"):
        return None
    try:
        with warnings.catch_warnings(action="ignore"):
            return ast.parse(text)
    except (SyntaxError, ValueError, RecursionError):
        return None
    except MemoryError as error:
        # The parser raises MemoryError when its nesting limit is exceeded. A real out-of-memory error must fail the task.
        if "too complex" not in str(error):
            raise
        return None


def _find_class_definitions(module: ast.Module) -> list[tuple[ast.ClassDef, bool]]:
    """Return all class definitions breadth-first, flagging those that are top-level or nested only in classes."""
    statements = [(node, True) for node in module.body]
    for node, in_classes_only in statements:
        if fields := _get_block_fields(type(node)):
            child_in_classes_only = in_classes_only and isinstance(node, ast.ClassDef)
            statements += [
                (child, child_in_classes_only)
                for field in fields
                for child in getattr(node, field)
            ]
    return [statement for statement in statements if type(statement[0]) is ast.ClassDef]


@cache
def _get_block_fields(kind: type) -> list[str]:
    """Return the fields of a node type that contain nested statements."""
    return [field for field in _BLOCK_FIELDS if field in kind._fields]


@cache
def _get_child_fields(kind: type) -> list[str]:
    """Return the fields of a node type that can contain child nodes to visit, in reverse order."""
    fields = () if kind in (ast.Name, ast.Constant) else getattr(kind, "_fields", ())
    return [
        field
        for field in reversed(fields)
        if field not in ("ctx", "attr", "op", "ops", "type_comment")
    ]


def _collect_nodes_preorder(method: FunctionNode) -> list[ast.AST]:
    """Return the descendant nodes of a method that contribute to a metric or a recorded step, in pre-order."""
    nodes = []
    stack = [
        *method.decorator_list,
        *method.type_params,
        method.args,
        method.returns,
        *method.body,
    ][::-1]
    while stack:
        node = stack.pop()
        if (kind := type(node)) in _LEAF_NODE_TYPES:
            continue
        if kind is ast.Attribute:
            if type(node.value) is not ast.Name:
                stack.append(node.value)
            elif node.value.id == "self":
                nodes.append(node)
        elif kind is list:
            stack += node[::-1]
        elif kind is ast.Call:
            nodes.append(node)
            stack += [node.func, *node.args, *node.keywords][::-1]
        else:
            if kind in _METRIC_NODE_TYPES:
                nodes.append(node)
            for field in _get_child_fields(kind):
                stack.append(getattr(node, field))
    return nodes


def _compute_method_metrics(method: FunctionNode, nodes: list[ast.AST]) -> dict:
    complexity, call_count, attributes = 1, 0, set()
    for node in nodes:
        if (kind := type(node)) is ast.Attribute:
            attributes.add(node.attr)
        elif kind is ast.Call:
            call_count += 1
        elif kind is ast.Try:
            complexity += len(node.handlers)
        elif kind is ast.BoolOp:
            complexity += len(node.values) - 1
        elif kind in _BRANCH_NODE_TYPES:
            complexity += 1
    signature = method.args
    parameters = [
        *signature.args,
        *signature.kwonlyargs,
        *filter(None, (signature.vararg, signature.kwarg)),
    ]
    return {
        "cc": complexity,
        "loc": method.end_lineno - method.lineno + 1,
        "lloc": max(
            sum(not isinstance(statement, ast.Pass) for statement in method.body), 1
        ),
        "parameters": len(parameters)
        - sum(parameter.arg == "self" for parameter in signature.args[:1]),
        "fanout": call_count,
        "instance_vars": sorted(attributes),
    }


def _extract_annotations(
    annotations: Iterable[tuple[str, ast.expr | None]],
) -> list[tuple[str, str]]:
    """Return ``(name, class expression)`` pairs for the annotations that may refer to a class."""
    return [
        (name, expression)
        for name, node in annotations
        if (expression := class_expression(node))
    ]


def _get_methods(node: ast.ClassDef) -> list[FunctionNode]:
    return [child for child in node.body if isinstance(child, FunctionNode)]


def _build_index_entry(definitions: list[ast.ClassDef]) -> dict:
    """Merge same-named class definitions, taking bases and return annotations from the first and methods from the last."""
    first_definition = definitions[0]
    return {
        "simple_name": first_definition.name,
        "definitions": len(definitions),
        "method_names": sorted(
            {method.name for method in _get_methods(definitions[-1])}
        ),
        "bases": [*map(class_expression, first_definition.bases)],
        "returns": _extract_annotations(
            (method.name, method.returns) for method in _get_methods(first_definition)
        ),
    }


def _build_class_record(
    node: ast.ClassDef, index_entry: dict, with_bodies: bool, usage: SymbolUsage
) -> dict:
    last_by_name = {method.name: method for method in _get_methods(node)}
    constructor = StepRecorder(usage, node.name)
    for method in _get_methods(node):
        if with_bodies and method.name == "__init__":
            constructor.follow(_collect_nodes_preorder(method)).forget_locals()
    methods = []
    for method in _get_methods(node):
        parameters = [
            parameter
            for parameter in (*method.args.args, *method.args.kwonlyargs)
            if parameter.arg != "self"
        ]
        annotations = _extract_annotations(
            (parameter.arg, parameter.annotation) for parameter in parameters
        )
        recorder = StepRecorder(usage, node.name, constructor, annotations)
        methods.append(
            {
                "name": method.name,
                "standing": last_by_name[method.name] is method,
                "annotations": annotations,
            }
        )
        if with_bodies:
            nodes = _collect_nodes_preorder(method)
            methods[-1] |= {
                **_compute_method_metrics(method, nodes),
                "program": recorder.follow(nodes).program(),
            }
    return {
        "name": node.name,
        "bases": index_entry["bases"],
        "indexed_methods": len(index_entry["method_names"]),
        "constructor": constructor.program(),
        "methods": methods,
    }


def _extract_imports(statement: ast.stmt) -> Iterable[dict]:
    if isinstance(statement, ast.Import):
        return [
            {"alias": item.asname or item.name.rpartition(".")[2], "module": item.name}
            for item in statement.names
        ]
    if isinstance(statement, ast.ImportFrom):
        origin = {"level": statement.level, "module": statement.module}
        return [
            origin | {"alias": item.asname or item.name, "name": item.name}
            for item in statement.names
        ]
    return ()


def read_module(text: str | None, with_bodies: bool) -> dict:
    """Parse a file into its ``status``, imports, annotated functions and classes. ``text`` is None if decoding failed."""
    module = None if text is None else _parse(text)
    if module is None:
        return {"status": "bad_encoding" if text is None else "syntax_error"}
    imports, functions = [], []
    for statement in module.body:
        imports += [
            item for item in _extract_imports(statement) if item["alias"] != "*"
        ]
        if isinstance(statement, FunctionNode) and (
            returns := class_expression(statement.returns)
        ):
            functions.append(
                {
                    "name": statement.name,
                    "returns": returns,
                    "imports_above": len(imports),
                }
            )

    class_defs = _find_class_definitions(module)
    defs_by_name = defaultdict(list)
    for node, _ in class_defs:
        defs_by_name[node.name].append(node)
    index = {
        name: _build_index_entry(definitions)
        for name, definitions in defs_by_name.items()
    }
    usage = SymbolUsage(import_aliases={item["alias"] for item in imports})
    classes = [
        _build_class_record(node, index[node.name], with_bodies, usage)
        for node, eligible in class_defs
        if eligible
    ]
    usage.expressions.update(function["returns"] for function in functions)
    for index_entry in index.values():
        usage.expressions.update(
            index_entry["bases"],
            (expression for _, expression in index_entry["returns"]),
        )
    symbols = {
        "imports": imports,
        "functions": functions,
        "index": [*index.values()],
        "classes": classes,
    }
    return {"status": "ok", **symbols, **usage.as_record()}
