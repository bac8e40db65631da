"""Slow, brute-force reference implementation of the Python analysis for a single snapshot."""

from __future__ import annotations

import ast
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import combinations

ClassKey = tuple[str, str]
FUNCTION_NODE_TYPES = (ast.FunctionDef, ast.AsyncFunctionDef)


def _get_functions(scope: ast.AST) -> list[ast.FunctionDef]:
    return [node for node in scope.body if isinstance(node, FUNCTION_NODE_TYPES)]


def _iter_measured_classes(scope: ast.AST) -> Iterator[ast.ClassDef]:
    for node in scope.body:
        if isinstance(node, ast.ClassDef):
            yield from (node, *_iter_measured_classes(node))


def _join_dotted_name(*parts: str | ClassKey) -> str:
    return ".".join(
        part if isinstance(part, str) else _join_dotted_name(*part) for part in parts
    )


def _first_non_null(values) -> ClassKey | None:
    return next(filter(None, values), None)


def _get_variable_name(node: ast.AST) -> str | None:
    if isinstance(node, ast.Attribute) and getattr(node.value, "id", None) == "self":
        return f"self.{node.attr}"
    return getattr(node, "id", None)


class SnapshotModel:
    def __init__(self, files: Mapping[str, bytes]) -> None:
        self.trees = {}
        for path in sorted(files):
            try:
                self.trees[path] = ast.parse(
                    files[path].decode().replace("\r\n", "\n").replace("\r", "\n")
                )
            except (SyntaxError, ValueError):
                continue
        self.statements: dict[ClassKey, list[ast.ClassDef]] = {}
        for path, tree in self.trees.items():
            for node in ast.walk(tree):
                if isinstance(node, ast.ClassDef):
                    self.statements.setdefault((path, node.name), []).append(node)
        self.imports, self.supplier = cache(self.imports), cache(self.supplier)

    def module(self, dotted_name: str) -> str | None:
        candidates = (f"{dotted_name}.py", f"{dotted_name}.__init__.py")
        return _first_non_null(
            path
            for path in self.trees
            if dotted_name and path.replace("/", ".") in candidates
        )

    def declared(self, path: str | None, name: str) -> ClassKey | None:
        return (path, name) if (path, name) in self.statements else None

    def imports(
        self, path: str, before_index: int | None = None
    ) -> dict[tuple[str, str], str | ClassKey]:
        bindings = {}
        for statement in self.trees[path].body[:before_index]:
            for alias in (
                statement.names
                if isinstance(statement, (ast.Import, ast.ImportFrom))
                else ()
            ):
                if isinstance(statement, ast.Import):
                    target = self.module(alias.name)
                else:
                    relative_module = _join_dotted_name(
                        *path.split("/")[: -max(statement.level, 1)],
                        *filter(None, [statement.module]),
                    )
                    target = _first_non_null(
                        self.declared(self.module(prefix), alias.name)
                        or self.module(f"{prefix}.{alias.name}")
                        for prefix in (
                            [relative_module]
                            if statement.level
                            else [statement.module, relative_module]
                        )
                    )
                if target:
                    kind = "module" if isinstance(target, str) else "class"
                    bindings[alias.asname or alias.name.split(".")[-1], kind] = target
        return bindings

    def meaning(
        self, path: str, node: ast.AST | None, before_index: int | None = None
    ) -> ClassKey | None:
        match node:
            case ast.Subscript(value):
                return self.meaning(path, value, before_index)
            case ast.Attribute(ast.Name(alias), name):
                return self.declared(
                    self.imports(path, before_index).get((alias, "module")), name
                )
            case ast.Name(name):
                matches = [
                    key
                    for key, definitions in self.statements.items()
                    if key[1] == name
                    for _ in definitions
                ]
                unique_match = matches if len(matches) == 1 else []
                return _first_non_null(
                    [
                        self.imports(path, before_index).get((name, "class")),
                        self.declared(path, name),
                        *unique_match,
                    ]
                )
        return None

    def bases(self, key: ClassKey) -> set[ClassKey]:
        return {
            self.meaning(key[0], base) for base in self.statements[key][0].bases
        } - {None}

    def method_names(self, key: ClassKey) -> set[str]:
        return {method.name for method in _get_functions(self.statements[key][-1])}

    def supplier(self, key: ClassKey) -> dict[str, tuple[ClassKey, int]]:
        method_owners = {}
        frontier = {key}
        visited = {key}
        depth = 0
        while frontier:
            for owner in sorted(frontier):
                method_owners = (
                    dict.fromkeys(self.method_names(owner), (owner, depth))
                    | method_owners
                )
            frontier = set().union(*map(self.bases, frontier)) - visited
            visited, depth = visited | frontier, depth + 1
        return method_owners

    def returned(self, path: str, scope: ast.AST, name: str) -> ClassKey | None:
        return _first_non_null(
            self.meaning(
                path,
                node.returns,
                scope.body.index(node) if isinstance(scope, ast.Module) else None,
            )
            for node in reversed(_get_functions(scope))
            if node.name == name
        )

    def parameters(self, path: str, method: ast.FunctionDef) -> dict[str, ClassKey]:
        param_types = {
            arg.arg: self.meaning(path, arg.annotation)
            for arg in method.args.args + method.args.kwonlyargs
        }
        return {
            name: key for name, key in param_types.items() if key and name != "self"
        }

    def evaluate(
        self, class_key: ClassKey, node: ast.AST | None, bindings: dict
    ) -> tuple[ClassKey | None, str | None, ClassKey | None]:
        """Resolve an expression to (class bound on assignment, called method, class when used as a receiver)."""
        match node:
            case ast.Call(ast.Name(name) as callee):
                receiver_class = class_key
                fallback = self.meaning(class_key[0], callee) or self.returned(
                    class_key[0], self.trees[class_key[0]], name
                )
            case ast.Call(ast.Attribute(receiver, name) as callee):
                receiver_class = self.evaluate(class_key, receiver, bindings)[2]
                fallback = receiver_class or self.meaning(class_key[0], callee)
            case ast.Subscript(container):
                return None, None, self.evaluate(class_key, container, bindings)[0]
            case _:
                return (
                    bindings.get(_get_variable_name(node)),
                    None,
                    (
                        class_key
                        if _get_variable_name(node) == "self"
                        else bindings.get(_get_variable_name(node))
                    ),
                )
        if receiver_class and name in self.supplier(receiver_class):
            owner = self.supplier(receiver_class)[name][0]
            return (
                owner,
                name,
                self.returned(owner[0], self.statements[owner][0], name) or owner,
            )
        return fallback, None, fallback

    def run(
        self, class_key: ClassKey, method: ast.FunctionDef, bindings: dict
    ) -> tuple[dict[str, ClassKey], set]:
        events = [
            node
            for node in ast.walk(method)
            if isinstance(node, (ast.Call, ast.Assign, ast.AnnAssign))
        ]
        calls = set()
        for node in sorted(events, key=lambda event: (event.lineno, event.col_offset)):
            if isinstance(node, ast.Call):
                calls.add(self.evaluate(class_key, node, bindings)[:2])
            elif value_type := self.evaluate(class_key, node.value, bindings)[0]:
                targets = getattr(node, "targets", None) or [node.target]
                bindings = bindings | dict.fromkeys(
                    filter(None, map(_get_variable_name, targets)), value_type
                )
        return bindings, calls - {(None, None)}

    def tables(self) -> dict[str, list[tuple]]:
        """Return the expected rows of each query, keyed by query name without the ``python_`` prefix."""
        row_sets = defaultdict(set)
        row_lists = defaultdict(list)
        for key, definitions in self.statements.items():
            is_unique = (
                sum(
                    len(nodes)
                    for other_key, nodes in self.statements.items()
                    if other_key[1] == key[1]
                )
                == 1
            )
            index_row = (
                _join_dotted_name(key),
                *key,
                len(definitions),
                sorted(self.method_names(key)),
                len(definitions[0].bases),
                is_unique,
            )
            row_lists["class_index"].append(index_row)
            row_sets["base_classes"] |= {
                (_join_dotted_name(key), _join_dotted_name(base))
                for base in self.bases(key)
            }
            for name, (owner, depth) in self.supplier(key).items():
                row_sets["inherited_methods"].add(
                    (_join_dotted_name(key), name, _join_dotted_name(owner), depth)
                )
        scopes = [
            ("method_return", key, key[0], definitions[0])
            for key, definitions in self.statements.items()
        ]
        scopes += [
            ("function_return", path, path, tree) for path, tree in self.trees.items()
        ]
        for kind, owner, path, scope in scopes:
            for function in _get_functions(scope):
                if return_type := self.returned(path, scope, function.name):
                    row_sets["annotation_types"].add(
                        (
                            kind,
                            _join_dotted_name(owner, function.name),
                            "",
                            _join_dotted_name(return_type),
                        )
                    )
        for path, tree in self.trees.items():
            row_sets["import_bindings"] |= {
                (path, *alias, _join_dotted_name(target))
                for alias, target in self.imports(path).items()
            }
            for node in _iter_measured_classes(tree):
                self._add_class((path, node.name), node, row_sets, row_lists)
        class_edges = {
            (edge[0], edge[2])
            for edge in row_sets["call_edges"]
            if edge[3] and edge[0] != edge[2]
        }
        row_lists["class_metrics"] = [
            (name, wmc, sum(target == name for _, target in class_edges), *rest)
            for name, wmc, *rest in row_lists["class_metrics"]
        ]
        return {name: list(rows) for name, rows in (row_sets | row_lists).items()}

    def _add_class(
        self, class_key: ClassKey, node: ast.ClassDef, row_sets: dict, row_lists: dict
    ) -> None:
        last_definitions = {method.name: method for method in _get_functions(node)}
        attribute_types = {}
        for constructor in (
            method for method in _get_functions(node) if method.name == "__init__"
        ):
            attribute_types = {
                name: key
                for name, key in self.run(class_key, constructor, attribute_types)[
                    0
                ].items()
                if "." in name
            }
        external_calls, facts = set(), []
        for method in _get_functions(node):
            name, param_types = _join_dotted_name(
                class_key, method.name
            ), self.parameters(class_key[0], method)
            bindings, calls = self.run(class_key, method, attribute_types | param_types)
            external_calls |= {call for call in calls if call[0] != class_key}
            row_sets["call_edges"] |= {
                (
                    _join_dotted_name(class_key),
                    name,
                    _join_dotted_name(key),
                    callee and _join_dotted_name(key, callee),
                )
                for key, callee in calls
            }
            if last_definitions[method.name] is method:
                row_sets["variable_types"] |= {
                    (name, variable, _join_dotted_name(key))
                    for variable, key in bindings.items()
                }
                row_sets["annotation_types"] |= {
                    ("parameter", name, param_name, _join_dotted_name(key))
                    for param_name, key in param_types.items()
                }
                facts.append(
                    (
                        _join_dotted_name(class_key),
                        name,
                        *_compute_method_metrics(method),
                    )
                )
        lcom_terms = [
            -1 if set(left[-1]) & set(right[-1]) else 1
            for left, right in combinations(facts, 2)
        ]
        coupled_classes = (
            self.bases(class_key) | {key for key, _ in external_calls}
        ) - {class_key}
        rfc = len(self.method_names(class_key)) + sum(
            callee is not None for _, callee in external_calls
        )
        totals = sum(fact[2] for fact in facts), sum(fact[6] for fact in facts)
        row_lists["method_facts"] += facts
        row_lists["class_metrics"].append(
            (
                _join_dotted_name(class_key),
                *totals,
                len(coupled_classes),
                rfc,
                max(sum(lcom_terms), 0) / max(len(lcom_terms), 1),
            )
        )


def _compute_method_metrics(method: ast.FunctionDef) -> tuple:
    node_types = [type(node).__name__ for node in ast.walk(method)]
    branches = [
        node.values[1:] for node in ast.walk(method) if type(node) is ast.BoolOp
    ]
    branches += [node.handlers for node in ast.walk(method) if type(node) is ast.Try]
    params = [
        node for node in ast.iter_child_nodes(method.args) if isinstance(node, ast.arg)
    ]
    excluded_params = method.args.posonlyargs + [
        node for node in method.args.args[:1] if node.arg == "self"
    ]
    return (
        1
        + sum(map(node_types.count, "If IfExp For AsyncFor While Match".split()))
        + sum(map(len, branches)),
        method.body[-1].end_lineno - method.lineno + 1,
        len([node for node in method.body if type(node) is not ast.Pass] or [None]),
        len(params) - len(excluded_params),
        node_types.count("Call"),
        sorted(
            {
                node.attr
                for node in ast.walk(method)
                if isinstance(node, ast.Attribute) and _get_variable_name(node)
            }
        ),
    )
