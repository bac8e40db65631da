"""Edge-case records for a small test data lake. All names, addresses and log lines are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from treering.schemas import RESULT_SCHEMAS

START_TIME = datetime(2025, 3, 9, 4, 59, tzinfo=UTC)
MESSAGES = [
    " padded ",
    'a "quoted", b\\',
    "one\r\ntwo\rthree\n",
    "#größe 設定",
    "",
    None,
    '"',
    "\\N",
    "a\x00b",
]

SERVICE_SOURCE = (
    "class Service:\n    def run(self):\n        return self.a if self.b else 0\n"
)
CALLER_SOURCE = "from service import Service\nclass Caller:\n    def work(self):\n        Service().run()\n"
SNAPSHOTS = {
    "12e45": {
        "service.py": SERVICE_SOURCE,
        ".git/HEAD": "x",
        "_docs/.a b=ü.md": "",
        "logo.png": b"\xff\x00if",
    },
    "00700": {
        "service.py": SERVICE_SOURCE,
        "lib/caller.py": CALLER_SOURCE,
        "lib/A.java": "class A { void m() { if (a) m(); } }",
    },
    "c3": {"lib/caller.py": CALLER_SOURCE, "broken.py": "class (:"},
}


def make_request(request_id: int, **overrides) -> dict:
    required = {
        "project": "p",
        "environment": "dev",
        "region": "north",
        "database_name": "db",
        "bucket": "a/b c",
    }
    target = {
        "repo_url": "https://forge.example/x/0280.git",
        "branch": "feature/1.10",
        "max_commits": 10,
    }
    return {
        "request_id": request_id,
        "submitted_at": START_TIME,
        **required,
        **target,
        **overrides,
    }


def _make_commit(
    log_position: int,
    commit_hash: str,
    *parents: str | None,
    branch: str = "feature/1.10",
) -> dict:
    return {
        "repo": "0280",
        "branch": branch,
        "commit_hash": commit_hash,
        "log_position": log_position,
        "parents": parents,
        "authored_at": f"2024-01-0{log_position % 7 + 1}T23:30:00-08:00",
        "committed_at": datetime(2024, 1, log_position % 7 + 1, tzinfo=UTC),
        "message": MESSAGES[log_position % len(MESSAGES)],
    }


def _make_file_change(
    commit_hash: str, path: str, old_path: str | None = None, line_count: int | None = 2
) -> dict:
    change = {
        "change_type": "rename" if old_path else "modify",
        "insertions": line_count,
        "deletions": line_count,
    }
    return {
        "repo": "0280",
        "commit_hash": commit_hash,
        "file_path": path,
        "old_path": old_path,
        **change,
    }


def _make_class(name: str, *methods: tuple[str, list, list]) -> dict:
    metrics = {
        "cc": 2,
        "loc": 3,
        "lloc": 2,
        "parameters": 1,
        "fanout": 4,
        "class_refs": ["x.Gone", name],
        "extra": 1,
    }
    common_fields = {"class_name": name, "language": "java"}
    method_records = [
        {
            "method_name": f"{name}.{simple_name}",
            "method_simple_name": simple_name,
            "direct_calls": calls,
            "instance_vars": instance_vars,
        }
        for simple_name, calls, instance_vars in methods
    ]
    return {
        **common_fields,
        "methods": [common_fields | metrics | method for method in method_records],
    }


def _make_parser_outputs() -> list[dict]:
    overloads = [
        ("m", ["m", "n", "b.B.only"], ["x"]),
        ("m", ["n", None, "n"], ["y"]),
        ("n", ["twice", "only"], ["y"]),
    ]
    payloads = {
        "a": json.dumps(
            [
                _make_class("a.A", *overloads),
                _make_class("a.A", ("p", ["n"], [])),
                _make_class("a.Empty"),
            ]
        ),
        "b": json.dumps(
            [
                _make_class(
                    "b.B",
                    ("only", ["p", "only"], []),
                    ("twice", [], []),
                    ("twice", ["nowhere"], []),
                )
            ]
        ),
        "gap": json.dumps(
            [_make_class("c.C", ("only", [], [])), _make_class("c.D", ("m", None, []))]
        ),
        "object": json.dumps(_make_class("d.D")),
        "trailing": json.dumps([_make_class("e.E")]) + " done",
        "cut": json.dumps([_make_class("f.F"), _make_class("f.G")])[:-20],
        "null class": "[null]",
        "blank": " \n",
        "none": None,
    }
    return [
        {"repo": "r", "commit_hash": commit, "file_path": path, "payload": payload}
        for path, payload in payloads.items()
        for commit in (["c1"] if path == "b" else ["c1", "c2"])
    ]


def make_stored_row(
    table_name: str,
    execution_id: str | None,
    commit_hash: str,
    value: int = 1,
    **overrides,
) -> dict:
    """Build a result table row with integer metrics set to ``value`` and double metrics to ``value / 8``."""
    defaults_by_type = {"string": "x", "int": value, "double": value / 8}
    row = {
        field.name: defaults_by_type[field.dataType.simpleString()]
        for field in RESULT_SCHEMAS[table_name]
    }
    run = {
        "execution_id": execution_id,
        "execution_started_at": execution_id and "2025-01-01T00:00:00Z",
    }
    return row | {
        "repo": "0280",
        "branch": "feature/1.10",
        "commit_hash": commit_hash,
        **run,
        **overrides,
    }


def _make_stored_tables() -> dict[str, list[dict]]:
    runs = [
        (None, "12e45"),
        (None, "00700"),
        ("e1", "12e45"),
        ("e1", "c3"),
        ("e2", "12e45"),
        ("e2", "00700"),
    ]
    runs += [("e2", "c4"), ("e2", "c5"), ("e2", "c6")]
    timestamps = [
        "2024-01-01T09:00:00+09:00",
        "2024-01-01T00:00:00Z",
        "2023-12-31T23:00:00-08:00",
        "2024-01-05",
    ]
    emails = [" Ünal@Example.org", "Ünal@example.org", "", None]
    commits = [
        make_stored_row(
            "commits",
            *run,
            timestamp=timestamps[index % 4],
            author_email=emails[index % 4],
            message=MESSAGES[index],
        )
        for index, run in enumerate(runs)
    ]
    metric_tables = {
        name: [
            make_stored_row(name, *run, index % 3)
            for index, run in enumerate(runs)
            if index != skip_index
        ]
        + [
            make_stored_row(name, None, "c9", branch="old"),
            make_stored_row(name, "e2", "orphan"),
        ]
        for name, skip_index in [
            ("commit_summary", 3),
            ("class_metrics", 6),
            ("method_metrics", 1),
            ("file_metrics", 2),
        ]
    }
    metric_tables["class_metrics"] += [
        metric_tables["class_metrics"][4],
        make_stored_row("class_metrics", "e2", "00700", 0, class_name="new"),
    ]
    return {
        f"stored_{name}": records
        for name, records in {"commits": commits, **metric_tables}.items()
    }
