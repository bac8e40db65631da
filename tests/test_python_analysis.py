"""Tests for the Python analysis against a reference model, using hand-written corner cases and a sample lake."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.python_model import SnapshotModel
from tests.support import (
    assert_rows,
    read_records,
    build_tree_records,
    trees,
    write_lake,
)
from treering.analysis.python import modules
from treering.analysis.python.syntax import read_module

CORNER_CASES = {
    "__init__.py": "from . import top\nclass Root: pass",
    "top.py": "class Twin:\n    def run(self): pass",
    "pkg/__init__.py": "from .service import Service\nfrom ....top import Twin\nclass Package: pass",
    "pkg/service.py": """
        class Twin:
            def stop(self): pass

        class Session:
            def close(self) -> Service: pass
            def again(self) -> Session: pass

        class Base:
            def run(self): pass
            def open(self) -> Session: pass
            def open(self) -> "Session": pass

        class Service(Base, metaclass=Meta):
            def own(self): pass
    """,
    "pkg/cycle.py": """
        class A(B):
            def a(self): self.b()
        class B(A, Z[int]):
            def b(self): a()
        class Z(Z):
            def tie(self): pass
        class Y:
            def tie(self): pass
        class Both(Z, Y): pass
    """,
    "pkg/deep.py": "class C0:\n    def root(self): pass\n"
    + "".join(f"class C{n + 1}(C{n}): pass\n" for n in range(20)),
    "pkg/app.py": """
        def early() -> Twin: pass
        import pkg.service
        import pkg.service as svc, missing
        from pkg import service as again, Service as Reexported, Package
        from service import Session as Nearby
        from top import Twin
        from missing import Twin
        from .service import *
        def late() -> Twin: pass
        def late() -> list[Twin]: pass

        class App(svc.Service, pkg.service.Base):
            def __init__(self):
                self.early = self.made = forgotten = Twin()
            def __init__(self, given: Nearby):
                self.copied, self.lost = 1, 2
                self.copied = self.early
                self.lost = forgotten
                self.made = self.also = service.Service()
                self.given = given
                local = Twin()
            def replaced(self, a: Nearby):
                a.close()
            def replaced(self): pass
            @traced(Package())
            async def work(self, skipped: Twin, /, a: Twin, *rest: Twin, b: again.Session = None, **more):
                "Text."
                a = a.run()
                owner = self.made.open()
                self.made.open().again().again().close().own()
                self.also = unknown()
                typed: Twin = 1
                me = self
                b = b.close()
                self.made[0].run(); self.made[0][1].own(); self[0].work()
                early().run(); late().run(); local.run(); skipped.run()
                def nested():
                    inner = svc.Twin()
                    return inner.stop() if a and b or me else inner.nothing()
                try: [x for x in a if x]
                except* E: pass
            class Inner:
                def first(self): self.second()
            class Inner(Package):
                def second(self): self.first()

        def factory():
            class Hidden(App):
                def unmeasured(self) -> App: pass
    """,
    "pkg/relay.py": "".join(
        f"class R{n}:\n    def next(self) -> R{n + 1}: pass\n" for n in range(40)
    ),
    "pkg/runner.py": "class Runner:\n    def go(self): R0().next().next().next()",
    "pkg/broken.py": "class Session(:",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, small_lake) -> str:
    without_service = {
        path: source
        for path, source in CORNER_CASES.items()
        if path != "pkg/service.py"
    }
    tables = build_tree_records({"c1": CORNER_CASES, "c2": without_service})
    combined = {
        name: records * 2 + read_records(small_lake, name)
        for name, records in tables.items()
    }
    return write_lake(tmp_path_factory.mktemp("python"), **combined)


def build_reference_tables(folder: str) -> dict[str, list[tuple]]:
    contents = {
        (blob["repo"], blob["blob_id"]): blob["content"]
        for blob in read_records(folder, "source_blobs")
    }
    snapshots = defaultdict(dict)
    tables = defaultdict(list)
    for entry in read_records(folder, "tree_entries"):
        if entry["file_path"].endswith(".py") and ".git" not in entry[
            "file_path"
        ].split("/"):
            content = contents.get((entry["repo"], entry["blob_id"])) or b""
            snapshots[entry["repo"], entry["commit_hash"]][entry["file_path"]] = content
    for snapshot_key, files in snapshots.items():
        for name, table_rows in SnapshotModel(files).tables().items():
            tables[name] += [(*snapshot_key, *row) for row in table_rows]
    return tables


@pytest.fixture(scope="module")
def expected(folder) -> dict:
    return build_reference_tables(folder)


def test_module_names_and_statuses(spark):
    # Some of these synthetic sources are deliberately malformed.
    files = {
        "__init__.py": "",
        "src/a/__init__.py": "x = 1\r\ny = 2\r",
        "src/not__init__.py": "# coding: unknown\npattern = '\\d'",
        "latin.py": b"# coding: latin-1\nx = '\xe9'",
        "marked.py": b"\xef\xbb\xbfx = 1",
        "nul.py": b"x = 1\x00",
        "old.py": "print 'text'",
        "nested.py": "(" * 5000 + ")" * 5000,
        "upper.PY": "",
        ".git/hook.py": "",
    }
    assert_rows(
        modules.get_module_statuses(*trees(spark, {"c1": files})).select(
            "module", "status"
        ),
        [
            ("", "ok"),
            ("src.a", "ok"),
            ("src.not__init__", "ok"),
            ("latin", "bad_encoding"),
            *[
                (module, "syntax_error")
                for module in ("marked", "nul", "old", "nested")
            ],
        ],
    )


def test_out_of_memory_is_not_reported_as_syntax_error(monkeypatch):
    assert read_module("x = " + "-" * 100_000 + "1", with_bodies=False) == {
        "status": "syntax_error"
    }

    def raise_memory_error(text: str) -> None:
        raise MemoryError

    with monkeypatch.context() as patcher, pytest.raises(MemoryError):
        patcher.setattr("ast.parse", raise_memory_error)
        read_module("x = 1", with_bodies=False)
