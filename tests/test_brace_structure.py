"""Tests for class and method extraction in each brace language, including line and parameter counts."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows, rows, trees
from treering.analysis.braces.facts import method_facts
from treering.analysis.braces.fallback import (
    SIGNATURES,
    extract_fallback_methods,
    method_pieces,
    find_signatures,
)
from treering.analysis.braces.outline import mask_source, outline
from treering.analysis.braces.rules import BRACE_LANGUAGES
from treering.analysis.braces.targets import get_known_class_names, build_source_classes

# Maps each file path to its source and expected methods as (name, loc, lloc, parameters).
FILES = {
    "a.java": (
        """
        public class Outer<T extends Comparable<T>> extends Base implements A, B {
            static { load(); }
            private final Runnable task = new Runnable() { public void run() { } };
            int[] sizes = {1, 2}, more = make(3);

            /** Not part of the method. */
            @Inject
            @Named({"a", "b"})
            Outer(Map<String, List<T>> seen, int... rest) {

                this(seen);
            }
            public <K, V> Map<K, V>[] pick(@Size(min = 1, max = 2) K key) throws A, B { return Outer.class; }
            abstract void later();
            void later(Outer this, int when) { class Local { void deep() { } } }
            enum Kind { LOW; void skipped() { } static class InEnum { void kept() { } } }
            record Point(int x, int y) { void skipped() { } }
            @interface Marker { int skipped() default 1; }
            interface Port { int accept(int a); default void close() { } }
        }
        """,
        [
            ("Outer.Outer", 6, 5, 2),
            ("Outer.pick", 1, 1, 1),
            ("Outer.later", 1, 1, 0),
            ("Outer.later", 1, 1, 1),
            ("Local.deep", 1, 1, 0),
            ("InEnum.kept", 1, 1, 0),
            ("Port.accept", 1, 1, 1),
            ("Port.close", 1, 1, 0),
        ],
    ),
    "a.js": (
        """
        export default class Shape extends mix(A, { b: 1 }) {
          count = 0
          plain = function () { }
          static { setUp() }
          constructor(a, { b, c } = {}, ...rest) {

          }
          get size() { return 1 }
          set size(value) { }
          get(key) { }
          static async *#walk(a = x < y, b = y > z,) { }
          @bound
          handle = async (event) => {
            go()
          }
          short = a => a
            .trim()
          next = () => this.count++
          'quoted name'() { }
          static() { }
        }
        const Anonymous = class { skipped() { } }, Named = class Inner { skipped() { } };
        function make() { class Local { deep() { } } }
        """,
        [
            ("Shape.constructor", 3, 2, 3),
            ("Shape.size", 1, 1, 0),
            ("Shape.size", 1, 1, 1),
            ("Shape.get", 1, 1, 1),
            ("Shape.#walk", 1, 1, 2),
            ("Shape.handle", 4, 3, 1),
            ("Shape.short", 2, 2, 1),
            ("Shape.next", 1, 1, 0),
            ("Shape.quoted name", 1, 1, 0),
            ("Shape.static", 1, 1, 0),
            ("Local.deep", 1, 1, 0),
        ],
    ),
    "a.ts": (
        """
        export abstract class Store<T extends { id: string }> extends Base<{ a: 1 }> implements Port {
          @Input() items: Array<T>
          [key: string]: unknown;
          private readonly hook?: (a: T) => void
          constructor(private a: Map<string, T>, @Inject(B) b: (x: T, y: T) => void) { }
          get size(): number { return 1 }
          public set size(value: number) { }
          abstract later(a: T): void
          find(a: string): T;
          find<K extends keyof T>(a: K, b?: number): Promise<{ value: T }> | { none: true } {
            return go()
          }
          @traced({ level: 1 })
          protected override async save(): Promise<void> { }
          typed: (a: T) => void = <U,>(a: T, b: U): { x: 1 } => {
          };
          guard(a: unknown): a is { b: 1 } { }
        }
        interface Port { skipped(): void }
        """,
        [
            ("Store.constructor", 1, 1, 2),
            ("Store.find", 3, 3, 2),
            ("Store.save", 2, 1, 0),
            ("Store.typed", 2, 2, 2),
            ("Store.guard", 1, 1, 1),
        ],
    ),
    "a.go": (
        """
        package p

        type Unused struct{}

        var hook = func(a int) func(b int) { return nil }

        func Plain(a int) func(b int) { return nil }

        func (s *Stack[T]) Push(a, b T, visit func(int, int) bool, rest ...T) (n int, err error) {

            return
        }

        func (Queue) Peek(int, chan int, map[string]int) interface{} { return nil }

        func (q Queue) External(a int)

        func (q *Queue) Done() struct{ a int } {
        }
        """,
        [("Stack[T].Push", 4, 3, 2), ("Queue.Peek", 1, 1, 3), ("Queue.Done", 2, 2, 0)],
    ),
    "a.rs": (
        """
        fn plain(a: impl Into<u8>) -> impl Fn() { }
        macro_rules! made { () => { impl Skipped { fn skipped() { } } } }
        trait Port { fn skipped(&self) { } }
        impl Empty { }
        impl<'a, T: Fn(u8) -> u8> Stack<'a, T> where T: Copy {
            const MAX: u8 = 1;
            #[inline]
            pub(crate) async fn push<F: Fn(u8, u8)>(&'a mut self, (a, b): (u8, u8), seen: HashMap<u8, u8>)
                -> impl Iterator<Item = u8>
            {
                fn helper(a: [u8; 2]) { }
            }
        }
        unsafe impl<T> From<T> for lib::Queue {
            fn from(self: Pin<&mut Self>) -> Self { }
        }
        """,
        [
            ("Stack<'a, T>.push", 5, 3, 2),
            ("Stack<'a, T>.helper", 1, 1, 1),
            ("lib::Queue.from", 1, 1, 0),
        ],
    ),
    "a.cs": (
        """
        namespace App {
          public record class Skipped(int A) { void Nothing() { } }
          public sealed class Outer<T, U> : Base(1) where T : class where U : struct {
            public int Size { get { return F(); } } = Make();
            public int Short => F();
            public int this[int i] => F(i);
            public Outer(int a) : base(a) { }
            static Outer() { }
            ~Outer() { }
            public static bool operator ==(Outer a, Outer b) { return true; }
            public static implicit operator int(Outer a) => 1;
            public abstract void Later();
            [Obsolete("old")]
            public async Task<(int, int)> Run<K>(Dictionary<K, T> seen, params int[] rest) where K : new()
            {
            }
            (int a, int b) IPort.Pair() =>
                (1, 2);
            struct Value { int Peek() { return 1; } }
            class Inner { void Deep(ref int a) { void Local() { } } }
          }
        }
        """,
        [
            ("Outer.Run", 4, 2, 2),
            ("Outer.Pair", 2, 2, 0),
            ("Outer.Peek", 1, 1, 0),
            ("Outer.Deep", 1, 1, 1),
            ("Inner.Deep", 1, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def facts(spark) -> list[tuple]:
    sources = trees(
        spark, {"c1": {path: source for path, (source, _) in FILES.items()}}
    )
    return rows(
        method_facts(*sources, BRACE_LANGUAGES).select(
            "method_name", "loc", "lloc", "parameters"
        )
    )


@pytest.mark.parametrize("path", FILES)
def test_extracts_methods_from_file(facts, path):
    actual = [
        (name.removeprefix(f"{path}."), *metrics)
        for name, *metrics in facts
        if name.startswith(f"{path}.")
    ]
    assert sorted(actual) == sorted(FILES[path][1])


def test_typescript_metrics_exclude_outermost_operation_of_expression_body(spark):
    source = """
        class A {
          call = () => this.go(f(1));
          field = () => this.x;
          choice = () => this.x ? f() : (a ? 1 : 2);
          sum = () => this.x + f();
        }
    """
    facts_df = method_facts(
        *trees(spark, {"c1": {"a.ts": source, "a.js": source}}),
        ["typescript", "javascript"],
    )
    assert_rows(
        facts_df.select("method_name", "cc", "fanout", "instance_vars"),
        [
            ("a.js.A.call", 1, 2, ["go"]),
            ("a.js.A.field", 1, 0, ["x"]),
            ("a.js.A.choice", 3, 1, ["x"]),
            ("a.js.A.sum", 1, 1, ["x"]),
            ("a.ts.A.call", 1, 1, ["go"]),
            ("a.ts.A.field", 1, 0, []),
            ("a.ts.A.choice", 2, 1, ["x"]),
            ("a.ts.A.sum", 1, 1, ["x"]),
        ],
    )


def test_handles_deeply_nested_and_long_sources(spark):
    nested_source = (
        "class A { void m() { "
        + "if (a) { " * 3000
        + "f(" * 500
        + ")" * 500
        + ";"
        + " }" * 3000
        + " } }"
    )
    long_source = (
        'class B { m() { f("'
        + "\\n{" * 100_000
        + '");'
        + " this.x();" * 20_000
        + " } }"
    )
    wide_source = (
        "class C { void m() { C c = new "
        + "a." * 20_000
        + "C(); f("
        + "a, " * 20_000
        + "b); } }"
    )
    classes = build_source_classes(
        *trees(
            spark,
            {
                "c1": {
                    "a.java": nested_source,
                    "b.js": long_source,
                    "c.java": wide_source,
                }
            },
        )
    )
    assert_rows(
        classes.methods("cc", "fanout").select("cc", "fanout"),
        [(3001, 500), (1, 20_001), (1, 1)],
    )


_FRAGMENTS = [
    *"{}()[]<>;:=,'\"`\\/@#$*!?\n ",
    "class A",
    "impl",
    "fn",
    "func",
    "m",
    "=>",
    "${",
    "/*",
    "*/",
    "{}",
    "()",
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join),
    st.sampled_from(BRACE_LANGUAGES),
)
def test_arbitrary_text_never_yields_both_classes_and_parse_error(fragments, language):
    for text in (fragments, f"class A {{ {fragments} }}", f"impl A {{ {fragments} }}"):
        assert not (
            outline(text, language)["classes"]
            and "problem" in mask_source(text, language)
        )


def test_class_name_is_unique_only_if_declared_in_one_file_of_snapshot(spark):
    snapshots = {
        "c1": {
            "a.java": "// class Ghost\nclass A { class A { } } subclass B",
            "b.py": "class A: pass",
        },
        "c2": {
            "a.java": "class\nA { }",
            "b.go": "type A struct { }\ntype B int",
            "c.rs": "struct C;",
        },
    }
    assert_rows(
        get_known_class_names(*trees(spark, snapshots)).select(
            "commit_hash", "class_name", "candidates", "is_unique"
        ),
        [
            ("c1", "a.java.Ghost", 1, True),
            ("c1", "a.java.A", 1, True),
            ("c2", "a.java.A", 2, False),
            ("c2", "b.go.A", 2, False),
            ("c2", "c.rs.C", 1, True),
        ],
    )


def test_fallback_extracts_all_method_like_constructs(spark):
    java_source = "class A {\r\n  public int m(int a, , Map<K, V> b) {\r\n"
    java_source += "    if (a && this.x) {\r\n      f(); // for\r\n    }\r\n  }\r\n}"
    files = {
        "a.java": java_source.encode(),
        "b.ts": "class B { get size(): number {} }\nclass Open { m() { }",
        "c.cs": java_source,
    }
    assert_rows(
        extract_fallback_methods(*trees(spark, {"c1": files})).drop(
            "repo", "commit_hash", "class_name"
        ),
        [
            ("a.java.A.m", 4, 6, 2, 3, 2, ["x"]),
            ("a.java.A.if", 2, 4, 1, 1, 1, []),
            ("b.ts.B.size", 0, 2, 1, 0, 0, []),
        ],
    )


# Reference regexes for the fallback's signature matching. They take quadratic time on long words.
REFERENCE_SIGNATURE_PATTERNS = {
    "java": r"(?:public|protected|private|static|final|synchronized|abstract|\s)+"
    r"(?:[A-Za-z_<>\[\],?]+\s+)?([A-Za-z_]\w*)\s*\(([^)]*)\)\s*\{",
    "typescript": r"(?:public|protected|private|static|async|get|set|readonly|override|abstract|\s)*"
    r"([A-Za-z_]\w*)\s*\(([^)]*)\)\s*(?::[^{=]+)?\s*\{",
}
_SIGNATURE_PARTS = [
    *"  \n(){:=.,<a1é",
    "static",
    "final",
    "get",
    "int",
    "()",
    "){",
    "() {",
    "):",
    " m(",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(_SIGNATURE_PARTS), max_size=25).map("".join))
def test_fallback_signatures_match_reference_patterns(text):
    for language, pattern in REFERENCE_SIGNATURE_PATTERNS.items():
        expected = [
            (*match.groups(), match.end()) for match in re.finditer(pattern, text)
        ]
        assert list(find_signatures(text, SIGNATURES[language])) == expected


@pytest.mark.parametrize("filler", ["a", " ", "static", "(", "a(", "): ", "1"])
def test_fallback_takes_linear_time(filler):
    source = f'class A {{ String s = "{filler * (2**20 // len(filler))}()";\n x = 1; int m() {{ }} }}'
    start_time = time.process_time()
    for language in REFERENCE_SIGNATURE_PATTERNS:
        assert method_pieces(source, language) == [("A", "m", "", " ")]
    assert time.process_time() - start_time < 5
