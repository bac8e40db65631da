"""Tests for how individual statements affect method metrics and call targets in each brace language.

Each case is the body of one method of the class ``Own``. ``Known`` and ``Other`` are the other unambiguous classes.
"""

from __future__ import annotations

import random
import re
from functools import partial
from typing import NamedTuple

import pytest

from tests.support import build_tree_records, write_lake
from treering.analysis.braces import queries
from treering.concurrency import run_concurrently


class StatementCase(NamedTuple):
    body: str
    cc: int = 1
    fanout: int = 0
    calls: str = ""
    fields: str = ""
    refs: str = ""


DEEPLY_NESTED_CALLS = "f(" * 50 + ")" * 50
DEEPLY_NESTED_TYPE = "L<" * 50 + "Other" + ">" * 50

JAVA_CASES = [
    StatementCase("this.a += this.b * 2;", fields="a b"),
    StatementCase(
        "this.run(); help(1); this.peer.stop();",
        fanout=3,
        calls="Own.help Own.run stop",
        fields="peer",
    ),
    StatementCase("ping(); pong();", fanout=2, calls="Known.ping Own.pong"),
    StatementCase("if (a && b || c) { } else if (d) { }", cc=5),
    StatementCase("do { } while (a); while (b) { } for (;;) { }", cc=4),
    StatementCase("switch (a) { case 0: case 1: break; default: }", cc=4),
    StatementCase(
        "int v = switch (a) { case 1, 2 -> one(); default -> 0; };",
        cc=3,
        fanout=1,
        calls="Own.one",
    ),
    StatementCase("try { } catch (A | B e) { } catch (C e) { } finally { }", cc=3),
    StatementCase(
        "List<? extends Known> v = a ? b : c; Map<?, ?> m;", cc=2, refs="Known"
    ),
    StatementCase(
        "log(\"if (a && b) { Known\", '}'); // for (;;) || Other {\n/* while } */",
        fanout=1,
        calls="Own.log",
    ),
    StatementCase('String s = """\n  } if ("\n  """;'),
    StatementCase("synchronized (this) { throw new Other(); }", refs="Other"),
    StatementCase(
        "var v = new Known(); v.go();", fanout=1, calls="Known.go", refs="Known"
    ),
    StatementCase(
        "Other v = new Known<>(1); v.go();",
        fanout=1,
        calls="Known.go",
        refs="Known Other",
    ),
    StatementCase(
        "Known v = new Stranger(); v.go();", fanout=1, calls="go", refs="Known"
    ),
    StatementCase(
        "Other v = new Known(f(1)).other(); v.go();",
        fanout=3,
        calls="Other.go Own.f other",
        refs="Known Other",
    ),
    StatementCase(
        "for (Known v : all) { v.go(); }",
        cc=2,
        fanout=1,
        calls="Known.go",
        refs="Known",
    ),
    StatementCase(
        "{ Known v; v.go(); } { Other v; } { int v = 1; }",
        fanout=1,
        calls="Other.go",
        refs="Known Other",
    ),
    StatementCase(
        "Known u = null, v; u.go(); v.stop();",
        fanout=2,
        calls="Known.go Known.stop",
        refs="Known",
    ),
    StatementCase(
        "Known[] v = all; List<Other> w = all; v.go(); w.stop();",
        fanout=2,
        calls="go stop",
        refs="Known Other",
    ),
    StatementCase(
        "each((Known v, Other w) -> v.go());",
        fanout=2,
        calls="Own.each go",
        refs="Known Other",
    ),
    StatementCase(
        "boolean b = a instanceof Known v; v.go();", fanout=1, calls="go", refs="Known"
    ),
    StatementCase(
        "Known.make(); a.Other.go(); this.<T>typed();",
        fanout=3,
        calls="Known.make Own.typed go",
        refs="Known",
    ),
    StatementCase(
        "use(Known::make, Other.class);", fanout=1, calls="Own.use", refs="Known Other"
    ),
    StatementCase("@Known(1) int a = Other(2);", fanout=1, calls="Own.Other"),
    StatementCase(
        "new Runnable() { public List<T> run() throws E { super.go(); } };",
        fanout=1,
        calls="go",
    ),
    StatementCase(
        "return (Known) pick(a)\n  .first();",
        fanout=2,
        calls="Own.pick first",
        refs="Known",
    ),
    StatementCase(
        "Known u = f(), v = f(a, b); u.go(); v.stop();",
        fanout=4,
        calls="Known.go Known.stop Own.f",
        refs="Known",
    ),
    StatementCase(
        "List<T> u = f(), v = new Known(); u.go(); v.stop();",
        fanout=3,
        calls="Known.stop Own.f go",
        refs="Known",
    ),
    StatementCase(
        "Known u = new Known<A, B>(), v; v.go(); B.stop();",
        fanout=2,
        calls="Known.go stop",
        refs="Known",
    ),
    StatementCase(
        "int v = a < 0 ? b > 1 : f(c < d, e > g);", cc=2, fanout=1, calls="Own.f"
    ),
    StatementCase(
        f"Known {', '.join(f'v{n}' for n in range(100))}; v0.a(); v99.b();",
        1,
        2,
        "Known.a Known.b",
        "",
        "Known",
    ),
    StatementCase(
        f"var v = new Known({DEEPLY_NESTED_CALLS}).other(); v.go();",
        fanout=52,
        calls="Own.f go other",
        refs="Known",
    ),
    StatementCase(
        f"var v = new Known<{DEEPLY_NESTED_TYPE}>(); v.<{DEEPLY_NESTED_TYPE}>go();",
        fanout=1,
        calls="Known.go",
        refs="Known Other",
    ),
    StatementCase(
        "if (o instanceof Box(Point(var x, var y))) f();", cc=2, fanout=1, calls="Own.f"
    ),
    StatementCase(
        "when (mock.get()).thenReturn(1);", fanout=3, calls="Own.when get thenReturn"
    ),
    StatementCase(
        "switch (o) { case a.Box<T>(P p) when (f(p)) -> g(); case P p when h(p) -> { } }",
        3,
        3,
        "Own.f Own.g Own.h",
    ),
    StatementCase(
        "outer.new Inner().go(); Thread.yield();", fanout=2, calls="go yield"
    ),
    StatementCase(
        "enum E implements A, B { A(f(1)), @Old B(2) { }; E(int a) { g(); } }",
        fanout=2,
        calls="Own.f Own.g",
    ),
    StatementCase("new Port() { native List<String> all(); native int[] ids(); };"),
    StatementCase(
        "f(a < g(1), b > h(2)); f(a < b, c > h(2)); f(a < b[g(1)], c > (d));",
        1,
        7,
        "Own.f Own.g Own.h",
    ),
]

SHARED_SCRIPT_CASES = [
    StatementCase(
        "this.a = this?.b; this.#c();", fanout=1, calls="Own.#c", fields="#c a b"
    ),
    StatementCase(
        "this.peer?.go(); help?.(); f(...rest());",
        fanout=4,
        calls="Own.f Own.help Own.rest go",
        fields="peer",
    ),
    StatementCase("let v = a ? b?.c : d ?? e;", cc=2),
    StatementCase("log('a && b'); /* || } */", cc=3, fanout=1, calls="Own.log"),
    StatementCase(
        "for (const v of all) { } for await (v of all) { } while (a) { }", cc=4
    ),
    StatementCase(
        "try { } catch { } p.then(f).catch((e) => log(e));",
        cc=2,
        fanout=3,
        calls="Own.log catch then",
    ),
    StatementCase(
        "let s = `if (${this.a} ${b ? `}${f()}` : {x: 1}}`;",
        cc=2,
        fanout=1,
        calls="Own.f",
        fields="a",
    ),
    StatementCase(
        "let v = /[{(/]+if/.test(a) / 2 / f(3);", fanout=2, calls="Own.f test"
    ),
    StatementCase(
        "const v = new Known(); v.go();", fanout=1, calls="Known.go", refs="Known"
    ),
    StatementCase(
        "const v = new Known().other(); v.go();",
        fanout=2,
        calls="go other",
        refs="Known",
    ),
    StatementCase(
        "let u = 1, v = new lib.Known; v.go();",
        fanout=1,
        calls="Known.go",
        refs="Known",
    ),
    StatementCase(
        "const v = new Alias(); v.go(); Alias.make();", fanout=2, calls="Known.make go"
    ),
    StatementCase(
        "Other.make(); new Known().go();",
        fanout=2,
        calls="Other.make go",
        refs="Known Other",
    ),
    StatementCase(
        "function inner(a) { } const o = { if: 1, default: 2, case: 3, go() { }, async stop(a) { } };"
    ),
    StatementCase(
        "make()(1); all[0](); (async () => { })();", fanout=4, calls="Own.make"
    ),
    StatementCase(
        "return <Known on={() => this.go()}>it's if (x) :) {a && <b/>}</Known>;",
        2,
        1,
        "Own.go",
        "go",
    ),
    StatementCase(
        "class I extends wrap(Base) { } class J extends a.mix(B) { }",
        fanout=2,
        calls="Own.wrap mix",
        refs="I J",
    ),
    StatementCase(
        "if (f(x)) /[(]/.test(y); while (x) /[{]/.exec(y);",
        cc=3,
        fanout=3,
        calls="Own.f exec test",
    ),
    StatementCase(
        "if (x) { }\n/[(]/.test(y); throw /'/; let v = f(1) / g(2) / a.in / 3;",
        2,
        3,
        "Own.f Own.g test",
    ),
    StatementCase(
        f"const v = new Known({DEEPLY_NESTED_CALLS}).other(); v.go();",
        fanout=52,
        calls="Own.f go other",
        refs="Known",
    ),
    StatementCase(
        f"const o = {{ go(a = {DEEPLY_NESTED_CALLS}) {{ }} }};",
        fanout=50,
        calls="Own.f",
    ),
    StatementCase(
        "for (const m of /[(]/.exec(s)) g(m); return x > /'/.exec(s).index;",
        2,
        3,
        "Own.g exec",
    ),
    StatementCase(
        "(function () { g(); }) (); curry(a)\n(b); !function () { } ();",
        fanout=5,
        calls="Own.curry Own.g",
    ),
    StatementCase(
        "for (const v of (all)) (v).go(); return of (1);",
        cc=2,
        fanout=2,
        calls="Own.of go",
    ),
    StatementCase(
        "if (a) { } (b).go(); function f() { } (c).stop(); new (pick())(1); new all[0](2);",
        2,
        3,
        "Own.pick go stop",
    ),
]

JAVASCRIPT_CASES = [
    *SHARED_SCRIPT_CASES,
    StatementCase(
        "do { } while (a); switch (a) { case 0: case 1: break; default: }", cc=5
    ),
    StatementCase("switch (a) { default: }", cc=2),
    StatementCase("super(); super.go();", fanout=2, calls="go"),
    StatementCase(
        "v.early(); const v = Known; v.late();",
        fanout=2,
        calls="Known.late early",
        refs="Known",
    ),
    StatementCase(
        "{ let v = new Known(); v.a(); } { let v = new Other(); v.b(); }",
        1,
        2,
        "Known.a Other.b",
        "",
        "Known Other",
    ),
    StatementCase(
        "const v = Known.instance; v.go();", fanout=1, calls="go", refs="Known"
    ),
]

TYPESCRIPT_CASES = [
    *SHARED_SCRIPT_CASES,
    StatementCase("do { } while (a); switch (a) { case 0: default: }"),
    StatementCase("super(); super.go();", fanout=2, calls="go super"),
    StatementCase(
        "v.early(); const v: Known<T> = f();",
        fanout=2,
        calls="Known.early Own.f",
        refs="Known",
    ),
    StatementCase(
        "const v: Other = new Known<T>(); v.go();",
        fanout=1,
        calls="Known.go",
        refs="Known Other",
    ),
    StatementCase(
        "let v: Known[] = []; let w: Known | null; v.a(); w.b();",
        fanout=2,
        calls="a b",
        refs="Known",
    ),
    StatementCase(
        "const m = new Map<string, Known>(); pick<Other>(m);",
        fanout=1,
        calls="Own.pick",
        refs="Known Other",
    ),
    StatementCase("const f = (a?: number, b?) => a < b && b > (a);", cc=2),
    StatementCase(
        "const o = { go(a: T): void { }, b: c ? f(1) : 2 };",
        cc=2,
        fanout=1,
        calls="Own.f",
    ),
    StatementCase("const v = <Known>a; v.go();", fanout=1, calls="go", refs="Known"),
    StatementCase("return x as (string | number)[];"),
    StatementCase(
        "let k: keyof (A | B) = x satisfies (C & D); let w = y as keyof (A | B);"
    ),
    StatementCase(
        "return x as T ? f(1) : (y as Known).go();",
        cc=2,
        fanout=2,
        calls="Own.f go",
        refs="Known",
    ),
    StatementCase(
        "type R<A = B> = A extends string ? 1 : A extends (infer U)[] ? U : 2;\nf(a ? 1 : 2)",
        2,
        1,
        "Own.f",
    ),
    StatementCase("let o: { f?(): void } = {}; interface I { g?(a: T): void; h() }"),
    StatementCase(
        "const g = (a: A extends B ? 1 : 2, { b }: { b?(): T }): A extends B ? 1 : 2 => f(a);",
        1,
        1,
        "Own.f",
    ),
    StatementCase(
        "make<() => void>(); pick<A extends B ? C : D>(); new Box<(a: T) => U>();",
        1,
        2,
        "Own.make Own.pick",
    ),
    StatementCase(
        f"make<{DEEPLY_NESTED_TYPE}, {{ a: {{ b(): T }} }}>();",
        fanout=1,
        calls="Own.make",
        refs="Other",
    ),
    StatementCase(
        "return a < b ? f(1) > (c) : d ? g(2) : e => h(e);",
        cc=3,
        fanout=3,
        calls="Own.f Own.g Own.h",
    ),
    StatementCase(
        "class L { opt?(): void; static go?(a: T): void; over(): void; }\na ? (f()) : g();",
        2,
        2,
        "Own.f Own.g",
        "",
        "L",
    ),
    StatementCase(
        "interface I<T> extends A, B { h(): T }\nhandler!(1); a.b?.<T>(2); c ? f() : { d: g() };",
        2,
        4,
        "Own.f Own.g Own.handler b",
    ),
    StatementCase(
        "let v: { h() } = { a: f() }; type W = { h() }; return a ? b as T : { c: g() };",
        2,
        2,
        "Own.f Own.g",
    ),
]

GO_CASES = [
    StatementCase(
        "r.a += r.b.c; x.r.d = 1; r.Run()", fanout=1, calls="Own.Run", fields="Run a b"
    ),
    StatementCase(
        "all = append(all, int64(a)); r.peer.Go()",
        fanout=3,
        calls="Go Own.append Own.int64",
        fields="peer",
    ),
    StatementCase("if a && b { } else if c { }\nfor range all { }", cc=5),
    StatementCase("switch a { case 0, 1: default: }\nselect { case <-done: }", cc=3),
    StatementCase("s := `if { ||\n`; f('}')", cc=2, fanout=1, calls="Own.f"),
    StatementCase(
        "go func(a int) (int, error) { }()\ndefer log.Close()", fanout=2, calls="Close"
    ),
    StatementCase("b := []byte(s); v := a.(*Known)", refs="Known"),
    StatementCase("v := &Known{}\nv.Go()", fanout=1, calls="Known.Go", refs="Known"),
    StatementCase(
        "var v *Other\n{ v := Known{} }\nv.Go()",
        fanout=1,
        calls="Other.Go",
        refs="Known Other",
    ),
    StatementCase("// v := Known{}\nv.Go()", fanout=1, calls="Known.Go"),
    StatementCase(
        "m := make(map[Other]*Known)", fanout=1, calls="Own.make", refs="Known Other"
    ),
    StatementCase("Known.Go(v); w := Other(v)", fanout=2, calls="Known.Go Own.Other"),
    StatementCase("return lib.Known{Other: a.Other}", refs="Known"),
    StatementCase("switch a.(type) { case *Known, Other: }", cc=2, refs="Known Other"),
    StatementCase(
        "each(func(v Known) *Other { return nil })",
        fanout=1,
        calls="Own.each",
        refs="Known Other",
    ),
    StatementCase("type I interface { Run(x int) error }"),
    StatementCase(
        "f := func(a int)(int, error) { return g(a) }\n(v).Go()",
        fanout=2,
        calls="Go Own.g",
    ),
    StatementCase(
        "all[0](a[i]*f(1)); v := map[K]lib.V(m); w := []*T(nil)",
        fanout=2,
        calls="Own.f",
    ),
]

RUST_CASES = [
    StatementCase(
        "self.a += self.0; self.run(); self.peer.go();",
        fanout=2,
        calls="Own.run go",
        fields="0 a peer run",
    ),
    StatementCase("drop(a); Ok(0..len(b))", fanout=3, calls="Own.Ok Own.drop Own.len"),
    StatementCase("if a { } else if b { } for x in y { } while c { } loop { }", cc=6),
    StatementCase("if let Some(Ok(x)) = f() { }", cc=2, fanout=1, calls="Own.f"),
    StatementCase(
        "match f() { Some(x) if g(x) => h(x), A(_) | B(_) => { } C(y) => Some(y) }",
        2,
        4,
        "Own.Some Own.f Own.g Own.h",
    ),
    StatementCase(
        "match a { A(_) => if b { 1 } else { f() } B(_) => 2 }",
        cc=3,
        fanout=1,
        calls="Own.f",
    ),
    StatementCase("for Pair(a, b) in pairs() { }", cc=2, fanout=1, calls="Own.pairs"),
    StatementCase(
        "a.or_else(|| 1).map(|Wrap(x)| x)", cc=2, fanout=2, calls="map or_else"
    ),
    StatementCase(
        "assert!(self.a.ok() && if b { f() }); vec![g()]; if !(h()) { }",
        cc=3,
        fanout=1,
        calls="Own.h",
    ),
    StatementCase(
        "let s: &'static str = r#\"\" { if\"#; f('{', b'\\''); /* /* } */ if */",
        fanout=1,
        calls="Own.f",
    ),
    StatementCase("let mut v = Known::new(); v.go();", fanout=2, calls="Known.go"),
    StatementCase(
        "let v: &Other = Known::new(); let v = Known::new(); v.go();",
        fanout=3,
        calls="Other.go",
        refs="Other",
    ),
    StatementCase(
        "let v: Vec<Known> = a.collect::<Vec<Other>>(); parse::<u8>(s);",
        fanout=2,
        refs="Known Other",
    ),
    StatementCase(
        "let v = Known { a: Other::MAX }; Known.go();",
        fanout=1,
        calls="go",
        refs="Known",
    ),
    StatementCase(
        "#[cfg(test)]\n(self.hook)(a as *const Known);",
        fanout=1,
        fields="hook",
        refs="Known",
    ),
    StatementCase("mode | flag(1) | flag(2)", fanout=2, calls="Own.flag"),
    StatementCase(
        "spawn(move |Job(a), b: Known| -> Other { f(a) })",
        fanout=2,
        calls="Own.f Own.spawn",
        refs="Known Other",
    ),
    StatementCase(
        "match a { | A(_) | B { b: C(_) } => { } | D(1..=2) if b >= f() => g::<A, B>(), _ => 0 }",
        2,
        2,
        "Own.f",
    ),
    StatementCase(
        "let W([a; 2]): W<[T; 2]> = f(); enum E { A(u8) }", fanout=1, calls="Own.f"
    ),
    StatementCase(
        f"match a {{ {' | '.join(['Kind::V(_)'] * 500)} => 1, {DEEPLY_NESTED_CALLS} if g() => 2 }}",
        2,
        1,
        "Own.g",
    ),
    StatementCase(
        f"f(|a: Known, {'b: u8, ' * 100}c: {DEEPLY_NESTED_TYPE}| 1)",
        fanout=1,
        calls="Own.f",
        refs="Known Other",
    ),
    StatementCase(
        "(self.cb) (1); return!(f(1));", fanout=2, calls="Own.f", fields="cb"
    ),
    StatementCase(
        "match a { S { b: C(x) } if f(x) => g(), _ => { } } if a { h() } if b { }",
        4,
        3,
        "Own.f Own.g Own.h",
    ),
    StatementCase(
        "'outer: for S { a: W(b) } in f()?.iter() { self.0(|a, W(b)| a); }",
        2,
        3,
        "Own.f iter",
        "0",
    ),
]

CSHARP_CASES = [
    StatementCase(
        "this.a = 1; this.Run(); Help(); this.peer.Go();",
        fanout=3,
        calls="Go Own.Help Own.Run",
        fields="Run a peer",
    ),
    StatementCase(
        "if (a && b) { } foreach (var v in all) { } for (;;) { } do { } while (c);",
        cc=6,
    ),
    StatementCase(
        "switch (a) { case 0: default: } var v = a switch { 0 => F(), _ => b ? 1 : 2 };",
        3,
        1,
        "Own.F",
    ),
    StatementCase(
        "try { lock (a) { } using (b) { } } catch (E e) when (F(e)) { }",
        cc=2,
        fanout=1,
        calls="Own.F",
    ),
    StatementCase(
        'var s = @"a\\" + $"{{ if {this.a} {F("}")}" + $@"""{G()}";',
        fanout=2,
        calls="Own.F Own.G",
        fields="a",
    ),
    StatementCase(
        "var v = new Known(); v.Go();", fanout=1, calls="Known.Go", refs="Known"
    ),
    StatementCase(
        "{ var v = new Other(); } Known v = new Known(); v.Go();",
        fanout=1,
        calls="Other.Go",
        refs="Known Other",
    ),
    StatementCase(
        "Other v = new Known(); v.Go();", fanout=1, calls="Go", refs="Known Other"
    ),
    StatementCase(
        "Known.Make(); a?.Go(); Pick<int>(); a.Cast<Other>();",
        1,
        4,
        "Cast<Other> Known.Make",
        "",
        "Known Other",
    ),
    StatementCase(
        "var t = typeof(Known); int? n = (int)(a) ?? default(int); var l = new List<int>();",
        refs="Known",
    ),
    StatementCase(
        "int Local(int a) { return a; } int Short(int a) => a; await Local(nameof(a));",
        1,
        2,
        "Own.Local Own.nameof",
    ),
    StatementCase(
        "#region don't {\nall[0](); base.Go();\n#endregion", fanout=2, calls="Go"
    ),
    StatementCase(
        "var s = $\"{a:# ##0.00} {F(b: 1),5:d '('} {(c ? G() : 2):x} {global::A.B}\";",
        1,
        2,
        "Own.F Own.G",
    ),
    StatementCase(
        "var v = o switch { Point(0, 0) => 1, A or Point(1, _) when F(o) => G(), _ => 2 };",
        2,
        2,
        "Own.F Own.G",
    ),
    StatementCase(
        "if (o is not Point(0, 0) or Point(1, Inner(2)) { X: P(1) } p && F(p)) { }",
        3,
        1,
        "Own.F",
    ),
    StatementCase(
        "switch (o) { case A(1) and not B(2): F(); break; }",
        cc=2,
        fanout=1,
        calls="Own.F",
    ),
    StatementCase(
        f"var l = new {DEEPLY_NESTED_TYPE}(); a.Cast<{DEEPLY_NESTED_TYPE}>();",
        fanout=1,
        calls=f"Cast<{DEEPLY_NESTED_TYPE}>",
        refs="Other",
    ),
    StatementCase(
        "var d = (Dictionary<string, int>)(o); var b = new global::A.B(1); if (a) (b).c = 1;",
        cc=2,
    ),
    StatementCase(
        "Run(async() => await F()); var(a, b) = Get();",
        fanout=3,
        calls="Own.F Own.Get Own.Run",
    ),
    StatementCase(
        'handler!(1); var s = $$"""{"a": {{F(1)}} }""";',
        fanout=2,
        calls="Own.F Own.handler",
    ),
    StatementCase(
        "((Action)a)(); F(a)(b); if (G()) { H(); } int L() => 1;",
        cc=2,
        fanout=5,
        calls="Own.F Own.G Own.H",
    ),
    StatementCase(
        "var q = from x in F() where (x > 1) select G(x); where(1);",
        fanout=3,
        calls="Own.F Own.G Own.where",
    ),
]

_SCRIPT_CLASS_TEMPLATE = (
    "import Other, { Known as Alias } from 'x';\nclass Own { m() {\n%s\n} }"
)
TEMPLATES_AND_CASES = {
    "java": (
        "import static a.b.Known.ping;\nimport static a.Stranger.pong;\nclass Own { void m() {\n%s\n} }",
        JAVA_CASES,
    ),
    "jsx": (_SCRIPT_CLASS_TEMPLATE, JAVASCRIPT_CASES),
    "tsx": (_SCRIPT_CLASS_TEMPLATE, TYPESCRIPT_CASES),
    "go": ("package p\nfunc (r *Own) M() {\n%s\n}", GO_CASES),
    "rs": ("impl Own { fn m(&self) {\n%s\n} }", RUST_CASES),
    "cs": ("class Own { void M() {\n%s\n} }", CSHARP_CASES),
}
CASES = {
    f"{suffix}-{index}": (suffix, case)
    for suffix, (_, cases) in TEMPLATES_AND_CASES.items()
    for index, case in enumerate(cases)
}
# Match literals, comments and markup first so they stay intact, then the tokens of all six languages.
_TOKEN_PATTERN = re.compile(
    r"""(?s)(?:[$@]*|r#|b)["`].*["`]#?|b?'\\?.'|'a && b'|/\*.*\*/|(?://|#(?:end)?region)[^\n]*"""
    r"|/(?:\[|').*?/|<(?:Known on|A b).*>"
    r"|@if|(?<=\?)\.\d|[#']?\w+|\?\.(?!\d)|\?\?|\.\.[.=]?|::|[-=]>|<-|[-+=!<>:]=|&&|\|\||\+\+|\s+|."
)
SPACING_RATIOS = {"wide": 1.0, "uneven": 0.5, "tight": 0.0}


def randomize_spacing(body: str, space_probability: float) -> str:
    """Space tokens with the given probability, preserving line breaks and always separating tokens that would merge."""
    rng, text = random.Random(body), ""
    for token in filter(
        None, (token.strip(" ") for token in _TOKEN_PATTERN.findall(body))
    ):
        needs_space = re.fullmatch(
            r"""[\w"'][\w"'#@$]|[-+*/<>=&|!?:.]{2}""", text[-1:] + token[0]
        )
        text += " " * (bool(needs_space) or rng.random() < space_probability) + token
    return text


RESPACED_CASES = {
    f"{name}-{spacing}": (
        suffix,
        case._replace(body=randomize_spacing(case.body, ratio)),
    )
    for name, (suffix, case) in CASES.items()
    for spacing, ratio in SPACING_RATIOS.items()
}
# Queries for each file extension, and their expected schemas.
QUERIES = {
    "java": (queries.java_method_facts, queries.java_call_targets),
    "jsx": (queries.javascript_method_facts, queries.js_ts_call_targets),
    "tsx": (queries.typescript_method_facts, queries.js_ts_call_targets),
    "go": (queries.go_method_facts, queries.go_call_targets),
    "rs": (queries.rust_method_facts, queries.rust_call_targets),
    "cs": (queries.csharp_method_facts, queries.csharp_call_targets),
}
_METHOD_KEY_FIELDS = (
    "repo:string,commit_hash:string,class_name:string,method_name:string"
)
EXPECTED_SCHEMAS = (
    f"struct<{_METHOD_KEY_FIELDS},cc:int,loc:int,lloc:int,parameters:int,fanout:int,instance_vars:array<string>>",
    f"struct<{_METHOD_KEY_FIELDS},direct_calls:array<string>,class_refs:array<string>>",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    """Run each query on a single lake containing all cases and return its schema and rows keyed by case name."""
    snapshots = {
        name: {
            f"own.{suffix}": (TEMPLATES_AND_CASES[suffix][0] % case.body).encode(),
            "lib.java": "class Known {} class Other {}",
        }
        for name, (suffix, case) in (CASES | RESPACED_CASES).items()
    }
    lake_dir = write_lake(
        tmp_path_factory.mktemp("statements"), **build_tree_records(snapshots)
    )

    def run_query(query) -> tuple:
        result_df = query(spark, lake_dir)
        return query, (
            result_df.schema.simpleString(),
            {row.commit_hash: row for row in result_df.collect()},
        )

    unique_queries = {query for pair in QUERIES.values() for query in pair}
    return dict(
        run_concurrently(
            spark, *[partial(run_query, query) for query in unique_queries]
        )
    )


@pytest.mark.parametrize("suffix", QUERIES)
def test_queries_return_expected_schema_and_filter_by_language(results, suffix):
    for query, expected_schema in zip(QUERIES[suffix], EXPECTED_SCHEMAS):
        schema, rows_by_case = results[query]
        assert schema == expected_schema
        assert set(rows_by_case) == {
            name
            for name, (case_suffix, _) in (CASES | RESPACED_CASES).items()
            if query in QUERIES[case_suffix]
        }


def _strip_file_prefixes(names: list[str]) -> str:
    return " ".join(sorted(re.sub(r"^(?:own|lib)\.\w+\.", "", name) for name in names))


@pytest.mark.parametrize("name", CASES)
def test_statement_metrics_and_call_targets(results, name):
    suffix, expected = CASES[name]
    facts, targets = (results[query][1][name] for query in QUERIES[suffix])
    normalized_names = map(
        _strip_file_prefixes,
        (targets.direct_calls, facts.instance_vars, targets.class_refs),
    )
    assert (
        StatementCase(expected.body, facts.cc, facts.fanout, *normalized_names)
        == expected
    )


@pytest.mark.parametrize("name", RESPACED_CASES)
def test_token_spacing_does_not_affect_metrics(results, name):
    suffix, expected = RESPACED_CASES[name]
    facts = results[QUERIES[suffix][0]][1][name]
    assert (
        expected._replace(
            cc=facts.cc,
            fanout=facts.fanout,
            fields=_strip_file_prefixes(facts.instance_vars),
        )
        == expected
    )
