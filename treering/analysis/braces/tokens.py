"""Build a token table from masked code, with each token's neighbours, enclosing bracket and clause.

Whitespace has already been removed, so rules on these columns cannot depend on it. Only *anchor tokens* get a row:
brackets and the tokens the caller selects. All others appear only as neighbours. A missing neighbour is an empty string.

``token``, ``position``         the token and its index within its code fragment
``prev1`` to ``prev4``          the preceding tokens, nearest first
``next1`` to ``next3``          the following tokens
``closed_at``, ``last_inside``  for an opening bracket: the position of its closing bracket, and the token before that
``then1``, ``then2``            for an opening bracket: the tokens after its closing bracket
``earlier1``, ``earlier2``      after a closing bracket: the tokens before the matching opening bracket
``enclosing``                   the innermost enclosing bracket
``owner1``, ``owner2``          the tokens before the enclosing bracket
``heading``                     the anchor token before the enclosing bracket
``head``, ``tail``              the boundaries of the token's *clause*: the nearest delimiters within the enclosing
brackets, or the brackets themselves

No shuffle is needed as long as the input fragments are already partitioned by ``FRAGMENT_KEY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.analysis.braces.marks import TYPE_END, TYPE_START

FRAGMENT_KEY = ["language", "high", "low"]
OPENING = f"( [ {{ {TYPE_START}"
CLOSING = f") ] }} {TYPE_END}"

NEIGHBOUR_OFFSETS = {f"prev{offset}": -offset for offset in (1, 2, 3, 4)} | {
    f"next{offset}": offset for offset in (1, 2, 3)
}


def is_in(column: str, values: str) -> str:
    """Build a SQL predicate that checks whether a column equals one of the space-separated tokens."""
    return (
        f"{column} IN ({', '.join(map(repr, dict.fromkeys(values.split())))})"
        if values.strip()
        else "false"
    )


def with_piece(rows: DataFrame, *identity: Column | str) -> DataFrame:
    """Add a 128-bit fragment hash as ``high`` and ``low``. Tokens are sorted by fragment, and numeric keys sort fastest."""
    hashed = rows.withColumn("digest", F.sha2(F.concat_ws("\0", *identity), 256))
    return hashed.withColumns(
        {"high": F.xxhash64("digest"), "low": F.xxhash64(F.reverse("digest"))}
    ).drop("digest")


def fragment_window_sql(*extra_keys: str, running: bool = False) -> str:
    """Build a SQL window clause partitioned by fragment and any extra keys, ordered by token position."""
    frame = "ROWS UNBOUNDED PRECEDING" if running else ""
    return f"OVER (PARTITION BY {', '.join(['high', *extra_keys, 'low', 'language'])} ORDER BY position {frame})"


def build_token_table(
    fragments: DataFrame, anchor_predicate: str, delimiter_sql: str
) -> DataFrame:
    """Return one row per anchor token, given fragments with a ``payload`` and ``tokens`` whose first element is empty.

    The SQL arguments can reference a token and its neighbours. ``anchor_predicate`` filters rows, and ``delimiter_sql``
    returns a label for clause delimiters and null otherwise. Each fragment's payload is stored in its row at position 0.
    """
    is_opening = is_in("token", OPENING)
    is_closing = is_in("token", CLOSING)
    neighbours = {
        name: f"coalesce(get(tokens, position + {offset}), '')"
        for name, offset in NEIGHBOUR_OFFSETS.items()
    }
    anchors = (
        fragments.selectExpr("*", "posexplode_outer(tokens) AS (position, token)")
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in neighbours.items()])
        .filter(
            f"position = 0 OR {is_in('token', f'{OPENING} {CLOSING}')} OR {anchor_predicate}"
        )
        .selectExpr(
            *FRAGMENT_KEY,
            "position",
            "token",
            *neighbours,
            "if(position = 0, payload, null) AS payload",
        )
        .withColumn(
            "step",
            F.expr(
                f"CASE WHEN {is_opening} THEN 1 WHEN {is_closing} THEN -1 ELSE 0 END"
            ),
        )
        .transform(labelled, "divider", delimiter_sql, "true")
    )

    # Matching brackets both get the outer nesting level, so they are consecutive rows in that level's window.
    fragment_window = fragment_window_sql()
    level_window = fragment_window_sql("level")
    with_levels = anchors.selectExpr(
        "*",
        f"sum(step) {fragment_window_sql(running=True)} - greatest(step, 0) AS level",
        f"lag(if(step > 0, struct(token, prev1, prev2), null)) {fragment_window} AS opened",
        f"lag(divider) {fragment_window} AS divided",
        f"lag(token, 2) {fragment_window} AS heading",
        f"lead(if(step < 0, token, divider)) {fragment_window} AS dividing",
    )
    with_boundaries = with_levels.selectExpr(
        *anchors.columns,
        "level",
        "if(step >= 0 AND opened IS NOT NULL, struct(opened.*, heading), null) AS entered",
        "if(step >= 0, coalesce(opened.token, divided), null) AS starts",
        "CASE WHEN step < 0 THEN coalesce(divider, dividing) WHEN step = 0 THEN dividing END AS ends",
    )
    running_window = fragment_window_sql("level", running=True)
    context_exprs = {
        "last_inside": f"lead(prev1) {level_window}",
        "then1": f"lead(next1) {level_window}",
        "then2": f"lead(next2) {level_window}",
        "earlier1": f"lag(prev1, 2) {level_window}",
        "earlier2": f"lag(prev2, 2) {level_window}",
        "enclosing": f"last(entered.token, true) {running_window}",
        "owner1": f"last(entered.prev1, true) {running_window}",
        "owner2": f"last(entered.prev2, true) {running_window}",
        "heading": f"last(entered.heading, true) {running_window}",
        "head": f"last(starts, true) {running_window}",
        "tail": f"ends, lead(ends) IGNORE NULLS {level_window}",
    }
    return with_boundaries.selectExpr(
        *anchors.drop("step").columns,
        f"lead(position) {level_window} AS closed_at",
        *[f"coalesce({expr}, '') AS {name}" for name, expr in context_exprs.items()],
    )


def labelled(
    tokens: DataFrame,
    name: str,
    label: str,
    keep: str = "label IS NOT NULL OR position = 0",
) -> DataFrame:
    """Add the SQL expression ``label`` as a column. By default, keep only payload rows and rows with a non-null label.

    Wrapping it in ``filter`` bypasses codegen, where the rules of six languages would produce a method too large to compile.
    """
    return tokens.selectExpr(
        "*", f"explode(filter(array({label}), label -> {keep})) AS {name}"
    )
