"""Extract the main text of web pages by removing each site's template (Bar-Yossef and Rajagopalan, 2002).

Every element subtree of a page is hashed, Spark counts how many pages of the same host contain it, and recurring
subtrees are removed. Everything inside a recurring subtree recurs too, so only elements that directly contain text
need to be counted.

Frequency alone cannot detect boilerplate on a single-page host, one-off ads, or user comments. Any remaining blocks
that the page's own markup identifies as boilerplate are therefore removed as well.

HTML is never shuffled or materialized. It is parsed once for the hashes and once for the text, which is shuffled once.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from treering.functions.per_row import with_row_udf_column
from treering.llm.corpus import sanitize_utf8
from treering.llm.html_blocks import AROUND, ARTICLE, UNMARKED, parse_blocks
from treering.operators.bloom import BloomFilter
from treering.operators.joins import join_aggregated
from treering.schemas import INT, INTS, LONG, STRINGS, build_schema, records
from treering.workspace import materialize, materialize_and_count, scratch_scope

_HOST_PATTERN = r"\A\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^\s/?#:]*[^\s/?#:.])"
_SUBTREE_KEY = ["site", "subtree"]
_HASHES_SCHEMA = build_schema(
    ("story", LONG),
    ("subtrees", records(("subtree", LONG), ("zone", INT), ("blocks", INTS))),
)
_TEXTS_SCHEMA = build_schema(("texts", STRINGS), ("candidates", INTS))


class RecurrenceThreshold(NamedTuple):
    """The minimum number (``pages``) and fraction (``share``) of a host's pages that a recurring subtree appears on."""

    pages: int
    share: float = 0.0


@dataclass(frozen=True)
class TemplateSettings:
    """Recurrence thresholds for subtrees outside the article, on pages without article markup, and inside the article.

    Authors also repeat passages, so thresholds are stricter closer to the article. With ``markup_rules`` disabled,
    only recurring subtrees are removed.
    """

    around: RecurrenceThreshold = RecurrenceThreshold(3)
    unmarked: RecurrenceThreshold = RecurrenceThreshold(3, 0.5)
    article: RecurrenceThreshold = RecurrenceThreshold(8, 0.8)
    markup_rules: bool = True

    @property
    def by_zone(self) -> dict[int, RecurrenceThreshold]:
        """The recurrence threshold for each page zone."""
        return {AROUND: self.around, UNMARKED: self.unmarked, ARTICLE: self.article}


def host(url: Column | str = "url") -> Column:
    """Extract a URL's lowercase host without user info, port or trailing dot; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the full ``html``, as blocks separated by blank lines.

    ``template_blocks`` counts blocks removed as template, and ``furniture_blocks`` other boilerplate removed by markup
    rules. Null or empty HTML yields empty text. A page without a host belongs to no site and has no template. Pages
    with the same content, including duplicate rows, count once so that a copied article is not treated as template.
    Thresholds are inclusive. Ids may be null or duplicated, and every row gets its own result. Other columns are
    ignored, and empty input returns no rows.
    """
    pages_df = pages.select("page_id", "url", sanitize_utf8("html").alias("html"))
    pages_df = pages_df.withColumn(
        "page", F.struct("page_id", F.xxhash64("url", "html").alias("digest"))
    )
    parsed_df = with_row_udf_column(
        pages_df,
        "read",
        partial(_extract_candidate_texts, settings.markup_rules),
        _TEXTS_SCHEMA,
        "html",
    )
    return (
        parsed_df.select("page", "url", "read.*")
        .join(_find_template_blocks(pages_df, settings).hint("merge"), "page", "left")
        .withColumn("template", F.coalesce("template", F.array()))
        .withColumn("kept", F.array_except("candidates", "template"))
        .selectExpr(
            "page.page_id",
            "url",
            r"concat_ws('\n\n', transform(kept, number -> texts[number])) AS text",
            "size(template) AS template_blocks",
            "size(texts) - size(template) - size(kept) AS furniture_blocks",
        )
    )


def _find_template_blocks(pages_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the ``template`` block indices of each ``page``, omitting pages that have none."""
    with scratch_scope() as retained:
        hashed_df = with_row_udf_column(
            pages_df.filter(host().isNotNull()),
            "hashed",
            _hash_page,
            _HASHES_SCHEMA,
            "html",
        )
        hashed_df = materialize(
            hashed_df.select("page", F.xxhash64(host()).alias("site"), "hashed.*")
        )
        recurring_df, recurring_count = materialize_and_count(
            _find_recurring_subtrees(hashed_df, settings)
        )
        candidates_df = BloomFilter(
            recurring_df, _SUBTREE_KEY, recurring_count
        ).candidates(hashed_df.select("page", "site", F.inline("subtrees")))
        template_df = candidates_df.join(recurring_df, _SUBTREE_KEY).filter(
            "array_contains(zones, zone)"
        )
        retained.append(
            materialize(
                template_df.groupBy("page").agg(
                    F.flatten(F.collect_set("blocks")).alias("template")
                )
            )
        )
    return retained[0]


def _find_recurring_subtrees(
    hashed_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return each recurring ``subtree`` per ``site``, with the ``zones`` whose threshold it meets."""
    # Deduplicate by content hash so that copies of a page count once per site.
    deduplicated_df = materialize(
        hashed_df.groupBy("site", "story").agg(
            F.min(F.array_distinct("subtrees.subtree")).alias("subtrees")
        )
    )
    counts_df = (
        deduplicated_df.select("site", F.explode("subtrees").alias("subtree"))
        .groupBy(*_SUBTREE_KEY)
        .count()
    )
    repeated_df = counts_df.filter(
        F.col("count") >= min(settings.by_zone.values()).pages
    )
    zones = [
        F.when(
            (F.col("count") >= threshold.pages)
            & (F.col("count") / F.col("stories") >= threshold.share),
            zone,
        )
        for zone, threshold in settings.by_zone.items()
    ]
    with_totals_df = join_aggregated(
        repeated_df,
        deduplicated_df.groupBy("site").agg(F.count("*").alias("stories")),
        ["site"],
    )
    return with_totals_df.select(
        *_SUBTREE_KEY, F.array_compact(F.array(*zones)).alias("zones")
    ).filter("size(zones) > 0")


def _hash_page(html: str) -> tuple[int, list[tuple[int, int, list[int]]]]:
    """Return the hash of a page's non-boilerplate text, and each subtree's hash, zone and direct block indices."""
    blocks = parse_blocks(html)
    blocks_by_subtree = defaultdict(list)
    for index, block in enumerate(blocks):
        blocks_by_subtree[block.element.digest, block.zone].append(index)
    content_hash = xxh3_64_hexdigest(
        "\n".join(block.text for block in blocks if not block.furniture).encode()
    )
    return _digest_to_signed_long(content_hash), [
        (_digest_to_signed_long(digest), zone, indices)
        for (digest, zone), indices in blocks_by_subtree.items()
    ]


def _digest_to_signed_long(digest: str) -> int:
    return int(digest, 16) - 2**63


def _extract_candidate_texts(
    markup_rules: bool, html: str
) -> tuple[list[str | None], list[int]]:
    """Return each block's text (null if removed by markup rules) and the indices of the remaining blocks."""
    texts = [
        None if markup_rules and block.furniture else block.text
        for block in parse_blocks(html)
    ]
    return texts, [index for index, text in enumerate(texts) if text]
