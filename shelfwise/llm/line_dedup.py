"""Removal of lines that a site repeats across its pages.

A line's frequency is relative to its site: the number of the site's distinct
texts that hold the line, divided by the number of its distinct texts.  Lines
above the boilerplate ratio (menus, notices, licence lines, shared passages) are
dropped from the pages of that site; the same line stays on sites where it is rare.

Copies of a page count once, so copying a document does not make its lines
boilerplate.  Near copies differ as texts and can.  So of the pages that would
lose half their text or more, one that holds the line keeps its whole text, for
every line.

Only line hashes and lengths are exchanged to count.  A page's own list of lines
to drop, never longer than the page, then goes back to its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import broadcast_if_small
from .frames import null_safe_key, whole_text

#: A line on more than this share of a site's pages is boilerplate ...
BOILERPLATE_RATIO = 0.02
#: ... if it is on at least so many of them; on fewer pages a share says little.
MIN_PAGES = 4
#: Share of a page's characters from which losing them means losing the document.
LOST_SHARE = 0.5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """The (site, line) hashes above the ratio.

    ``pages`` holds one row per distinct text, with site and lines, the hash and
    size of each distinct line.
    """
    totals = broadcast_if_small(pages.groupBy("site").agg(F.count(F.lit(1)).alias("site_pages")).checkpoint())
    held = (
        pages.select("site", F.explode("lines.line").alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    return held.join(totals, "site").filter(F.col("line_pages") > ratio * F.col("site_pages")).select("site", "line")


def lines_to_drop(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per page that loses lines, its page and drop, the hashes of those lines.

    Pages that would lose ``LOST_SHARE`` of their text are left whole where they
    are the first such page, by page key, for one of their lines.
    """
    size = F.aggregate("lines.size", F.lit(0).cast("long"), lambda total, n: total + n)
    losing = (
        pages.select("page", "site", size.alias("page_size"), F.explode("lines").alias("held"))
        .select("page", "site", "page_size", "held.*")
        .join(frequent, ["site", "line"])
        .groupBy("page", "site", "page_size")
        .agg(F.collect_list("line").alias("drop"), F.sum("size").alias("lost"))
        .checkpoint()
    )
    whole = (
        losing.filter(F.col("lost") >= LOST_SHARE * F.col("page_size"))
        .select("page", "site", F.explode("drop").alias("line"))
        .groupBy("site", "line")
        .agg(F.min("page").alias("page"))
        .select("page")
        .distinct()
    )
    return losing.join(whole, "page", "left_anti").select("page", "drop")


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text`` and ``lines_dropped`` added.

    Lines are compared without leading and trailing spaces; blank lines never
    count and always stay.  Rows whose site is null form one site.  Null and
    empty texts stay as they are.  Every row comes back, with all its columns.
    """
    lines = F.array_distinct(
        F.transform(
            F.filter(_lines(whole_text(text)), lambda x: F.trim(x) != ""),
            lambda x: F.struct(_line_hash(x).alias("line"), F.length(F.trim(x)).alias("size")),
        )
    )
    page = F.xxhash64(null_safe_key(site), whole_text(text))
    pages = docs.select(page.alias("page"), null_safe_key(site).alias("site"), lines.alias("lines")).distinct().checkpoint()
    to_drop = lines_to_drop(pages, boilerplate_lines(pages, ratio, min_pages))
    joined = docs.select(F.struct("*").alias("doc"), page.alias("page")).join(to_drop, "page", "left")
    before = _lines(F.col(f"doc.`{text}`"))
    after = F.filter(before, lambda x: ~F.array_contains("drop", _line_hash(x)) | (F.trim(x) == ""))
    found = F.col("drop").isNotNull()
    cleaned = F.when(found, F.array_join(after, "\n")).otherwise(F.col(f"doc.`{text}`"))
    dropped = F.when(found, F.size(before) - F.size(after)).otherwise(0)
    columns = [cleaned.alias(c) if c == text else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    return joined.select(*columns, dropped.cast("int").alias("lines_dropped"))
