"""Boilerplate lines of a site, found by how many of its pages carry them.

For every host, the number of pages with a line is divided by the host's
number of pages. Lines above a high ratio are menus and footers of the whole
site. Links, advertisements and footers that take turns are each on a small
share of the pages, but on many more than a line of an article: lines above a
low ratio go too if they are on enough pages. Everything is DataFrame expressions.

Copies of an article carry its lines to several pages too. So the lines that
repeat are judged by how many different contents they stand beside, out of all
contents of the host: a page's content is known by a line that it shares with
its copies alone, one of the rarer quarter of its lines. An article on half of a
site's pages is one content and stays.

A page sends only the hashes of its distinct lines to be counted, and counts
are summed before they are shuffled, so a host with a third of all pages is no
burden to one task. A host's boilerplate is short by construction: its lines'
ratios sum to the mean number of lines a page, so no more than that mean
divided by ``turn_ratio`` can exceed it.

Defined cases: null text or markup gives no lines and an empty text; a line
that occurs twice in a page counts once; blank lines are no lines; pages whose
url names no host are returned whole, for there is no site to compare with; a
line must stand beside ``min_pages`` contents, or ``turn_pages`` below the high
ratio, so small sites keep their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.store import saved
from claimlens.sources.tables import read_table

RATIO = 0.3
MIN_PAGES = 3
# For lines that take turns with others.
TURN_RATIO = 0.01
TURN_PAGES = 5

HIDDEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<!doctype[^>]*>"
BLOCK = (
    r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]"
    r"|head|header|hr|html|li|main|nav|ol|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul)\b[^>]*>"
)
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&middot;": "·", "&copy;": "©", "&amp;": "&"}


def page_text(html: Column) -> Column:
    """Visible text of a page, one line for each block element."""
    flat = F.regexp_replace(F.regexp_replace(html, HIDDEN, " "), r"\s{2,}|[\n\r\t]", " ")
    text = F.regexp_replace(F.regexp_replace(flat, BLOCK, "\n"), r"<[^>]*>", "")
    for entity, char in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def host_of(url: Column) -> Column:
    """Lower-case host of a url, without user and port; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.when(host != "", host)


def lines_of(text: Column) -> Column:
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\n\r]+"), lambda line: F.trim(line))
    return F.filter(lines, lambda x: x != "")


def content() -> Column:
    """A line's hash that stands for the content of a page with the ``hashes`` of its lines.

    ``found`` has those that repeat on the site, with their numbers of pages; the
    others count as rare. Of the lines as frequent as the one at the end of the
    rarer quarter, the one with the smallest hash is taken.
    """
    rare = F.array_except("hashes", F.col("found.line"))
    place = F.floor((F.size("hashes") - 1) / 4).cast("int") - F.size(rare)
    number = F.get(F.array_sort("found.n"), place)
    alike = F.filter("found", lambda x: x["n"] == number)
    return F.when(place < 0, F.array_min(rare)).otherwise(F.array_min(F.transform(alike, lambda x: x["line"])))


def drop_site_boilerplate(
    pages: DataFrame,
    id_col: str = "page_id",
    site_col: str = "host",
    text_col: str = "text",
    ratio: float = RATIO,
    min_pages: int = MIN_PAGES,
    turn_ratio: float = TURN_RATIO,
    turn_pages: int = TURN_PAGES,
) -> DataFrame:
    """One row per page: id, site, ``n_lines``, ``n_dropped`` and the ``text`` that is left."""
    lined = pages.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("site"), lines_of(F.col(text_col)).alias("lines")
    )
    lined = saved(lined, "page-lines")
    hashed = lined.where("site is not null").select(
        "site", F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x))).alias("hashes")
    )

    def frequent(counts: DataFrame, totals: DataFrame) -> DataFrame:
        whole_site = (F.col("n") >= min_pages) & (F.col("n") > ratio * F.col("total"))
        in_turn = (F.col("n") >= turn_pages) & (F.col("n") > turn_ratio * F.col("total"))
        return counts.where(F.col("n") >= min(min_pages, turn_pages)).join(totals, "site").where(whole_site | in_turn)

    counts = hashed.select("site", F.explode("hashes").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    repeated = frequent(counts, hashed.groupBy("site").agg(F.count("*").alias("total")))
    repeated = repeated.groupBy("site").agg(F.collect_list(F.struct("line", "n")).alias("repeated"))
    found = hashed.join(saved(repeated, "repeated-lines"), "site")
    found = found.withColumn("found", F.filter("repeated", lambda x: F.array_contains("hashes", x["line"])))
    contents = found.select("site", content().alias("content"), F.col("found.line").alias("lines"))
    contents = saved(contents, "page-contents")

    beside = contents.select("site", "content", F.explode("lines").alias("line")).distinct()
    counts = beside.groupBy("site", "line").agg(F.count("*").alias("n"))
    totals = contents.select("site", "content").distinct().groupBy("site").agg(F.count("*").alias("total"))
    common = frequent(counts, totals).groupBy("site").agg(F.collect_list("line").alias("common"))
    common = saved(common, "site-boilerplate")
    none = F.array().cast("array<bigint>")
    judged = lined.join(common, "site", "left").withColumn("common", F.coalesce("common", none))
    left = F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x)))
    return judged.withColumn("left", left).select(
        F.col("id").alias(id_col),
        F.col("site").alias(site_col),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"),
        F.array_join("left", "\n").alias("text"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats."""
    pages = read_table(spark, data_dir, "pages")
    return drop_site_boilerplate(pages.select("page_id", host_of(F.col("url")).alias("host"), page_text(F.col("html")).alias("text")))
