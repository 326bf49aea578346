"""Removal of lines that recur across the pages of a site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cartflow.llm.text import single_spaced, text_or_empty
from cartflow.session import fresh_dir

#: HTML elements that start a new line of text.
BLOCKS = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without a leading ``www.``; null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def html_lines(html: Column) -> Column:
    """Readable text of a page, one line for each block element."""
    text = F.regexp_replace(text_or_empty(html), r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|[\r\n]+", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCKS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[/a-zA-Z!][^>]*>", "")
    for name, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                       ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(char))
    return F.btrim(F.regexp_replace(text, r"[ \t]*\n\s*", "\n"), F.lit(" \t\n"))


def drop_site_lines(pages: DataFrame, host: str = "host", text: str = "text",
                    max_share: float = 0.2, min_pages: int = 3) -> DataFrame:
    """Pages without the lines that more than ``max_share`` of their host's pages hold.

    Returns a row per page: struct ``page`` (its columns), ``text`` (the lines
    that stay, in order), ``n_lines`` and ``n_dropped``.  Lines are compared
    with white space collapsed, and by 64-bit hash within a host.  A line that
    fewer than ``min_pages`` pages hold always stays, so small sites lose
    nothing; blank lines stay too.  A line counts once a page.  Pages without
    a host are one site; null text has no lines.

    Counts are combined before they are shuffled, so a frequent line or host
    is no burden.  A host has at most (lines a page) / ``max_share`` such
    lines, which makes its list short however many pages it has.
    """
    spark, work = pages.sparkSession, fresh_dir(pages.sparkSession, "site-lines")
    lines = F.split(text_or_empty(F.col("page")[text]), "\n")

    def mark(line: Column) -> Column:
        plain = F.trim(single_spaced(line))
        return F.when(plain != "", F.xxhash64(plain))

    # Lines and their marks are stored, as both counting and removal need them.
    pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page")).select(
        F.col("page").dropFields(text).alias("page") if len(pages.columns) > 1 else F.struct().alias("page"),
        F.col("page")[host].alias("host"), lines.alias("lines")).withColumn(
        "marks", F.transform("lines", mark)).write.parquet(f"{work}/lines")
    split = spark.read.parquet(f"{work}/lines")
    # The null mark stands once in every page and so counts the pages.
    once = F.array_append(F.array_compact(F.array_distinct("marks")), F.lit(None).cast("long"))
    split.select("host", F.explode(once).alias("mark")).groupBy("host", "mark").agg(
        F.count("*").alias("pages")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    totals = counts.where("mark is null").select("host", F.col("pages").alias("total"))
    counts.where((F.col("mark").isNotNull()) & (F.col("pages") >= min_pages)).alias("c").join(
        totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host"))
    ).where(F.col("pages") > max_share * F.col("total")).groupBy("c.host").agg(
        F.collect_list("mark").alias("common")).write.parquet(f"{work}/common")
    common = spark.read.parquet(f"{work}/common")
    stays = F.filter("lines", lambda line, place: ~F.coalesce(
        F.array_contains("common", F.get("marks", place)), F.lit(False)))
    return split.alias("s").join(
        common.alias("c"), F.col("s.host").eqNullSafe(F.col("c.host")), "left"
    ).select("page", "lines", stays.alias("stays")).select(
        "page", F.array_join("stays", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("stays")).cast("long").alias("n_dropped"))
