"""Remove boilerplate lines: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import stored


def boilerplate_lines(docs: DataFrame, max_share: float = 0.1, min_pages: int = 5, host: str = "source",
                      text: str = "text") -> DataFrame:
    """(host, hashes of its boilerplate lines): lines found on more than
    ``max_share`` of the host's pages, and on at least ``min_pages`` of them.

    Copies of one text on a host count as one page, so a page that was stored many
    times does not make its own lines boilerplate.  A host has at most (lines per
    page / ``max_share``) such lines, whatever its number of pages.
    """
    pages = docs.where(F.col(text).isNotNull()).select(
        F.col(host).cast("string").alias("host"), F.xxhash64(text).alias("page"),
        F.array_distinct(F.transform(F.filter(F.split(text, "\n"), _has_text), _key)).alias("lines"))
    pages = stored(pages.dropDuplicates(["host", "page"]), "site-lines")
    total = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    seen = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    # Hosts are joined null-safely: pages without a host form one site.
    common = seen.join(total.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h"))).where(
        F.col("n") > max_share * F.col("pages"))
    return common.groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_boilerplate(docs: DataFrame, max_share: float = 0.1, min_pages: int = 5, host: str = "source",
                     text: str = "text") -> DataFrame:
    """``docs`` without their sites' boilerplate lines, plus ``n_dropped_lines``.

    Every row stays, also if none of its lines does (its text is then empty).
    Blank lines (white space only) are never dropped; NULL texts stay NULL with 0 dropped lines.
    """
    common = stored(boilerplate_lines(docs, max_share, min_pages, host, text), "boilerplate").select(
        F.col("host").alias("__host"), F.col("lines").alias("__common"))
    old = F.split(F.col(f"`{text}`"), "\n")
    kept = F.filter(old, lambda x: ~_has_text(x) | ~F.array_contains(F.col("__common"), _key(x)))
    joined = docs.join(common, F.col(f"`{host}`").cast("string").eqNullSafe(F.col("__host")), "left")
    out = joined.withColumn("__kept", F.when(F.col("__common").isNotNull(), kept))
    dropped = F.coalesce(F.size(old) - F.size("__kept"), F.lit(0)).cast("long")
    return out.withColumn("n_dropped_lines", F.when(F.col("__kept").isNull(), F.lit(0).cast("long")).otherwise(dropped)
                          ).withColumn(text, F.when(F.col("n_dropped_lines") > 0, F.array_join("__kept", "\n"))
                                       .otherwise(F.col(f"`{text}`"))).drop("__kept", "__common", "__host")


def _has_text(line: Column) -> Column:
    return F.length(_trimmed(line)) > 0


def _key(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def _trimmed(line: Column) -> Column:
    """Without white space around it, so that Windows line ends make no difference."""
    return F.trim(line, F.lit(" \t\r\f\v"))
