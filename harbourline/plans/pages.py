"""Web pages: the download link a job should fetch, and the fetch itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.tables import read_table

# href attribute values, single or double quoted, in document order.
HREF_PATTERN = r"""(?i)href\s*=\s*(["'])(.*?)\1"""


def page_links(html: Column) -> Column:
    return F.regexp_extract_all(html, F.lit(HREF_PATTERN), 2)


def extract_link(html: Column, needle: str, pick: str = "first", base: str | None = None) -> Column:
    """The first link containing ``needle`` ignoring case, or the last one matching case.

    ``pick='last'`` follows the second convention and prefixes ``base``.
    Not a full HTML parser: attribute values are found by pattern.
    """
    links = page_links(html)
    if pick == "first":
        hits = F.filter(links, lambda x: F.lower(x).contains(needle.lower()))
        return F.get(hits, 0)
    hits = F.filter(links, lambda x: x.contains(needle))
    last = F.get(hits, F.size(hits) - 1)
    return F.concat(F.lit(base or ""), last) if base else last


def page_download_links(pages: DataFrame, needle: str = "download") -> DataFrame:
    return pages.select("page_id", extract_link(F.col("html"), needle).alias("Link"))


def run_page_download_links(spark: SparkSession, folder: str) -> DataFrame:
    return page_download_links(read_table(spark, folder, "pages"))


PAGE_DOWNLOAD_LINKS_SQL = """
WITH l AS (
  SELECT page_id, list_filter(
           list_transform(regexp_extract_all(html, '(?i)href\\s*=\\s*("[^"]*"|''[^'']*'')', 1), lambda v: v[2:-2]),
           lambda v: contains(lower(v), 'download')) AS hits
  FROM pages)
SELECT page_id, hits[1] AS Link FROM l
"""
