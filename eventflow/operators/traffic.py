"""Page traffic: hits per URL in sliding windows and the top pages of each window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.windows import sliding_count, top_n

URL_WINDOW_SECONDS = 10
URL_SLIDE_SECONDS = 5
TOP_PAGES = 3


def url_views_sliding(hits: DataFrame, size_seconds: int = URL_WINDOW_SECONDS,
                      slide_seconds: int = URL_SLIDE_SECONDS) -> DataFrame:
    """Hits per exact URL text in sliding event-time windows: ``window_end, url, views``."""
    return sliding_count(hits.select("ts", "url"), "ts", size_seconds, slide_seconds, ["url"], "views")


def top_pages(views: DataFrame, n: int = TOP_PAGES) -> DataFrame:
    """The ``n`` most viewed URLs of each window; ties go to the smaller URL.

    Returns ``window_end, url, views, rnk``; a window with fewer URLs gives
    fewer rows.
    """
    return top_n(views, ["window_end"], [F.col("views").desc(), F.col("url").asc()], n)
