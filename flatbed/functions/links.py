"""Extract ids from reading app links. Unmatched links return ``''`` and nulls stay null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that capture the id in article and video links.
ARTICLE_ID_PATTERN = "articles/([0-9]*)/"
VIDEO_ID_PATTERN = "previews/(.*)"


def article_id(link: Column) -> Column:
    """Extract the digit string between ``articles/`` and the next slash, keeping leading zeros."""
    return F.regexp_extract(link, ARTICLE_ID_PATTERN, 1)


def video_id(link: Column) -> Column:
    """Extract everything after the first ``previews/``, including the query string."""
    return F.regexp_extract(link, VIDEO_ID_PATTERN, 1)
