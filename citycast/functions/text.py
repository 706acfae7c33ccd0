"""Text functions applied to scraped cells and country names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citycast.schemas import CITY_PAGE_PREFIX

# Leading or trailing characters with the Unicode White_Space property; (?U) makes
# Java's \s mean exactly that class, so no-break space and U+2000..U+200A count too.
_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+\z"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(c, _OUTER_WHITE_SPACE, "")


def slugify(c: Column) -> Column:
    """Lower-case a country name and turn each space into '-', keeping all other characters."""
    return F.translate(F.lower(c), " ", "-")


def city_page_path(slug: Column) -> Column:
    """Path of a country's city listing page: '/cities/' followed by the slug, unescaped."""
    return F.concat(F.lit(CITY_PAGE_PREFIX), slug)
