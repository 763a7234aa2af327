"""Extract trip file links from a table of fetched listing pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcart.families import Family
from cabcart.functions.markup import anchor_hrefs, attribute_text

FILE_SUFFIX = ".parquet"


def extract_file_links(html: Column | str, *tokens: str) -> Column:
    """Extract links that end in ``.parquet`` and contain all ``tokens``, in document order.

    Matching is case-sensitive. Links are not trimmed, resolved or deduplicated.
    """

    def matches(href: Column) -> Column:
        condition = href.endswith(FILE_SUFFIX)
        for token in tokens:
            condition &= href.contains(token)
        return condition

    return F.filter(F.transform(anchor_hrefs(html), attribute_text), matches)


def extract_linked_urls(pages: DataFrame) -> DataFrame:
    """Return the distinct anchor hrefs across all pages as ``source_url``."""
    links = F.explode(F.transform(anchor_hrefs("html"), attribute_text))
    return pages.select(links.alias("source_url")).distinct()


def find_linked_files(pages: DataFrame, family: Family, month: str) -> DataFrame:
    """Return the distinct ``source_url`` values of the files listed for a family and month."""
    links = F.explode(extract_file_links("html", family.name, month))
    return pages.select(links.alias("source_url")).distinct()
