"""Sources and sinks: the crawl store tables, current pages, CSV text files."""

from schedkit.sources.tables import (
    INDEX_URL, read_crawl_pages, read_editions, read_extra_codes, read_table,
)
from schedkit.sources.pages import current_pages, good_fetch, pages_scan
from schedkit.sources.csv_text import read_csv_text, write_csv_text

__all__ = [
    "INDEX_URL", "read_crawl_pages", "read_editions", "read_extra_codes", "read_table",
    "current_pages", "good_fetch", "pages_scan", "read_csv_text", "write_csv_text",
]
