"""Each job gives one row per key, also over tables with repeated rows and keys."""

import pytest
from pyspark.sql import functions as F

from schedkit import jobs

KEYS = {
    "current_pages": ["url"],
    "pages_scan": ["fetch_id"],
    "links_extract": ["fetch_id", "link_ord"],
    "links_in_container": ["fetch_id", "link_ord"],
    "links_filter": ["fetch_id", "link_ord"],
    "links_distinct": ["url", "href", "text"],
    "link_type": ["fetch_id", "link_ord"],
    "spread_links": ["url", "href"],
    "spread_duplicates": ["url", "href", "type"],
    "url_resolve": ["fetch_id", "link_ord"],
    "hub_edition_listing": ["fetch_id", "href"],
    "link_follow": ["from_url", "target_url"],
    "missing_link_targets": ["from_url", "target_url"],
    "edition_base_pages": ["edition_id"],
    "site_reachability": ["edition_id", "url"],
    "sections_roman": ["edition_id", "section_href"],
    "chapters_roman": ["edition_id", "chapter_href"],
    "chapter_order": ["edition_id", "chapter_href"],
    "html_table_cells": ["fetch_id", "table_ord", "row_ord", "cell_ord"],
    "html_table_grid": ["fetch_id", "table_ord", "row_ord"],
    "html_table_check": ["fetch_id", "table_ord"],
    "html_header": ["fetch_id", "table_ord"],
    "positional_names": ["fetch_id", "table_ord", "row_ord"],
    "infer_types": ["fetch_id", "table_ord", "col_ord"],
    "lines_roman": ["edition_id", "chapter_href", "table_ord", "row_ord"],
    "dim_join": ["edition_id", "chapter_href", "table_ord", "row_ord"],
    "hierarchy_names": ["edition_id", "chapter_href", "table_ord", "row_ord"],
    "hierarchy_names_reset": ["edition_id", "chapter_href", "table_ord", "row_ord"],
    "leaf_codes": ["edition_id", "chapter_href", "table_ord", "row_ord"],
    "code_concordance": ["edition_id", "reference_number"],
    "nearest_codes": ["lookup_id", "edition_id"],
    "chapter_redline": ["edition_id", "chapter_number"],
    "roman_numeral": ["text"],
    "extra_codes_load": ["source_file", "line_no"],
    "extra_codes_conflicts": ["source_file", "reference_number", "statistical_code"],
    "crawl_status_daily": ["day"],
    "late_arrivals": ["fetch_id"],
    "page_revisions": ["fetch_id"],
    "approx_page_size_quantiles": ["edition_id", "kind"],
    "approx_distinct_urls_monthly": ["month"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_one_row_per_key(spark, data_root, name, folder):
    df = getattr(jobs, name)(spark, f"{data_root}/{folder}")
    key = KEYS[name]
    # Grouping treats NULL keys as equal, so repeated NULL keys are caught too.
    assert df.groupBy(*key).count().where(F.col("count") > 1).count() == 0
