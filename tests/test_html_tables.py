"""HTML tables: tokenising, span layout, shape check, header.

The span examples give each cell as (text, colspan, rowspan) and the grid
expected from it.
"""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from schedkit.operators import grid_expand, html_parse
from schedkit.operators import tables as tb


def c(text, colspan=1, rowspan=1):
    return (text, colspan, rowspan)


# name -> (rows, grid, needs_fill)
SPAN_CASES = {
    "plain": ([[c("code"), c("goods"), c("unit"), c("rate")], [c("0101", 2), c("No"), c("5%")],
               [c("0102"), c("horses"), c("free", 2)]],
              [["code", "goods", "unit", "rate"], ["0101", "0101", "No", "5%"],
               ["0102", "horses", "free", "free"]], False),
    "ragged": ([[c("code"), c("goods"), c("unit")], [c("note", 2)], [c("0103")]],
               [["code", "goods", "unit"], ["note", "note", None], ["0103", None, None]], True),
    "rowspan2": ([[c("a", 1, 2), c("b")], [c("c")]], [["a", "b"], ["a", "c"]], False),
    "overflow": ([[c("a"), c("b")], [c("c", 1, 5), c("d")]], [["a", "b"], ["c", "d"]], False),
    "both": ([[c("a", 2, 2), c("b")], [c("c")], [c("d"), c("e"), c("f")]],
             [["a", "a", "b"], ["a", "a", "c"], ["d", "e", "f"]], True),
    "right of a colspan": ([[c("a", 2), c("b", 1, 2)], [c("c"), c("d")]],
                           [["a", "a", "b"], ["c", "d", "b"]], True),
    "nested": ([[c("a", 1, 3), c("b"), c("z")], [c("c", 1, 2), c("y")], [c("x")]],
               [["a", "b", "z"], ["a", "c", "y"], ["a", "c", "x"]], False),
    "wide": ([[c("a", 1500), c("b")], [c("d")]],
             [["a"] * 1500 + ["b"], ["d"] + [None] * 1500], True),
}


@pytest.mark.parametrize("name", sorted(SPAN_CASES))
def test_occupancy_grid(name):
    rows, grid, _ = SPAN_CASES[name]
    assert grid_expand.occupancy_grid(rows) == grid


def _cell_html(text, colspan, rowspan, tag="td"):
    attrs = (f' colspan="{colspan}"' if colspan != 1 else "") + (
        f' rowspan="{rowspan}"' if rowspan != 1 else "")
    return f"<{tag}{attrs}>{text}</{tag}>"


def _table_html(rows):
    return "<table>" + "".join(
        "<tr>" + "".join(_cell_html(*cell) for cell in row) + "</tr>" for row in rows) + "</table>"


@pytest.fixture(scope="module")
def span_pages(spark):
    names = sorted(SPAN_CASES)
    html = "<html><body>" + "".join(_table_html(SPAN_CASES[n][0]) for n in names) + "</body></html>"
    pages = spark.createDataFrame([(1, html)], "fetch_id long, html string")
    return names, tb.parse_tables(pages)


def test_span_layout_in_spark(spark, span_pages):
    names, tables = span_pages
    grids = {r["table_ord"]: r["grid"] for r in tb.table_grid(tables).collect()}
    for i, name in enumerate(names, start=1):
        _, grid, _ = SPAN_CASES[name]
        assert [list(r) for r in grids[i]] == grid, name


def test_tasks_hand_on_pages_and_grids_in_small_batches():
    table = _table_html([[c("x" * 1000), c("<a href='u'>y</a>", 20)]] * 40)
    pages = pa.RecordBatch.from_pydict({"fetch_id": list(range(200)), "html": [None, *[table] * 198, ""]})
    links = list(html_parse.links_from_batches([pages]))
    assert len(links) > 5 and sum(b.num_rows for b in links) == 198 * 40
    parsed = list(html_parse.tables_from_batches([pages]))
    assert len(parsed) > 5 and [i for b in parsed for i in b["fetch_id"].to_pylist()] == list(range(1, 199))
    tables = pa.Table.from_batches(parsed).combine_chunks().to_batches()
    grids = list(grid_expand.occupancy_batches(tables))
    assert len(tables) == 1 and len(grids) > 5
    assert [i for b in grids for i in b["fetch_id"].to_pylist()] == list(range(1, 199))
    assert all(g == [["x" * 1000] + ["y"] * 20] * 40 for b in grids for g in b["grid"].to_pylist())


def test_colspan_path_equals_layout_step_without_rowspans(spark, span_pages):
    _, tables = span_pages
    plain = tables.where(~tb.has_rowspan())
    by_expr = {r["table_ord"]: r["grid"] for r in tb.colspan_grid(plain).collect()}
    by_step = {r["table_ord"]: r["grid"] for r in tb.span_grid(plain).collect()}
    assert by_expr and by_expr == by_step


def test_shape_check(spark, span_pages):
    names, tables = span_pages
    checks = {r["table_ord"]: r for r in tb.table_check(tables).collect()}
    for i, name in enumerate(names, start=1):
        assert checks[i]["needs_fill"] == SPAN_CASES[name][2], name
    ragged = checks[names.index("ragged") + 1]
    assert (ragged["n_rows"], ragged["n_widths"], ragged["max_width"]) == (3, 3, 3)
    assert (ragged["rowspan_total"], ragged["colspan_total"]) == (5, 6)
    kept, quarantined = tb.split_by_check(tables, fill=False)
    flagged = {i for i, n in enumerate(names, start=1) if SPAN_CASES[n][2]}
    assert {r["table_ord"] for r in quarantined.collect()} == flagged
    assert {r["table_ord"] for r in kept.collect()} == set(range(1, len(names) + 1)) - flagged


# Made-up markup with the faults real pages have: a header row of <th>, an
# entity, a missing </td>, an empty row, a nested table, a table in a script.
ODD_PAGE = """
<html><head><script>var t = "<table><tr><td>not a table</td></tr></table>";</script></head>
<body><h2>Part one</h2>
<table class="t">
 <thead><tr><th>Reference Number</th><th>Unit</th><th>Goods</th><th>Goods</th></tr></thead>
 <tbody>
  <tr><td>0101</td><td rowspan="3">kg</td><td>LIVE HORSES &amp; ASSES:</td><td>x</td></tr>
  <tr><td>0101.2<td>- Horses<br>pure-bred</td><td>y</td></tr>
  <tr></tr>
  <tr><td colspan="2">note <table><tr><td>inner</td></tr></table></td><td>z</td></tr>
 </tbody>
</table>
<table><tr><td>01&nbsp;02</td><td colspan="x">a</td><td rowspan="0">b</td></tr></table>
</body></html>
"""


@pytest.fixture(scope="module")
def odd_tables(spark):
    pages = spark.createDataFrame([(7, ODD_PAGE), (8, None), (9, "<p>no tables</p>")],
                                  "fetch_id long, html string")
    return tb.parse_tables(pages)


def test_outermost_tables_only(odd_tables):
    rows = odd_tables.orderBy("table_ord").collect()
    assert [(r["fetch_id"], r["table_ord"]) for r in rows] == [(7, 1), (7, 2)]
    assert len(rows[0]["rows"]) == 5


def test_cells_rows_and_odd_markup(odd_tables):
    cells = tb.table_cells(odd_tables).where("table_ord = 1").orderBy("row_ord", "cell_ord")
    got = [(r["row_ord"], r["cell_ord"], r["tag"], r["text"], r["colspan"], r["rowspan"])
           for r in cells.collect()]
    assert got[:4] == [(1, i, "th", t, 1, 1) for i, t in
                       enumerate(["Reference Number", "Unit", "Goods", "Goods"], start=1)]
    assert got[4:8] == [(2, 1, "td", "0101", 1, 1), (2, 2, "td", "kg", 1, 3),
                        (2, 3, "td", "LIVE HORSES & ASSES:", 1, 1), (2, 4, "td", "x", 1, 1)]
    assert got[8:11] == [(3, 1, "td", "0101.2", 1, 1), (3, 2, "td", "- Horsespure-bred", 1, 1),
                         (3, 3, "td", "y", 1, 1)]
    assert got[11] == (4, None, None, None, None, None)
    assert got[12:] == [(5, 1, "td", "note inner", 2, 1), (5, 2, "td", "z", 1, 1)]


def test_bad_span_attributes_count_as_one(odd_tables):
    row = tb.table_cells(odd_tables).where("table_ord = 2").orderBy("cell_ord").collect()
    assert [(r["text"], r["colspan"], r["rowspan"]) for r in row] == [
        ("01 02", 1, 1), ("a", 1, 1), ("b", 1, 1)]


def test_spans_too_large_for_an_integer_and_closed_start_tags():
    cells = html_parse.parse_tables(
        '<table><tr><td colspan="9999999999">a</td><td/>text<td rowspan="0012">b</td></tr></table>')[0][0]
    assert [c[1:] for c in cells] == [["a", 1, 1], ["text", 1, 1], ["b", 1, 12]]
    assert html_parse.parse_links('<a href="/x"/>text</a>') == [["/x", "text", False]]


def test_grid_header_and_names(odd_tables):
    grids = tb.table_grid(odd_tables)
    rows = tb.grid_rows(grids).where("table_ord = 1").orderBy("row_ord").collect()
    assert [list(r["cells"]) for r in rows] == [
        ["Reference Number", "Unit", "Goods", "Goods"],
        ["0101", "kg", "LIVE HORSES & ASSES:", "x"],
        ["0101.2", "kg", "- Horsespure-bred", "y"],
        [None, "kg", None, None],
        ["note inner", "note inner", "z", None],
    ]
    assert [r["is_header"] for r in rows] == [True, False, False, True, False]
    header = {r["table_ord"]: r for r in tb.table_header(grids).collect()}
    assert list(header[1]["names"]) == ["Reference Number", "Unit", "Goods", "Goods"]
    assert header[1]["has_header"] and header[1]["duplicate_names"]
    assert list(header[2]["names"]) == ["X1", "X2", "X3"]
    assert not header[2]["has_header"] and not header[2]["duplicate_names"]


def test_positional_names_and_wide_report(odd_tables):
    grids = tb.table_grid(odd_tables)
    named, wide = tb.name_by_position(grids, ["code", "unit", "goods"], max_width=3)
    assert {r["table_ord"] for r in wide.collect()} == {1}
    rows = named.collect()
    assert [(r["table_ord"], r["row_ord"], r["code"], r["unit"], r["goods"]) for r in rows] == [
        (2, 1, "01 02", "a", "b")]
    named, wide = tb.name_by_position(grids, ["code", "unit", "goods", "g2", "x_1"])
    assert wide.count() == 0
    data = named.where("table_ord = 1").orderBy("row_ord").collect()
    assert [r["row_ord"] for r in data] == [2, 3, 4, 5]
    assert all(r["x_1"] is None for r in data)


def test_infer_types(spark):
    html = ("<table><tr><th>a</th><th>b</th><th>c</th><th>d</th><th>e</th></tr>"
            "<tr><td>04</td><td>1.5</td><td>x</td><td></td><td>2147483648</td></tr>"
            "<tr><td>-7</td><td>2</td><td>3</td><td></td><td>1</td></tr></table>")
    pages = spark.createDataFrame([(1, html)], "fetch_id long, html string")
    got = tb.infer_types(tb.table_grid(tb.parse_tables(pages))).orderBy("col_ord").collect()
    assert [r["inferred"] for r in got] == ["int", "double", "string", "string", "double"]


# Made-up page with the link shapes of the crawl: nested markup, entities,
# links inside and outside a dl-horizontal list, a script and a link without href.
LINK_PAGE = """
<nav><a href="https://www.tariff.example.gov/">Home</a></nav>
<script>document.write('<a href="/fake">x</a>');</script>
<dl class="dl-horizontal wide"><dt><a href="/ed1/schedule/chapter-1"> Chapter 1 </a></dt>
<dd><a href="/ed1/schedule/chapter-1"><b>Live</b> animals &amp; fish</a></dd>
<dd><a href="/ed1/schedule/chapter-2 ">Chapter 2<br></dd></dl>
<a name="anchor">no href</a><a href="?q=1&amp;r=2">Query</a>
<dl class="other"><a href="/ed1/schedule/chapter-3">Chapter 3</a></dl>
"""


def test_parse_links():
    links = html_parse.parse_links(LINK_PAGE)
    assert links == [
        ["https://www.tariff.example.gov/", "Home", False],
        ["/ed1/schedule/chapter-1", " Chapter 1 ", True],
        ["/ed1/schedule/chapter-1", "Live animals & fish", True],
        ["/ed1/schedule/chapter-2 ", "Chapter 2\n", True],
        ["?q=1&r=2", "Query", False],
        ["/ed1/schedule/chapter-3", "Chapter 3", False],
    ]


def test_extract_links_in_spark(spark):
    from schedkit.operators import links as lk
    pages = spark.createDataFrame(
        [(1, "https://www.tariff.example.gov/ed1/schedule/section-i", LINK_PAGE), (2, "u", None)],
        "fetch_id long, url string, html string")
    rows = lk.extract_links(pages).orderBy("link_ord").collect()
    assert [r["link_ord"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r["in_container"] for r in rows] == [False, True, True, True, False, False]
    resolved = (lk.extract_links(pages)
                .select("link_ord", lk.resolve_href("href", "url").alias("t"))
                .orderBy("link_ord").collect())
    assert [r["t"] for r in resolved] == [
        "https://www.tariff.example.gov/",
        "https://www.tariff.example.gov/ed1/schedule/chapter-1",
        "https://www.tariff.example.gov/ed1/schedule/chapter-1",
        "https://www.tariff.example.gov/ed1/schedule/chapter-2",
        None,
        "https://www.tariff.example.gov/ed1/schedule/chapter-3",
    ]


def test_table_options(spark):
    html = ("<table><tr><td> a </td><td>1,5</td></tr><tr><td>b</td><td>2</td></tr></table>"
            "<table><tr><th>x</th><th>y</th></tr><tr><td>1</td></tr></table>")
    pages = spark.createDataFrame([(1, html)], "fetch_id long, html string")
    untrimmed = tb.table_cells(tb.parse_tables(pages, trim=False)).where(
        "table_ord = 1 AND row_ord = 1 AND cell_ord = 1").first()
    assert untrimmed["text"] == " a "

    grids = tb.table_grid(tb.parse_tables(pages))
    auto = {r["table_ord"]: list(r["names"]) for r in tb.table_header(grids).collect()}
    assert auto == {1: ["X1", "X2"], 2: ["x", "y"]}
    forced = {r["table_ord"]: list(r["names"])
              for r in tb.table_header(grids, header=True).collect()}
    assert forced == {1: ["a", "1,5"], 2: ["x", "y"]}
    none = {r["table_ord"]: list(r["names"])
            for r in tb.table_header(grids, header=False).collect()}
    assert none == {1: ["X1", "X2"], 2: ["X1", "X2"]}

    comma = {(r["table_ord"], r["col_ord"]): r["inferred"]
             for r in tb.infer_types(grids, dec=",").collect()}
    point = {(r["table_ord"], r["col_ord"]): r["inferred"]
             for r in tb.infer_types(grids).collect()}
    assert comma[(1, 2)] == "double" and point[(1, 2)] == "string"
    assert comma[(2, 1)] == "int" and comma[(2, 2)] == "string"


def test_html_tables_in_one_call(spark, span_pages):
    names, _ = span_pages
    html = "".join(_table_html(SPAN_CASES[n][0]) for n in names)
    pages = spark.createDataFrame([(1, html)], "fetch_id long, html string")
    rows, quarantined = tb.html_tables(pages, fill=False)
    flagged = {i for i, n in enumerate(names, start=1) if SPAN_CASES[n][2]}
    assert {r["table_ord"] for r in quarantined.collect()} == flagged
    got = {}
    for r in rows.collect():
        got.setdefault(r["table_ord"], []).append((r["row_ord"], list(r["names"]), list(r["cells"])))
    assert set(got) == set(range(1, len(names) + 1)) - flagged
    plain = sorted(got[names.index("plain") + 1])
    assert plain[0] == (1, ["X1", "X2", "X3", "X4"], ["code", "goods", "unit", "rate"])
    assert [cells for _, _, cells in plain][1:] == SPAN_CASES["plain"][1][1:]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_colspan_job_equals_grid_job_on_tables_without_row_spans(spark, data_root, folder):
    from schedkit import jobs
    path = f"{data_root}/{folder}"
    colspan = jobs.html_colspan(spark, path)
    grid = jobs.html_table_grid(spark, path).join(
        colspan.select("fetch_id", "table_ord").distinct(), ["fetch_id", "table_ord"])
    key = ["fetch_id", "table_ord", "row_ord"]
    assert sorted(tuple(r) for r in colspan.select(*key, "cells").collect()) == sorted(
        tuple(r) for r in grid.select(*key, "cells").collect())
