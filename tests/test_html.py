from reelhouse.functions.html import first_table_cells, first_table_list_items
from reelhouse.operators.extract import html_list_items, html_table_cells, split_code_label

# Made-up page: a script and a comment hold markup that is not part of the page.
COUNTRY_PAGE = """<html><head><script>var t = '<table><li>xx Fake</li></table>';</script></head>
<body><!-- <table><li>zz Commented</li></table> -->
<table><tr><td><ul><li><b>gb</b> United Kingdom</li><li>zz</li>
<li>
  fr   France <br>
</li><li><a href="/c/de">de</a>&nbsp;Ger many</li><li>sc Mivor &#38; Gulqua &amp; Co</li></ul></td></tr></table>
<table><li>yy Retired</li></table></body></html>"""

LANGUAGE_PAGE = """<table><thead><tr><th rowspan="2">Name</th><th colspan="2">Set 2</th><th rowspan="2">Scope</th></tr>
<tr><th>T</th><th>B</th></tr></thead><tbody>
<tr><td><a href="/x">Alpha</a></td><td>aaa</td><td> </td><td>individual<br></td></tr>
<tr><td>Beta &amp; Co</td><td colspan="2">bbb</td><td></td></tr></tbody></table>"""


def test_list_items_of_first_table_only():
    items = first_table_list_items(COUNTRY_PAGE)
    assert items[0] == "gb United Kingdom"
    assert items[1] == "zz"
    assert items[3] == "de\xa0Ger many"
    assert items[4] == "sc Mivor & Gulqua & Co"
    assert len(items) == 5
    assert first_table_list_items("<p>no table</p>") == []


def test_split_code_label(spark):
    pages = spark.createDataFrame([(1, COUNTRY_PAGE), (2, "<p>none</p>")], "page_id long, html string")
    rows = split_code_label(html_list_items(pages)).orderBy("pos").collect()
    got = [(r.page_id, r.pos, r.code, r.country) for r in rows]
    assert got == [(1, 1, "gb", "United Kingdom"), (1, 2, "zz", ""), (1, 3, "", "fr   France"),
                   (1, 4, "de\xa0Ger", "many"), (1, 5, "sc", "Mivor & Gulqua & Co")]


def test_table_cells_with_two_level_header(spark):
    cells = first_table_cells(LANGUAGE_PAGE)
    assert (1, "Name", "Alpha") in cells
    assert (1, "Set 2_T", "aaa") in cells and (1, "Set 2_B", None) in cells
    assert (1, "Scope", "individual") in cells
    assert (2, "Set 2_T", "bbb") in cells and (2, "Set 2_B", "bbb") in cells
    assert (2, "Name", "Beta & Co") in cells and (2, "Scope", None) in cells
    assert len(cells) == 8
    pages = spark.createDataFrame([(5, LANGUAGE_PAGE), (6, COUNTRY_PAGE)], "page_id long, html string")
    assert html_table_cells(pages).count() == 8


def test_flatten_header():
    from reelhouse.functions.html import flatten_header

    assert flatten_header(["Set 2", "T"]) == "Set 2_T"
    assert flatten_header(["Scope", "Scope"]) == "Scope"
    assert flatten_header([" Name ", None, ""]) == "Name"
