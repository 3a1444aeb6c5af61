"""Per-page HTML helpers built on the standard library's ``html.parser``.

They run inside Spark tasks (see :mod:`reelhouse.operators.extract`), one
page at a time. Text of an element is all character data inside it in
document order, with character references decoded and tags removed; script
and style bodies and comments contribute nothing and hold no elements.
"""

from __future__ import annotations

from html.parser import HTMLParser

_RAW_TEXT = {"script", "style"}


class _FirstTableParser(HTMLParser):
    """Collects list items and the cell grid of the first ``table`` in a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.table_depth = 0          # nesting depth inside the first table
        self.table_done = False
        self.raw_depth = 0            # inside script or style
        self.items: list[str] = []    # finished li texts, in document order of their start
        self.open_items: list[int] = []
        self.rows: list[list[dict]] = []
        self.cell: dict | None = None

    # -- helpers -----------------------------------------------------------------
    def _in_table(self) -> bool:
        return self.table_depth > 0 and not self.table_done

    def _close_cell(self):
        if self.cell is not None and self.rows:
            self.rows[-1].append(self.cell)
        self.cell = None

    # -- parser callbacks ----------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in _RAW_TEXT:
            self.raw_depth += 1
            return
        if tag == "table":
            if self.table_done:
                return
            self.table_depth += 1
            return
        if not self._in_table():
            return
        if tag == "li":
            self.open_items.append(len(self.items))
            self.items.append("")
        elif tag == "tr" and self.table_depth == 1:
            self._close_cell()
            self.rows.append([])
        elif tag in ("td", "th") and self.table_depth == 1:
            self._close_cell()
            if not self.rows:
                self.rows.append([])
            a = dict(attrs)
            self.cell = {"tag": tag, "text": "", "rowspan": _span(a.get("rowspan")),
                         "colspan": _span(a.get("colspan"))}

    def handle_endtag(self, tag):
        if tag in _RAW_TEXT:
            self.raw_depth = max(0, self.raw_depth - 1)
            return
        if not self._in_table():
            return
        if tag == "table":
            self.table_depth -= 1
            if self.table_depth == 0:
                self._close_cell()
                self.open_items.clear()
                self.table_done = True
        elif tag == "li" and self.open_items:
            self.open_items.pop()
        elif tag in ("td", "th") and self.table_depth == 1:
            self._close_cell()
        elif tag == "tr" and self.table_depth == 1:
            self._close_cell()

    def handle_data(self, data):
        if self.raw_depth or not self._in_table():
            return
        for i in self.open_items:
            self.items[i] += data
        if self.cell is not None:
            self.cell["text"] += data


def flatten_header(levels: list[str | None]) -> str:
    """One column name from its header texts, top to bottom: distinct texts in first-seen order.

    Texts are stripped, empty ones skipped, the rest joined with ``_``:
    ``["Set 2", "T"]`` gives ``Set 2_T`` and ``["Scope", "Scope"]`` gives ``Scope``.
    """
    seen: list[str] = []
    for text in levels:
        text = (text or "").strip()
        if text and text not in seen:
            seen.append(text)
    return "_".join(seen).strip()


def _span(value) -> int:
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return 1


def _parse(html: str | None) -> _FirstTableParser:
    parser = _FirstTableParser()
    if html:
        parser.feed(html)
        parser.close()
    return parser


def first_table_list_items(html: str | None) -> list[str]:
    """Texts of every ``li`` inside the page's first table, in document order."""
    return _parse(html).items


def first_table_cells(html: str | None) -> list[tuple[int, str, str | None]]:
    """Body cells of the first table as (body row, column name, value).

    Header rows are the leading rows made only of ``th`` cells. Spanning
    cells fill every grid position they cover. A column's name joins its
    distinct header texts top to bottom with ``_``. Values are stripped of
    edge white space; empty text is None. A table without ``th`` gives nothing.
    """
    rows = _parse(html).rows
    # Rows without cells count: a cell above may span them. Only those before the header are left out.
    while rows and not rows[0]:
        rows = rows[1:]
    if not any(c["tag"] == "th" for r in rows for c in r):
        return []
    grid: list[list[str | None]] = []
    pending: dict[tuple[int, int], str] = {}
    kinds: list[bool] = []
    for r, row in enumerate(rows):
        out: list[str | None] = []
        col = 0
        cells = iter(row)
        while True:
            if (r, col) in pending:
                out.append(pending.pop((r, col)))
                col += 1
                continue
            cell = next(cells, None)
            if cell is None:
                break
            text = cell["text"]
            for dc in range(cell["colspan"]):
                out.append(text)
                for dr in range(1, cell["rowspan"]):
                    pending[(r + dr, col + dc)] = text
            col += cell["colspan"]
        while (r, col) in pending:
            out.append(pending.pop((r, col)))
            col += 1
        grid.append(out)
        kinds.append(bool(row) and all(c["tag"] == "th" for c in row))
    n_header = 0
    while n_header < len(kinds) and kinds[n_header]:
        n_header += 1
    width = max((len(g) for g in grid), default=0)
    names = [flatten_header([grid[h][c] if c < len(grid[h]) else None for h in range(n_header)])
             for c in range(width)]
    out_cells = []
    for b, values in enumerate(grid[n_header:], start=1):
        for c, value in enumerate(values):
            text = value.strip() if value is not None else ""
            out_cells.append((b, names[c] if c < len(names) else "", text or None))
    return out_cells
