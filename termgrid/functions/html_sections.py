"""Cut one listing page into raw section texts.

This is the only per-row Python in extraction: Spark has no HTML parser,
and listing pages are malformed in ways a regex cannot follow (unclosed
cells, nested tables, entities). The helper builds small element trees
with the standard-library tokenizer, closing cells and rows the way
browsers do, and hands out each section's plain texts as soon as the next
one begins, so no more than one section's elements are held. Every field is then read from these
texts by native Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser
from itertools import islice

from termgrid.functions.columns import WHITESPACE

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input",
    "link", "meta", "param", "source", "track", "wbr",
}
_CELLS = {"td", "th"}
_TABLE_PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
# Characters parsed at a time, and sections handed to Spark at a time.
PIECE = 1 << 16
SECTIONS_AT_ONCE = 1000


class _Node:
    __slots__ = ("tag", "classes", "children")

    def __init__(self, tag: str, classes: frozenset):
        self.tag = tag
        self.classes = classes
        self.children: list = []

    def iter(self, tag: str | None = None):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                if tag is None or node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))

    def find(self, tag: str):
        return next(self.iter(tag), None)

    def text(self) -> str:
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _ListingParser(HTMLParser):
    """Collects the rows of a page's first listing table, one outermost row at a time."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [_Node("#root", frozenset())]
        self.table: _Node | None = None
        self.row: _Node | None = None
        self.rows: list[_Node] = []

    def _cut(self, k: int):
        """Close the element at place ``k`` of the stack and all inside it."""
        if self.row is not None and any(node is self.row for node in self.stack[k:]):
            self.rows.append(self.row)
            self.row = None
        del self.stack[k:]

    def _close(self, tags: set, boundary: set) -> bool:
        for k in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[k].tag
            if tag in tags:
                self._cut(k)
                return True
            if tag in boundary:
                return False
        return False

    def close(self):
        super().close()
        self._cut(1)

    def _open(self, tag, attrs, push: bool):
        if tag in _CELLS:
            self._close(_CELLS, {"table", "tr"})
        elif tag == "tr":
            self._close({"tr"}, {"table"})
        classes = frozenset()
        for name, value in attrs:
            if name == "class" and value:
                classes = frozenset(value.split())
        node = _Node(tag, classes)
        if self.row is not None:
            self.stack[-1].children.append(node)
        elif tag == "tr" and any(n is self.table for n in self.stack):
            if push:
                self.row = node
            else:
                self.rows.append(node)
        elif self.table is None and tag == "table" and "datadisplaytable" in classes:
            self.table = node
        if push and tag not in _VOID:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        if tag == "table":
            self._close({"table"}, set())
        elif tag in _TABLE_PARTS:
            self._close({tag}, {"table"})
        else:
            self._close({tag}, {"table"} | _TABLE_PARTS)

    def handle_data(self, data):
        if self.row is not None:
            self.stack[-1].children.append(data)


def _strip(s: str) -> str:
    return s.strip(WHITESPACE)


def _listing_rows(html: str):
    """None once a listing table begins, then all its table rows in document order."""
    parser = _ListingParser()
    begun = False
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    for at in range(0, len(html) + 1, PIECE):
        parser.feed(html[at : at + PIECE])
        if at + PIECE > len(html):
            parser.close()
        if parser.table is not None and not begun:
            begun = True
            yield None
        rows, parser.rows = parser.rows, []
        for row in rows:
            yield row
            yield from row.iter("tr")


def _section(header: str, rows: list[_Node]) -> tuple:
    seats: list[str] = []
    meetings: list[list[str]] = []
    for table in rows[0].iter("table") if rows else ():
        caption = table.find("caption")
        if "bordertable" not in table.classes or caption is None:
            continue
        title = caption.text()
        cells = [_strip(td.text()) for td in table.iter("td") if "dbdefault" in td.classes]
        if "Registration" in title:
            seats = cells
        if "Scheduled" in title:
            meetings.append(cells)
    return header, rows[0].text() if rows else None, [r.text() for r in rows[1:]], seats, meetings


def page_sections(html: str | None):
    """Yield the sections of one page, or a single None when it has no listing table.

    Each section is (header, detail, notes, seat_cells, meeting_cells):
    the trimmed header text, the first following row's text (None if the
    section has no row), the texts of its later rows, the trimmed cells of
    the detail row's last registration table and, per meeting table, its
    trimmed cells.
    """
    found = _listing_rows(html or "")
    if next(found, found) is found:
        yield None
        return
    header, rows = None, []
    for row in found:
        title = row.find("th")
        if title is None:
            rows.append(row)
            continue
        if header is not None:
            yield _section(header, rows)
        header, rows = _strip(title.text()), []
    if header is not None:
        yield _section(header, rows)


def split_batches(batches):
    """mapInArrow body: page batches in, section batches out."""
    import pyarrow as pa

    from termgrid.schemas import SECTIONS

    arrow_schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("crawl_id", pa.int64()),
            ("semester", pa.string()),
            ("seq", pa.int32()),
            ("header", pa.string()),
            ("detail", pa.string()),
            ("notes", pa.list_(pa.string())),
            ("seat_cells", pa.list_(pa.string())),
            ("meeting_cells", pa.list_(pa.list_(pa.string()))),
        ]
    )
    assert [f.name for f in SECTIONS.fields] == arrow_schema.names
    def rows():
        for batch in batches:
            crawls = batch.column("crawl_id") if "crawl_id" in batch.schema.names else pa.nulls(batch.num_rows)
            columns = (batch.column("page_id"), crawls, batch.column("semester"), batch.column("html"))
            for page, crawl, semester, html in zip(*columns):
                ids = (page.as_py(), crawl.as_py(), semester.as_py())
                for seq, section in enumerate(page_sections(html.as_py())):
                    yield (*ids, None, *[None] * 5) if section is None else (*ids, seq, *section)

    found = rows()
    while part := list(islice(found, SECTIONS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*part), arrow_schema)], schema=arrow_schema
        )
