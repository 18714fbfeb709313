"""Parsing receipt pages (HTML) and invoice files (XML) inside Spark tasks.

Each document is parsed once, with the standard library only, by a
``mapInArrow`` function that turns Arrow batches of documents into Arrow
batches of extracted parts.  The Python step does nothing but parse; all
reshaping (exploding, zipping, naming, de-duplicating) happens afterwards in
native DataFrame operations.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Ship this module's parsing code with each task instead of requiring the
# package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows handed to the parser at a time, bounding memory for long pages.
PARSE_CHUNK_ROWS = 256

# Elements that never have content, so they never wait for an end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Whitespace as Python's str.strip() sees it, used for cell text.
_NEWLINE_TAB = str.maketrans("", "", "\n\t")

# Namespace of Brazilian electronic invoice documents.
NFE_NAMESPACE = "http://www.portalfiscal.inf.br/nfe"


class _Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[_Node | str] = []

    def iter(self, tag: str) -> Iterator[_Node]:
        """Descendant elements named ``tag`` in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                if node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))

    def find(self, tag: str) -> _Node | None:
        return next(self.iter(tag), None)

    def strings(self) -> Iterator[str]:
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """All descendant text joined as is."""
        return "".join(self.strings())

    def stripped_text(self) -> str:
        """Each text node trimmed, empty ones dropped, joined with nothing."""
        return "".join(s.strip() for s in self.strings() if s.strip())


class _TreeBuilder(HTMLParser):
    """Lenient HTML tree: an end tag closes the nearest open element of that
    name (and anything opened inside it); stray end tags are ignored."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {})
        self.stack = [self.root]
        self._in_text = False  # the parser hands over one text node in pieces

    def handle_starttag(self, tag, attrs):
        self._in_text = False
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._in_text = False
        self.stack[-1].children.append(_Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_comment(self, data):
        self._in_text = False

    def handle_endtag(self, tag):
        self._in_text = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        siblings = self.stack[-1].children
        if self._in_text:
            siblings[-1] += data
        else:
            siblings.append(data)
        self._in_text = True


def _first_with(root: _Node, tag: str, attr: str, value: str) -> _Node | None:
    return next((n for n in root.iter(tag) if n.attrs.get(attr) == value), None)


def parse_receipt_page(html: str | None) -> dict:
    """The three parts of a receipt page.

    * ``items``: one list of cell texts per ``tr`` of the first table whose
      class is exactly ``table table-striped`` (null when there is none);
    * ``pairs``: label/value pairs of the tables under the first
      ``div#collapse4`` (null when there is no such div), a repeated label
      keeping its first position and taking its last value;
    * ``page_key``: text of the first ``td`` of the first table under the
      first ``div#collapseTwo``, or null.
    """
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    root = builder.root

    items = None
    table = _first_with(root, "table", "class", "table table-striped")
    if table is not None:
        items = [
            [td.text().translate(_NEWLINE_TAB).strip() for td in tr.iter("td")]
            for tr in table.iter("tr")
        ]

    pairs = None
    div = _first_with(root, "div", "id", "collapse4")
    if div is not None:
        found: dict[str, str] = {}
        for t in div.iter("table"):
            for th, td in zip(t.iter("th"), t.iter("td")):
                found[th.stripped_text()] = td.stripped_text()
        pairs = [{"label": k, "value": v} for k, v in found.items()]

    page_key = None
    key_div = _first_with(root, "div", "id", "collapseTwo")
    if key_div is not None:
        key_table = key_div.find("table")
        if key_table is not None:
            cell = key_table.find("td")
            if cell is not None:
                page_key = cell.stripped_text()
    return {"items": items, "pairs": pairs, "page_key": page_key}


PAIR = StructType([StructField("label", StringType()), StructField("value", StringType())])
PAGE_PARTS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("items", ArrayType(ArrayType(StringType()))),
        StructField("pairs", ArrayType(PAIR)),
        StructField("page_key", StringType()),
    ]
)
_PAGE_PARTS_ARROW = pa.schema(
    [
        pa.field("page_id", pa.int64()),
        pa.field("fetched_at", pa.timestamp("us")),
        pa.field("items", pa.list_(pa.list_(pa.string()))),
        pa.field("pairs", pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))),
        pa.field("page_key", pa.string()),
    ]
)


def _parse_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PARSE_CHUNK_ROWS):
            chunk = batch.slice(start, PARSE_CHUNK_ROWS)
            ids = chunk.column("page_id").to_pylist()
            parts = [parse_receipt_page(h) for h in chunk.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "page_id": ids,
                    "fetched_at": chunk.column("fetched_at"),
                    "items": [p["items"] for p in parts],
                    "pairs": [p["pairs"] for p in parts],
                    "page_key": [p["page_key"] for p in parts],
                },
                schema=_PAGE_PARTS_ARROW,
            )


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before a CPU-heavy Python step.

    A scan of a few large files can yield fewer partitions than cores (a
    Parquet row group is never split); parsing is then the bottleneck, so the
    rows are redistributed round-robin.  Scans that already have enough
    partitions are left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def page_parts(pages: DataFrame) -> DataFrame:
    """``(page_id, fetched_at, items, pairs, page_key)`` for every page,
    parsed in tasks."""
    rows = spread(pages.select("page_id", "fetched_at", "html"))
    return rows.mapInArrow(_parse_page_batches, PAGE_PARTS)


def parse_invoice_xml(content: bytes | None) -> list[dict] | None:
    """Code and barcode fields of every NF-e ``prod`` element, or None when
    the document is not well-formed XML or its encoding cannot be read."""
    if content is None:
        return None
    try:
        root = ET.fromstring(content)
    except (ET.ParseError, LookupError, ValueError):
        return None
    ns = "{" + NFE_NAMESPACE + "}"
    return [
        {
            "cprod": prod.findtext(ns + "cProd"),
            "cean": prod.findtext(ns + "cEAN"),
            "ceantrib": prod.findtext(ns + "cEANTrib"),
        }
        for prod in root.iter(ns + "prod")
    ]


XML_PRODUCT = StructType(
    [StructField("cprod", StringType()), StructField("cean", StringType()), StructField("ceantrib", StringType())]
)
XML_PARTS = StructType(
    [
        StructField("path", StringType()),
        StructField("well_formed", BooleanType()),
        StructField("products", ArrayType(XML_PRODUCT)),
    ]
)
_XML_PARTS_ARROW = pa.schema(
    [
        pa.field("path", pa.string()),
        pa.field("well_formed", pa.bool_()),
        pa.field(
            "products",
            pa.list_(pa.struct([("cprod", pa.string()), ("cean", pa.string()), ("ceantrib", pa.string())])),
        ),
    ]
)


def _parse_xml_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PARSE_CHUNK_ROWS):
            chunk = batch.slice(start, PARSE_CHUNK_ROWS)
            parsed = [parse_invoice_xml(c) for c in chunk.column("content").to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "path": chunk.column("path").to_pylist(),
                    "well_formed": [p is not None for p in parsed],
                    "products": [p if p is not None else [] for p in parsed],
                },
                schema=_XML_PARTS_ARROW,
            )


def xml_parts(documents: DataFrame) -> DataFrame:
    """``(path, well_formed, products)`` for every invoice document."""
    return spread(documents.select("path", "content")).mapInArrow(_parse_xml_batches, XML_PARTS)


def extract_xml_products(documents: DataFrame) -> DataFrame:
    """One row per NF-e product element of each well-formed document:
    ``path``, ``pos`` (document order from 0), ``cprod``, ``cean``,
    ``ceantrib`` (null when the child is absent, '' when empty)."""
    return xml_parts(documents).select("path", F.posexplode("products").alias("pos", "p")).select(
        "path", F.col("pos").cast("long").alias("pos"), "p.cprod", "p.cean", "p.ceantrib"
    )
