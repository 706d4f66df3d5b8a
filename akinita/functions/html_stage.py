"""The one Python stage of the engine: a lenient, single-pass reading of landed HTML.

Spark has no HTML parser (``xpath`` functions reject ordinary malformed markup), so
each page is read once, inside an Arrow-batched ``mapInArrow`` task, with the standard
library's :class:`html.parser.HTMLParser`.  The scanner keeps a stack of open elements
with the usual forgiving tree rules of a browser-less parser:

* a start tag opens an element inside the current one (an unclosed ``p`` therefore
  contains the next ``p``);
* an end tag closes the most recent open element of that name and everything opened
  after it; an end tag with no open element of that name is ignored;
* void elements (``br``, ``img`` ...) and ``<x/>`` close at once.

Most pages hold nothing but plainly written tags. One regular expression cuts these, many times
faster than the parser; any page with something else in it is left to the parser as a whole.

While scanning, the text of the few elements the pipeline needs is collected; the
text of an element is every text node inside it, entities decoded, comments and
declarations dropped.  Everything after that (trimming, pairing, renaming, casting)
is done with built-in Spark expressions.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# HTML void elements (never have content), plus their obsolete HTML4 spellings.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer",
])

# Page layout of the ad site: selectors the extraction relies on.
CELL_CLASSES = frozenset(["title", "value"])
ATTRIBUTE_LIST_CLASS = "attribute"
DESCRIPTION_BLOCK_CLASS = "classi-text mrg-top-md"
MAP_LINK_CLASS = "btn btn-secondary"
CARD_CLASS_FRAGMENT = "classi-list-item"
CARD_BODY_CLASS = "classi-list-item-body"
CARD_LINK_CLASS = "image-content"

# Characters trimmed from both ends of every attribute cell.
CELL_TRIM = "(,.)€ \n"


# Tags that every HTML parser reads alike: lower-case names, double-quoted values, whole scripts and
# titles, simple comments. Groups: element with raw text, its text, end tag, start tag, its
# attributes, closing slash.
_ATTRIBUTES = r'((?:[ \t\r\n]+[a-z][a-z0-9-]*(?:="[^"<>]*")?)*+)'
PLAIN_MARKUP = re.compile(
    r"<(?:(script|style)" + _ATTRIBUTES.replace("(", "(?:", 1) + r"[ \t\r\n]*>"
    r"([^<]*(?:<(?!/\s*(?i:script|style)|!--)[^<]*)*+)</\1>"
    r"|/([a-z][a-z0-9]*)>"
    r"|(?!(?:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext|svg|math)\b)"
    r"([a-z][a-z0-9]*)" + _ATTRIBUTES + r"[ \t\r\n]*(/?)>"
    r"|title>(?=[^<]*</title>)"
    r"|!--(?!-?>)[^-]*(?:-[^-]+)*+-->"
    r"|![Dd][Oo][Cc][Tt][Yy][Pp][Ee][^<>]*>)")
ATTRIBUTE = re.compile(r'([a-z][a-z0-9-]*)(?:="([^"]*)")?')

# Bytes of HTML that are held as Python objects at a time.
PIECE_BYTES = 4 << 20


class _TagReader(HTMLParser):
    """Attributes of a single start tag, with character references decoded."""

    def handle_starttag(self, tag, attrs):
        self.attrs = attrs


class _Frame:
    __slots__ = ("tag", "n_bufs", "kind")

    def __init__(self, tag):
        self.tag = tag
        self.n_bufs = 0
        self.kind = None


def _classes(attrs):
    value = attrs.get("class")
    return value.split() if value else []


class _Scanner(HTMLParser):
    """Walks a page once, keeping the open-element stack and the text buffers."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = []
        self.active = []  # text buffers of open capturing elements, aligned with the stack
        self.text = None  # all text of the page, if it is wanted

    def feed(self, html):
        parts = PLAIN_MARKUP.split(html)
        if any("<" in text for text in parts[::7]):
            super().feed(html)
            return
        watched, stack, parts = self.WATCHED, self.stack, iter([*parts, *[None] * 6])
        for text, raw, content, closed, opened, attrs, slash in zip(*[parts] * 7):
            if text and (self.active or self.text is not None):
                self.handle_data(unescape(text) if "&" in text else text)
            if closed:
                if stack and stack[-1].tag == closed:
                    self._pop()
                else:
                    self.handle_endtag(closed)
            elif opened:
                at_once = slash or opened in VOID_ELEMENTS
                if opened in watched:
                    self._open(opened, self._attributes(attrs) if attrs else ())
                elif at_once:
                    continue
                else:
                    stack.append(_Frame(opened))
                if at_once:
                    self._pop()
            elif raw and content:
                self.handle_data(content)

    @staticmethod
    def _attributes(attrs):
        if "&" not in attrs:
            return ATTRIBUTE.findall(attrs)
        reader = _TagReader()
        reader.feed(f"<a{attrs}>")
        return reader.attrs

    # Tags whose attributes the scanner looks at; others only enter the stack.
    WATCHED = frozenset()

    def updatepos(self, i, j):
        # Line and column bookkeeping only serves error messages; skip it.
        return j

    def parse_marked_section(self, i, report=1):
        # An unknown ``<![...]`` declaration is read as a comment, not as the page's end.
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    # -- element stack ---------------------------------------------------------------
    def _open(self, tag, attrs_list):
        frame = _Frame(tag)
        self.stack.append(frame)
        if tag in self.WATCHED:
            attrs = {}
            for k, v in attrs_list:
                attrs[k] = "" if v is None else v
            self.on_open(frame, attrs)
        return frame

    def _capture(self, frame, buf):
        self.active.append(buf)
        frame.n_bufs += 1

    def _pop(self):
        frame = self.stack.pop()
        if frame.n_bufs:
            del self.active[-frame.n_bufs:]
        if frame.kind:
            self.on_close(frame)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._pop()

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)
        self._pop()

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag == tag:
                while len(stack) > i:
                    self._pop()
                return

    def handle_data(self, data):
        for buf in self.active:
            buf.append(data)

    # -- hooks -----------------------------------------------------------------------
    def on_open(self, frame, attrs):
        pass

    def on_close(self, frame):
        pass


class AdPageScanner(_Scanner):
    """Collects what an ad page contributes: attribute cells, title, description, map link."""

    WATCHED = frozenset(["td", "dl", "dt", "dd", "h1", "div", "p", "a"])

    def __init__(self, keep_text=False):
        super().__init__()
        self.text = [] if keep_text else None
        self.table_cells = []
        self.list_cell_groups = []  # one list per dl.attribute, in page order
        self.open_lists = []
        self.title = None
        self.block_seen = False
        self.block_open = False
        self.block_p = 0
        self.description = None
        self.map_seen = False
        self.map_href = None

    def handle_data(self, data):
        if self.text is not None:
            self.text.append(data)
        for buf in self.active:
            buf.append(data)

    def on_open(self, frame, attrs):
        tag = frame.tag
        if tag == "td":
            if CELL_CLASSES.intersection(_classes(attrs)):
                buf = []
                self.table_cells.append(buf)
                self._capture(frame, buf)
        elif tag == "dl":
            if ATTRIBUTE_LIST_CLASS in _classes(attrs):
                group = []
                self.list_cell_groups.append(group)
                self.open_lists.append(group)
                frame.kind = "list"
        elif tag == "dt" or tag == "dd":
            if self.open_lists:
                buf = []
                for group in self.open_lists:
                    group.append(buf)
                self._capture(frame, buf)
        elif tag == "h1":
            if self.title is None:
                self.title = []
                self._capture(frame, self.title)
        elif tag == "div":
            if not self.block_seen and " ".join(_classes(attrs)) == DESCRIPTION_BLOCK_CLASS:
                self.block_seen = True
                self.block_open = True
                frame.kind = "block"
        elif tag == "p":
            if self.block_open:
                self.block_p += 1
                if self.block_p == 2:
                    self.description = []
                    self._capture(frame, self.description)
        elif tag == "a":
            if not self.map_seen and " ".join(_classes(attrs)) == MAP_LINK_CLASS:
                self.map_seen = True
                self.map_href = attrs.get("href")

    def on_close(self, frame):
        if frame.kind == "list":
            self.open_lists.pop()
        elif frame.kind == "block":
            self.block_open = False


class IndexPageScanner(_Scanner):
    """Collects the ad cards of a listing page, with the link of each card."""

    WATCHED = frozenset(["article", "div", "a"])

    def __init__(self):
        super().__init__()
        self.cards = []  # [href or None]
        self.open_cards = []  # card records still open: [href, body_assigned]
        self.open_bodies = []  # lists of card records whose body div is open

    def handle_data(self, data):
        pass

    def on_open(self, frame, attrs):
        tag = frame.tag
        if tag == "article":
            if any(CARD_CLASS_FRAGMENT in c for c in _classes(attrs)):
                card = [None, False, False]  # href, body found, link element found
                self.cards.append(card)
                self.open_cards.append(card)
                frame.kind = "card"
        elif tag == "div":
            if self.open_cards and CARD_BODY_CLASS in _classes(attrs):
                owners = [c for c in self.open_cards if not c[1]]
                if owners:
                    for c in owners:
                        c[1] = True
                    self.open_bodies.append(owners)
                    frame.kind = "body"
        elif tag == "a":
            if self.open_bodies and CARD_LINK_CLASS in _classes(attrs):
                href = attrs.get("href")
                for owners in self.open_bodies:
                    for c in owners:
                        if not c[2]:
                            c[2] = True
                            c[0] = href

    def on_close(self, frame):
        if frame.kind == "card":
            self.open_cards.pop()
        elif frame.kind == "body":
            self.open_bodies.pop()


def scan_ad_page(html, keep_text=False):
    """Return what one ad page contributes, as a dict: untrimmed table and list cell
    texts, the trimmed cells with their label map (NULL when they do not pair up), the
    first heading, the second paragraph of the description block and the map link."""
    s = AdPageScanner(keep_text=keep_text)
    s.feed(html)
    s.close()
    text = "".join(s.text) if keep_text else None
    lists = []
    for group in s.list_cell_groups:
        lists.extend("".join(b) for b in group)
    table = ["".join(b) for b in s.table_cells]
    cells = [c.strip(CELL_TRIM) for c in table + lists]
    odd = len(cells) % 2 == 1
    # Cells pair up by position as label, value; a repeated label keeps its last value.
    attrs = None if odd else dict(zip(cells[0::2], cells[1::2]))
    return {
        "text": text,
        "table_cells": table,
        "list_cells": lists,
        "cells": cells,
        "odd": odd,
        "attrs": attrs,
        "title": None if s.title is None else "".join(s.title),
        "description_raw": None if s.description is None else "".join(s.description),
        "map_href": s.map_href,
    }


def scan_index_page(html):
    """Return the cards of one listing page in document order: list of href or None."""
    return [href for href, _ in scan_index_cards(html)]


def scan_index_cards(html):
    """Cards of one listing page in document order: (href or None, whether the card has
    an image link element in its body, with or without href)."""
    s = IndexPageScanner()
    s.feed(html)
    s.close()
    return [(c[0], c[2]) for c in s.cards]


AD_SCAN_FIELDS = [
    T.StructField("text", T.StringType()),
    T.StructField("table_cells", T.ArrayType(T.StringType(), containsNull=False)),
    T.StructField("list_cells", T.ArrayType(T.StringType(), containsNull=False)),
    T.StructField("cells", T.ArrayType(T.StringType(), containsNull=False)),
    T.StructField("odd", T.BooleanType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType(), valueContainsNull=False)),
    T.StructField("title", T.StringType()),
    T.StructField("description_raw", T.StringType()),
    T.StructField("map_href", T.StringType()),
    T.StructField("parse_error", T.StringType()),
]

CARD_TYPE = T.StructType([
    T.StructField("card_pos", T.IntegerType(), False),
    T.StructField("href", T.StringType()),
    T.StructField("linked", T.BooleanType(), False),
])
INDEX_SCAN_FIELDS = [
    T.StructField("cards", T.ArrayType(CARD_TYPE, containsNull=False)),
    T.StructField("parse_error", T.StringType()),
]


def _pieces(batches, html_col):
    """The same rows in batches of about ``PIECE_BYTES`` of HTML, so that memory follows neither
    the number of rows in a batch nor the size of the pages."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(html_col)), 0)
        piece = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64)) // PIECE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(starts, starts[1:]):
            yield batch.slice(start, stop - start)


def _ad_batches(iterator, html_col, passthrough, keep_text):
    for batch in _pieces(iterator, html_col):
        htmls = batch.column(html_col).to_pylist()
        cols = {k: [] for k in ("text", "table_cells", "list_cells", "cells", "odd", "attrs",
                                "title", "description_raw", "map_href", "parse_error")}
        for h in htmls:
            if h is None:
                r = dict.fromkeys(cols)
            else:
                try:
                    r = scan_ad_page(h, keep_text)
                    r["parse_error"] = None
                except Exception as exc:  # a page the parser refuses is a bad page, not a failed job
                    r = dict.fromkeys(cols)
                    r["parse_error"] = type(exc).__name__
            for k in cols:
                cols[k].append(r[k])
        arrays = [batch.column(c) for c in passthrough]
        names = list(passthrough)
        str_list = pa.list_(pa.field("element", pa.string(), nullable=False))
        str_map = pa.map_(pa.string(), pa.field("value", pa.string(), nullable=False))
        types = {"table_cells": str_list, "list_cells": str_list, "cells": str_list,
                 "odd": pa.bool_(), "attrs": str_map}
        cols["attrs"] = [None if m is None else list(m.items()) for m in cols["attrs"]]
        for k in cols:
            arrays.append(pa.array(cols[k], type=types.get(k, pa.string())))
            names.append(k)
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _index_batches(iterator, html_col, passthrough):
    card_type = pa.struct([pa.field("card_pos", pa.int32(), nullable=False),
                           pa.field("href", pa.string()),
                           pa.field("linked", pa.bool_(), nullable=False)])
    for batch in _pieces(iterator, html_col):
        htmls = batch.column(html_col).to_pylist()
        cards, errors = [], []
        for h in htmls:
            if h is None:  # no body: no cards
                cards.append([])
                errors.append(None)
                continue
            try:
                found = scan_index_cards(h)
                cards.append([{"card_pos": i + 1, "href": x, "linked": linked}
                              for i, (x, linked) in enumerate(found)])
                errors.append(None)
            except Exception as exc:  # unreadable listing page: counted as failed, never fatal
                cards.append(None)
                errors.append(type(exc).__name__)
        arrays = [batch.column(c) for c in passthrough]
        names = list(passthrough)
        arrays.append(pa.array(cards, type=pa.list_(pa.field("element", card_type, nullable=False))))
        arrays.append(pa.array(errors, type=pa.string()))
        names += ["cards", "parse_error"]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _register_by_value():
    # Ship this module with the tasks, so executors need no installed copy of the package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` dealt out to as many tasks as ``spark.akinita.parseTasks`` says. Unset, a page is
    parsed where it is read, and one small file has one task."""
    tasks = df.sparkSession.conf.get("spark.akinita.parseTasks", None)
    return df.repartition(int(tasks)) if tasks else df


def scan_ad_pages(df: DataFrame, html_col: str = "html", keep_text: bool = False) -> DataFrame:
    """Parse every page of ``df`` once; other columns pass through, ``html_col`` is dropped.

    Adds ``table_cells``, ``list_cells`` (untrimmed cell texts), ``title``,
    ``description_raw``, ``map_href``, ``parse_error`` and, with ``keep_text``, ``text``.
    """
    _register_by_value()
    passthrough = [c for c in df.columns if c != html_col]
    fields = [f for f in df.schema.fields if f.name != html_col]
    out = T.StructType(fields + AD_SCAN_FIELDS)

    def run(it):
        return _ad_batches(it, html_col, passthrough, keep_text)

    scanned = _dealt(df).mapInArrow(run, out)
    if not keep_text:
        scanned = scanned.drop("text")
    return scanned


def scan_index_pages(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Parse every listing page of ``df`` once into its ``cards`` (``card_pos``, ``href``)."""
    _register_by_value()
    passthrough = [c for c in df.columns if c != html_col]
    fields = [f for f in df.schema.fields if f.name != html_col]
    out = T.StructType(fields + INDEX_SCAN_FIELDS)

    def run(it):
        return _index_batches(it, html_col, passthrough)

    return _dealt(df).mapInArrow(run, out)
