"""Search-service replies: XML shape, status and ranked hits.

A reply is parsed once, by the strict parser of the standard library on Arrow
batches, and reduced to a small struct: ``malformed``, ``success`` and the
ordered ``hits`` with the ``name`` and ``collection`` of each.  Spark's own XML
functions read elements at fixed paths only and accept text behind the root
element.  The element names and the success value come from a
:class:`ReplyLayout`.  White space in names is kept, as it is part of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReplyLayout:
    """Element names of a reply and the status text that means success.

    The defaults describe the service's XML replies: the root holds
    ``response`` (the status) and ``responsedata``, whose ``autn:hit``
    children each carry, at any depth, ``autn:database`` (the collection) and
    ``NAME`` (the provider name).
    """

    status: str = "response"
    success: str = "SUCCESS"
    data: str = "responsedata"
    hit: str = "autn:hit"
    collection: str = "autn:database"
    name: str = "NAME"


LAYOUT = ReplyLayout()
PARSED = "malformed boolean, success boolean, hits array<struct<name: string, collection: string>>"
_ARROW = pa.struct([("malformed", pa.bool_()), ("success", pa.bool_()), ("hits", pa.list_(pa.struct([("name", pa.string()), ("collection", pa.string())])))])
MALFORMED = {"malformed": True, "success": False, "hits": []}


def read_reply(body: str | None, layout: ReplyLayout = LAYOUT) -> dict:
    """One reply as ``{"malformed", "success", "hits"}``; a null body is malformed."""
    path, reading, found, success = [], [], [], False
    wanted = {layout.name: "name", layout.collection: "collection"}

    def start(tag: str, _: dict) -> None:
        path.append(tag)
        if path[1:] == [layout.status]:
            reading.append((len(path), None, []))
        elif path[1:] == [layout.data, layout.hit]:
            found.append({})
        elif path[1:3] == [layout.data, layout.hit] and tag in wanted and wanted[tag] not in found[-1]:
            found[-1][wanted[tag]] = None  # the first such element counts, even when it is empty
            reading.append((len(path), wanted[tag], []))

    def text(part: str) -> None:
        for depth, field, parts in reading:
            if field or depth == len(path):
                parts.append(part)

    def end(_: str) -> None:
        nonlocal success
        if reading and reading[-1][0] == len(path):
            _, field, parts = reading.pop()
            if field:
                found[-1][field] = "".join(parts) or None
            else:
                success = success or "".join(parts).strip() == layout.success
        path.pop()

    if body is None:
        return MALFORMED
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, text, end
    try:
        parser.Parse(body.encode(), True)
    except expat.ExpatError:
        return MALFORMED
    return {"malformed": False, "success": success, "hits": found}


def parse_reply(body: Column, layout: ReplyLayout = LAYOUT) -> Column:
    """The reply as ``struct<malformed, success, hits: array<struct<name, collection>>>``.

    ``malformed``: the body is null or not one well-formed XML document.
    ``success``: a status child of the root reads the success value
    (surrounding white space ignored).  ``hits`` keeps document order; other
    elements between hits take no place in it.  A name or collection is the
    text of the hit's first such element; null when absent or empty.
    """

    @F.arrow_udf(PARSED)
    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array([read_reply(x, layout) for x in bodies.to_pylist()], _ARROW)

    return parse(body)


def with_parsed(df, body: str = "body", layout: ReplyLayout = LAYOUT):
    """``df`` with a ``parsed`` column holding the reply parsed once.

    The parse is emitted through a one-element inline, which keeps Catalyst
    from copying the parse into every later filter that reads ``parsed``.
    """
    parsed = F.struct(parse_reply(F.col(body), layout).alias("parsed"))
    return df.select(*df.columns, F.inline(F.array(parsed)))


def is_malformed(parsed: Column) -> Column:
    """True for a null body or one that is not well-formed XML."""
    return parsed["malformed"]


def is_success(parsed: Column) -> Column:
    """True when the reply's status reads the success value."""
    return parsed["success"]


def hits(parsed: Column) -> Column:
    """The reply's hits in document order."""
    return parsed["hits"]


def hit_count(parsed: Column) -> Column:
    """Number of hits (0 when none)."""
    h = hits(parsed)
    return F.when(h.isNull(), F.lit(0)).otherwise(F.size(h))


def hit_name(hit: Column) -> Column:
    """Text of the hit's first name element; null when absent or empty."""
    return hit["name"]


def hit_collection(hit: Column) -> Column:
    """Text of the hit's first collection element; null when absent or empty."""
    return hit["collection"]
