"""Plain-Python statements of the reply and report steps, for comparison.

They work on collected rows of small test tables and follow the definitions
literally: the standard library's XML parser decides well-formedness, and
hits, names and collections are found by walking the document.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

RULES = [("HCP_PRVDR_P", "PHY"), ("HCP_PRVDR_D", "DEN"), ("HCP_PRVDR_R", "PHA"),
         ("HCP_PRVDR_F", "HOS"), ("HCP_PRVDR_O", "FAC")]
CODES = [c for _, c in RULES]


def _text(node):
    return "".join(n.data for n in node.childNodes if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE))


def _all_text(node):
    out = []
    for n in node.childNodes:
        if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE):
            out.append(n.data)
        elif n.nodeType == n.ELEMENT_NODE:
            out.append(_all_text(n))
    return "".join(out)


def parse_reply(body):
    """(status, hits) where status is malformed, not_success or success."""
    if body is None:
        return "malformed", []
    try:
        doc = minidom.parseString(body.encode("utf-8"))
    except (ExpatError, ValueError):
        return "malformed", []
    root = doc.documentElement
    children = [c for c in root.childNodes if c.nodeType == c.ELEMENT_NODE]
    status = [c for c in children if c.tagName == "response"]
    if not status or _text(status[0]).strip() != "SUCCESS":
        return "not_success", []
    hits = []
    for data in (c for c in children if c.tagName == "responsedata"):
        for h in data.childNodes:
            if h.nodeType == h.ELEMENT_NODE and h.tagName == "autn:hit":
                names = h.getElementsByTagName("NAME")
                dbs = h.getElementsByTagName("autn:database")
                name = _all_text(names[0]) if names else None
                coll = _all_text(dbs[0]) if dbs else None
                hits.append((name or None, coll or None))
    return "success", hits


def provider_type(collection):
    up = collection.upper()
    for marker, code in RULES:
        if marker in up:
            return code
    return None


def replay_outcomes(replayed_rows):
    """Split chosen replies: failures, rejected (with reason), hits."""
    rejected, hits, empty = [], [], []
    for r in replayed_rows:
        if not r["answered"] or r["error_kind"] is not None:
            continue
        status, hs = parse_reply(r["body"])
        key = (r["window_start"], r["window_end"], r["query_rank"], r["query"], r["request"])
        if status != "success":
            rejected.append((*key, r["answered_at"], status if status == "malformed" else "not_success"))
            continue
        if not hs:
            empty.append(key)
        for i, (name, coll) in enumerate(hs, start=1):
            hits.append((*key, i, name, coll))
    return rejected, hits, empty


def matrix(hit_rows, presence=False):
    cells = Counter()
    for ws, we, qr, q, req, rank, name, coll in hit_rows:
        if name is None or coll is None:
            continue
        cells[(ws, we, provider_type(coll), name, rank)] += 1
    return {k: (1 if presence else v) for k, v in cells.items()}


def reports(cells, partitions=3):
    """key -> (value as parsed JSON, partition, window_end)."""
    by = defaultdict(lambda: defaultdict(list))
    for (ws, we, typ, name, rank), n in cells.items():
        if typ is not None:
            by[(we, typ)][name].append((rank, n))
    out = {}
    for (we, typ), provs in by.items():
        ms = int(we.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)
        rankings = [
            {"name": nm, "positionCounts": [f"{r}${n}" for r, n in sorted(provs[nm])]}
            for nm in sorted(provs, key=lambda s: s.encode("utf-8"))
        ]
        out[f"{typ}{ms}"] = (
            {"_id": str(ms), "type": typ, "rankings": rankings},
            CODES.index(typ) % partitions,
            we,
        )
    return out


def as_json(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False)
