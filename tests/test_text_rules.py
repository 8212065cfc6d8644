"""The token filter and query extraction against a plain-Python statement of the rules."""

from __future__ import annotations

import re
import urllib.parse

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankscope.config import DEFAULT
from rankscope.operators import logs
from rankscope.schemas import MESSAGES

PIECES = ["a=query", "combine=fieldcheck", "start=1", "start=11", "data=query", "&", "/", "?", " ", "\t",
          "x", "%20", "+", "%zz", "%", "%2", "%E2%82%AC", "%FF", "é", "=", "combine=FieldCheck"]


def token_rule(line: str, token: str) -> bool:
    before = {"/", "?", "&"}
    for m in re.finditer(re.escape(token), line):
        i, j = m.start(), m.end()
        ok_before = i == 0 or line[i - 1] in before or line[i - 1] in " \t\n\r\f\v"
        ok_after = j == len(line) or line[j] == "&" or line[j] in " \t\n\r\f\v"
        if ok_before and ok_after:
            return True
    return False


def extract_rule(line: str, trim: int = 14):
    part = line[line.find("a=query"):]
    if re.search(r"%(?![0-9A-Fa-f]{2})", part):
        return None, "bad_escape"
    decoded = "/" + urllib.parse.unquote_to_bytes(part.replace("+", " ")).decode("utf-8", "replace")
    if len(decoded) < trim:
        return None, "too_short"
    return decoded[: len(decoded) - trim], None


lines = st.lists(st.sampled_from(PIECES), min_size=0, max_size=14).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=1, max_size=40))
def test_rules_match_python(spark, batch):
    # Made up for the test: random log lines assembled from parameter pieces.
    rows = [("t", 0, i, None, 0, None, line.encode("utf-8")) for i, line in enumerate(batch)]
    df = spark.createDataFrame(rows, MESSAGES)
    kept = logs.with_query(logs.filter_searches(logs.decode_lines(df), DEFAULT), DEFAULT).collect()
    got = {r.record_offset: (r.query, r.reason) for r in kept}
    for i, line in enumerate(batch):
        keep = all(token_rule(line, t) for t in ("a=query", "combine=fieldcheck", "start=1"))
        assert (i in got) == keep, line
        if keep:
            query, reason = extract_rule(line)
            if reason:
                assert got[i] == (None, reason), line
            else:
                # Invalid UTF-8 may become one or more U+FFFD; compare with them folded.
                folded = re.sub("�+", "�", got[i][0] or "")
                assert (folded, got[i][1]) == (re.sub("�+", "�", query), None), line
