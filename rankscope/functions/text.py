"""Column expressions over raw log text.  All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that may stand before and after a whole ``name=value`` token.
_TOKEN_BEFORE = r"(^|[/?&\s])"
_TOKEN_AFTER = r"($|[&\s])"


def _java_quote(text: str) -> str:
    """Escape ``text`` for a Java regular expression."""
    return "".join("\\" + c if c in r"\.[]{}()<>*+-=!?^$|/&" else c for c in text)


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def has_token(line: Column, token: str) -> Column:
    """True when ``token`` occurs as a whole parameter token in ``line``.

    An occurrence counts only when it follows the line start, ``/``, ``?``,
    ``&`` or white space and is followed by ``&``, white space or the line end.
    Case-sensitive and applied to the raw (still encoded) text.
    """
    # The usual spellings are plain substring tests; the regular expression,
    # which states the whole rule, only runs on lines none of them matches.
    usual = [line.contains(b + token + "&") for b in ("&", "/", "?")]
    return usual[0] | usual[1] | usual[2] | line.rlike(_TOKEN_BEFORE + _java_quote(token) + _TOKEN_AFTER)


def search_predicate(line: Column, match: str, tokens: Iterable[str], substrings: Iterable[str]) -> Column:
    """The search filter: whole tokens (``match="token"``) or plain substrings."""
    if match == "token":
        parts = [has_token(line, t) for t in tokens]
    elif match == "substring":
        parts = [line.contains(s) for s in substrings]
    else:
        raise ValueError(f"unknown match mode {match!r}")
    pred = parts[0]
    for p in parts[1:]:
        pred = pred & p
    return pred


def query_part(line: Column, marker: str) -> Column:
    """The line from the first occurrence of ``marker`` to its end."""
    return F.substr(line, F.instr(line, marker))


def has_bad_escape(text: Column) -> Column:
    """True when ``text`` holds a ``%`` not followed by two hex digits."""
    return text.rlike("%(?![0-9A-Fa-f]{2})")


def percent_decode(text: Column) -> Column:
    """Form decoding: ``+`` is a space, ``%XY`` a byte, bytes read as UTF-8.

    Invalid UTF-8 becomes U+FFFD; a malformed escape gives null.
    """
    return F.try_url_decode(text)


def drop_last(text: Column, n: int) -> Column:
    """``text`` without its last ``n`` code points (empty when shorter)."""
    return F.left(text, F.length(text) - F.lit(n))
