"""Text functions for stored pages: number parsing, url pieces and HTML text.

All of them are Column -> Column expressions that run inside the JVM, so they stay in
whole-stage code generation and never ship rows to Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# The most frequent named character references, checked before the standard's full table.
NAMED_ENTITIES: dict[str, str] = {
    "amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": "\u00a0",
}
#: Names that count without a semicolon as well, the longest first.
BARE_ENTITIES = sorted((n for n in html5 if not n.endswith(";")), key=lambda n: (-len(n), n))
#: Every standard name, between \\x02 and \\x01, and then its characters. A text to search costs far
#: less to plan than a map of as many entries.
ENTITIES = "".join(f"\x02{name}\x01{chars}" for name, chars in html5.items()) + "\x02"
#: Numbers from 128 to 159 stand for the characters of this old code page where it has one.
CODE_PAGE = [bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)]
INVALID_CHARACTER = "\ufffd"

_INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def last_path_segment(href: Column) -> Column:
    """Text after the last '/' of a link."""
    return F.substring_index(href, "/", -1)


def strip_thousands(text: Column) -> Column:
    """Removes the thousands separators (commas) of a displayed number."""
    return F.replace(text, F.lit(","), F.lit(""))


def parse_int(text: Column) -> Column:
    """Decimal integer text, surrounding white space allowed, to BIGINT; else null."""
    return F.when(text.rlike(_INT_PATTERN), F.trim(text).try_cast("bigint"))


def parse_percent(text: Column) -> Column:
    """Drops the last character, whatever it is, then parses a whole number."""
    return parse_int(F.left(text, F.length(text) - 1))


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when the text contains any of the literal keywords."""
    expr = F.lit(False)
    for keyword in keywords:
        expr = expr | text.contains(keyword)
    return expr


def count_or_zero(value: Column) -> Column:
    """A count that defaults to 0 when it is missing."""
    return F.coalesce(value, F.lit(0))


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _numbered_character(code: Column) -> Column:
    """The character of a numeric reference; empty for control codes, which stand for nothing."""
    nothing = (code.between(1, 8) | code.isin(11, 127) | code.between(14, 31) | code.between(0xFDD0, 0xFDEF)
               | (code.bitwiseAND(0xFFFE) == 0xFFFE))
    return (F.when(code.isNull() | (code == 0) | code.between(0xD800, 0xDFFF) | (code > 0x10FFFF),
                   F.lit(INVALID_CHARACTER))
            .when(code.between(128, 159), F.get(F.array(*[F.lit(c) for c in CODE_PAGE]),
                                                (code - 128).cast("int")))
            .when(nothing, F.lit(""))
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")))


def html_unescape(text: Column) -> Column:
    """Decodes the standard's named character references and &#NN; / &#xHH; numbers.

    The text is split on '&'; every piece after the first is checked for a reference at
    its start, which is replaced by its character. One pass, so '&amp;lt;' gives '&lt;'.
    Numbers and some names count without their semicolon too. Unknown names stay as they are;
    numbers that are no character give U+FFFD.
    """
    def after(piece: Column, found: Column) -> Column:
        return F.substr(piece, F.length(found) + 1)

    def numbered(piece: Column) -> Column:
        number = F.regexp_extract(piece, r"^#0*([0-9]*)", 1)
        hexa = F.regexp_extract(piece, r"^#[xX]0*([0-9a-fA-F]*)", 1)
        code = F.when(piece.rlike("^#[xX]"), F.when(F.length(hexa) <= 6, F.conv(
            F.concat(F.lit("0"), hexa), 16, 10))).when(F.length(number) <= 7, F.concat(F.lit("0"), number))
        return F.concat(once(code.cast("int"), _numbered_character),
                        F.regexp_replace(piece, r"^#(?:[0-9]+|[xX][0-9a-fA-F]+);?", ""))

    def named(piece: Column) -> Column:
        full = F.regexp_extract(piece, r"^[A-Za-z][A-Za-z0-9]*;", 0)
        bare = F.regexp_extract(piece, f"^(?:{'|'.join(BARE_ENTITIES)})", 0)
        entry = lambda name: F.concat(F.lit("\x02"), name, F.lit("\x01"))
        found = F.when(F.lit(ENTITIES).contains(entry(full)), full).otherwise(bare)
        return once(found, lambda name: F.when(name == "", F.concat(F.lit("&"), piece)).otherwise(F.concat(
            F.substring_index(F.split_part(F.lit(ENTITIES), entry(name), F.lit(2)), "\x02", 1),
            after(piece, name))))

    def decode(piece: Column) -> Column:
        expr = F
        for known, chars in NAMED_ENTITIES.items():
            expr = expr.when(piece.startswith(known + ";"), F.concat(
                F.lit(chars), F.substring(piece, len(known) + 2, 1 << 30)))
        return expr.when(piece.rlike(r"^#(?:[0-9]|[xX][0-9a-fA-F])"), numbered(piece)).otherwise(named(piece))

    pieces = F.split(text, "&", -1)
    joined = F.array_join(
        F.transform(pieces, lambda p, i: F.when(i == 0, p).otherwise(decode(p))), "")
    return F.when(text.contains("&"), joined).otherwise(text)


def html_text(fragment: Column) -> Column:
    """The text of an HTML fragment: tags removed, references decoded, not trimmed."""
    return html_unescape(F.regexp_replace(fragment, r"</?[A-Za-z!?][^>]*>", ""))
