"""Decoding of document bodies by their declared encoding, inside the JVM.

Spark's ``decode`` accepts only the standard charsets.  A windows-1251 body
is decoded as ISO-8859-1, which maps every byte to the code point of the
same number, and the upper 128 code points are then translated to the
characters windows-1251 assigns to those bytes.  The translation table is
built from Python's own codec, not written out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HIGH = bytes(range(0x80, 0x100))
_LATIN1_HIGH = _HIGH.decode("latin-1")
_CP1251_HIGH = _HIGH.decode("cp1251", errors="replace")

DECLARED_ENCODING = r"""^\s*<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._\-]+)["']"""

CP1251_NAMES = ("windows-1251", "cp1251", "cp-1251", "x-cp1251")
UTF8_NAMES = ("utf-8", "utf8", "")
LATIN1_NAMES = ("iso-8859-1", "latin-1", "latin1", "us-ascii", "ascii")


def declared_encoding(content: Column) -> Column:
    """Lower-case encoding named by the XML declaration; ``''`` when none."""
    head = F.decode(F.substring(content, 1, 256), "ISO-8859-1")
    return F.lower(F.regexp_extract(head, DECLARED_ENCODING, 1))


def decode_body(content: Column, encoding: Column) -> Column:
    """Body text in its declared encoding; NULL for an encoding we cannot read
    or bytes that are not valid in it."""
    latin1 = F.decode(content, "ISO-8859-1")
    # Bytes that are not valid UTF-8 make a UTF-8 body unreadable, not a body with replacement marks.
    utf8_ok = F.is_valid_utf8(content.cast("string"))
    return (F.when(encoding.isin(*CP1251_NAMES), F.translate(latin1, _LATIN1_HIGH, _CP1251_HIGH))
             .when(encoding.isin(*UTF8_NAMES) & utf8_ok, F.decode(content, "UTF-8"))
             .when(encoding.isin(*LATIN1_NAMES), latin1))
