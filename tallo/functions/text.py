"""Text cleaning expressions: lengths, whitespace, escapes and double-encoded UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stored_length(col: Column | str) -> Column:
    """Character count after removing trailing spaces, as a bounded text column stores it."""
    return F.char_length(F.rtrim(_c(col)))


def fit_to_length(col: Column | str, limit: int) -> Column:
    """Cut the trailing spaces that run past ``limit``; longer text is left as is."""
    c = _c(col)
    return F.when(
        (F.char_length(c) > limit) & (F.char_length(F.rtrim(c)) <= limit), F.substring(c, 1, limit)
    ).otherwise(c)


def collapse_spaces(col: Column | str) -> Column:
    """Whitespace runs (space, tab, CR, LF) become one space; ends are trimmed."""
    return F.trim(F.regexp_replace(_c(col), r"[ \t\r\n]+", " "))


def clean_text(col: Column | str) -> Column:
    """Resolve ``\\r\\n`` and quotes behind any number of backslashes, collapse whitespace, trim; blank becomes null."""
    c = _c(col)
    c = F.regexp_replace(c, r'\\+"', '"')
    c = F.replace(c, F.lit("\\r\\n"), F.lit(" "))
    c = collapse_spaces(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def name_key(col: Column | str) -> Column:
    """Lower case with whitespace runs collapsed and ends trimmed; blank becomes null."""
    c = F.lower(collapse_spaces(col))
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def _cp1252_high_half() -> str:
    """Characters of the Windows-1252 bytes 0x80 to 0xBF in order (undefined bytes map to the C1 control)."""
    return "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(0x80, 0xC0))


def repair_double_utf8(col: Column | str) -> Column:
    """Undo one round of UTF-8 bytes misread as Windows-1252, in one left-to-right pass.

    'Ã' followed by the character of Windows-1252 byte b (0x80..0xBF) becomes chr(0x40 + b); 'Â' followed by
    U+00A0..U+00BF becomes that character.  No pair reaches over an 'Ã', so the text is repaired piece by piece between
    these.
    """
    misread, right = _cp1252_high_half(), "".join(chr(0x40 + b) for b in range(0x80, 0xC0))

    def drop_marks(text: Column) -> Column:
        return F.regexp_replace(text, "Â([\u00a0-\u00bf])", "$1")

    def repair(piece: Column) -> Column:
        first, rest = F.substring(piece, 1, 1), F.substring(piece, F.lit(2), F.char_length(piece))
        pair = (first != "") & F.contains(F.lit(misread), first)
        return F.when(pair, F.concat(F.translate(first, misread, right), drop_marks(rest))).otherwise(
            F.concat(F.lit("Ã"), drop_marks(piece)))

    pieces = F.split(_c(col), "Ã")
    later = F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), repair)
    return F.concat(drop_marks(F.element_at(pieces, 1)), F.array_join(later, ""))


def has_mojibake(col: Column | str) -> Column:
    """True when 'Ã' or 'Â' occurs: text that may still be double-encoded."""
    return _c(col).rlike("[ÃÂ]")
