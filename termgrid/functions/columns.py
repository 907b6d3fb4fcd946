"""Column-expression helpers shared by the operators.

Everything here builds JVM-side Spark expressions: no Python runs per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Unicode white space as trimmed everywhere (text cells, names, parameters):
# tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space, the
# U+2000..U+200A spaces, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex fragment for the same set: with UNICODE_CHARACTER_CLASS, \s is
# the Unicode White_Space property, which is exactly the set above.
_WS_TRIM = r"(?U)^\s+|\s+$"

WEEKDAYS_TAUGHT = ["M", "T", "W", "R", "F"]  # Monday..Friday, R is Thursday

# First slot starts at 08:00 (minute 480); 24 half-hour slots end at 20:00.
DAY_START_MIN = 480
SLOT_MIN = 30
SLOTS_PER_DAY = 24


def uws_trim(c: Column) -> Column:
    """Trim all Unicode white space (no-break space included) from both ends."""
    return F.regexp_replace(c, _WS_TRIM, "")


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters are left untouched."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern to an anchored Java regex.

    ``%`` is any run, ``_`` one character, every other character (backslash
    included) is literal. The result matches ignoring ASCII case only, as
    Java's ``(?i)`` without the Unicode-case flag does.
    """
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isalnum() or ch == " ":
            out.append(ch)
        else:
            out.append("\\" + ch if ord(ch) < 128 else re.escape(ch))
    return "(?is)^" + "".join(out) + "$"


def ilike_ascii(c: Column, pattern: str) -> Column:
    """``c LIKE pattern`` ignoring ASCII case; NULL input never matches."""
    return F.coalesce(c.rlike(like_to_regex(pattern)), F.lit(False))


def ilike_any(c: Column, patterns: Iterable[str]) -> Column:
    """True when ``c`` matches any of the LIKE patterns (ASCII case ignored)."""
    pats = list(patterns)
    if not pats:
        return F.lit(False)
    rx = "(?is)^(?:" + "|".join(like_to_regex(p)[6:-1] for p in pats) + ")$"
    return F.coalesce(c.rlike(rx), F.lit(False))


def contains_like_ascii(c: Column, text: str) -> Column:
    """``c LIKE '%text%'`` ignoring ASCII case (wildcards in text stay active)."""
    return ilike_ascii(c, "%" + text + "%")


def weekday_order(c: Column, other: int = 6) -> Column:
    """M, T, W, R, F as 1..5 and anything else as ``other``."""
    return (
        F.when(c == "M", 1)
        .when(c == "T", 2)
        .when(c == "W", 3)
        .when(c == "R", 4)
        .when(c == "F", 5)
        .otherwise(other)
    )


def hhmm(hour: Column, minute: Column) -> Column:
    """Zero-padded 'HH:MM', NULL when either part is NULL."""
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0"))


def start_minute(prefix: str = "") -> Column:
    return F.col(prefix + "starthour") * 60 + F.col(prefix + "startmin")


def end_minute(prefix: str = "") -> Column:
    return F.col(prefix + "endhour") * 60 + F.col(prefix + "endmin")


def slot_range() -> tuple[Column, Column]:
    """First and last half-hour slot a meeting overlaps.

    Slot i covers [480+30i, 510+30i). A meeting [s, e) overlaps slot i when
    s < 510+30i and 480+30i < e, which gives lo = floor((s-480)/30) and
    hi = ceil((e-480)/30) - 1, clipped to 0..23. A meeting that does not end
    after its start overlaps none, shown by hi = -1. The caller keeps lo <= hi
    and drops NULL times first (greatest/least skip NULLs).
    """
    s = start_minute()
    e = end_minute()
    lo = F.greatest(F.lit(0), F.floor((s - DAY_START_MIN) / SLOT_MIN).cast("int"))
    last = F.least(
        F.lit(SLOTS_PER_DAY - 1), (F.ceil((e - DAY_START_MIN) / SLOT_MIN) - 1).cast("int")
    )
    hi = F.when(e > s, last).otherwise(-1)
    return lo, hi


def times_known() -> Column:
    return (
        F.col("starthour").isNotNull()
        & F.col("startmin").isNotNull()
        & F.col("endhour").isNotNull()
        & F.col("endmin").isNotNull()
    )


def shl(value: Column, bits: Column | int) -> Column:
    """``value << bits`` where the shift may be a column."""
    return F.call_function("shiftleft", value, bits if isinstance(bits, Column) else F.lit(bits))


def shr(value: Column, bits: Column | int) -> Column:
    """``value >> bits`` where the shift may be a column."""
    return F.call_function("shiftright", value, bits if isinstance(bits, Column) else F.lit(bits))


def slot_mask() -> Column:
    """24-bit mask of the slots a timed meeting row occupies (0 when none).

    Bits lo..hi set: (1 << (hi+1)) - (1 << lo). Rows with NULL times or an
    empty range occupy nothing.
    """
    lo, hi = slot_range()
    one = F.lit(1).cast("long")
    return F.when(
        times_known() & (lo <= hi),
        shl(one, hi + 1) - shl(one, lo),
    ).otherwise(F.lit(0).cast("long"))


def subject_of(code: Column) -> Column:
    """Text of a course code before its first space ('MATH 1010U' -> 'MATH')."""
    return F.substring_index(code, " ", 1)


def parse_clock(text: str | None) -> int | None:
    """'H:MM' or 'HH:MM' to minutes of day; None or '' gives None."""
    if text is None or str(text).strip() == "":
        return None
    m = re.fullmatch(r"\s*(\d{1,2}):(\d{1,2})\s*", str(text))
    if not m:
        raise ValueError(f"not a clock time: {text!r}")
    return int(m.group(1)) * 60 + int(m.group(2))


def constant(spark: SparkSession, value: Column):
    """The value of an expression that reads no table, so that scans can filter by it."""
    return spark.range(1).select(value).first()[0]


def avoided_codes(avoid: Column) -> Column:
    """Course codes of a comma-separated avoid list: 'csci3030, phy 1010' gives CSCI 3030U and PHY 1010U.

    Each match takes an item's first letters and digits and runs on to the next
    comma, so an item gives one code, or none if it has no such run.
    """
    found = F.regexp_extract_all(F.upper(F.coalesce(avoid, F.lit(""))), F.lit(r"([A-Z]+\s*[0-9]+)[^,]*"), F.lit(1))
    return F.transform(found, lambda run: F.regexp_replace(run, r"\s*([0-9]+)", " $1U"))


def search_words(query: Column) -> tuple[Column, Column]:
    """Required and optional words of a keyword query, each in query order.

    Words are runs of a-z, 0-9 and '+'. One that begins with '+' is required,
    without that '+'.
    """
    text = F.lower(F.coalesce(query, F.lit("")))
    required = F.regexp_extract_all(text, F.lit(r"(?<![0-9a-z+])\+([0-9a-z+]*)"), F.lit(1))
    optional = F.regexp_extract_all(text, F.lit(r"(?<![0-9a-z+])([0-9a-z][0-9a-z+]*)"), F.lit(1))
    return required, optional


# Letters by which texts and the words looked for in them are brought together.
PIECE = 3


def short_pieces(text: Column, longest: int = PIECE) -> Column:
    """Every distinct run of at most ``longest`` characters in a text, the empty one included.

    A text that contains a word has the word's first ``longest`` characters among these, so
    words meet the texts that may hold them by an equal piece.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    lengths = F.array(*map(F.lit, range(longest + 1)))
    return F.array_distinct(F.flatten(F.transform(places, lambda i: F.transform(lengths, lambda n: F.substring(text, i, n)))))
