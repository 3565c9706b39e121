"""String helpers as native Column expressions (no Python UDFs).

Spark's ``trim`` only removes spaces, and Spark has no Unicode ``normalize``; the
helpers here cover those gaps with regular expressions and a ``translate`` table.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it (Java regex syntax).
WS_CLASS = r"[\t\n\x0b\f\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends (tabs, newlines, no-break spaces...)."""
    return F.regexp_replace(_col(c), rf"\A{WS_CLASS}+|{WS_CLASS}+\z", "")


def clean_lower(c) -> Column:
    """Lower-case and strip Unicode white space at both ends."""
    return strip_ws(F.lower(_col(c)))


def is_blank(c) -> Column:
    """True when null or made only of white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike(rf"[^{WS_CLASS[1:-1]}]")


def has_text(c) -> Column:
    """True when not null and holding at least one non-white-space character."""
    return F.coalesce(_col(c).rlike(rf"[^{WS_CLASS[1:-1]}]"), F.lit(False))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus marks.

    Built from the Unicode database, so ``translate`` can do in one pass what NFD plus mark
    removal does. Only Korean syllables have several base characters.
    """
    src, dst = [], []
    for cp in range(0xC0, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.decomposition(ch)[:1] not in ("", "<"):
            decomposed = unicodedata.normalize("NFD", ch)
            base = "".join(x for x in decomposed if not unicodedata.combining(x))
            if len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def _split_syllables(text: Column) -> Column:
    """Korean syllables as the two or three letters that they are composed of."""
    def letters(ch: Column) -> Column:
        number = F.ascii(ch) - 0xAC00
        parts = [(0x1100, 19, F.floor(number / 588)), (0x1161, 21, F.floor(number % 588 / 28)),
                 (0x11A7, 28, number % 28)]
        first, middle, last = [
            F.substring(F.lit("".join(map(chr, range(start, start + n)))), (i + 1).cast("int"), F.lit(1))
            for start, n, i in parts]
        return F.when(ch.between("\uac00", "\ud7a3"), F.concat(
            first, middle, F.when(number % 28 > 0, last).otherwise(""))).otherwise(ch)

    return F.when(text.rlike("[\uac00-\ud7a3]"), F.array_join(
        F.transform(F.split(text, ""), letters), "")).otherwise(text)


def fold_accents(c) -> Column:
    """Strip, lower-case, decompose (NFD) and drop combining marks.

    Letters without a decomposition (such as 'ø') stay as they are.
    """
    src, dst = _fold_table()
    lowered = clean_lower(c)
    return _split_syllables(F.regexp_replace(F.translate(lowered, src, dst), r"\p{M}", ""))


def split_clean_lines(c) -> Column:
    """Array of the stripped, non-empty lines of a text (CR before LF removed)."""
    parts = F.split(_col(c), r"\r?\n")
    return F.filter(F.transform(parts, lambda x: strip_ws(x)), lambda x: F.length(x) > 0)


def whitespace_tokens(c) -> Column:
    """Tokens separated by runs of Unicode white space (like Python's str.split())."""
    stripped = strip_ws(_col(c))
    return F.when(F.length(stripped) == 0, F.array().cast("array<string>")).otherwise(
        F.split(stripped, f"{WS_CLASS}+"))


def title_case_runs(c) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    Digits and punctuation end a run, so "it's mp3song" becomes "It'S Mp3Song".
    """
    chars = F.split(F.lower(_col(c)), "")

    def cased(x):
        return (F.upper(x) != x) | (F.lower(x) != x)

    # Pair each character with its predecessor first, so the lambda only reads
    # array elements (expressions are not hoisted out of lambdas).
    previous = F.concat(F.array(F.lit("")), F.slice(chars, 1, F.greatest(F.size(chars) - 1,
                                                                         F.lit(0))))
    pairs = F.arrays_zip(chars.alias("ch"), previous.alias("prev"))
    titled = F.transform(pairs, lambda p: F.when(
        (p["prev"] == "") | ~cased(p["prev"]), F.upper(p["ch"])).otherwise(p["ch"]))
    return F.array_join(titled, "")


# A UUID written with '-', '_' or no separators, any case.
UUID_PATTERN = (r"[0-9a-fA-F]{8}[-_]?[0-9a-fA-F]{4}[-_]?[0-9a-fA-F]{4}[-_]?"
                r"[0-9a-fA-F]{4}[-_]?[0-9a-fA-F]{12}")
HEX_WORD_PATTERN = r"(?<![\p{L}\p{N}_])[0-9a-fA-F]{8,}(?![\p{L}\p{N}_])"


def display_title(c, empty_title: str = "Canción") -> Column:
    """Readable title of an audio key.

    In order: drop every 'outputs/', '.mp3' and '.wav'; drop UUIDs and whole words
    of 8+ hex digits; '_' and '-' become spaces; white space runs collapse and the
    ends are stripped; each letter run is capitalised. Empty gives ``empty_title``.
    """
    t = F.regexp_replace(_col(c), r"outputs/|\.mp3|\.wav", "")
    t = F.regexp_replace(t, UUID_PATTERN, "")
    t = F.regexp_replace(t, HEX_WORD_PATTERN, "")
    t = F.regexp_replace(t, r"[_-]", " ")
    t = strip_ws(F.regexp_replace(t, f"{WS_CLASS}+", " "))
    t = title_case_runs(t)
    return F.when(F.length(t) == 0, F.lit(empty_title)).otherwise(t)


def strip_leading_slashes(c) -> Column:
    return F.regexp_replace(_col(c), r"^/+", "")


def file_stem(c) -> Column:
    """Last path segment without its final extension (text after the last dot)."""
    segment = F.substring_index(strip_leading_slashes(c), "/", -1)
    return F.regexp_replace(segment, r"\.[^.]*$", "")


def format_duration(ms) -> Column:
    """'m:ss' for a position in milliseconds, floored and never negative."""
    s = F.greatest(F.lit(0), F.floor(_col(ms) / 1000)).cast("long")
    return F.format_string("%d:%02d", F.floor(s / 60).cast("long"), s % 60)


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Replace ``{name}`` placeholders of a caller-supplied template in one pass.

    The template is split on the driver into literal pieces and placeholders, so
    text substituted for one placeholder is never rescanned, and any other braces
    stay as written.
    """
    pieces: list[Column] = []
    i = 0
    while i < len(template):
        nxt = None
        for name in values:
            j = template.find("{" + name + "}", i)
            if j >= 0 and (nxt is None or j < nxt[0]):
                nxt = (j, name)
        if nxt is None:
            pieces.append(F.lit(template[i:]))
            break
        j, name = nxt
        if j > i:
            pieces.append(F.lit(template[i:j]))
        pieces.append(F.coalesce(values[name].cast("string"), F.lit("")))
        i = j + len(name) + 2
    return F.concat(*pieces) if pieces else F.lit("")


def packed_id(c) -> Column:
    """An id as bytes: 16 for a lower-case UUID with hyphens, more for any other text."""
    uuid = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
    return F.when(_col(c).rlike(uuid), F.unhex(F.translate(_col(c), "-", ""))).otherwise(
        F.concat(F.lit(bytes(17)), _col(c).cast("binary")))


def unpacked_id(c) -> Column:
    """The text that ``packed_id`` was given."""
    uuid = F.regexp_replace(F.lower(F.hex(c)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return F.when(F.length(c) == 16, uuid).otherwise(
        F.substring(c, 18, 2**31 - 1).cast("string"))
