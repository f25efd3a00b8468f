"""Column expressions for the text analysers.

Everything here is a built-in Spark expression (regular expressions, array
higher-order functions, ``translate``), so tokenising stays on the JVM.
"""

from __future__ import annotations

import itertools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A maximal run of Unicode letters and decimal digits (Java regex syntax).
WORD_RUN = r"[\p{L}\p{Nd}]+"
#: One Han character.
HAN_CHAR = r"\p{IsHan}"
#: A run of letters or digits that are not Han characters.
OTHER_RUN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]+"
#: Pieces that cover a text completely: Han runs, other letter/digit runs,
#: and separator runs, in text order.
PIECES = rf"({HAN_CHAR}+|{OTHER_RUN}|[^\p{{L}}\p{{Nd}}\p{{IsHan}}]+)"
#: Words of the standard analyser: every Han character alone, every other
#: letter/digit run whole.
STANDARD_WORD = rf"({HAN_CHAR}|{OTHER_RUN})"

#: Letters without a canonical decomposition that folding still rewrites,
#: in the order the autocomplete fields list them.
FOLD_EXPANSIONS = [("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"),
                   ("ł", "l"), ("đ", "d"), ("þ", "th")]


def _decomposition_table() -> tuple[str, str]:
    """Characters whose canonical decomposition, with combining marks
    dropped, is a single different character (é -> e, й -> и, ...).

    Built from the Unicode database by rule rather than listed by hand.
    Hangul syllables are left alone: their decomposition is a jamo sequence,
    not a base letter with marks.
    """
    source, target = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF or 0xAC00 <= cp <= 0xD7A3:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            source.append(ch)
            target.append(base)
    for letter, replacement in FOLD_EXPANSIONS:
        if len(replacement) == 1:
            source.append(letter)
            target.append(replacement)
    return "".join(source), "".join(target)


_FOLD_FROM, _FOLD_TO = _decomposition_table()
#: Texts that folding only lower-cases: ASCII and the common Han characters.
_PLAIN = r"^[\x00-\x7F\u4E00-\u9FFF]*+$"


def fold(text: Column) -> Column:
    """Lower-case, strip diacritics and expand the listed ligatures.

    Used by every autocomplete analyser and by the key of a typed input.
    """
    out = F.translate(F.lower(text), _FOLD_FROM, _FOLD_TO)
    out = F.regexp_replace(out, r"\p{Mn}+", "")
    for letter, replacement in FOLD_EXPANSIONS:
        if len(replacement) > 1:
            out = F.replace(out, F.lit(letter), F.lit(replacement))
    return F.when(text.rlike(_PLAIN), F.lower(text)).otherwise(out)


def fold_python(text: str) -> str:
    """The same folding in plain Python, for tests and for tiny inputs on
    the Spark driver (a single query string)."""
    lowered = text.lower()
    base = "".join(c for c in unicodedata.normalize("NFD", lowered)
                   if not unicodedata.combining(c))
    for letter, replacement in FOLD_EXPANSIONS:
        base = base.replace(letter, replacement)
    return base


def word_runs(text: Column) -> Column:
    """Array of the maximal letter/digit runs of ``text``."""
    return F.regexp_extract_all(text, F.lit(f"({WORD_RUN})"), 1)


def ngrams(text: Column, low: int = 2, high: int = 3) -> Column:
    """Array of the grams of length ``low``..``high`` inside each word run,
    by start offset then length; the array index is the token position.
    A one-character run emits nothing; grams never cross runs."""
    runs = word_runs(text)

    sizes = high - low + 1

    def grams_of_run(r: Column) -> Column:
        n = F.length(r)

        def place(k: Column) -> tuple[Column, Column]:
            return F.floor(k / sizes).cast("int"), k % sizes + low

        numbers = F.filter(F.sequence(F.lit(0), (n - low + 1) * sizes - 1), lambda k: place(k)[0] + place(k)[1] <= n)
        return F.when(n >= low, F.transform(numbers, lambda k: F.substring(r, place(k)[0] + 1, place(k)[1]))).otherwise(
            F.array().cast("array<string>"))

    return F.flatten(F.transform(runs, grams_of_run))


def prefixes(text: Column, high: int = 10) -> Column:
    """Prefixes of 1..min(high, length) code points of ``text``; empty for
    an empty text."""
    n = F.least(F.length(text), F.lit(high))
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n),
                                      lambda k: F.substring(text, 1, k))
                  ).otherwise(F.array().cast("array<string>"))


def word_prefixes(text: Column, high: int = 10) -> Column:
    """Prefixes up to ``high`` code points of every word run of ``text``."""
    return F.flatten(F.transform(word_runs(text), lambda r: prefixes(r, high)))


def standard_words(text: Column) -> Column:
    """Words of the standard analyser (Han characters singly), unfolded."""
    return F.regexp_extract_all(text, F.lit(STANDARD_WORD), 1)


def pieces_with_offsets(text: Column) -> Column:
    """Array of structs ``(piece, off, kind)`` covering ``text`` in order.

    ``kind`` is ``han`` for a Han run, ``word`` for another letter/digit run
    and ``sep`` for anything else; ``off`` is the code-point offset."""
    pieces = F.regexp_extract_all(text, F.lit(PIECES), 1)
    init = F.struct(F.lit(0).alias("off"),
                    F.array().cast("array<struct<piece:string,off:int,kind:string>>")
                    .alias("acc"))

    def step(acc: Column, p: Column) -> Column:
        kind = (F.when(p.rlike(rf"^{HAN_CHAR}"), F.lit("han"))
                .when(p.rlike(r"^[\p{L}\p{Nd}]"), F.lit("word"))
                .otherwise(F.lit("sep")))
        item = F.struct(p.alias("piece"), acc["off"].alias("off"), kind.alias("kind"))
        return F.struct((acc["off"] + F.length(p)).alias("off"),
                        F.array_append(acc["acc"], item).alias("acc"))

    return F.aggregate(pieces, init, step, lambda acc: acc["acc"])


def _one_of(words: list[str]) -> str:
    """Pattern of the longest of the sorted, distinct ``words`` that follows.
    Words share their beginnings, and many first characters are told apart by
    halves, so a text is compared with a few words only."""
    groups = [(first, [word[1:] for word in group]) for first, group in itertools.groupby(words, lambda word: word[0])]

    def branch(first: str, rest: list[str]) -> str:
        longer = [word for word in rest if word]
        return first + (f"(?:{_one_of(longer)}){'?' if len(longer) < len(rest) else ''}" if longer else "")

    def half(part: list) -> str:
        if len(part) <= 4:
            return "|".join(branch(*group) for group in part)
        left, right = part[:len(part) // 2], part[len(part) // 2:]
        return f"(?=[{left[0][0]}-{left[-1][0]}])(?:{half(left)})|{half(right)}"

    return half(groups)


def longest_words(han_words: list[str]) -> str:
    """Pattern (Java regex) of the tokens of a text, one group: at each Han
    character the longest of the words, or else the character alone; any other
    letter/digit run whole."""
    words = f"{_one_of(sorted(set(han_words)))}|" if han_words else ""
    return f"({words}{HAN_CHAR}|{OTHER_RUN})"


def trim_blank(text: Column) -> Column:
    """Trim spaces, tabs, ideographic spaces, CR and LF at both ends."""
    return F.regexp_replace(text, r"^[\s　]+|[\s　]+$", "")
