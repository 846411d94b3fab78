"""Text clean-up expressions used to conform free-text names.

Everything here returns a :class:`pyspark.sql.Column` built from JVM-side
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. F.trim alone removes only the space character.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Runs of letters and runs of non-letters; title-casing capitalises the first
# character of every run, which upper-cases a letter that starts the text or
# follows any non-letter.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_whitespace(col: Column) -> Column:
    """Remove Unicode white space from both ends of the text.

    Text that starts and ends with a visible ASCII character, as nearly all does, is
    returned as it is: comparing two characters costs far less than trimming.
    """
    clean = col.between("!", "~") & F.substring(col, -1, 1).between("!", "~")
    return F.when(clean, col).otherwise(F.btrim(col, F.lit(UNICODE_WHITESPACE)))


def is_blank(col: Column) -> Column:
    """True when the text is empty once surrounding white space is removed."""
    return strip_whitespace(col) == F.lit("")


def title_case(col: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    All other letters are lower-cased, so ``kamar-taj`` becomes ``Kamar-Taj``
    and ``BANCO T.U.C.A.N.O`` becomes ``Banco T.U.C.A.N.O``. ``initcap`` only
    starts words after spaces, which is why it is not used.
    """
    runs = F.regexp_extract_all(col, F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def match_key(col: Column) -> Column:
    """Lower-case the text and drop every character outside ``a-z`` and ``0-9``.

    Accented letters are dropped, not folded: ``Veículos`` keys as ``vculos``.
    """
    return F.regexp_replace(F.lower(col), "[^a-z0-9]", "")


def canonical_text(col: Column) -> Column:
    """Strip surrounding white space and title-case: the canonical spelling
    of a name before any alias is applied."""
    return title_case(strip_whitespace(col))
