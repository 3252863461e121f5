"""Text predicates and normalisation as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as whitespace: tab, line feed,
# vertical tab, form feed, carriage return, the separators 0x1c..0x1f, space,
# next line, no-break space, ogham space mark, en quad..hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as the body of a Java regex character class.
WS_CHARS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)
WS_CLASS = f"[{WS_CHARS}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c) -> Column:
    """True for NULL or text made only of Unicode whitespace."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters only (SQL ``btrim``)."""
    return F.btrim(_col(c), F.lit(" "))


def is_blank_spaces(c) -> Column:
    """True for NULL or text made only of spaces (a tab is content)."""
    c = _col(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def text_key(c) -> Column:
    """Duplicate-detection key: lower case, outer whitespace removed."""
    return F.lower(strip_ws(c))


def normalize_text(c) -> Column:
    """Normalise text for keyword work.

    Lower-cases, deletes every run starting ``http`` or ``www.`` up to the next
    whitespace, replaces anything but ``a-z``, digits, whitespace and the
    apostrophe by a space, collapses whitespace runs to one space and trims.
    NULL gives the empty string. Applying it twice changes nothing.
    """
    lowered = F.lower(_col(c))
    no_urls = F.regexp_replace(lowered, f"(?:http|www\\.)[^{WS_CHARS}]*", "")
    # The same as [^a-z0-9']+, but letters are ruled out by one comparison, which makes it several times faster.
    spaced = F.regexp_replace(no_urls, "[[^a-z]&&[^0-9]&&[^']]+", " ")
    return F.coalesce(F.btrim(spaced, F.lit(" ")), F.lit(""))


def word_tokens(normalized) -> Column:
    """Keyword tokens of normalised text: maximal runs of two or more ``[a-z0-9]``."""
    return F.regexp_extract_all(_col(normalized), F.lit("[a-z0-9]{2,}"), 0)


# -- reference SQL (DuckDB) ------------------------------------------------------
# The same rules written for DuckDB's RE2 engine, shared by the reference SQL
# of the operators that use them.

SQL_WS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
SQL_WS_BODY = SQL_WS[1:-1]


def sql_strip(expr: str) -> str:
    """DuckDB expression removing outer Unicode whitespace."""
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_is_blank(expr: str) -> str:
    return f"({expr} IS NULL OR regexp_full_match({expr}, '{SQL_WS}*'))"


def sql_normalize(expr: str) -> str:
    """DuckDB expression for :func:`normalize_text`."""
    lowered = f"lower({expr})"
    no_urls = f"regexp_replace({lowered}, '(http|www\\.)[^{SQL_WS_BODY}]*', '', 'g')"
    spaced = f"regexp_replace({no_urls}, '[^a-z0-9''{SQL_WS_BODY}]', ' ', 'g')"
    collapsed = f"regexp_replace({spaced}, '{SQL_WS}+', ' ', 'g')"
    return f"COALESCE(trim({collapsed}, ' '), '')"


NORMALIZE_TEXT_SQL = f"""
SELECT review_id, {sql_normalize('review_text')} AS normalized FROM scored_reviews
"""
