"""Column expressions shared by the listing jobs.

Everything here builds a Spark ``Column``; nothing runs Python per row.  The
rules follow how listing payloads are read: Unicode whitespace
collapsing, loose digit-only integer parsing, strict comma-tolerant parsing and
Python's round-half-even on the exact binary value of a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# Unicode whitespace as Python's ``\s`` sees it.  Java's ``(?U)\s`` misses the
# four information separators U+001C..U+001F, so they are added explicitly.
WS_RUN = r"(?U)[\s\x1c-\x1f]+"

_SPLIT = 134217729.0  # 2**27 + 1, Dekker's splitting constant


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Collapse every run of Unicode whitespace to one space and trim; NULL gives ''."""
    return F.trim(F.regexp_replace(F.coalesce(col(c), F.lit("")), WS_RUN, " "))


def nonblank(c) -> Column:
    """NULL for NULL or '' values, the value otherwise."""
    return F.nullif(col(c), F.lit(""))


def join_nonempty(sep: str, *parts) -> Column:
    """Join parts with ``sep``, skipping NULL and '' parts."""
    return F.concat_ws(sep, *[nonblank(p) for p in parts])


def py_round(c, ndigits: int) -> Column:
    """Round a double half-to-even on its exact binary value, as Python's ``round``.

    ``x * 10**n`` is computed together with its exact rounding error (Dekker's
    error-free product), so a product that lands on a .5 tie in floating point is
    resolved by the sign of the error, which is what rounding the exact value means.
    """
    x = col(c).cast("double")
    f = float(10 ** ndigits)
    p = x * F.lit(f)
    t = x * F.lit(_SPLIT)
    xh = t - (t - x)
    xl = x - xh
    ft = f * _SPLIT
    fh = ft - (ft - f)
    fl = f - fh
    err = ((xh * F.lit(fh) - p) + xh * F.lit(fl) + xl * F.lit(fh)) + xl * F.lit(fl)
    fl_p = F.floor(p).cast("double")
    tie = (p - fl_p) == F.lit(0.5)
    r = (
        F.when(tie & (err > 0), fl_p + F.lit(1.0))
        .when(tie & (err < 0), fl_p)
        .otherwise(F.rint(p))
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(r / F.lit(f))


def loose_int(c) -> Column:
    """Keep only digits and '-', then parse as a long; NULL if nothing parses.

    '1,000원' gives 1000 and '1234.5' gives 12345.
    """
    s = F.regexp_replace(F.coalesce(col(c).cast("string"), F.lit("")), r"[^0-9\-]", "")
    return F.when(s.rlike(r"^-?[0-9]+$"), (s).try_cast("bigint"))


def loose_float(c) -> Column:
    """Keep digits, '-' and '.', then parse as a double; NULL if nothing parses."""
    s = F.regexp_replace(F.coalesce(col(c).cast("string"), F.lit("")), r"[^0-9.\-]", "")
    return F.when(
        s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), (s).try_cast("double")
    )


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time per row, however often ``use`` names it.

    Spark computes an expression anew in each branch that names it, which for
    a parsed payload costs a whole parse every time.
    """
    return F.get(F.transform(F.array(value), use), 0)


def json_documents(text, schema: str | DataType) -> Column:
    """``text`` parsed as one JSON document: an array with it alone, else NULL.

    Strict: no single quotes and nothing after the document; repeated keys and
    any size are fine.  A second element behind the document shows whether the
    text ended where its document does.
    """
    closed = F.concat(F.lit("["), col(text), F.lit(",{}]"))
    parsed = F.from_json(closed, ArrayType(schema) if isinstance(schema, DataType) else f"array<{schema}>",
                         {"allowSingleQuotes": "false"})
    return once(parsed, lambda p: F.when(F.size(p) == 2, F.slice(p, 1, 1)))


def valid_json(text) -> Column:
    """True if ``text`` is one valid JSON document."""
    return json_documents(text, "string").isNotNull()


def strict_int(c) -> Column:
    """Drop thousands commas and parse a plain integer; anything else is NULL."""
    s = F.replace(col(c), F.lit(","), F.lit(""))
    return F.regexp_extract(s, r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("bigint")


def strict_float(c) -> Column:
    """Drop thousands commas and parse a plain decimal number ('1d' fails)."""
    s = F.replace(col(c), F.lit(","), F.lit(""))
    return F.regexp_extract(s, r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$", 1).try_cast("double")


def contains_any(text: Column, words) -> Column:
    """True if ``text`` contains any non-empty word of a literal list as a substring.

    One regular expression of quoted alternatives is used, so a long word list
    stays a single expression in the generated code.
    """
    words = [w for w in dict.fromkeys(words) if w]
    if not words:
        return F.lit(False)
    return F.coalesce(text.rlike("|".join(f"\\Q{w}\\E" for w in words)), F.lit(False))


def array_contains_any(text: Column, words: Column) -> Column:
    """True if ``text`` contains any non-empty element of an array column."""
    return F.exists(words, lambda w: (F.length(w) > 0) & (F.instr(text, w) > 0))


def html_escape(c) -> Column:
    """Escape &, <, >, double and single quotes, as Python's ``html.escape``."""
    s = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    for a, b in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s


def fmt_thousands(c) -> Column:
    """Integer with thousands commas, like Python's ``f'{v:,}'`` for ints."""
    v = col(c).cast("bigint")
    return F.when(v < 0, F.concat(F.lit("-"), F.format_number(-v, 0))).otherwise(
        F.format_number(v, 0)
    )


def fmt_krw(c) -> Column:
    """NULL → '-'; a multiple of 100,000,000 (0 included) → 'N억'; else '1,234원'."""
    v = col(c).cast("bigint")
    return (
        F.when(v.isNull(), F.lit("-"))
        .when(F.pmod(v, F.lit(100000000)) == 0, F.concat(F.floor(v / 100000000).cast("string"), F.lit("억")))
        .otherwise(F.concat(fmt_thousands(v), F.lit("원")))
    )


def fmt_fixed(c, ndigits: int) -> Column:
    """A double as fixed-point text with ``ndigits`` decimals, rounded as Python."""
    r = py_round(c, ndigits)
    s = F.regexp_replace(F.format_number(F.abs(r), ndigits), ",", "")
    return F.when(r.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("")), s)
    )


def sha1_prefix16(*parts) -> Column:
    """First 16 hex digits of SHA-1 over parts joined by '|', NULL parts as ''."""
    joined = F.concat_ws("|", *[F.coalesce(col(p), F.lit("")) for p in parts])
    return F.substring(F.sha1(F.encode(joined, "UTF-8")), 1, 16)
