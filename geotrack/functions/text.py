"""Text helpers: UTF-8 repair, Unicode trimming, XML escaping, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(payload: Column) -> Column:
    """Bytes as UTF-8 text; each maximal invalid subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_valid_utf8(payload: Column) -> Column:
    return F.is_valid_utf8(payload.cast("string"))


# The Unicode White_Space characters: TAB, LF, VT, FF, CR, space, NEL, NBSP,
# OGHAM SPACE MARK, EN QUAD .. HAIR SPACE (U+2000-U+200A), LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(s: Column) -> Column:
    """Strip Unicode white space (space, TAB, CR, NBSP, ...) at both ends."""
    return F.trim(s, F.lit(UNICODE_WHITE_SPACE))


def xml_escape(s: Column) -> Column:
    """Escape the five XML special characters; '&' first."""
    out = F.replace(s, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def seven_decimals(x: Column) -> Column:
    """A coordinate with exactly seven decimals, rounded from its exact value (ties to even).

    The product with 10**7 is rounded itself; only where it lands on a half can
    that change the last digit. There the product's error, which is exact when the
    factor is split into two halves, tells the side.
    """
    size, scale = F.abs(x), F.lit(1e7)
    product = size * scale
    wide = size * F.lit(134217729.0)  # 2**27 + 1
    high = wide - (wide - size)
    error = (high * scale - product) + (size - high) * scale
    whole = F.floor(product)
    rest = product - whole
    up = (rest > 0.5) | ((rest == 0.5) & ((error > 0) | ((error == 0) & (whole % 2 == 1))))
    units = whole + up.cast("bigint")
    text = F.concat(F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit("")),
                    F.floor(units / 10_000_000).cast("string"), F.lit("."),
                    F.lpad((units % 10_000_000).cast("string"), 7, "0"))
    return F.when(size < 1e8, text).otherwise(F.format_string("%.7f", x))


def shortest_number_text(x: Column) -> Column:
    """Shortest round-trip text of a double in plain positional notation.

    Integral values print without a fraction ('12', not '12.0') and no
    exponent is ever used ('10000000', '0.00001'). Spark's string cast gives
    the shortest digits, in E notation outside 1e-3 .. 1e7; the exponent is
    moved into the digits here.
    """
    s = x.cast("string")
    has_exp = s.contains("E")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mant, r"[-.]", "")
    ndig = F.length(digits)
    point = exp + 1
    shifted = (
        F.when(point >= ndig, F.concat(digits, F.repeat(F.lit("0"), point - ndig)))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                            F.substring(digits, point + 1, ndig)))
    )
    # drop trailing zeros of a fraction, then a bare trailing point
    tidy = F.regexp_replace(F.regexp_replace(shifted, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    plain = F.regexp_replace(s, r"\.0$", "")
    return F.when(has_exp, F.concat(sign, tidy)).otherwise(plain)
