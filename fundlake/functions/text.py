"""Text cleaning and name parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plan keywords, in priority order, with the value they map to.
PLAN_KEYWORDS = (("DIRECT", "Direct"), ("REGULAR", "Regular"), ("RETAIL", "Retail"),
                 ("INSTITUTIONAL", "Institutional"))
# Option keywords, in priority order; the old name Dividend maps to IDCW.
OPTION_KEYWORDS = (("GROWTH", "Growth"), ("IDCW", "IDCW"), ("DIVIDEND", "IDCW"), ("BONUS", "Bonus"))
# Words that, right after a dash, end the base fund name.
SUFFIX_WORDS = ("DIRECT", "REGULAR", "RETAIL", "INSTITUTIONAL", "GROWTH", "IDCW", "DIVIDEND", "BONUS")
# Asset class implied by the sub-category when a category has no "Asset - Sub" part.
ASSET_CLASS_HINTS = (("Gilt", "Debt Scheme"), ("Income", "Debt Scheme"),
                     ("Money Market", "Debt Scheme"), ("ELSS", "Equity Scheme"),
                     ("Growth", "Equity Scheme"))
OTHER_ASSET_CLASS = "Other Scheme"
# ISIN placeholders meaning "no ISIN".
MISSING_ISIN = ("-", "nan", "")


# White space stripped at both ends of text fields: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove white space (including carriage returns) at both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITE_SPACE))


def _first_keyword(name: Column, keywords) -> Column:
    upper = F.upper(name)
    expr = None
    for needle, value in keywords:
        cond = upper.contains(needle)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def plan_type(name: Column) -> Column:
    """First plan keyword contained anywhere in the name, by priority; else null."""
    return _first_keyword(name, PLAN_KEYWORDS)


def option_type(name: Column) -> Column:
    """First option keyword contained anywhere in the name, by priority; else null."""
    return _first_keyword(name, OPTION_KEYWORDS)


def base_fund_name(name: Column) -> Column:
    """Name up to the first dash that a plan or option word follows, without dashes and white space at its ends.

    The name is split at every dash; the parts before the first one that starts with such a word are kept.
    """
    parts = F.split(name, "[-–]")
    suffix = F.transform(parts, lambda part, i: (i > 0) & F.upper(F.regexp_extract(part, r"^\s*(\w+)", 1)).isin(*SUFFIX_WORDS))
    kept = F.array_position(suffix, True) - 1
    size = F.aggregate(F.slice(parts, F.lit(1), F.greatest(kept, F.lit(0)).cast("int")), F.lit(-1), lambda n, part: n + F.length(part) + 1)
    return F.btrim(F.when(kept > 0, F.substring(name, F.lit(1), size)).otherwise(name), F.lit(WHITE_SPACE + "-–"))


def category_parts(raw: Column) -> Column:
    """Split a raw category into struct(structure_type, asset_class, sub_category).

    What stands in brackets at the end is "asset class - sub-category" or a sub-category alone.
    """
    text = strip_ws(raw)
    opened = F.locate("(", text, 2)
    inner = F.substring(text, opened + 1, F.length(text) - opened - 1)
    bracketed = (opened > 0) & text.endswith(")") & (inner != "")
    halves = F.split(inner, r"\s+-\s+", 2)
    both = (F.size(halves) == 2) & (halves[0] != "") & (halves[1] != "")
    sub = F.when(bracketed, strip_ws(F.when(both, halves[1]).otherwise(inner))).otherwise(text)
    hinted = F.lit(OTHER_ASSET_CLASS)
    for name, asset_class in ASSET_CLASS_HINTS:
        hinted = F.when(sub == name, asset_class).otherwise(hinted)
    asset = F.when(bracketed & both, strip_ws(halves[0])).when(bracketed, hinted).otherwise(F.lit(OTHER_ASSET_CLASS))
    structure = F.when(bracketed, strip_ws(F.substring(text, F.lit(1), opened - 1))).otherwise(text)
    return F.struct(structure.alias("structure_type"), asset.alias("asset_class"), sub.alias("sub_category"))


def amc_short_name(name: Column) -> Column:
    """House name without the first "Mutual Fund" (any case) and all after it."""
    return strip_ws(F.regexp_replace(name, r"(?is)mutual fund.*$", ""))


def missing_isin_to_null(c: Column) -> Column:
    """Trimmed ISIN, or null for the placeholders '-', 'nan' and ''."""
    v = strip_ws(c)
    return F.when(v.isin(*MISSING_ISIN) | v.isNull(), F.lit(None).cast("string")).otherwise(v)


def txn_type_canonical(c: Column) -> Column:
    """SIP, Lumpsum or Redemption by trimmed case-insensitive match, else Unknown."""
    u = F.upper(strip_ws(c))
    return (F.when(u == "SIP", F.lit("SIP"))
            .when(u == "LUMPSUM", F.lit("Lumpsum"))
            .when(u == "REDEMPTION", F.lit("Redemption"))
            .otherwise(F.lit("Unknown")))
