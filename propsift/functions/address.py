"""Address resolution: society, sector and locality from a listing title and URL.

The title's address is the part after the last ``in``; its comma tokens end
with the locality.  The sector comes from the first of four ordered sources
(numbered sector in the address, sector in the URL, a well-known area name,
the token before the city), and only the winning source may name a society.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsift.functions.text import U, WS, col_of, first_group, strip_ws

DEFAULT_SOCIETY = "Independent/Authority"
DEFAULT_LOCALITY = "NCR"

# Case-insensitive (Unicode-aware) patterns.  \p{Nd} is any decimal digit.
IN_WORD = rf"(?iU){WS}+in{WS}+"
SECTOR_LONG = rf"(?iU)Sector{WS}?-?{WS}?(\p{{Nd}}+[A-Z]?)"
SECTOR_SHORT = rf"(?iU)Sec{WS}?-?{WS}?(\p{{Nd}}+[A-Z]?)"
SECTOR_URL = r"(?iU)Sector-(\p{Nd}+[A-Z]?)-in-"

# Well-known area names usable as a sector, tried in this order; a space
# stands for one or more whitespace characters.
KNOWN_AREAS = [
    r"DLF Phase \d+",
    r"Golf Course Road",
    r"Noida Extension",
    r"Greater Noida West",
    r"Sohna Road",
    r"MG Road",
    r"Dwarka",
]


def _area_regex(name: str) -> str:
    return "(?iU)" + name.replace(r"\d", r"\p{Nd}").replace(" ", f"{WS}+")


def address_part(title: Column | str) -> Column:
    """The last piece of the title after splitting on the word ``in``."""
    return F.element_at(F.split(col_of(title), IN_WORD, -1), -1)


def comma_tokens(text: Column | str) -> Column:
    """Comma-separated pieces, stripped, empty ones dropped, order kept.

    Splitting the stripped text on a comma with the blanks around it gives
    the stripped pieces directly, and ``array_remove`` drops the empty ones,
    so no per-element lambda runs.
    """
    return F.array_remove(F.split(strip_ws(col_of(text)), rf"{U}{WS}*,{WS}*", -1), "")


def locality_of(tokens: Column | str) -> Column:
    t = col_of(tokens)
    return F.coalesce(F.try_element_at(t, F.lit(-1)), F.lit(DEFAULT_LOCALITY))


def sector_match(address: Column | str) -> Column:
    """Struct ``(sector, matched)`` from a numbered sector in the address."""
    a = col_of(address)
    long_id = first_group(a, SECTOR_LONG)
    short_id = first_group(a, SECTOR_SHORT)
    sector_id = F.coalesce(long_id, short_id)
    matched = F.when(long_id.isNotNull(), F.regexp_extract(a, SECTOR_LONG, 0)).when(
        short_id.isNotNull(), F.regexp_extract(a, SECTOR_SHORT, 0)
    )
    return F.struct(F.concat(F.lit("Sector "), sector_id).alias("sector"), matched.alias("matched"))


def society_before(address: Column | str, matched: Column | str) -> Column:
    """The last comma token before the matched sector text, if it looks like a name."""
    a, m = col_of(address), col_of(matched)
    prefix = F.call_function("substring_index", a, m, F.lit(1))
    last = F.try_element_at(comma_tokens(prefix), F.lit(-1))
    ok = (F.length(last) > 2) & ~last.contains("Flat")
    return F.when(m.isNotNull() & ok, last)


def sector_from_url(url: Column | str) -> Column:
    sid = first_group(col_of(url), SECTOR_URL)
    return F.concat(F.lit("Sector "), sid)


def known_area(address: Column | str) -> Column:
    """Matched text of the first well-known area pattern, in list order."""
    a = col_of(address)
    hits = [F.nullif(F.regexp_extract(a, _area_regex(p), 0), F.lit("")) for p in KNOWN_AREAS]
    return F.coalesce(*hits)


def first_token_society(tokens: Column | str, accepted: Column) -> Column:
    t = col_of(tokens)
    return F.when(accepted & (F.size(t) >= 3), F.element_at(t, 1))


def sector_from_tokens(tokens: Column | str) -> Column:
    """The second-to-last token when it is longer than 3 characters and not a flat."""
    t = col_of(tokens)
    cand = F.when(F.size(t) >= 2, F.element_at(t, -2))
    return F.when((F.length(cand) > 3) & ~cand.contains("Flat"), cand)


def resolve_location(title: Column | str, url: Column | str) -> Column:
    """Struct ``(society_name, sector, locality)`` as one expression.

    Convenient for a handful of rows; over tables use ``with_location``,
    which stages the same logic so every intermediate is computed once and
    the generated code stays small.
    """
    ti, u = col_of(title), col_of(url)
    address = address_part(ti)
    tokens = comma_tokens(address)
    sm = sector_match(address)
    return _combine(ti, tokens, sm["sector"], society_before(address, sm["matched"]), sector_from_url(u),
                    known_area(address), sector_from_tokens(tokens))


def _combine(ti, tokens, s_title, soc_title, s_url, s_area, s_tok) -> Column:
    soc_area = first_token_society(tokens, s_area.isNotNull())
    soc_tok = first_token_society(tokens, s_tok.isNotNull())
    sector = F.coalesce(s_title, s_url, s_area, s_tok)
    society = (
        F.when(s_title.isNotNull(), soc_title)
        .when(s_url.isNotNull(), F.lit(None).cast("string"))
        .when(s_area.isNotNull(), soc_area)
        .when(s_tok.isNotNull(), soc_tok)
    )
    society = society_reset(F.coalesce(society, F.lit(DEFAULT_SOCIETY)), sector)
    return F.when(
        ti.isNull(),
        F.struct(
            F.lit(DEFAULT_SOCIETY).alias("society_name"),
            F.lit(None).cast("string").alias("sector"),
            F.lit(DEFAULT_LOCALITY).alias("locality"),
        ),
    ).otherwise(
        F.struct(society.alias("society_name"), sector.alias("sector"), locality_of(tokens).alias("locality"))
    )


def with_location(df: DataFrame, title: str = "title", url: str | None = "url", out: str = "location_parts") -> DataFrame:
    """Add struct column ``out`` = (society_name, sector, locality) from title and URL.

    Built in three projections: the address, then its tokens and the four
    sector candidates, then the choice.  Each regex runs once per row, and no
    single generated method has to hold the whole cascade.
    """
    u = F.col(url) if url else F.lit(None).cast("string")
    staged = df.withColumn("_addr", address_part(F.col(title)))
    staged = staged.withColumns({
        "_tok": comma_tokens("_addr"),
        "_sm": sector_match("_addr"),
        "_s_url": sector_from_url(u),
        "_s_area": known_area("_addr"),
    })
    staged = staged.withColumns({
        "_soc_title": society_before("_addr", F.col("_sm.matched")),
        "_s_tok": sector_from_tokens("_tok"),
    })
    parts = _combine(F.col(title), F.col("_tok"), F.col("_sm.sector"), F.col("_soc_title"), F.col("_s_url"),
                     F.col("_s_area"), F.col("_s_tok"))
    return staged.withColumn(out, parts).drop("_addr", "_tok", "_sm", "_s_url", "_s_area", "_soc_title", "_s_tok")


def society_reset(society: Column | str, sector: Column | str) -> Column:
    """Default society when it equals the sector exactly; a null sector leaves it."""
    so, se = col_of(society), col_of(sector)
    return F.when(se.isNotNull() & (so == se), F.lit(DEFAULT_SOCIETY)).otherwise(so)
