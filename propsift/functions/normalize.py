"""Card parsers and taggers: link, city, price, area, rooms, floor, type,
furnishing, facing, amenities, defaults and the content fingerprint.

Each function takes Columns (or column names) and returns a Column, so a whole
card table is parsed in one projection without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propsift.functions.text import U, WS, col_of, is_decimal_text, python_float_text, strip_ws

DEFAULT_ORIGIN = "https://www.homefinder.example"

# City aliases: lower-cased crawler key -> canonical name.
CITY_ALIASES = {
    "gurgaon": "Gurugram",
    "gurugram": "Gurugram",
    "noida extension": "Greater Noida West",
    "greater noida west": "Greater Noida West",
}

# Unit multipliers for prices: crore and lakh.
CRORE = 10_000_000.0
LAKH = 100_000.0
# Square metres to square feet.
SQM_TO_SQFT = 10.764

# Patterns read from the lower-cased card text (ASCII digits, any whitespace):
# a number, optional blanks, then the keyword.  Quantifiers are possessive: a
# shorter digit or blank run is followed by a digit or blank, never by the
# keyword, so giving characters back can not produce a match.
BEDS = rf"{U}([0-9]++){WS}*+bhk"
BATHS = rf"{U}([0-9]++){WS}*+bath"
BALCONY = rf"{U}([0-9]++){WS}*+balcon"
FLOOR = rf"{U}([0-9]++)(?:st|nd|rd|th)?+{WS}*+floor"

# Property type rules, first hit wins: (substrings, label).
PROPERTY_TYPES = [
    (("villa", "house"), "Independent House"),
    (("plot",), "Plot"),
    (("builder floor",), "Builder Floor"),
]
DEFAULT_PROPERTY_TYPE = "Apartment"

# Facing directions in priority order, with their labels.
FACINGS = [
    ("north-east", "North-East"),
    ("north-west", "North-West"),
    ("south-east", "South-East"),
    ("south-west", "South-West"),
    ("north", "North"),
    ("south", "South"),
    ("east", "East"),
    ("west", "West"),
]

# Amenity flags and the substrings that set them.
AMENITIES = {
    "pooja_room": ("pooja", "puja"),
    "servant_room": ("servant",),
    "store_room": ("store",),
    "pool": ("pool", "swimming"),
    "gym": ("gym",),
    "lift": ("lift", "elevator"),
    "parking": ("parking",),
    "vastu_compliant": ("vastu",),
}

UNKNOWN = "Unknown"

# Widest values the raw zone stores for counts (tinyint) and floor (smallint).
TINYINT_MAX = 127
SMALLINT_MAX = 32767


def url_absolute(href: Column | str, origin: str = DEFAULT_ORIGIN) -> Column:
    """Prefix the site origin unless the link already starts with ``http``."""
    h = col_of(href)
    return F.when(h.startswith("http"), h).otherwise(F.concat(F.lit(origin), h))


def city_canonical(city: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Alias lookup on the lower-cased, untrimmed key, else title case.

    Title case upper-cases the first letter after any non-letter and
    lower-cases the rest, so ``new delhi`` -> ``New Delhi`` and
    ``o'neil`` -> ``O'Neil``.
    """
    c = col_of(city)
    lookup = F.create_map(*[F.lit(x) for kv in (aliases or CITY_ALIASES).items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(c)), title_case(c))


def title_case(c: Column | str) -> Column:
    """Title case where a word is a run of letters.

    Each letter that starts the text or follows a non-letter is upper-cased,
    every other letter lower-cased (``o'neil-town`` -> ``O'Neil-Town``).
    Text of letters and single spaces takes the built-in ``initcap`` path.
    """
    v = col_of(c)
    pieces = F.regexp_extract_all(F.lower(v), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    general = F.array_join(
        F.transform(
            pieces,
            lambda p: F.when(
                p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
            ).otherwise(p),
        ),
        "",
    )
    return F.when(v.rlike(r"^[\p{L} ]*$"), F.initcap(v)).otherwise(general)


def price_parse(price_raw: Column | str) -> Column:
    """Struct ``(price bigint, malformed boolean)`` from a price text.

    The first run of ASCII digits and dots is the number; crore when the
    lower-cased text holds ``cr``, else lakh when it holds any ``l``.  The
    product is a double truncated toward zero.
    """
    t = F.lower(col_of(price_raw))
    num = F.regexp_extract(t, r"[0-9.]+", 0)
    ok = is_decimal_text(num)
    value = num.try_cast("double")
    mult = F.when(t.contains("cr"), F.lit(CRORE)).when(t.contains("l"), F.lit(LAKH)).otherwise(F.lit(1.0))
    price = F.when(ok, (value * mult).try_cast("bigint"))
    malformed = F.coalesce((num != "") & ~ok, F.lit(False))
    return F.struct(price.alias("price"), malformed.alias("malformed"))


def area_parse(area_raw: Column | str) -> Column:
    """Struct ``(area double, malformed boolean)`` in square feet.

    Every character but ASCII digits and dots is deleted, so separate numbers
    fuse; square metres are converted, square yards are not.
    """
    t = F.lower(col_of(area_raw))
    clean = F.regexp_replace(t, r"[^0-9.]", "")
    ok = is_decimal_text(clean)
    value = clean.try_cast("double")
    sqm = t.contains("sq.m") | t.contains("sqm")
    area = F.when(ok, F.when(sqm, value * F.lit(SQM_TO_SQFT)).otherwise(value))
    malformed = F.coalesce((clean != "") & ~ok, F.lit(False))
    return F.struct(area.alias("area"), malformed.alias("malformed"))


def _count(text: Column, pattern: str) -> Column:
    """Digits of the first match as a long; 0 without a match; null on overflow.

    The leading zero stands in for a missing match, so the pattern runs once per text.
    """
    digits = F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))
    return F.concat(F.lit("0"), digits).try_cast("bigint")


def bedrooms(card_text: Column | str) -> Column:
    return _count(col_of(card_text), BEDS)


def bathrooms(card_text: Column | str) -> Column:
    return _count(col_of(card_text), BATHS)


def balcony(card_text: Column | str) -> Column:
    return _count(col_of(card_text), BALCONY)


def floor_number(card_text: Column | str) -> Column:
    return _count(col_of(card_text), FLOOR)


def _contains_any(text: Column, words) -> Column:
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return cond


def property_type(card_text: Column | str, rules=PROPERTY_TYPES, default: str = DEFAULT_PROPERTY_TYPE) -> Column:
    """First rule whose substrings occur wins; ``rules`` is [(substrings, label)]."""
    t = col_of(card_text)
    out = None
    for words, label in rules:
        cond = _contains_any(t, words)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def furnishing(card_text: Column | str) -> Column:
    t = col_of(card_text)
    return (
        F.when(t.contains("semi") & t.contains("furnished"), F.lit("Semi-Furnished"))
        .when(t.contains("fully") & t.contains("furnished"), F.lit("Fully-Furnished"))
        .when(t.contains("unfurnished"), F.lit("Unfurnished"))
        .otherwise(F.lit(UNKNOWN))
    )


def facing(card_text: Column | str, directions=FACINGS) -> Column:
    """First direction in priority order whose ``<direction> facing`` occurs."""
    t = col_of(card_text)
    out = None
    for direction, label in directions:
        cond = t.contains(f"{direction} facing")
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(UNKNOWN))


def amenity_flags(card_text: Column | str, amenities: dict = AMENITIES) -> list[Column]:
    """One tinyint 0/1 column per amenity, set when any of its substrings occurs."""
    t = col_of(card_text)
    return [
        F.coalesce(_contains_any(t, words), F.lit(False)).cast("tinyint").alias(name)
        for name, words in amenities.items()
    ]


def default_title(title: Column | str) -> Column:
    return F.coalesce(col_of(title), F.lit(""))


def default_area_raw(area_raw: Column | str) -> Column:
    return F.coalesce(col_of(area_raw), F.lit(""))


def default_location(location: Column | str) -> Column:
    loc = col_of(location)
    return F.when(loc.isNull() | (loc == ""), F.lit(UNKNOWN)).otherwise(loc)


def listing_fingerprint(title: Column | str, price: Column | str, area: Column | str, location: Column | str) -> Column:
    """MD5 hex of ``title|price|area|location`` (title and location stripped and lower-cased).

    The area prints as Python prints a float (``1500.0``) or ``None``.
    Expects the listing defaults to be applied already.
    """
    t = F.lower(strip_ws(col_of(title)))
    loc = F.lower(strip_ws(col_of(location)))
    p = col_of(price).cast("string")
    a = F.coalesce(python_float_text(col_of(area)), F.lit("None"))
    return F.md5(F.concat_ws("|", t, F.coalesce(p, F.lit("None")), a, loc))
