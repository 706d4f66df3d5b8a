"""Column expressions that turn printed attribute text into typed values.

Every function takes and returns a :class:`pyspark.sql.Column` and uses only built-in
functions, so the cleaning stays inside whole-stage code generation. ANSI mode is
assumed on: casts are guarded by a pattern or use ``try_`` forms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from akinita.functions import vocab

# A number as the listings understand it: optional '-', ASCII digits, optional '.digits'.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _lit_map(pairs):
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def to_number(c: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_integer(c: Column) -> Column:
    """The text as an int when it is optionally signed ASCII digits, else NULL."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def replace_all(c: Column, rules) -> Column:
    """Apply ordered, case-sensitive substring replacements."""
    return reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])), rules, c)


# --- price, area, unit price ------------------------------------------------------------

def is_negotiable(price: Column) -> Column:
    return price.contains(vocab.NEGOTIABLE_WORD)


def price_text(price: Column) -> Column:
    """Price with every ' <negotiable word>' removed; nothing else changes."""
    return F.replace(price, F.lit(" " + vocab.NEGOTIABLE_WORD), F.lit(""))


def drop_separators(c: Column) -> Column:
    """Delete every ',' and '.' (how the stored table read prices and areas)."""
    return F.translate(c, ",.", "")


def decimal_comma(c: Column) -> Column:
    """Delete '.' (thousands) and read ',' as the decimal mark."""
    return F.translate(c, ",.", ".")


def parse_price(text: Column, compat: bool = True) -> Column:
    return to_number(drop_separators(text) if compat else decimal_comma(text))


def midpoint(text: Column) -> Column:
    """Mean of the first two '-'-separated parts; NULL unless both are numbers."""
    parts = F.split(text, "-", -1)
    low, high = to_number(F.get(parts, 0)), to_number(F.get(parts, 1))
    return (low + high) / F.lit(2.0)


def parse_area(text: Column, compat: bool = True) -> Column:
    t = drop_separators(text) if compat else decimal_comma(text)
    return F.when(t.contains("-"), midpoint(t)).otherwise(to_number(t))


def parse_unit_price(text: Column) -> Column:
    return to_number(decimal_comma(text))


def derived_unit_price(price: Column, area: Column) -> Column:
    return F.when(area != 0, price / area)


def repair_price_compat(price: Column, area: Column, unit: Column) -> Column:
    """Price x10 when unit x area exceeds the price by more than 10, for every row."""
    return F.when(unit * area - price > 10, price * 10).otherwise(price)


def repair_price_corrected(price: Column, area: Column, unit: Column, transaction: Column) -> Column:
    """Sales with positive values: price x 10^k, k = round(log10(unit x area / price)) in 0..3."""
    k = F.least(F.greatest(F.round(F.log10(unit * area / price)), F.lit(0.0)), F.lit(3.0))
    ok = (transaction == vocab.SALE) & (price > 0) & (area > 0) & (unit > 0)
    return F.when(ok, price * F.pow(F.lit(10.0), k)).otherwise(price)


# --- other fields -----------------------------------------------------------------------

def parse_floor(text: Column) -> Column:
    named = F.try_element_at(_lit_map(vocab.FLOORS), text)
    return F.coalesce(named, to_number(F.replace(text, F.lit("ος"), F.lit(""))))


def parse_year(text: Column) -> Column:
    """January 1 of a four-digit year left after dropping all but digits, '.' and '-'."""
    kept = F.regexp_replace(text, r"[^0-9.\-]", "")
    year = F.when(kept.rlike(r"^[0-9]{4}\z"), kept.try_cast("int"))
    return F.when(year >= 1, F.make_date(year, F.lit(1), F.lit(1)))


def _month_number(abbr: Column) -> Column:
    names = [(m, i + 1) for i, m in enumerate(vocab.ENGLISH_MONTHS)]
    return F.try_element_at(_lit_map(names), F.lower(abbr))


def _safe_date(y: Column, m: Column, d: Column) -> Column:
    s = F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string"))
    return F.when((y >= 1) & m.isNotNull(), F.try_to_date(s, "y-M-d"))


def parse_available_date(text: Column, compat: bool = True) -> Column:
    """First whole-text match of d/Mon/yyyy, Mon/yyyy, yyyy (English months, any case)."""
    t = text if compat else replace_all(text, vocab.GREEK_MONTHS)
    p1 = r"^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4})\z"
    p2 = r"^([A-Za-z]{3})/([0-9]{4})\z"
    p3 = r"^([0-9]{4})\z"
    d1 = _safe_date(F.regexp_extract(t, p1, 3).try_cast("int"),
                    _month_number(F.regexp_extract(t, p1, 2)),
                    F.regexp_extract(t, p1, 1).try_cast("int"))
    d2 = _safe_date(F.regexp_extract(t, p2, 2).try_cast("int"),
                    _month_number(F.regexp_extract(t, p2, 1)), F.lit(1))
    d3 = _safe_date(F.regexp_extract(t, p3, 1).try_cast("int"), F.lit(1), F.lit(1))
    return F.coalesce(F.when(t.rlike(p1), d1), F.when(t.rlike(p2), d2), F.when(t.rlike(p3), d3))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def parse_upload_day(text: Column, as_of: Column) -> Column:
    """'Weekday, d Mon yyyy' in Greek to a date; the Greek word for today gives ``as_of``."""
    weekdays = "|".join(vocab.WEEKDAYS)
    months = "|".join(m for m, _ in vocab.GREEK_MONTHS)
    pattern = rf"^({weekdays}), ([0-9]{{1,2}}) ({months}) ([0-9]{{4}})\z"
    month_no = {e: i + 1 for i, e in enumerate(vocab.ENGLISH_MONTHS)}
    greek_no = [(g, month_no[e.lower()]) for g, e in vocab.GREEK_MONTHS]
    d = _safe_date(F.regexp_extract(text, pattern, 4).try_cast("int"),
                   F.try_element_at(_lit_map(greek_no), F.regexp_extract(text, pattern, 3)),
                   F.regexp_extract(text, pattern, 2).try_cast("int"))
    return (F.when(text == "σήμερα", as_of)
            .when(text.rlike(pattern), d))


def flatten_features(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(", "))


def energy_lookup(text: Column) -> Column:
    """Whole-value energy class lookup, Greek and Latin look-alikes alike, '+' kept."""
    pairs = []
    for k, v in vocab.ENERGY_LETTERS:
        pairs.append((k, v))
        pairs.append((k + "+", v + "+"))
    pairs += vocab.ENERGY_PHRASES
    return F.coalesce(F.try_element_at(_lit_map(pairs), text), text)


def translate_column(name: str, c: Column, compat: bool = True) -> Column:
    if name == "energy_performance_index" and not compat:
        return energy_lookup(c)
    rules = dict(vocab.TRANSLATED)[name]
    return replace_all(c, rules)


# --- page structure ---------------------------------------------------------------------

def trim_description(c: Column) -> Column:
    return F.btrim(F.btrim(F.btrim(c, F.lit(" \n")), F.lit("\n")), F.lit("()"))


def coordinate_parts(href: Column, maps_prefix: str) -> Column:
    return F.split(F.btrim(href, F.lit(maps_prefix)), ",", -1)


def coordinate_text(parts: Column) -> Column:
    quoted = F.transform(parts, lambda p: F.concat(F.lit("'"), p, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
