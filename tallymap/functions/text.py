"""Column expressions for cleaning and matching names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters in Portuguese names that are corrupted when cp1252 bytes are decoded as cp1250.
_FRAGILE_LETTERS = "ÃãÕõÊêÑñÀàºª"


def strip(name: str) -> Column:
    """Trim Unicode whitespace from both ends of the column ``name``. ``F.trim`` would leave tabs and no-break spaces.

    Trimming a set of characters scans the whole string, so it is skipped when both ends are visible ASCII.
    """
    text = F.col(name)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def strip_columns(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that trims whitespace from the given columns."""
    return {name: strip(name) for name in names}


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def match_key(text: Column | str) -> Column:
    """Normalize a name for matching: uppercase it, remove accents and collapse whitespace. Null becomes ``""``.

    Spark has no function for Unicode decomposition (NFD), so this calls its bundled ICU library by reflection.
    Such calls block predicate pushdown and are not allowed inside aggregates: filter first, then add the key as
    a column, preferably on deduplicated names.
    """
    upper = F.upper(null_to_empty(text))
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), upper, F.lit(False)
    )
    unaccented = F.regexp_replace(decomposed, r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(unaccented, r"\p{IsWhite_Space}+", " "))


def slug(key: Column | str) -> Column:
    """Convert a match key to a lowercase file name slug, replacing each non-alphanumeric run with an underscore."""
    return F.regexp_replace(F.lower(key), "[^a-z0-9]+", "_")


def repair_misdecoded(text: Column | str) -> Column:
    """Repair cp1252 text that was decoded as cp1250, so that ``JOĂO`` becomes ``JOÃO``."""
    return F.translate(
        text, _FRAGILE_LETTERS.encode("cp1252").decode("cp1250"), _FRAGILE_LETTERS
    )


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)
