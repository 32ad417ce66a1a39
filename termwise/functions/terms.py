"""Term codes: six characters, year then season, compared as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First day of each season, used when no term calendar table is at hand:
# season code -> (month, day).
SEASON_START = {"20": (1, 8), "30": (5, 12), "40": (8, 24)}


def term_year(term: Column) -> Column:
    """The year part of a term code (its first four characters)."""
    return F.substring(term, 1, 4)


def term_in_years(term: Column, first_year: str, last_year: str) -> Column:
    """``first_year <= year(term) <= last_year`` as a range on the bare term code.

    For four-digit years this is equivalent to comparing the four-character
    prefix, but a range on the column itself reaches the Parquet scan as a
    pushed filter and prunes term partitions, which a ``substr`` does not.
    """
    if len(first_year) == 4 and len(last_year) == 4 and last_year.isdigit():
        upper = f"{int(last_year) + 1:04d}"
        return (term >= F.lit(first_year)) & (term < F.lit(upper))
    return term_year(term).between(F.lit(first_year), F.lit(last_year))


def term_start_date(term: Column, season_start: dict[str, tuple[int, int]] | None = None) -> Column:
    """Calendar start of a term from its code, by season; NULL for unknown seasons."""
    starts = season_start or SEASON_START
    year = F.substring(term, 1, 4).try_cast("int")
    season = F.substring(term, 5, 2)
    out = None
    for code, (month, day) in starts.items():
        d = F.make_date(year, F.lit(month), F.lit(day))
        out = F.when(season == F.lit(code), d) if out is None else out.when(season == F.lit(code), d)
    return out


def next_term_same_season(term: Column, years: int = 1) -> Column:
    """The term some years later (one by default) in the same season: ``202140`` -> ``202240``."""
    year = F.substring(term, 1, 4).try_cast("int")
    return F.concat(F.lpad((year + years).cast("string"), 4, "0"), F.substring(term, 5, 2))


def day_of(ts: Column) -> Column:
    """Drop the time of day."""
    return F.to_date(ts)
