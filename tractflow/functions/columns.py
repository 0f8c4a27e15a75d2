"""Column expressions with the missing-value rules of the study.

All helpers return Spark Columns built from built-in functions, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tractflow.functions.constants import BOROUGH_ABBREVIATIONS, JOB_CLASSES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL as soon as one input is NULL (R's ``sum`` without ``na.rm``)."""
    c = col(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def strict_max(c: str | Column) -> Column:
    """Maximum that is NULL as soon as one input is NULL."""
    c = col(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.max(c))


def strict_median(c: str | Column) -> Column:
    """Exact median (mean of the middle two) that is NULL as soon as one input is NULL."""
    c = col(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.median(c))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.try_divide(col(num), col(den))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den with an undefined ratio counted as 0."""
    return F.coalesce(F.try_divide(col(num), col(den)), F.lit(0.0))


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi], keeping NULL (unlike ``least``/``greatest``)."""
    c = col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round half to even, as R's ``round`` does."""
    return F.bround(col(c), digits)


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL, empty or all-white-space strings; otherwise the value."""
    c = col(c)
    return F.when(F.trim(c) != "", c)


def pad_code(c: str | Column, width: int = 3) -> Column:
    """Trim and left-pad with zeros to ``width``; longer values are kept whole."""
    t = F.trim(col(c))
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def county_of(geoid: str | Column) -> Column:
    """County FIPS code: characters 3-5 of an 11-character tract id."""
    return F.substring(col(geoid), 3, 3)


def in_list(c: str | Column, values: Iterable) -> Column:
    """Membership that is false, never NULL, for a NULL value."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def squish(c: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(col(c), r"\s+", " "))


def normalise_borough(c: str | Column, abbreviations: Mapping[str, str] = BOROUGH_ABBREVIATIONS) -> Column:
    """Trim, collapse spaces, upper-case and expand borough abbreviations."""
    b = F.upper(squish(c))
    lookup = F.create_map(*[F.lit(x) for kv in abbreviations.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, b), b)


def job_class(job_type: str | Column, classes: Mapping[str, str] = JOB_CLASSES) -> Column:
    """Job class of a permit's job type after trimming and upper-casing; NULL when not counted."""
    lookup = F.create_map(*[F.lit(x) for kv in classes.items() for x in kv])
    return F.try_element_at(lookup, upper_trim(job_type))


def parse_date(c: str | Column, century_pivot: int = 68) -> Column:
    """Parse MM/DD/YYYY, YYYY-MM-DD or MM/DD/YY text into a date; anything else is NULL.

    Two-digit years up to ``century_pivot`` are 20xx, later ones 19xx.
    Impossible dates such as 02/30/2015 or 00/00/0000 give NULL. A pattern
    test picks the one format to try, so each value is parsed at most once.
    """
    s = F.trim(col(c))
    two_digit = F.try_to_date(s, "MM/dd/yy")
    shifted = F.when(F.year(two_digit) > 2000 + century_pivot, F.add_months(two_digit, -1200)).otherwise(two_digit)
    return (
        F.when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "MM/dd/yyyy"))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^\d{2}/\d{2}/\d{2}$"), shifted)
    )


def tract_short_key(geoid: str | Column) -> Column:
    """Short tract key of an 11-character tract id.

    The integer of tract characters 1-4, followed by tract characters 5-6
    unless they are ``00``: ``000100`` gives ``1`` and ``000102`` gives ``102``.
    """
    tract = F.substring(col(geoid), 6, 6)
    head = F.substring(tract, 1, 4).try_cast("int").cast("string")
    tail = F.substring(tract, 5, 2)
    return F.concat(head, F.when(tail == "00", F.lit("")).otherwise(tail))


def permit_short_key(c: str | Column) -> Column:
    """Short tract key as written on a permit: trimmed, all digits, leading zeros dropped."""
    s = F.trim(col(c))
    return F.when(s.rlike(r"^[0-9]+$"), F.regexp_replace(s, r"^0+(?=[0-9])", ""))


def first_true_label(flags: Mapping[str, Column]) -> Column:
    """Label of the first flag that is true, else NULL (a first-match ``case_when``)."""
    expr = None
    for label, cond in flags.items():
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
