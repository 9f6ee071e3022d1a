"""Scalar and array column functions.

Each returns a ``Column`` made of native Spark expressions, so it stays inside
whole-stage code generation (higher-order array functions are interpreted,
but still run in the JVM without a Python round trip).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The outcome names a batted ball can be credited with, in the order a
# substring match tries them.
OUTCOMES = ["home_run", "single", "double", "triple"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_year(title) -> Column:
    """Text of the first ``(dddd)`` in a title; '' when absent, NULL for a NULL title."""
    return F.regexp_extract(_col(title), r"\((\d{4})\)", 1)


def strip_trailing(s, sep: str = "|") -> Column:
    """Drop trailing separators, which is dropping trailing empty list pieces."""
    return F.regexp_replace(_col(s), "(" + _quote(sep) + ")+$", "")


def _quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def list_length(s, sep: str = "|", missing: str = "\\N") -> Column:
    """Number of pieces of a separated list.

    NULL and the missing marker give 0; trailing empty pieces are not counted,
    so an empty string (or only separators) also gives 0.
    """
    s = _col(s)
    stripped = strip_trailing(s, sep)
    return (
        F.when(s.isNull() | (s == F.lit(missing)), F.lit(0))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, _quote(sep))))
    )


def split_list(s, sep: str = "|", fold_case: bool = False) -> Column:
    """Array of every piece of a separated list (NULL for a NULL list)."""
    pieces = F.split(_col(s), _quote(sep))
    if fold_case:
        pieces = F.transform(pieces, lambda x: F.lower(x))
    return pieces


def split_words(s) -> Column:
    """Pieces of ``s`` split on single spaces with trailing empty pieces dropped.

    An empty field is one empty word; a field of only spaces has none.
    """
    s = _col(s)
    stripped = F.regexp_replace(s, " +$", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def team_key(code) -> Column:
    """Join key of a home-team code.

    Codes shorter than three characters are right-padded with spaces to three
    and every space then becomes '0'; longer codes are kept whole.
    """
    code = _col(code)
    padded = F.translate(F.rpad(code, 3, " "), " ", "0")
    return F.when(F.length(code) < 3, padded).otherwise(code)


def park_key(park_id) -> Column:
    """Join key of a park: the first three characters of its id."""
    return F.substring(_col(park_id), 1, 3)


def finite_double(s) -> Column:
    """The text as a double, or NULL unless it is a finite number."""
    d = _col(s).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_number_list(s) -> Column:
    """Numbers of a bracketed list such as ``[1.5, 2 3]``.

    Brackets are removed, items are split on commas and white space, and
    items that are not finite numbers are skipped.
    """
    body = F.trim(F.regexp_replace(_col(s), r"[\[\]]", ""))
    items = F.split(body, r"[,\s]+")
    values = F.transform(items, lambda x: x.try_cast("double"))
    return F.filter(
        values,
        lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))),
    )


def array_mean(a) -> Column:
    """Mean of a numeric array; NULL when it is empty."""
    a = _col(a)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(a) > 0, total / F.size(a))


def fade_time(fade_in, duration, fade_out_start) -> Column:
    """Seconds spent fading in plus seconds spent fading out."""
    return _col(fade_in) + (_col(duration) - _col(fade_out_start))


def energy_dance_score(energy, danceability) -> Column:
    """Product when both are positive, the positive one when only one is, else NULL."""
    e, d = _col(energy), _col(danceability)
    return (
        F.when((e > 0) & (d > 0), e * d)
        .when(e > 0, e)
        .when(d > 0, d)
    )


def classify_outcome(event, exact: bool = False) -> Column:
    """Outcome credited to an event name, or NULL.

    By default the first outcome name found as a substring wins, so
    'double_play' counts as a double; ``exact=True`` needs the whole name.
    """
    event = _col(event)
    expr = None
    for name in OUTCOMES:
        test = (event == name) if exact else event.contains(name)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def zero_count(values) -> Column:
    """Number of elements equal to 0 (NULL and NaN are not zero)."""
    return F.size(F.filter(_col(values), lambda x: x == 0))


def euclidean_distance(a, b) -> Column:
    """L2 norm of the element-wise difference of two arrays."""
    sq = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def dot(a, b) -> Column:
    """Dot product of two numeric arrays."""
    prod = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + x)


def fill_nan(values, value: float = 0.0) -> Column:
    """Replace NULL and NaN elements of an array by ``value``."""
    return F.transform(
        _col(values), lambda x: F.coalesce(F.nanvl(x, F.lit(value)), F.lit(value))
    )


def softmax(logits) -> Column:
    """Softmax of an array, computed after subtracting its maximum."""
    logits = _col(logits)
    top = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def softmax_argmax(logits) -> Column:
    """0-based index of the largest logit; the first wins a tie."""
    logits = _col(logits)
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")
