"""Vector expressions on ``array<float>`` columns, computed in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product in double precision."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column | str) -> Column:
    """Euclidean length in double precision."""
    squares = F.transform(_col(a), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))


def is_zero_vector(a: Column | str) -> Column:
    """True when every element is zero (NULL for a NULL array)."""
    return F.forall(_col(a), lambda x: x == 0)


def cosine(a: Column | str, b: Column | str, b_norm: Column | None = None,
           strict_width: bool = True) -> Column:
    """Cosine a.b / (|a| |b|) in double; NULL when either side is NULL or all zeros.

    With ``strict_width`` a width mismatch raises instead of yielding a silent NULL.
    ``b_norm`` may carry a precomputed norm of ``b`` (a constant probe, say).
    """
    a, b = _col(a), _col(b)
    na = norm(a)
    nb = b_norm if b_norm is not None else norm(b)
    score = dot(a, b) / (na * nb)
    result = F.when(a.isNotNull() & b.isNotNull() & (na > 0) & (nb > 0), score)
    if strict_width:
        mismatch = a.isNotNull() & b.isNotNull() & (F.size(a) != F.size(b))
        result = F.when(mismatch, F.raise_error(
            F.concat(F.lit("vector width mismatch: "), F.size(a).cast("string"),
                     F.lit(" vs "), F.size(b).cast("string")))).otherwise(result)
    return result
