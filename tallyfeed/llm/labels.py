"""A bounded, repeatable sample of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def in_sample(rows: DataFrame, id_col: str, label_col: str, most_per_label: int) -> tuple[Column, dict]:
    """A condition that about ``most_per_label`` of ``rows`` meet for each
    label, and the number of rows of each label.

    Whether a row is taken depends on the hash of its id alone, so every run
    takes the same ones. Rows with a null id or label are never taken. The
    number of different labels is taken to be small.
    """
    filled = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    counts = {r[0]: r[1] for r in filled.groupBy(label_col).count().collect()}
    if not counts:
        return F.lit(False), counts
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most_per_label / n))])
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("labelled sample")), F.lit(_STEPS)) / _STEPS
    return F.col(id_col).isNotNull() & F.coalesce(place < share[F.col(label_col)], F.lit(False)), counts
