"""Normalisation of customer names for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace


def name_key(name: Column) -> Column:
    """Normalise a name to lowercase letters and digits, with accents removed.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct
    names, not to every row.
    """
    normalize_nfkd = pandas_udf(lambda names: names.str.normalize("NFKD"), "string")
    return regexp_replace(lower(normalize_nfkd(name)), r"[^\p{L}\p{Nd}]", "")
