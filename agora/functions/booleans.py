"""Reading boolean text as stored by the forum export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings, compared after trimming and lower-casing.
TRUE_TEXT = ("true", "t", "1")
FALSE_TEXT = ("false", "f", "0")


def boolean_text(col: Column) -> Column:
    """BOOLEAN from raw text: 'true', 't', '1' / 'false', 'f', '0' in any case,
    with surrounding blanks; null stays null. Any other text, the empty string
    included, raises at run time and fails the job (JVM-side, no UDF)."""
    norm = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return (
        F.when(col.isNull(), F.lit(None).cast("boolean"))
        .when(norm.isin(*TRUE_TEXT), F.lit(True))
        .when(norm.isin(*FALSE_TEXT), F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit("not boolean text: '"), col, F.lit("'"))))
    )
