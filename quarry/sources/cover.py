"""Parser for forest-cover plot lines: 54 comma-separated integer features and a class.

Columns 1-10 are numeric measurements, 11-14 a one-hot wilderness block and 15-54 a
one-hot soil block; a labelled line adds the cover class 1 to 7 as field 55. Invalid
lines are returned separately with a reason, so they can be written to a quarantine
table instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_FEATURES = 54
N_CLASSES = 7
# An integer field: an optional minus sign and ASCII digits, nothing else.
INTEGER_FIELD = r"^-?[0-9]+\z"

PLOT_SCHEMA = T.StructType([T.StructField("plot_id", T.LongType()), T.StructField("line", T.StringType())])


def _valid(labelled: bool) -> Column:
    """Whether a line has nothing to complain about: one look at the text, without taking it apart."""
    pattern = r"^(?:-?[0-9]++,){54}0*+[1-7]\z" if labelled else r"^(?:-?[0-9]++,){53}-?[0-9]++\z"
    return F.col("line").rlike(pattern)


def _reason(labelled: bool) -> Column:
    """What is wrong with an invalid line."""
    expected = N_FEATURES + (1 if labelled else 0)
    fields = F.split(F.col("line"), ",")
    return (
        F.when(F.size(fields) != expected, F.concat(F.lit("expected "), F.lit(expected), F.lit(" fields, found "), F.size(fields).cast("string")))
        .when(~F.forall(fields, lambda x: x.rlike(INTEGER_FIELD)), F.lit("a field is not an integer"))
        .otherwise(F.lit("class outside 1 to 7"))
    )


def parse_plots(plots: DataFrame, labelled: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split plot lines into ``(plot_id, features ARRAY<DOUBLE>[, label])`` and quarantine.

    The label is the class minus one (0 to 6). The quarantine holds ``(plot_id, line,
    reason)`` for lines with the wrong field count, a non-integer field or a bad class.
    """
    valid = _valid(labelled)
    # try_cast: the optimizer may evaluate a conversion before the validity filter, and it must not fail there.
    numbers = F.split("line", ",").try_cast("array<double>")
    # Exploding an array of one keeps later steps from repeating the conversion wherever they use a field.
    good = plots.where(F.coalesce(valid, F.lit(True))).select("plot_id", F.explode(F.array(numbers)).alias("_numbers"))
    features = F.slice("_numbers", 1, N_FEATURES).alias("features")
    if labelled:
        parsed = good.select("plot_id", features, (F.element_at("_numbers", -1) - 1).alias("label"))
    else:
        parsed = good.select("plot_id", features)
    return parsed, plots.where(~valid).select("plot_id", "line", _reason(labelled).alias("reason"))
