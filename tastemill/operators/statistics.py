"""Descriptive statistics for histograms, bar charts, box plots, scatter plots and heat maps.

Each computation starts from value counts. These are aggregated map-side, so skewed values or groups add no
extra cost. If given, ``weight`` names a column holding the number of observations each row represents.
Integer and decimal variables are compared with boundaries using exact arithmetic. Broadcast tables have
one row per variable or pair of variables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import recode
from tastemill.functions.numeric import ratio_half_even
from tastemill.operators.ranking import with_running_total
from tastemill.operators.skew import lookup
from tastemill.runtime import materialize

DEFAULT_BINS = 10
QUARTILES = ("q1", "median", "q3")
BOX_MEASURES = ("n", *QUARTILES, "whisker_lo", "whisker_hi", "n_outliers")


def histograms(
    rows: DataFrame, bins: Mapping[str, int] | Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``(variable, bin, lo, hi, n)`` for equal-width bins from each variable's minimum to its maximum.

    ``bins`` maps variables to bin counts, or lists variables to use ten bins each. Only the last bin includes
    its upper edge. Empty bins are kept, and the range of a constant variable is widened by 0.5 on each side.
    """
    bins = bins if isinstance(bins, Mapping) else dict.fromkeys(bins, DEFAULT_BINS)
    values = _unpivot_numeric(rows, list(bins), [], weight)
    value_counts = _sum_counts(values, "variable", "value")
    # Scale the edges by 2 so that widening by 0.5 does not require a different data type.
    ranges = (
        value_counts.groupBy("variable")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("n").alias("n_values"),
        )
        .filter("n_values > 0")
        .selectExpr(
            "variable",
            "2 * low - int(low = high) AS start",
            "2 * (high - low + int(low = high)) AS span",
        )
        .withColumn("bins", recode("variable", bins))
    )
    scaled = "(2 * value - start) * bins"
    bin_index = (
        f"floor({scaled} / span)"
        if dict(values.dtypes)["value"] == "double"
        else f"({scaled}) div span"
    )
    binned = value_counts.join(F.broadcast(ranges), "variable").selectExpr(
        *ranges.columns, f"int(least({bin_index} + 1, bins)) AS bin", "n"
    )
    empty_bins = ranges.selectExpr("*", "explode(sequence(1, bins)) AS bin", "0L AS n")
    return _sum_counts(
        binned.unionByName(empty_bins), *ranges.columns, "bin"
    ).selectExpr(
        "variable",
        "bin",
        "double(start * bins + span * (bin - 1)) / (2 * bins) AS lo",
        "double(start * bins + span * bin) / (2 * bins) AS hi",
        "n",
    )


def category_shares(
    rows: DataFrame, variables: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``(variable, category, n, pct)``. Nulls are omitted from the output but included in the denominator."""
    value_counts = _sum_counts(
        _unpivot(rows, variables, "string", [], weight), "variable", "value"
    )
    totals = value_counts.groupBy("variable").agg(F.sum("n").alias("total"))
    pct = ratio_half_even(F.col("n") * 100, F.col("total"))
    shares = value_counts.join(F.broadcast(totals), "variable").filter(
        "value IS NOT NULL"
    )
    return shares.select(
        "variable", F.col("value").alias("category"), "n", pct.alias("pct")
    )


def scatter_counts(
    rows: DataFrame, target: str, variables: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``(variable, x, <target>, n)``: the count of each distinct (value, target) point per variable."""
    points = _unpivot(rows, variables, "string", [target], weight).withColumnRenamed(
        "value", "x"
    )
    return _sum_counts(points.dropna(subset=["x", target]), "variable", "x", target)


def box_stats(
    rows: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``mean``, ``n``, exact quartiles, whiskers and the outlier count per group and variable.

    Quartiles use linear interpolation. Whiskers are the most extreme values within 1.5 * IQR of the box.
    """
    keys = [*by, "variable"]
    cumulative = with_running_total(
        _sum_counts(_unpivot_numeric(rows, variables, by, weight), *keys, "value"),
        keys,
        "value",
        "n",
    )
    scaled_quartiles = (
        _scaled_quartile(quartile).alias(name)
        for quartile, name in enumerate(QUARTILES, 1)
    )
    return _with_whiskers(
        cumulative.select(*keys, "value", "n"),
        cumulative.groupBy(*keys).agg(*scaled_quartiles),
        keys,
    )


def approx_box_stats(
    rows: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate :func:`box_stats`. Quartiles are observed values whose rank is off by at most ``rank_error``.

    Only quantile sketches and sums are shuffled, which suits high-cardinality variables.
    """
    keys = [*by, "variable"]
    values = _unpivot_numeric(rows, variables, by, None, "double")
    sketch = f"percentile_approx(value, array(0.25, 0.5, 0.75), {round(1 / rank_error)}) AS quartiles"
    scaled_quartiles = (
        f"4 * quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)
    )
    # Materialize the quartiles so Spark knows their size and can broadcast them without first shuffling the values.
    quartiles = materialize(
        values.groupBy(*keys).agg(F.expr(sketch)).selectExpr(*keys, *scaled_quartiles)
    )
    return _with_whiskers(values, quartiles, keys)


def correlations(
    rows: DataFrame, variables: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``(var_a, var_b, n, r)``: Pearson's r over pairwise complete rows, or null where it is undefined."""
    pairs = ", ".join(
        f"named_struct('var_a', '{a}', 'var_b', '{b}', 'x', double(`{a}`), 'y', double(`{b}`))"
        for a, b in combinations_with_replacement(variables, 2)
    )
    is_complete = "x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x + y)"
    # Add an all-null row so every pair has an output row even for empty input. It does not affect the statistics.
    padded = rows.unionByName(
        rows.sparkSession.range(0, 1, numPartitions=1).select(),
        allowMissingColumns=True,
    )
    points = padded.select(
        F.expr(f"inline(array({pairs}))"), _weight_column(weight)
    ).selectExpr(
        "var_a",
        "var_b",
        *(f"IF({is_complete}, {name}, NULL) AS {name}" for name in ("x", "y", "n")),
    )
    # Centre in a second pass for numerical stability when values are large relative to their spread.
    means = points.groupBy("var_a", "var_b").agg(
        F.expr("sum(n * x) / sum(n) AS mean_x"),
        F.expr("sum(n * y) / sum(n) AS mean_y"),
    )
    with_means = points.join(F.broadcast(means), ["var_a", "var_b"])
    centred = with_means.selectExpr("*", "x - mean_x AS dx", "y - mean_y AS dy")
    r = "try_divide(sum(n * dx * dy), sqrt(sum(n * dx * dx) * sum(n * dy * dy)))"
    upper_triangle = centred.groupBy("var_a", "var_b").agg(
        F.expr("coalesce(sum(n), 0) AS n"),
        F.expr(
            f"IF(min(x) < max(x) AND min(y) < max(y), greatest(-1D, least(1D, {r})), NULL) AS r"
        ),
    )
    symmetric_pairs = "inline(array_distinct(array(struct(var_a, var_b), struct(var_b AS var_a, var_a AS var_b))))"
    return upper_triangle.selectExpr(symmetric_pairs, "n", "r")


def unpivot_box_stats(stats: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot box plot statistics to long format: ``id_cols``, ``measure`` and ``figure``."""
    as_doubles = stats.selectExpr(
        *id_cols, *(f"double({measure}) AS {measure}" for measure in BOX_MEASURES)
    )
    return as_doubles.unpivot(list(id_cols), list(BOX_MEASURES), "measure", "figure")


def _scaled_quartile(quartile: int) -> Column:
    """Build an aggregate over value counts: 4 times the value at sorted position ``(total - 1) * quartile / 4``.

    The position is a multiple of 1/4, so the two adjacent observations are interpolated with integer weights.
    """
    lower = f"(total - 1) * {quartile} div 4"
    remainder = f"((total - 1) * {quartile} % 4)"
    in_rank_range = "BETWEEN before AND before + n - 1"
    weight = f"IF({lower} {in_rank_range}, 4 - {remainder}, 0) + IF({lower} + 1 {in_rank_range}, {remainder}, 0)"
    return F.expr(f"sum(value * tinyint(nullif({weight}, 0)))")


def _with_whiskers(
    values: DataFrame, scaled_quartiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics. Input quartiles are scaled by 4, so outlier fences need only integer multiples."""
    within_fences = "8 * value BETWEEN 5 * q1 - 3 * q3 AND 5 * q3 - 3 * q1"
    agg_exprs = (
        "sum(double(value) * n) / sum(n) AS mean",
        "sum(n) AS n",
        *(f"double(max({name})) / 4 AS {name}" for name in QUARTILES),
        f"double(min(value) FILTER (WHERE {within_fences})) AS whisker_lo",
        f"double(max(value) FILTER (WHERE {within_fences})) AS whisker_hi",
        f"sum(IF({within_fences}, 0, n)) AS n_outliers",
    )
    return (
        lookup(values, scaled_quartiles, keys, match_nulls=True)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
    )


def _unpivot_numeric(
    rows: DataFrame,
    variables: Sequence[str],
    id_cols: Sequence[str],
    weight: str | None,
    data_type: str | None = None,
) -> DataFrame:
    """Apply :func:`_unpivot` to numeric variables, casting to a common type and dropping missing values."""
    if data_type is None:
        types = [rows.schema[name].dataType for name in variables]
        scale = max(getattr(dtype, "scale", 0) for dtype in types)
        use_double = (
            any(dtype.typeName() in ("float", "double") for dtype in types) or scale > 6
        )
        data_type = "double" if use_double else f"decimal({19 + scale},{scale})"
    return _unpivot(rows, variables, data_type, id_cols, weight).dropna(
        subset=["value"]
    )


def _unpivot(
    rows: DataFrame,
    variables: Sequence[str],
    data_type: str,
    id_cols: Sequence[str],
    weight: str | None,
) -> DataFrame:
    """Unpivot to one ``(*id_cols, variable, value, n)`` row per input row and variable."""
    structs = ", ".join(
        f"named_struct('variable', '{v}', 'value', CAST(`{v}` AS {data_type}))"
        for v in variables
    )
    return rows.select(
        *id_cols, F.expr(f"inline(array({structs}))"), _weight_column(weight)
    )


def _weight_column(weight: str | None) -> Column:
    return (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("n")


def _sum_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))
