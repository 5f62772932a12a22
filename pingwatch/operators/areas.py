"""Reports outside the area a city's vehicles usually cover.

The usual range of a city's latitudes, and of its longitudes, is its quartiles
widened by ``widths`` times the distance between them. Quartiles are exact:
equal values are counted together, the counts of each city run up in steps of
``STEP`` degrees, and the values whose counts cover the quartile's rank are
read off, so no task sorts a whole city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingwatch.functions.columns import pct
from pingwatch.operators.large_groups import broadcast_if_small, running_total
from pingwatch.session import ensure_checkpointing

WIDTHS = 3.0
#: Degrees of latitude or longitude that one task sorts at a time; about a metre.
STEP = 1e-5


def grouped_quantiles(values: DataFrame, groups: list[str], value: str, quantiles: list[float], step: float) -> DataFrame:
    """Per group, an array ``quantiles`` of linearly interpolated quantiles of ``value`` (rank ``q * (n - 1)`` from 0).

    Groups and values are not NULL; ``step`` is the width of the value ranges
    that are sorted separately and never changes the result.
    """
    counted = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    stepped = counted.withColumn("_step", F.floor(F.col(value) / F.lit(step)))
    ranked = running_total(stepped, groups, "_step", [value], "_n", "_last", whole="_all")

    def at(rank: Column) -> Column:
        """The value at a rank, among the rows whose counts cover it."""
        return F.max(F.when((rank < F.col("_last")) & (rank >= F.col("_last") - F.col("_n")), F.col(value)))

    parts = []
    for q in quantiles:
        rank = F.lit(q) * (F.col("_all") - 1)
        parts += [at(F.floor(rank)), at(F.ceil(rank)), F.max(rank - F.floor(rank))]
    found = ranked.groupBy(*groups).agg(*(p.alias(f"_{i}") for i, p in enumerate(parts)))
    points = [F.col(f"_{i}") + (F.col(f"_{i + 1}") - F.col(f"_{i}")) * F.col(f"_{i + 2}") for i in range(0, len(parts), 3)]
    return found.select(*groups, F.array(*points).alias("quantiles"))


def positions_outside_usual_area(pings: DataFrame, widths: float = WIDTHS, step: float = STEP) -> DataFrame:
    """Per ``codigo_cidade``: its usual ranges and the share of positioned reports outside them.

    Reports with a NULL or NaN coordinate have no position. Positions off the
    globe or at (0, 0) are outside everywhere and do not shape the ranges.
    """
    ensure_checkpointing(pings.sparkSession)
    lat, lon = F.col("lat"), F.col("lon")
    positioned = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    usable = positioned & (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ~((lat == 0) & (lon == 0))
    cities = pings.where(F.col("codigo_cidade").isNotNull()).select(F.col("codigo_cidade").alias("city_code"), "lat", "lon")

    axes = F.explode(F.array(*(F.struct(F.lit(a).alias("axis"), F.col(a).alias("degrees")) for a in ("lat", "lon"))))
    values = cities.where(usable).select("city_code", axes.alias("v")).select("city_code", "v.*")
    quartiles = grouped_quantiles(values, ["city_code", "axis"], "degrees", [0.25, 0.75], step)
    low, high = F.col("quantiles")[0], F.col("quantiles")[1]
    usual = F.struct((low - widths * (high - low)).alias("low"), (high + widths * (high - low)).alias("high"))
    ranges = quartiles.groupBy("city_code").agg(*(F.max(F.when(F.col("axis") == a, usual)).alias(f"{a}_range") for a in ("lat", "lon")))

    judged = cities.join(broadcast_if_small(ranges.checkpoint()), "city_code", "left")
    inside = usable & lat.between(F.col("lat_range.low"), F.col("lat_range.high")) & lon.between(F.col("lon_range.low"), F.col("lon_range.high"))
    counted = judged.groupBy("city_code").agg(
        F.count_if(positioned).alias("positioned_reports"),
        *(F.max(f"{a}_range.{end}").alias(f"{a}_{name}") for a in ("lat", "lon") for end, name in (("low", "min"), ("high", "max"))),
        F.count_if(positioned & ~F.coalesce(inside, F.lit(False))).alias("outside_reports"),
    )
    return counted.withColumn("percent_outside", pct("outside_reports", "positioned_reports"))
