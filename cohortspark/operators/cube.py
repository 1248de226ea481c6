"""A cube of cohort summaries: sizes, means and medians for every choice of facet values.

A cell of the cube fixes some of the dimensions and leaves the others open (NULL).
Only counts are ever added up to the open cells, never the rows themselves:

- Samples and subjects are grouped by the set of full cells they lie in. There are
  few different sets, so repeated ones are counted before their open cells are listed.
- Rows, sums and means follow from the totals of the full cells.
- For medians, values are counted in narrow buckets. Running counts tell which bucket
  holds a cell's middle values, and only the values in these buckets are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.lookup import broadcast_if_small
from cohortspark.operators.quantiles import group_histogram
from cohortspark.session import materialize

#: Buckets to a percentage point.
BUCKETS = 1000


def open_cells(cell: Column, dimensions: Sequence[str], fixed: Sequence[str] = ()) -> Column:
    """All cells that a full cell counts towards: each dimension but the ``fixed`` ones kept or open."""
    choices = product(*[(True,) if d in fixed else (True, False) for d in dimensions])
    return F.array(*[
        F.struct(*[(cell[d] if keep else F.lit(None).cast("string")).alias(d) for d, keep in zip(dimensions, choice, strict=True)])
        for choice in choices
    ])


def distinct_members(rows: DataFrame, dimensions: Sequence[str], member: str, name: str) -> DataFrame:
    """``cell, name``: distinct non-NULL values of ``member`` in each cell of the cube."""
    places = rows.filter(F.col(member).isNotNull()).groupBy(member).agg(F.array_sort(F.collect_set(F.struct(*dimensions))).alias("cells"))
    alike = places.groupBy("cells").agg(F.count(F.lit(1)).alias("members"))
    reached = F.array_distinct(F.flatten(F.transform("cells", lambda c: open_cells(c, dimensions))))
    return alike.select(F.explode(reached).alias("cell"), "members").groupBy("cell").agg(F.sum("members").alias(name))


def cube_medians(histogram: DataFrame, dimensions: Sequence[str], fixed: str, value: str) -> DataFrame:
    """``cell, median`` of a histogram's non-NULL values (``dimensions, value, _c``), for cells with ``fixed`` fixed."""
    known = histogram.filter(F.col(value).isNotNull()).select(
        F.struct(*dimensions).alias("full"), F.col(value).alias("v"), "_c", F.floor(F.col(value) * BUCKETS).alias("bucket")
    )
    towards = F.explode(open_cells(F.col("full"), dimensions, [fixed])).alias("cell")
    totals = known.groupBy("full", "bucket").agg(F.sum("_c").alias("_c")).select(towards, "bucket", "_c")
    by_cell = Window.partitionBy("cell")
    running = totals.groupBy("cell", "bucket").agg(F.sum("_c").alias("_c")).select(
        "cell", "bucket", F.sum("_c").over(by_cell).alias("n"), (F.sum("_c").over(by_cell.orderBy("bucket")) - F.col("_c")).alias("before"), "_c"
    )
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = materialize(running.filter((F.col("before") <= high) & (low < F.col("before") + F.col("_c"))).drop("_c"))
    # Which full cells count towards the cells: few rows, as many as there are pairs of them.
    paths = known.select("full").distinct().select("full", towards)
    wanted = broadcast_if_small(materialize(middle.join(paths, "cell")))
    near = known.join(wanted, ["full", "bucket"]).groupBy("cell", "bucket", "n", "before", "v").agg(F.sum("_c").alias("_c"))
    last = F.col("before") + F.sum("_c").over(Window.partitionBy("cell", "bucket").orderBy("v")) - 1
    ranked = near.withColumn("last", last).withColumn("first", F.col("last") - F.col("_c") + 1)

    def at(rank: Column) -> Column:
        return F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col("v")))

    return ranked.groupBy("cell").agg(at(low).alias("low"), at(high).alias("high")).select("cell", ((F.col("low") + F.col("high")) / 2).alias("median"))


def facet_cube(rows: DataFrame, facets: Sequence[str], population: str = "population", value: str = "percentage") -> DataFrame:
    """``facets, population, samples, subjects, rows, mean, median``; NULL in a dimension means that it is open.

    ``rows`` has no NULL in a dimension. Means and medians are those of the
    non-NULL values, and NULL where the population is open. The row with all
    dimensions open is there even without any input.
    """
    dimensions = [*facets, population]
    histogram = group_histogram(rows.select(*dimensions, value), dimensions, value)
    weight = F.when(F.col(value).isNotNull(), F.col("_c"))
    full = histogram.groupBy(*dimensions).agg(F.sum("_c").alias("rows"), F.sum(F.col(value) * F.col("_c")).alias("sum"), F.sum(weight).alias("n"))
    towards = full.select(F.explode(open_cells(F.struct(*dimensions), dimensions)).alias("cell"), "rows", "sum", "n")
    whole = F.struct(*[F.lit(None).cast("string").alias(d) for d in dimensions])
    nothing = rows.sparkSession.range(1).select(whole.alias("cell"), F.lit(0).cast("long").alias("rows"), F.lit(None).cast("double").alias("sum"), F.lit(None).cast("long").alias("n"))
    cells = towards.unionByName(nothing).groupBy("cell").agg(F.sum("rows").alias("rows"), (F.sum("sum") / F.sum("n")).alias("mean"))
    for part in (
        distinct_members(rows, dimensions, "sample", "samples"),
        distinct_members(rows, dimensions, "subject_id", "subjects"),
        cube_medians(histogram, dimensions, population, value),
    ):
        cells = cells.join(part, "cell", "left")
    return cells.select(
        *[F.col(f"cell.{d}").alias(d) for d in dimensions],
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        F.coalesce("subjects", F.lit(0)).cast("long").alias("subjects"),
        F.col("rows").cast("long").alias("rows"),
        F.when(F.col(f"cell.{population}").isNotNull(), F.col("mean")).alias("mean"),
        "median",
    )
