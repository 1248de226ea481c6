"""Exploration jobs over a chosen cohort, with unrounded percentages.

A cohort is chosen by lists of indications, treatments, sample types and
responses (``selection``), compared exactly. A facet left out admits every
non-NULL value and an empty list admits nothing. The selection is on sample
attributes, so it is applied before the count join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import cohorts
from cohortspark.operators import composition as comp
from cohortspark.operators import summaries
from cohortspark.operators.cube import facet_cube
from cohortspark.plans.composition import CELL_FREQUENCIES_UNROUNDED_SQL
from cohortspark.session import materialize, output_path
from cohortspark.sources import StudyTables, keep_rows, write_parquet

Selection = Mapping[str, Sequence[str] | None] | None

DETAIL_COLUMNS: tuple[str, ...] = (
    "sample",
    "total_count",
    "population",
    "count",
    "percentage",
    "indication",
    "treatment",
    "sample_type",
    "response",
    "gender",
    "time_from_treatment_start",
)

_SELECTED = f"""(SELECT * FROM ({CELL_FREQUENCIES_UNROUNDED_SQL})
  WHERE indication IS NOT NULL AND treatment IS NOT NULL AND sample_type IS NOT NULL AND response IS NOT NULL)"""

# Facet values with their row counts, as DuckDB SQL.
FACET_VALUES_SQL = f"""
WITH f AS ({CELL_FREQUENCIES_UNROUNDED_SQL})
SELECT 'indication' AS facet, indication AS value, count(*) AS rows FROM f WHERE indication IS NOT NULL GROUP BY 2
UNION ALL SELECT 'treatment', treatment, count(*) FROM f WHERE treatment IS NOT NULL GROUP BY 2
UNION ALL SELECT 'sample_type', sample_type, count(*) FROM f WHERE sample_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'response', response, count(*) FROM f WHERE response IS NOT NULL GROUP BY 2
"""

# Default-selection composition rows, as DuckDB SQL.
FACET_FILTERED_FREQUENCIES_SQL = f"SELECT * FROM {_SELECTED}"

# Default-selection cohort size, as DuckDB SQL.
COHORT_METRICS_SQL = f"""
SELECT count(DISTINCT sample) AS samples, count(DISTINCT subject_id) AS subjects, count(*) AS rows FROM {_SELECTED}
"""

# Default-selection summary per population and response, as DuckDB SQL.
FREQUENCY_SUMMARY_SQL = f"""
SELECT population, response, count(percentage) AS count, avg(percentage) AS mean, median(percentage) AS median
FROM {_SELECTED} GROUP BY population, response
"""

# Default-selection mean percentage per declared population and response, as DuckDB SQL.
MEAN_FREQUENCY_PIVOT_SQL = f"""
SELECT population,
       CAST(list_position(['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'], population) AS INTEGER)
         AS population_order,
       response, avg(percentage) AS mean_percentage
FROM {_SELECTED}
WHERE population IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte')
GROUP BY population, response
"""

# Default-selection detail table, as DuckDB SQL.
SAMPLE_DETAIL_TABLE_SQL = f"""
SELECT {", ".join(DETAIL_COLUMNS)} FROM {_SELECTED} ORDER BY sample, population
"""

# Sizes, means and medians for every choice of facet values and population, as DuckDB SQL.
DASHBOARD_CUBE_SQL = f"""
SELECT indication, treatment, sample_type, response, population, count(DISTINCT sample) AS samples,
       count(DISTINCT subject_id) AS subjects, count(*) AS rows,
       CASE WHEN grouping(population) = 0 THEN avg(percentage) END AS mean,
       CASE WHEN grouping(population) = 0 THEN median(percentage) END AS median
FROM {_SELECTED} GROUP BY CUBE (indication, treatment, sample_type, response, population)
"""


def selected_frequencies(tables: StudyTables, selection: Selection = None) -> DataFrame:
    """Unrounded composition rows of the chosen cohort."""
    return comp.cell_frequencies(tables, sample_filter=cohorts.facet_condition(selection), decimals=None)


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL value of the four facets with its number of rows."""
    frequencies = comp.cell_frequencies(StudyTables.read(spark, tables_dir), decimals=None)
    return summaries.facet_values(frequencies)


def facet_filtered_frequencies(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Composition rows of the chosen cohort."""
    return selected_frequencies(StudyTables.read(spark, tables_dir), selection)


def cohort_metrics(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Distinct samples, distinct subjects and rows of the chosen cohort."""
    return summaries.cohort_metrics(selected_frequencies(StudyTables.read(spark, tables_dir), selection))


def frequency_summary(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Count, mean and median percentage per population and response of the chosen cohort."""
    return summaries.frequency_summary(selected_frequencies(StudyTables.read(spark, tables_dir), selection))


def mean_frequency_pivot(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Mean percentage per declared population and response, in long form with the population order."""
    return summaries.mean_frequency_pivot(selected_frequencies(StudyTables.read(spark, tables_dir), selection))


BLANK_RESPONSE_COLUMN = "(blank)"


def column_names(values: list[str]) -> dict[str, str]:
    """A column name per response value: names that differ only by case get a number, as tables can't hold both."""
    seen: dict[str, int] = {}
    names = {}
    for value in values:
        name = value or BLANK_RESPONSE_COLUMN
        seen[name.lower()] = count = seen.get(name.lower(), 0) + 1
        names[value] = name if count == 1 else f"{name} ({count})"
    return names


def mean_frequency_matrix(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """The same means pivoted to one column per response value, rows in declared population order.

    The column of the blank response is named ``(blank)``; of ``no`` and ``No``
    the second, in code-point order, is named with the suffix `` (2)``.
    """
    long = materialize(mean_frequency_pivot(spark, tables_dir, selection))
    values = sorted(row.response for row in long.select("response").distinct().collect())
    columns = [
        F.first(F.when(F.col("response") == value, F.col("mean_percentage")), ignorenulls=True).alias(name)
        for value, name in column_names(values).items()
    ]
    return long.groupBy("population", "population_order").agg(F.count("*").alias("_rows"), *columns).drop("_rows").orderBy("population_order")


def sample_detail_table(spark: SparkSession, tables_dir: str, selection: Selection = None) -> DataFrame:
    """Eleven display columns of the chosen cohort, by sample then population."""
    rows = selected_frequencies(StudyTables.read(spark, tables_dir), selection)
    return rows.select(*DETAIL_COLUMNS).orderBy("sample", "population")


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view of the dashboard precomputed, written to the Parquet table ``dashboard_cube``.

    One row per choice of facet values and population, NULL standing for all values.
    """
    rows = keep_rows(selected_frequencies(StudyTables.read(spark, tables_dir)))
    cube = materialize(facet_cube(rows, cohorts.FACETS))
    write_parquet(cube, output_path(spark, "dashboard_cube"))
    return cube
