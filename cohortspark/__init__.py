"""cohortspark: cohort and composition analytics for immune-cell count studies on Spark.

The package turns uploaded wide sample sheets into validated, normalised study
tables, computes each cell population's share of its sample, selects cohorts,
summarises them and compares response arms with Mann-Whitney U tests under
Benjamini-Hochberg false-discovery control. Every step is a lazy DataFrame
function; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
