"""Relational operators of the study: composition, cohorts, summaries, statistics and sheet checks."""
