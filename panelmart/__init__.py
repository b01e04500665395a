"""panelmart: a Spark-native star-schema engine for daily regional employment panels.

The library turns a wide daily panel (one row per state and day, delivered as CSV
files in several vintages) into a star schema of two fact tables and two
dimensions, keeps that model current as files arrive, and answers recovery
questions over it. Every job is a DataFrame plan: Spark partitions, shuffles
and aggregates the work; nothing is collected to the driver.
"""

__version__ = "0.1.0"
