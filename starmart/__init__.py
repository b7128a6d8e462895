"""starmart: turn raw delimited sales exports into a star schema with Spark.

The library is a set of DataFrame operators (sources, cleaning functions,
joins, extracts, reports) and the jobs that compose them into the sales
model: a 46-column stage, one fact table, three dimensions, CSV exports and
the reconciliation reports that check them.  Every job is a lazy Spark plan;
nothing is collected to the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
