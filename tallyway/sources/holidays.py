"""Built-in holiday rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyway.sources.schemas import SCHEMAS

# Austrian public holidays as (name, month, day, easter_offset). The offset is in days after Easter Sunday.
AUSTRIAN_HOLIDAYS = (
    ("Neujahr", 1, 1, None),
    ("Heilige Drei Könige", 1, 6, None),
    ("Ostermontag", None, None, 1),
    ("Staatsfeiertag", 5, 1, None),
    ("Christi Himmelfahrt", None, None, 39),
    ("Pfingstmontag", None, None, 50),
    ("Fronleichnam", None, None, 60),
    ("Maria Himmelfahrt", 8, 15, None),
    ("Nationalfeiertag", 10, 26, None),
    ("Allerheiligen", 11, 1, None),
    ("Maria Empfängnis", 12, 8, None),
    ("Christtag", 12, 25, None),
    ("Stefanitag", 12, 26, None),
)


def austrian_holidays(spark: SparkSession) -> DataFrame:
    """Return a `holiday_rules` DataFrame for Austria."""
    rules = [(order, *rule) for order, rule in enumerate(AUSTRIAN_HOLIDAYS, start=1)]
    return spark.createDataFrame(rules, SCHEMAS["holiday_rules"])
