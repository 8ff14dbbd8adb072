"""Jobs that keep a site's time series comparable across site splits and counter replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyway.functions.day_types import WORKDAY
from tallyway.models.level_breaks import adjusted_series, level_breaks, segment_series
from tallyway.models.network_index import fit_network_index
from tallyway.network import Network
from tallyway.operators import split_rules
from tallyway.session import checkpoint, new_scratch_path
from tallyway.settings import DEFAULT_SETTINGS, Settings
from tallyway.sources.folders import HadoopDirectory
from tallyway.sources.tables import table_path, write_table


def audit_split_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the split rules against the counts, write the accepted rules, and return each rule's verdict.

    Invalid rules are written to `rejected_splits`. The rest are deduplicated and written to `site_splits`,
    which `build_traffic_database` reads when this output directory is passed as its `splits_dir`.
    """
    output_dir = output_dir or new_scratch_path(spark, "split-audit")
    network = Network(spark, input_dir, settings)
    if HadoopDirectory(spark, output_dir).uri == HadoopDirectory(spark, input_dir).uri:
        raise ValueError(
            "the audit needs a folder of its own; it would overwrite the input table site_splits"
        )
    verdicts = split_rules.audit_split_rules(
        network.input("site_splits"), network.monthly_counts
    )
    verdicts = write_table(verdicts, table_path(output_dir, "split_verdicts"))
    is_invalid = F.col("verdict").isin(*split_rules.INVALID_VERDICTS)
    write_table(verdicts.filter(is_invalid), table_path(output_dir, "rejected_splits"))
    write_table(
        verdicts.filter(~is_invalid).select(*split_rules.RULE_KEY),
        table_path(output_dir, "site_splits"),
    )
    return verdicts


def homogenise_monthly_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Adjust each site's workday series for declared and undeclared level breaks, preserving real growth.

    Writes the breaks to `level_breaks` and the adjusted series to `homogenised_series`, and returns the series.
    """
    output_dir = output_dir or new_scratch_path(spark, "homogenised")
    workdays = checkpoint(
        Network(spark, input_dir, settings).monthly_counts.filter(
            F.col("day_type") == WORKDAY
        )
    )
    segmented = checkpoint(
        segment_series(workdays, fit_network_index(workdays, settings.base_year))
    )
    write_table(level_breaks(segmented), table_path(output_dir, "level_breaks"))
    return write_table(
        adjusted_series(segmented), table_path(output_dir, "homogenised_series")
    )
