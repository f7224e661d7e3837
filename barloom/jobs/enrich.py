"""Jobs that enrich vendor files with indicators and audit the records rejected during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from barloom.columns import BAR_KEYS, BAR_VALUES, ENRICHED_SCHEMA
from barloom.operators.indicators import add_indicators
from barloom.session import cached
from barloom.sources import vendor_files
from barloom.sources.folders import write_table
from barloom.sources.series_csv import read_series_csv, write_series


def write_enriched_csv(bars: DataFrame, output_dir: str) -> DataFrame:
    """Add the six indicators to cleaned bars, write them as CSV and return a DataFrame of the written files."""
    write_series(
        add_indicators(bars.select(*BAR_KEYS, *BAR_VALUES)), output_dir, clustered=True
    )
    return read_series_csv(bars.sparkSession, output_dir, ENRICHED_SCHEMA)


def enrich_vendor_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Merge each instrument's vendor files into one history and write it with ``write_enriched_csv``."""
    bars = vendor_files.first_good_lines(vendor_files.read_vendor_csv(spark, input_dir))
    return write_enriched_csv(bars, output_dir)


def audit_vendor_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``dropped_lines``, ``refused_files`` and ``audit`` tables, and return ``audit``."""
    with cached(vendor_files.parse_lines(files)) as lines:
        rejects = vendor_files.rejects(lines)
        write_table(
            rejects.filter("line_no IS NOT NULL"), f"{output_dir}/dropped_lines"
        )
        write_table(
            rejects.filter("line_no IS NULL").select("file_id", "reason"),
            f"{output_dir}/refused_files",
        )
        return write_table(vendor_files.audit_files(lines), f"{output_dir}/audit")
