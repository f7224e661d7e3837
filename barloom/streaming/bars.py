"""Bar history tables, updated incrementally from downloads or vendor files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barloom.columns import BAR_KEYS, BAR_VALUES, double_fields_ddl
from barloom.operators.cleaning import dedupe_keep_first, first_arrivals
from barloom.session import cached
from barloom.sources import vendor_files
from barloom.sources.stored_table import StoredTable
from barloom.streaming.runner import LiveTable


class BarHistory(LiveTable):
    """Downloaded bars deduplicated to the lowest ``bar_id`` per series and timestamp, with an ``n_versions`` count."""

    @property
    def bars(self) -> StoredTable:
        schema = f"series_id string, ts timestamp_ntz, bar_id long, {double_fields_ddl(BAR_VALUES)}, n_versions long"
        return StoredTable(self.spark, f"{self.folder}/bars", schema, BAR_KEYS)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = first_arrivals(batch_df, n_versions=count("*"))
        self.bars.merge(
            incoming_df,
            lambda df: dedupe_keep_first(df, "bar_id", n_versions=F.sum("n_versions")),
            label,
        )

    def read(self) -> DataFrame:
        return self.bars.read()


class VendorFileHistory(LiveTable):
    """The first valid vendor file line per series and timestamp. Invalid files and lines are written to ``rejects``."""

    @property
    def bars(self) -> StoredTable:
        lineage_ddl = "file_path string, file_id long, line_no int"
        schema = f"series_id string, ts timestamp_ntz, {lineage_ddl}, {double_fields_ddl(BAR_VALUES)}"
        return StoredTable(self.spark, f"{self.folder}/bars", schema, BAR_KEYS)

    @property
    def rejects(self) -> StoredTable:
        schema = "file_id long, line_no int, reason string, line string"
        return StoredTable(
            self.spark,
            f"{self.folder}/rejects",
            schema,
            ("file_id", "line_no"),
            ts=None,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(vendor_files.parse_lines(batch_df)) as lines_df:
            self.rejects.upsert(vendor_files.rejects(lines_df), label)
            incoming_df = vendor_files.first_good_lines(
                vendor_files.get_valid_bars(lines_df)
            )
            self.bars.merge(incoming_df, vendor_files.first_good_lines, label)

    def read(self) -> DataFrame:
        return self.bars.read().drop("file_path")
