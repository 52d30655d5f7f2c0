"""Write the reports of a single job run to its output folder."""

import logging
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tabwright.runtime.folders import Folder
from tabwright.runtime.storage import freeze, new_results_folder, materialize

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Reports:
    """Writes named results to one folder. Existing output is never overwritten or deleted."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        """Use `output_dir` if given, otherwise a new folder on shared storage named after `job`."""
        self.folder = (
            Folder(spark, str(output_dir))
            if output_dir
            else new_results_folder(spark, job)
        )
        log.info("%s writes to %s", job, self.folder.path)

    def summary(self, name: str, df: DataFrame, *order_by: str | Column) -> DataFrame:
        """Write an aggregated table as one sorted CSV file and return the materialized result."""
        df = df if df.isLocal() else freeze(df)
        coalesced_df = df.coalesce(1)
        self.csv(
            name,
            coalesced_df.sortWithinPartitions(*order_by) if order_by else coalesced_df,
        )
        return df

    def csv(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Write a table of any size as CSV files with headers."""
        writer = df.write.options(**_CSV_OPTIONS)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.csv(self.folder.child(name))

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table of any size as Parquet and return the materialized result."""
        return materialize(df, self.folder.child(name), partition_by)

    def document(self, name: str, content: Any) -> None:
        """Write a small JSON document."""
        self.folder.write_json(f"{name}.json", content)
