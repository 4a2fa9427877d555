"""Reconstruct raw zone files from a DataFrame of text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.schemas import SOURCE_TABLES
from orderlake.sources.journal import changing
from orderlake.sources.raw_zone import PART_SEPARATOR, RawZone

_FILE_KEY = ("table_name", "file_name")


def land_lines(
    lines_df: DataFrame, zone: RawZone, whole_files: bool = False
) -> RawZone:
    """Write the lines of known source tables to the raw zone, grouped by `file_name` and ordered by `line_id`.

    Tasks write to a hidden staging directory and the files are renamed into the zone, so no content
    passes through the driver. Large files are written in parallel as parts named after the original;
    with `whole_files`, each file has a single writer. Files already in the zone are skipped.
    """
    zone.make_folders()
    source_df = lines_df.filter(col("table_name").isin(*SOURCE_TABLES)).select(
        *_FILE_KEY, "line_id", "line_text"
    )
    partitioned_df = (
        source_df.repartition(*_FILE_KEY)
        if whole_files
        else source_df.repartitionByRange(*_FILE_KEY, "line_id")
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_FILE_KEY, "line_id").drop(
        "line_id"
    )
    with changing(zone.spark, f"{zone.root}/_journal") as entry:
        staging = entry.staging_folder(zone.root)
        sorted_df.write.mode("append").partitionBy(*_FILE_KEY).option(
            "maxRecordsPerFile", 0
        ).text(staging.path)
        for table_dir in staging.children(staging.path):
            for file_dir in staging.children(f"{staging.path}/{table_dir}"):
                # Keep Spark's partition value escaping to prevent path traversal outside the zone.
                target = staging.qualify(
                    f"{zone.folder(table_dir.partition('=')[2])}/{file_dir.partition('=')[2]}"
                )
                partition_path = staging.qualify(
                    f"{staging.path}/{table_dir}/{file_dir}"
                )
                parts = (
                    [] if staging.exists(target) else staging.children(partition_path)
                )
                for index, part in enumerate(
                    sorted(parts, key=lambda name: int(name.split("-")[1]))
                ):
                    suffix = f"{PART_SEPARATOR}{index:06}" if index else ""
                    entry.incoming.append((f"{partition_path}/{part}", target + suffix))
    return zone
