"""Queries over runs delivered as files in archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerfwise.plans.segment_matrix import segment_archives
from kerfwise.sources.archives import (
    pair_files,
    read_label_files,
    read_signal_files,
    unpack_zips,
)
from kerfwise.sources.tables import read_table


def pair_run_files(spark: SparkSession, tables: str) -> DataFrame:
    """List the runs in the archives by pairing each label file with the signal file in the same folder."""
    return pair_files(read_table(spark, tables, "archive_files")).drop("file_path")


def archive_signal_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read all signal files into one typed DataFrame, handling differences in their columns and column order."""
    return read_signal_files(read_table(spark, tables, "archive_files"))


def archive_label_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read all manually created label files into one typed DataFrame of intervals."""
    return read_label_files(read_table(spark, tables, "archive_files"))


def zip_intake_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the members, corrupt run files and usable cuts per zip, to identify archives that need to be resent."""
    zips_df = read_table(spark, tables, "archive_zips")
    members_df = unpack_zips(zips_df)
    cut_counts_df = segment_archives(members_df).usable().groupBy("file_id").count()
    agg_exprs = map(
        expr,
        [
            "count(*) AS members",
            "count_if(damaged) AS damaged_files",
            "sum(count) AS usable_cuts",
        ],
    )
    zip_stats_df = (
        members_df.filter("piece = 0")
        .join(cut_counts_df, "file_id", "left")
        .groupBy("zip_id")
        .agg(*agg_exprs)
    )
    return zips_df.drop("content").join(zip_stats_df, "zip_id", "left").fillna(0)
