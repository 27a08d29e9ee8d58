"""Jobs that export datasets to files for downstream tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfpulse.plans.catalog import datasets
from shelfpulse.plans.quality.audit import require_sources
from shelfpulse.sources.exports import FORMATS, is_export_complete, write_export
from shelfpulse.sources.workspace import new_scratch_path

DATASETS = (
    datasets.collections_dataset,
    datasets.users_dataset,
    datasets.files_dataset,
    datasets.learning_objects_dataset,
    datasets.learning_objects_indexed,
    datasets.downloads_dataset,
    datasets.submissions_dataset,
    datasets.organizations_dataset,
    datasets.directory_users_dataset,
    datasets.directory_resources_dataset,
    datasets.ratings_dataset,
)


def export_all_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each entity dataset to a Parquet directory named after it and return the row counts.

    Nothing is written if a required source is empty. A rerun skips datasets that are already
    complete, so a fresh export requires a new ``output_dir``.
    """
    require_sources(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "datasets")
    count_dfs = []
    for build_dataset in DATASETS:
        path = f"{output_dir}/{build_dataset.__name__}"
        if is_export_complete(spark, path):
            exported_df = spark.read.parquet(path)
        else:
            exported_df = write_export(build_dataset(spark, data_dir), path)
        name = lit(build_dataset.__name__)
        count_dfs.append(
            exported_df.select(name.alias("dataset"), count("*").alias("n_rows"))
        )
    return reduce(DataFrame.union, count_dfs)


def export_catalog_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue losslessly as CSV, JSON and Parquet and return the rows read back.

    Each format is written to a directory named after it, overwriting any previous export.
    """
    output_dir = output_dir or new_scratch_path(spark, "catalog")
    objects_df = datasets.learning_objects_dataset(spark, data_dir)
    exported_dfs = [
        write_export(objects_df, f"{output_dir}/{fmt}", fmt).select(
            lit(fmt).alias("format"), "*"
        )
        for fmt in FORMATS
    ]
    return reduce(DataFrame.union, exported_dfs)
