"""A JSON manifest that records each prepared dataset's lineage, processing steps and last update."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerfwise.sources.files import exists, read_json, write_json


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one dataset. ``items`` holds its named metrics, such as the row count."""

    items: Mapping[str, float]
    inputs: Sequence[str] = ()
    outputs: Sequence[str] = ()
    steps: Sequence[str] = ()


def upsert_entry(
    spark: SparkSession, path: str, dataset: str, entry: ManifestEntry
) -> None:
    """Insert or replace the entry for ``dataset``, leaving the others unchanged. Create the manifest if it is missing."""
    manifest = read_json(spark, path) if exists(spark, path) else {}
    today = date.today().isoformat()
    datasets = {
        **manifest.get("datasets", {}),
        dataset: {"updated": today, **asdict(entry)},
    }
    write_json(spark, path, {**manifest, "updated": today, "datasets": datasets})


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest as one row per ``entry`` and ``item``, with ``amount`` truncated to an integer."""
    schema = "datasets map<string, struct<items: map<string, decimal(38, 9)>>>"
    manifest_df = (
        spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(path)
    )
    metrics_df = manifest_df.selectExpr(
        "explode(datasets) AS (entry, content)"
    ).selectExpr("entry", "explode(content.items) AS (item, amount)")
    return metrics_df.selectExpr("entry", "item", "bigint(amount) AS amount")
