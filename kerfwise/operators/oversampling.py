"""Class balancing by synthetic oversampling: SMOTE (Chawla et al., JAIR 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, lit

from kerfwise.domain import SEED
from kerfwise.functions.numbers import deterministic_uniform
from kerfwise.operators.layout import union_all
from kerfwise.operators.neighbours import DEFAULT_NUM_NEIGHBOURS, nearest_neighbours
from kerfwise.operators.ranking import add_row_numbers
from kerfwise.operators.splits import count_by_class


def _get_minority_labels(class_counts: dict[int, int]) -> list[int]:
    return [
        label
        for label, count in class_counts.items()
        if count < max(class_counts.values())
    ]


def filter_minority_classes(points: DataFrame) -> DataFrame:
    """Return the rows of every class that is smaller than the majority class."""
    return points.filter(
        col("label").isin(_get_minority_labels(count_by_class(points)))
    )


def oversample(
    points: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    seed: int = SEED,
    slack: float = 0.0,
) -> DataFrame:
    """Oversample each class in ``points`` (``id``, ``label``, ``features``) to the size of the majority class.

    Within a class, the original rows are numbered first, by id. Each synthetic row is interpolated a random
    ``fraction`` of the way from a random ``base_id`` to ``neighbour_id``, one of its ``k`` nearest neighbours.
    A positive ``slack`` makes the neighbour search approximate.
    """
    class_counts = count_by_class(points)
    numbered = add_row_numbers(
        points.selectExpr("label", "id AS base_id", "features"),
        ["base_id"],
        within=["label"],
    )
    null_exprs = "bigint(NULL) AS neighbour_id", "double(NULL) AS fraction"
    original_df = numbered.selectExpr(
        "label", "row_no", "false AS synthetic", "base_id", *null_exprs, "features"
    )
    minority_labels = _get_minority_labels(class_counts)
    if not minority_labels:
        return original_df

    def generate_random_draws(label: int) -> DataFrame:
        row_ids = points.sparkSession.range(
            class_counts[label] + 1, max(class_counts.values()) + 1
        )
        base_draw, neighbour_draw, fraction = (
            deterministic_uniform(seed, f"{salt}:{label}", "id")
            for salt in ("base", "peer", "way")
        )
        return row_ids.select(
            lit(label).alias("label"),
            col("id").alias("row_no"),
            (floor(base_draw * class_counts[label]) + 1).alias("base_no"),
            (floor(neighbour_draw * min(k, class_counts[label] - 1)) + 1).alias(
                "neighbour_rank"
            ),
            fraction.alias("fraction"),
        )

    minority_df = points.filter(col("label").isin(minority_labels))
    neighbours = nearest_neighbours(minority_df, k, slack).selectExpr(
        "id AS base_id", "neighbour_rank", "neighbour_id"
    )
    # Resolve the ids on narrow rows first and join the two wide feature vectors last.
    synthetic_df = (
        union_all(map(generate_random_draws, minority_labels))
        .join(
            numbered.selectExpr("label", "row_no AS base_no", "base_id"),
            ["label", "base_no"],
        )
        .join(neighbours, ["base_id", "neighbour_rank"], "left")
        .withColumn("neighbour_id", coalesce("neighbour_id", "base_id"))
        .join(minority_df.selectExpr("id AS base_id", "features AS base"), "base_id")
        .join(
            minority_df.selectExpr("id AS neighbour_id", "features AS neighbour"),
            "neighbour_id",
        )
        .withColumn(
            "features",
            expr("zip_with(base, neighbour, (b, n) -> b + fraction * (n - b))"),
        )
        .withColumn("synthetic", lit(True))
    )
    return original_df.unionByName(synthetic_df.select(*original_df.columns))
