"""Dataset splitting and sampling for training and evaluation. Randomness depends only on the seed and the row key."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct

from kerfwise.domain import SEED
from kerfwise.functions.categories import map_values
from kerfwise.functions.numbers import deterministic_uniform
from kerfwise.operators.layout import (
    collect_bounded,
    join_with_auto_broadcast,
    create_local_dataframe,
    materialize,
)
from kerfwise.operators.ranking import top_per_group, top_rows, values_at_ranks

SPLITS = ("train", "val", "test")
HOLDOUT_FRACTION = 0.15
NUM_FOLDS = 3
# Lab machines are used for training and validation; plant machines are held out for testing.
SITE_SPLITS = {"lab_a": "train", "lab_b": "val", "plant": "test"}


def _build_splitter(
    rows: DataFrame,
    key: Sequence[str],
    stratify_by: str | None,
    seed: int,
    name: str,
    cutoff_ranks: Sequence[str],
    labels: Sequence,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that splits each randomly ordered stratum at ``cutoff_ranks``.

    The ranks are SQL expressions over the stratum size ``n``. Only the random values at those ranks are looked up.
    The transform labels each row by comparing its own random value with these boundaries, which avoids a shuffle.
    """
    group = struct((col(stratify_by) if stratify_by else lit(0)).alias("stratum"))
    random_value = deterministic_uniform(seed, name, *key)
    cutoff_values = values_at_ranks(
        rows.select(group.alias("group"), random_value.alias("value")),
        array(*map(expr, cutoff_ranks)),
    )
    bound_exprs = (
        expr(f"min(value) FILTER (WHERE rank = {rank}) AS _cut{i}")
        for i, rank in enumerate(cutoff_ranks)
    )
    bounds = materialize(
        cutoff_values.groupBy(col("group").alias("_group")).agg(*bound_exprs)
    )
    label = lit(list(labels))[
        expr(
            " + ".join(f"if(_draw >= _cut{i}, 1, 0)" for i in range(len(cutoff_ranks)))
        )
    ]

    def assign_split(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumns({"_group": group, "_draw": random_value})
        return join_with_auto_broadcast(keyed_df, bounds, ["_group"], "left").select(
            *df.columns, label.alias(name)
        )

    return assign_split


def stratified_splitter(
    rows: DataFrame, key: Sequence[str], stratify_by: str, seed: int = SEED
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable transform that applies :func:`stratified_split` to any DataFrame with the same rows."""
    test_size = f"greatest(1, bigint(rint(n * {HOLDOUT_FRACTION}D)))"
    return _build_splitter(
        rows,
        key,
        stratify_by,
        seed,
        "split",
        [test_size, f"2 * {test_size}"],
        SPLITS[::-1],
    )


def stratified_split(
    rows: DataFrame, key: Sequence[str], stratify_by: str, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: exactly 15% test, 15% val and the rest train per stratum, filling test first."""
    return rows.transform(stratified_splitter(rows, key, stratify_by, seed))


def assign_folds(
    rows: DataFrame,
    key: Sequence[str],
    stratify_by: str | None = None,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    name: str = "fold",
) -> DataFrame:
    """Assign each row to a random fold. Fold sizes differ by at most one, per stratum if ``stratify_by`` is set."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {folds}")
    cutoff_ranks = [
        f"(n * {fold} + {folds - 1}) div {folds}" for fold in range(1, folds)
    ]
    return rows.transform(
        _build_splitter(rows, key, stratify_by, seed, name, cutoff_ranks, range(folds))
    )


def downsample_per_class(
    rows: DataFrame, key: Sequence[str], label_col: str, limit: int, seed: int = SEED
) -> DataFrame:
    """Randomly downsample each class to exactly ``limit`` rows without a shuffle. Smaller classes keep all rows."""
    if limit < 1:
        raise ValueError(f"a class needs at least one row, got a limit of {limit}")
    return (
        _build_splitter(
            rows, key, label_col, seed, "_drawn", [f"{limit}L"], [True, False]
        )(rows)
        .filter("_drawn")
        .drop("_drawn")
    )


def machine_split(
    rows: DataFrame,
    machines: DataFrame,
    site_splits: Mapping[str, str] | None = None,
    machine_splits: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a ``split`` column based on each row's machine, so that no machine appears in more than one split.

    ``machine_splits`` takes precedence. Other machines are assigned by their site in the ``machines`` table, or to
    train if ``machine_splits`` is given without ``site_splits``. Any remaining rows, whose machine is unregistered
    or whose site is unmapped, get a null split.
    """
    if invalid_splits := {
        *(site_splits or {}).values(),
        *(machine_splits or {}).values(),
    } - {*SPLITS}:
        raise ValueError(
            f"a split must be one of {SPLITS}, got {sorted(invalid_splits)}"
        )
    split_by_site = map_values(col("site"), site_splits or SITE_SPLITS)
    default_split = (
        lit("train") if machine_splits and not site_splits else split_by_site
    )
    split_df = rows.join(
        machines.select("machine", default_split.alias("split")), "machine", "left"
    )
    if not machine_splits:
        return split_df
    return split_df.withColumn(
        "split", coalesce(map_values(col("machine"), machine_splits), "split")
    )


def filter_training_pool(rows: DataFrame) -> DataFrame:
    """Return the train and validation rows, which are available for tuning and fitting."""
    return rows.filter(col("split").isin("train", "val"))


def held_out(rows: DataFrame) -> DataFrame:
    """Return the test rows, which are reserved for evaluating the final model."""
    return rows.filter(col("split") == "test")


def count_by_class(rows: DataFrame) -> dict[int, int]:
    """Return the row count for each ``label``."""
    return dict(sorted(collect_bounded(rows.groupBy("label").count())))


def compute_class_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return balanced class weights: every class has the same total weight and the mean row weight is 1."""
    return {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Add each row's class size as ``class_rows`` and its balanced class weight as ``weight``."""
    counts = count_by_class(rows)
    weight_rows = [
        (label, counts[label], weight)
        for label, weight in compute_class_weights(counts).items()
    ]
    weights_df = create_local_dataframe(
        rows.sparkSession, weight_rows, "label int, class_rows bigint, weight double"
    )
    return join_with_auto_broadcast(rows, weights_df, ["label"])


def count_by_split_and_class(
    rows: DataFrame, label_col: str = "label"
) -> Counter[tuple[str | None, int]]:
    """Return the row count for each (split, class) pair. Missing pairs default to 0."""
    counts = collect_bounded(rows.groupBy("split", label_col).count())
    return Counter({(split, label): count for split, label, count in counts})


def crosstab(rows: DataFrame, name: str) -> DataFrame:
    """Count rows into column ``name`` for every combination of observed splits and labels, ignoring null splits."""
    counts = count_by_split_and_class(rows.filter("split IS NOT NULL"))
    pairs = product(
        sorted({split for split, _ in counts}), sorted({label for _, label in counts})
    )
    count_rows = [(split, label, counts[split, label]) for split, label in pairs]
    return create_local_dataframe(
        rows.sparkSession, count_rows, f"split string, label int, {name} bigint"
    )


def sample_examples(
    rows: DataFrame,
    key: Sequence[str],
    count: int,
    group_col: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``count`` rows without replacement, per ``group_col`` if given, numbered by ``example_no``."""
    random_value = deterministic_uniform(seed, "example", *key)
    if group_col:
        return top_per_group(
            rows, [group_col], [random_value, *key], count, "example_no"
        )
    return top_rows(rows, random_value, count, "example_no")
