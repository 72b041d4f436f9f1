import os
from collections.abc import Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from kerfwise.learning.boosting import BoostingSettings
from kerfwise.learning.forest import ForestSettings
from kerfwise.learning.genetic import ContinuousRange
from kerfwise.plans import life_table, segment_matrix
from kerfwise.queries import models, requests, streams
from kerfwise.session import build_session
from tests.odd_tables import write_edge_case_tables

# Each query runs its own data preparation and training. Cache these so downstream tests run them once per set of tables.
CACHED_STEPS = {
    name: cache(getattr(requests, name))
    for name in ("segment_dataset", "life_dataset", "status_service", "life_service")
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the path to sample tables that are large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def small_ensembles() -> Iterator[None]:
    """Use fewer trees and cached preparation steps when testing code that depends on the models."""
    boosting_space = {
        "rounds": range(6, 10),
        "depth": range(3, 6),
        "learning_rate": ContinuousRange(0.2, 0.3),
        "row_share": (1.0,),
    }
    forest_space = {
        "trees": (20, 30),
        "depth": (5, 7),
        "min_leaf": (2, 4),
        "inputs_per_node": ("sqrt",),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(
            life_table.DEFAULT_SETTINGS,
            "boosting",
            BoostingSettings(rounds=12, learning_rate=0.4),
        )
        patch.setitem(
            life_table.DEFAULT_SETTINGS, "forest", ForestSettings(trees=10, depth=8)
        )
        patch.setitem(
            segment_matrix.DEFAULT_SETTINGS, "boosting", BoostingSettings(rounds=3)
        )
        patch.setitem(
            segment_matrix.DEFAULT_SETTINGS, "forest", ForestSettings(trees=100)
        )
        for plan in (life_table, segment_matrix):
            patch.setitem(plan.SEARCH_SPACES, "boosting", boosting_space)
            patch.setitem(plan.SEARCH_SPACES, "forest", forest_space)
        for module in (models, requests, streams):
            for name in CACHED_STEPS.keys() & vars(module):
                patch.setattr(module, name, CACHED_STEPS[name])
        yield
