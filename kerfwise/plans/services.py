"""Batch inference services for tool condition, remaining useful life and diagnosis.

Requests with missing inputs are rejected; missing values are never imputed.
"""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    expr,
    format_string,
    get,
    lit,
    localtimestamp,
    map_keys,
    nullif,
    sort_array,
    struct,
    to_json,
    transform_keys,
    upper,
    when,
)

from kerfwise.domain import (
    DEFAULT_TYPE,
    DIRECTION_FLAGS,
    LABEL_NAMES,
    NORMAL_LABEL,
    PARAMETER_KEYS,
    PARAMETERS,
    REQUEST_MEASUREMENTS,
    SIGNAL_FEATURES,
    WARNING_MINUTES,
    WEAR_LIMIT,
)
from kerfwise.functions.categories import map_values, one_hot
from kerfwise.functions.life import clip_at_zero, derive_measurements, build_life_alert
from kerfwise.functions.text import is_blank, string_array, strip
from kerfwise.learning.model import Model
from kerfwise.operators.layout import create_local_dataframe, materialize
from kerfwise.operators.retrieval import GramIndex
from kerfwise.operators.scaling import Scaler
from kerfwise.operators.segments import Segmentation
from kerfwise.plans.life_table import INPUT_COLUMNS, build_input_columns
from kerfwise.plans.prediction_log import PredictionLog
from kerfwise.plans.segment_matrix import segment_inputs
from kerfwise.sources.knowledge import TEXT_FIELDS
from kerfwise.sources.tables import SCHEMAS

DEFAULT_TOP_K = 3
MAX_TOP_K = 10

# Display strings for the prediction log. In English: direction, parameters; air temperature, speed; no match.
STATUS_SUMMARY = "方向=%s 参数=%s"
STATUS_RESULT = "%s(%d)"
LIFE_SUMMARY = "Type=%s 空气温度=%.1f 转速=%.0f"
LIFE_RESULT = "RUL=%.1f min"
HIT_SEPARATOR, NO_HITS = "；", "未匹配"


class Service(ABC):
    """Base class for services. ``kind`` identifies the service in the log, and ``table`` names its request table."""

    kind: ClassVar[str]
    table: ClassVar[str]

    @staticmethod
    @abstractmethod
    def check(requests_df: DataFrame) -> DataFrame:
        """Validate requests, adding ``reject_reason`` (null if valid) and ``missing_name`` (the missing key, if any)."""

    @abstractmethod
    def answer(self, valid_df: DataFrame) -> DataFrame:
        """Return one response per request, including the prediction log columns. Expects deduplicated requests."""

    @classmethod
    def accepted(cls, requests_df: DataFrame) -> DataFrame:
        """Return only the valid requests, for callers that do not track rejections."""
        return (
            cls.check(requests_df)
            .filter("reject_reason IS NULL")
            .drop("reject_reason", "missing_name")
        )

    def _answer_one(
        self, spark: SparkSession, log: PredictionLog | None, *fields: Any
    ) -> DataFrame:
        """Validate, serve and log a single request, assigning it a random ID from a range that clients do not use."""
        request_df = create_local_dataframe(
            spark,
            [(-(1 << 62) - secrets.randbits(62), None, *fields)],
            SCHEMAS[self.table],
        )
        if any(
            validation_result := self.check(request_df)
            .select("reject_reason", "missing_name")
            .first()
        ):
            raise ValueError(
                f"the request is rejected: {' '.join(filter(None, validation_result))}"
            )
        response_df = materialize(
            self.answer(request_df.withColumn("received_at", localtimestamp()))
        )
        if log:
            log.append(response_df)
        return response_df

    def _record(
        self, summary: Column, result: Column, confidence: Column
    ) -> list[Column | str]:
        display_columns = (
            summary.alias("input_summary"),
            result.alias("result_text"),
            confidence.alias("confidence"),
        )
        return [
            lit(self.kind).alias("kind"),
            "request_id",
            "received_at",
            *display_columns,
        ]


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Redelivered requests are identical, so it does not matter which copy is kept."""
    return requests_df.dropDuplicates(["request_id"])


def _apply_validation_rules(
    requests_df: DataFrame,
    rules: dict[str, Column],
    missing_keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Set ``reject_reason`` to the first failed rule and, for rules in ``missing_keys``, ``missing_name`` to the key."""
    validated_df = requests_df.withColumn(
        "reject_reason",
        coalesce(*(when(is_violated, rule) for rule, is_violated in rules.items())),
    )
    missing_name = (
        map_values(col("reject_reason"), missing_keys)
        if missing_keys
        else lit(None).cast("string")
    )
    return validated_df.withColumn("missing_name", missing_name)


def _any_not_finite(values: Column) -> Column:
    # Null and NaN both fail the comparison.
    return exists(values, lambda value: ~(F.abs(value) < float("inf")).eqNullSafe(True))


def _extract_signal_features() -> Column:
    """Extract a request's signal features as an array in ``SIGNAL_FEATURES`` order. All of them must be present.

    Each map lookup is a linear scan, so with hundreds of keys it is much cheaper to sort the entries once.
    """
    positions = ", ".join(
        str(SIGNAL_FEATURES.index(name)) for name in sorted(SIGNAL_FEATURES)
    )
    values_by_name_sql = f"sort_array(filter(map_entries(signals), entry -> entry.key IN {SIGNAL_FEATURES})).value"
    return expr(
        f"sort_array(zip_with(array({positions}), {values_by_name_sql}, (at, x) -> named_struct('at', at, 'x', x))).x"
    )


@dataclass(frozen=True)
class StatusService(Service):
    """Classifies a cut as normal, anomalous or made with a defective tool."""

    kind = "status"
    table = "status_requests"
    model: Model

    @staticmethod
    def check(requests_df: DataFrame) -> DataFrame:
        missing_keys = {
            rule: get(array_except(string_array(required_keys), map_keys(column)), 0)
            for rule, column, required_keys in [
                ("missing_parameter", "params", PARAMETER_KEYS),
                ("missing_signal", "signals", SIGNAL_FEATURES),
            ]
        }
        rules = {
            "missing_field": expr(
                "direction IS NULL OR params IS NULL OR signals IS NULL"
            ),
            "non_finite": _any_not_finite(
                concat(F.map_values("params"), F.map_values("signals"))
            ),
            **{
                rule: missing_key.isNotNull()
                for rule, missing_key in missing_keys.items()
            },
        }
        return _apply_validation_rules(requests_df, rules, missing_keys)

    @staticmethod
    def encode(valid_df: DataFrame, scaler: Scaler) -> DataFrame:
        """Add the classifier's ``inputs`` array: direction flags, parameters and the features standardised by ``scaler``."""
        segment_columns = {
            **one_hot(upper("direction"), DIRECTION_FLAGS),
            **{
                name: col("params")[key]
                for name, key in zip(PARAMETERS, PARAMETER_KEYS)
            },
            "features": _extract_signal_features(),
        }
        return valid_df.withColumns(segment_columns).select(
            *valid_df.columns, segment_inputs(scaler).alias("inputs")
        )

    def answer(self, valid_df: DataFrame) -> DataFrame:
        """Return the predicted ``label``, its ``label_name`` and ``confidence``, and ``probabilities`` by class name."""
        predictions_df = self.model.predict(
            self.encode(valid_df, self.model.scaler).drop("signals")
        )

        def get_label_name(label: Column) -> Column:
            return coalesce(map_values(label, LABEL_NAMES), label.cast("string"))

        summary = format_string(STATUS_SUMMARY, "direction", to_json("params"))
        result = format_string(
            STATUS_RESULT, get_label_name(col("predicted")), "predicted"
        )
        return predictions_df.select(
            *self._record(summary, result, col("confidence")),
            col("predicted").alias("label"),
            map_values(col("predicted"), LABEL_NAMES).alias("label_name"),
            transform_keys(
                "probabilities", lambda label, _: get_label_name(label)
            ).alias("probabilities"),
        )

    def ask(
        self,
        spark: SparkSession,
        direction: str,
        params: Mapping[str, float],
        signals: Mapping[str, float],
        log: PredictionLog | None = None,
    ) -> DataFrame:
        """Serve a single request and record it in ``log``, if given. Raises ``ValueError`` if the request is invalid."""
        response_df = self._answer_one(spark, log, direction, params, signals)
        return response_df.select("label", "label_name", "confidence", "probabilities")

    def classify_segments(self, segmentation: Segmentation) -> DataFrame:
        """Classify usable segments directly from their samples, using the same encoding as in training."""
        segments_df = segmentation.feature_vectors().withColumn(
            "inputs", segment_inputs(self.model.scaler)
        )
        return self.model.predict(segments_df.drop("features"))


@dataclass(frozen=True)
class LifeService(Service):
    """Estimates a tool's remaining useful life (RUL) in minutes and warns when it should be replaced."""

    kind = "rul"
    table = "life_requests"
    model: Model
    wear_limit: float = WEAR_LIMIT
    warn_below: float = WARNING_MINUTES

    @staticmethod
    def check(requests_df: DataFrame) -> DataFrame:
        rules = {
            "missing_field": expr(
                " OR ".join(f"{name} IS NULL" for name in REQUEST_MEASUREMENTS)
            ),
            "non_finite": expr(
                " OR ".join(
                    f"abs({name}) >= double('inf')" for name in REQUEST_MEASUREMENTS
                )
            ),
        }
        return _apply_validation_rules(requests_df, rules)

    @staticmethod
    def encode(valid_df: DataFrame, scaler: Scaler) -> DataFrame:
        """Add the regressor's input columns. Unlike training data, request values are never clamped."""
        product_type = upper(
            coalesce(nullif("product_type", lit("")), lit(DEFAULT_TYPE))
        )
        return valid_df.withColumns(derive_measurements()).withColumns(
            build_input_columns(product_type, scaler)
        )

    def answer(self, valid_df: DataFrame) -> DataFrame:
        """Return the predicted ``rul`` in minutes, the ``warning`` and the remaining ``life_fraction``."""
        encoded_df = self.encode(valid_df, self.model.scaler).withColumn(
            "inputs", array(*INPUT_COLUMNS.values())
        )
        predictions_df = self.model.predict(
            encoded_df.select(*valid_df.columns, "inputs")
        )
        product_type = coalesce("product_type", lit(DEFAULT_TYPE))
        log_columns = self._record(
            summary=format_string(
                LIFE_SUMMARY, product_type, "air_temp_k", "speed_rpm"
            ),
            result=format_string(LIFE_RESULT, clip_at_zero(col("predicted"))),
            confidence=lit(None).cast("double"),
        )
        alert_columns = build_life_alert(
            col("predicted"), self.wear_limit, self.warn_below
        )
        return predictions_df.withColumns(alert_columns).select(
            *log_columns, *alert_columns
        )

    def ask(
        self,
        spark: SparkSession,
        measurements: Mapping[str, float],
        product_type: str | None = None,
        log: PredictionLog | None = None,
    ) -> DataFrame:
        """Serve a single request and record it in ``log``, if given. Raises ``ValueError`` if the request is invalid."""
        response_df = self._answer_one(
            spark, log, product_type, *map(measurements.get, REQUEST_MEASUREMENTS)
        )
        return response_df.select("rul", "warning", "life_fraction")


def build_search_texts(entries_df: DataFrame) -> DataFrame:
    """Build the text to index for each entry from its fault description, excluding the remedy."""
    return entries_df.selectExpr(
        "entry_id AS id", "concat_ws(' ', status, keywords, cause) AS text"
    )


class DiagnosisService(Service):
    """Retrieves the knowledge base entries that best match a symptom description."""

    kind = "diagnosis"
    table = "diagnosis_requests"

    def __init__(self, entries_df: DataFrame):
        self.entries = entries_df
        self.index = GramIndex.fit(build_search_texts(entries_df))

    @staticmethod
    def check(requests_df: DataFrame) -> DataFrame:
        rules = {
            "missing_field": col("query_text").isNull(),
            "bad_top_k": ~col("top_k").between(1, MAX_TOP_K),
            "blank_query": is_blank(col("query_text")),
        }
        return _apply_validation_rules(requests_df, rules)

    def answer(self, valid_df: DataFrame) -> DataFrame:
        """Return the ranked ``hits``, each with its similarity and the entry's text fields. The array may be empty."""
        matches_df = self.index.search(
            valid_df.selectExpr("request_id AS id", "query_text AS text"), MAX_TOP_K
        )
        hit = struct(
            "hit_rank",
            "entry_id",
            F.round("similarity", 4).alias("similarity"),
            *TEXT_FIELDS,
        )
        top_hits_df = (
            matches_df.toDF("request_id", "hit_rank", "entry_id", "similarity")
            .join(valid_df.select("request_id", "top_k"), "request_id")
            .filter(col("hit_rank") <= coalesce("top_k", lit(DEFAULT_TOP_K)))
            .join(self.entries, "entry_id")
            .groupBy("request_id")
            .agg(sort_array(collect_list(hit)).alias("hits"))
        )
        statuses = nullif(array_join("hits.status", HIT_SEPARATOR, ""), lit(""))
        log_columns = self._record(
            summary=strip(col("query_text")),
            result=coalesce(statuses, lit(NO_HITS)),
            confidence=expr("hits[0].similarity"),
        )
        return valid_df.join(top_hits_df, "request_id", "left").select(
            *log_columns, expr("coalesce(hits, array()) AS hits")
        )

    def ask(
        self,
        query_text: str,
        top_k: int = DEFAULT_TOP_K,
        log: PredictionLog | None = None,
    ) -> DataFrame:
        """Return one row per hit for a single query. If ``log`` is given, the query is logged even when it has no hits."""
        return self._answer_one(
            self.entries.sparkSession, log, query_text, top_k
        ).selectExpr("inline(hits)")

    def advise(self, classified_df: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
        """Add the ``hits`` for each row's ``label`` (empty if normal). Each fault label is looked up once, by name."""
        fault_requests = [
            (label, None, name, top_k)
            for label, name in LABEL_NAMES.items()
            if label != NORMAL_LABEL
        ]
        responses_df = self.answer(
            create_local_dataframe(
                self.entries.sparkSession, fault_requests, SCHEMAS[self.table]
            )
        )
        hits_by_label_df = materialize(
            responses_df.selectExpr("int(request_id) AS label", "hits")
        )
        return classified_df.join(hits_by_label_df, "label", "left").withColumn(
            "hits", expr("coalesce(hits, array())")
        )


SERVICES = (StatusService, LifeService, DiagnosisService)
