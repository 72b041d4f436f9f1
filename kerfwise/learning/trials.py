"""Resumable hyperparameter searches backed by a persisted trial log.

A search is deterministic given its seed and the scores so far. Resuming replays it from the start, using logged scores
instead of refitting. It therefore reaches the point where it stopped and selects the same best candidate.
"""

import hashlib
import logging
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame

from kerfwise.learning.genetic import GeneticSearch, SearchSpace, Trial
from kerfwise.learning.interfaces import Learner
from kerfwise.learning.validation import compute_fitness
from kerfwise.operators.layout import collect_bounded, create_local_dataframe
from kerfwise.sources.batches import BatchTable

logger = logging.getLogger(__name__)

_COLUMN_TYPES = {int: "int", float: "double", str: "string"}


@dataclass(frozen=True)
class Study:
    """A hyperparameter search for ``learner`` that logs its trials under ``folder``.

    The log is keyed by a hash of the data, folds, search space and seed. A search therefore never resumes from an
    unrelated log, but raising the number of generations does resume a shorter run.
    """

    learner: Learner
    defaults: Any
    space: SearchSpace
    search: GeneticSearch
    folder: str

    def run(self) -> Iterator[list[Trial]]:
        """Yield each generation's trials by descending fitness, logging them before the next generation starts."""
        logged_trials = collect_bounded(self.trials()) if self._log.has(0) else []
        score_cache = {
            self._settings(trial): trial.fold_scores for trial in logged_trials
        }
        attempt = 1 + max((trial.attempt for trial in logged_trials), default=0)
        seen_settings = set()

        def evaluate(candidates: Sequence[Any]) -> list[float]:
            if unscored := [
                candidate for candidate in candidates if candidate not in score_cache
            ]:
                score_cache.update(zip(unscored, self.learner.fold_scores(unscored)))
            return [
                compute_fitness(self.learner.pool, score_cache[candidate])
                for candidate in candidates
            ]

        for generation, trials in enumerate(
            self.search.evolve(self.defaults, self.space, evaluate, self.learner.seed)
        ):
            if not self._log.has(generation):
                rows = [
                    (
                        rank,
                        attempt,
                        *astuple(settings),
                        score_cache[settings],
                        fitness,
                        settings in seen_settings,
                    )
                    for rank, (settings, fitness) in enumerate(trials, start=1)
                ]
                self._log.write(
                    generation,
                    create_local_dataframe(self._log.spark, rows, self._schema),
                )
                logger.info(
                    "generation %d: best fitness %s with %s",
                    generation,
                    *trials[0][::-1],
                )
            seen_settings.update(trial.settings for trial in trials)
            yield trials

    def trials(self) -> DataFrame:
        """Read the log: each trial's ``generation``, rank (``place``), settings, ``fold_scores`` and ``fitness``.

        ``attempt`` identifies the run that logged the trial, and ``reused`` flags settings from earlier generations.
        """
        return self._log.read().selectExpr(
            "int(batch) AS generation", "* EXCEPT (batch)"
        )

    @property
    def _log(self) -> BatchTable:
        pool = self.learner.pool
        study_key = (
            pool.digest,
            self.learner.seed,
            self.defaults,
            self.space,
            replace(self.search, generations=0),
        )
        study_id = hashlib.sha256(repr(study_key).encode()).hexdigest()[:16]
        return BatchTable(pool.rows.sparkSession, f"{self.folder}/{study_id}")

    @property
    def _schema(self) -> str:
        settings_ddl = ", ".join(
            f"{field.name} {_COLUMN_TYPES[field.type]}"
            for field in fields(self.defaults)
        )
        return f"place int, attempt int, {settings_ddl}, fold_scores array<double>, fitness double, reused boolean"

    def _settings(self, trial: Any) -> Any:
        return replace(self.defaults, **{name: trial[name] for name in self.space})
