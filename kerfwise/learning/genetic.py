"""Genetic hyperparameter search. Each generation's new candidates are cross-validated in one batch."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from random import Random
from typing import Any, NamedTuple


@dataclass(frozen=True)
class ContinuousRange:
    """The range of a continuous hyperparameter. Discrete hyperparameters list their values instead."""

    low: float
    high: float


SearchSpace = Mapping[str, Sequence | ContinuousRange]


class Trial(NamedTuple):
    settings: Any
    fitness: float


@dataclass(frozen=True)
class GeneticSearch:
    """A genetic algorithm with tournament selection. ``generations`` excludes the random initial population."""

    population: int = 10
    generations: int = 6
    elites: int = 2
    tournament: int = 3
    crossover: float = 0.8
    mutation: float = 0.25

    def run(
        self,
        defaults: Any,
        space: SearchSpace,
        fitness_fn: Callable[[list], Sequence[float]],
        seed: int,
    ) -> list[list[Trial]]:
        """Return each generation's trials by descending fitness. The last generation's first trial is the winner.

        A candidate is a copy of the dataclass ``defaults`` with the fields in ``space`` resampled. ``fitness_fn``
        evaluates each distinct candidate only once, and higher is better.
        """
        return list(self.evolve(defaults, space, fitness_fn, seed))

    def evolve(
        self,
        defaults: Any,
        space: SearchSpace,
        fitness_fn: Callable[[list], Sequence[float]],
        seed: int,
    ) -> Iterator[list[Trial]]:
        """Like :meth:`run`, but lazy: each generation is computed only after the previous one is consumed."""
        rng, fitness_cache = Random(seed), {}
        genomes = [
            tuple(_sample_value(rng, domain) for domain in space.values())
            for _ in range(self.population)
        ]
        for _ in range(self.generations + 1):
            settings = {
                genome: replace(defaults, **dict(zip(space, genome)))
                for genome in genomes
            }
            if unevaluated := [
                genome for genome in settings if genome not in fitness_cache
            ]:
                fitness_cache.update(
                    zip(
                        unevaluated,
                        fitness_fn([settings[genome] for genome in unevaluated]),
                    )
                )
            genomes.sort(key=fitness_cache.get, reverse=True)
            yield [Trial(settings[genome], fitness_cache[genome]) for genome in genomes]
            children = islice(
                self._children(genomes, list(space.values()), rng),
                self.population - self.elites,
            )
            genomes = [*genomes[: self.elites], *children]

    def _children(
        self, ranked: Sequence[tuple], domains: Sequence, rng: Random
    ) -> Iterator[tuple]:
        while True:
            parent_a, parent_b = (
                ranked[min(rng.sample(range(len(ranked)), self.tournament))]
                for _ in range(2)
            )
            do_crossover = len(domains) > 1 and rng.random() < self.crossover
            cut_point = rng.randrange(1, len(domains)) if do_crossover else len(domains)
            for child in (
                parent_a[:cut_point] + parent_b[cut_point:],
                parent_b[:cut_point] + parent_a[cut_point:],
            ):
                mutation_index = (
                    rng.randrange(len(domains))
                    if rng.random() < self.mutation
                    else None
                )
                yield tuple(
                    _sample_value(rng, domains[i]) if i == mutation_index else value
                    for i, value in enumerate(child)
                )


def _sample_value(rng: Random, domain: Sequence | ContinuousRange) -> Any:
    return (
        rng.uniform(domain.low, domain.high)
        if isinstance(domain, ContinuousRange)
        else rng.choice(domain)
    )
