from dataclasses import dataclass, replace
from itertools import pairwise

from kerfwise.learning.genetic import ContinuousRange, GeneticSearch

SEARCH_SPACE = {
    "count": range(1, 50),
    "share": ContinuousRange(0.5, 1.0),
    "mode": ("a", "b"),
}


@dataclass(frozen=True)
class Settings:
    count: int = 0
    share: float = 0.0
    mode: str = ""
    untuned: str = "kept"


def search(seed=1, **options):
    evaluated = []

    def evaluate_fitness(candidates):
        evaluated.extend(candidates)
        return [
            candidate.share - abs(candidate.count - 30) / 10 + (candidate.mode == "b")
            for candidate in candidates
        ]

    return (
        GeneticSearch(**options).run(Settings(), SEARCH_SPACE, evaluate_fitness, seed),
        evaluated,
    )


def test_search_preserves_elites_and_improves_fitness():
    generations, _ = search()
    assert [len(trials) for trials in generations] == [10] * 7
    assert all(
        a.fitness >= b.fitness for trials in generations for a, b in pairwise(trials)
    )
    assert all(
        set(previous[:2]) <= set(current) for previous, current in pairwise(generations)
    )
    assert generations[-1][0].fitness > generations[0][0].fitness


def test_candidates_are_within_search_space_and_evaluated_once():
    generations, evaluated = search()
    assert len(evaluated) == len(
        {trial.settings for trials in generations for trial in trials}
    )
    for candidate in evaluated:
        assert candidate.count in SEARCH_SPACE["count"] and 0.5 <= candidate.share <= 1
        assert candidate.mode in SEARCH_SPACE["mode"] and candidate.untuned == "kept"


def test_search_is_deterministic_per_seed():
    assert search(1) == search(1) != search(2)


def test_crossover_only_recombines_and_mutation_changes_one_setting():
    generations, evaluated = search(mutation=0)
    assert len(evaluated) > 10 and {s.share for s in evaluated} == {
        trial.settings.share for trial in generations[0]
    }
    (parents, children), _ = search(crossover=0, mutation=1, generations=1)
    for child, _ in children:
        assert any(
            replace(parent, **{name: getattr(child, name)}) == child
            for parent, _ in parents
            for name in SEARCH_SPACE
        )
