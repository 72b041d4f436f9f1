"""Mix data sources to target weights by sampling fixed-size token blocks.

The block budget is apportioned across sources with the Sainte-Laguë method, and then across each source's shards in
the same way. Within a shard, documents are concatenated in a seeded order. The shard's quota is filled with full
passes first and then with a contiguous range of blocks from a seeded offset, so at most two documents are split.

Tokens are counted as words. Null text has no tokens, a null source is treated as its own source, and duplicate rows
are separate documents. Long texts are not truncated, and empty input produces an empty mix. The result depends on the
seed, but not on row order or partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kerfwise.llm.expressions import null_to_empty, word_count
from kerfwise.llm.tables import store, with_exclusive_prefix_sum
from kerfwise.operators.layout import join_with_auto_broadcast


@dataclass(frozen=True)
class MixSettings:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The mix is ``volume`` times the corpus size, as far as
    possible without repeating any data for more than ``max_epochs`` epochs. Each shard has about ``shard_documents``
    documents. Quotas are whole blocks of ``block_tokens``, so a source may miss its target by about half a block.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 8
    shard_documents: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume) < 0:
            raise ValueError(
                "a recipe needs weights, and neither they nor its volume may be negative"
            )
        if self.block_tokens < 1:
            raise ValueError("a block has at least one token")


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` for each row.

    ``target`` is the source's token target, and ``taken`` is the number of tokens sampled from the document.
    ``copies`` is ``taken`` rounded to whole documents: a split document counts if at least half of it is selected.
    """
    doc_sizes = store(docs.select("doc_id", *_build_mix_columns(settings)))
    selected = _select_blocks(doc_sizes, doc_sizes, settings)
    return selected.selectExpr(
        "doc_id", "size", "source_size", "target", "taken", "copies", "origin.source"
    )


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the mixed corpus, repeating each row ``copies`` times (see :func:`plan_mix`) and keeping all columns."""
    sized_docs = docs.select(struct("*").alias("row"), *_build_mix_columns(settings))
    selected = _select_blocks(sized_docs, store(sized_docs.drop("row")), settings)
    return selected.selectExpr(
        "row", "explode(array_repeat(true, int(copies)))"
    ).select("row.*")


def apportion(parties: DataFrame) -> DataFrame:
    """Allocate each ``house``'s ``seats`` to its ``party`` rows by ``votes`` and return the seats ``won``.

    Uses the Sainte-Laguë method: a party's s-th seat has the quotient votes / (2s - 1), and the highest quotients win,
    with ties broken by party order. This is equivalent to rounding proportional shares of a seat total that is off by
    at most half a seat per party. All but about two seats per party are therefore guaranteed, and only the remaining
    ones are ranked. Parties without votes are excluded.
    """
    eligible_parties = parties.filter("votes > 0")
    house_stats = eligible_parties.groupBy("house").agg(
        expr("sum(votes) AS turnout"), expr("count(*) / 2 + 1 AS leeway")
    )
    seat_bounds = store(
        eligible_parties.join(house_stats, "house").selectExpr(
            "*",
            "greatest(floor(votes / turnout * (seats - leeway) + 0.5d), 0) AS certain",
            "floor(votes / turnout * (seats + leeway) + 0.5d) AS possible",
        )
    )
    candidate_seats = seat_bounds.filter("possible > certain").selectExpr(
        "*", "explode(sequence(certain + 1, possible)) AS seat"
    )
    quotients = candidate_seats.selectExpr(
        "house", "party", "seat", "votes / (2 * seat - 1) AS quotient"
    )
    ranked = with_exclusive_prefix_sum(
        quotients, "place", lit(1), ["house", desc("quotient"), "party", "seat"]
    )
    rank_offsets = ranked.groupBy("house").agg(F.min("place").alias("first_place"))
    remaining_seats = seat_bounds.groupBy("house").agg(
        expr("max(seats) - sum(certain) AS vacant")
    )
    awarded = ranked.join(rank_offsets.join(remaining_seats, "house"), "house").filter(
        "place - first_place < vacant"
    )
    seats = seat_bounds.selectExpr("house", "party", "certain AS won").union(
        awarded.selectExpr("house", "party", "1")
    )
    return store(seats.groupBy("house", "party").agg(F.sum("won").alias("won")))


def _build_mix_columns(settings: MixSettings) -> list[Column]:
    """Build the source key, token count and sampling hash. The struct key sorts nulls last and is null-safe in joins."""
    source = col("source").cast("string")
    return [
        struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
            "origin"
        ),
        word_count("text").alias("size"),
        xxhash64(lit(settings.seed), "doc_id", null_to_empty("text")).alias("draw"),
    ]


def _weighted(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight = array(*(lit(float(weight)) for weight in weights))[
        col("place") % len(weights)
    ]
    return store(
        with_exclusive_prefix_sum(sources, "place", lit(1), ["origin"]).withColumn(
            "weight", weight
        )
    )


def _targets(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Split the token budget by weight, redistributing the excess from sources capped by ``max_epochs``."""
    num_shards = ceil(count("*") / settings.shard_documents).alias("shards")
    sources = _weighted(
        store(
            doc_sizes.groupBy("origin").agg(
                F.sum("size").alias("source_size"), num_shards
            )
        ),
        settings.weights,
    )
    max_tokens = col("source_size") * settings.max_epochs
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= max_tokens
        remaining_budget = F.sum("source_size") * settings.volume - F.sum(
            when(is_capped, max_tokens).otherwise(0)
        )
        # Sum as decimals so the total does not depend on row order.
        uncapped_weight = F.sum(when(~is_capped, weight).cast("decimal(38, 18)")).cast(
            "double"
        )
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            target = least(weight * tokens_per_weight, max_tokens)
            return sources.select(
                "origin", "source_size", "shards", target.alias("target")
            )
        tokens_per_weight = next_tokens_per_weight


def _assign_shards(docs: DataFrame, sources: DataFrame) -> DataFrame:
    return join_with_auto_broadcast(docs, sources, ["origin"]).withColumn(
        "shard", pmod("draw", "shards")
    )


def _compute_shard_quotas(
    doc_sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each shard's full ``passes`` and the token range of its partial pass, ``run_start`` to ``run_end``."""
    block_tokens = settings.block_tokens
    total_tokens = sources.selectExpr(
        "nvl(sum(cast(target AS decimal(38, 6))), 0)"
    ).first()[0]
    # Materialize so that `house` is a regular join key. As a literal, it would cause a nested loop join.
    source_votes = sources.selectExpr(
        "0 AS house",
        "origin AS party",
        "target AS votes",
        f"{round(total_tokens / block_tokens)}L AS seats",
    )
    source_blocks = apportion(store(source_votes))
    shard_sizes = store(
        _assign_shards(doc_sizes, sources)
        .groupBy("origin", "shard")
        .agg(F.sum("size").alias("shard_size"))
    )
    shard_votes = shard_sizes.selectExpr(
        "origin AS house", "shard AS party", "shard_size AS votes"
    )
    shard_blocks = apportion(
        join_with_auto_broadcast(
            shard_votes,
            source_blocks.selectExpr("party AS house", "won AS seats"),
            ["house"],
        )
    )
    shard_key = ["origin", "shard"]
    quotas = join_with_auto_broadcast(
        shard_sizes, shard_blocks.toDF(*shard_key, "won"), shard_key, "left"
    ).filter("shard_size > 0")
    return store(
        quotas.selectExpr(
            *shard_key,
            "shard_size",
            f"least(coalesce(won, 0) * {block_tokens}, shard_size * {settings.max_epochs}) AS quota",
            "quota div shard_size AS passes",
            f"pmod(xxhash64({settings.seed}, origin, shard), ceil(shard_size / {block_tokens})) * {block_tokens} AS run_start",
            "run_start + quota % shard_size AS run_end",
        )
    )


def _select_blocks(
    sized_docs: DataFrame, doc_sizes: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``taken`` and ``copies`` to ``sized_docs``. ``doc_sizes`` is a narrow, materialized copy of the same rows."""
    sources = _targets(doc_sizes, settings)
    shard_key = ["origin", "shard"]
    cumulative_window = (
        Window.partitionBy(*shard_key)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = _assign_shards(sized_docs, sources).withColumn(
        "end", F.sum("size").over(cumulative_window)
    )

    def compute_overlap(end: Column) -> Column:
        return greatest(
            least(end, "run_end") - greatest(end - col("size"), "run_start"), lit(0)
        )

    # A range that extends past the end of the shard wraps around to its start.
    sampled_tokens = (
        col("passes") * col("size")
        + compute_overlap(col("end"))
        + compute_overlap(col("end") + col("shard_size"))
    )
    return (
        join_with_auto_broadcast(
            with_offsets,
            _compute_shard_quotas(doc_sizes, sources, settings),
            shard_key,
            "left",
        )
        .withColumn("taken", coalesce(sampled_tokens, lit(0)))
        .withColumn("copies", expr("(2 * taken + size) div greatest(2 * size, 1)"))
    )
