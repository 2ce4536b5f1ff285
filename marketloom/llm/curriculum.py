"""Mix data sources using weights that vary over the course of training.

Integrating a source's weight schedule gives its share of the word budget; integrating up to a given
time gives its cumulative demand. Each source's documents are traversed in shuffled order, once per
epoch. A document is sampled when cumulative demand reaches its midpoint, a time computed directly
by inverting the integral. Sorting by these times interleaves the sources according to the schedule.

Only word counts, not texts, are shuffled until the final order is known. Sources are kept in a
DataFrame, so their number is unbounded, and each is split into slices, so none has to fit in a
single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.numbers import coalesce_zero
from marketloom.llm.columns import WORD_PATTERN, row_key, deduplicate_with_key
from marketloom.llm.quotas import apply_quotas
from marketloom.operators.joins import join_null_safe
from marketloom.operators.ordered import OrderedScan
from marketloom.session import checkpoint

# Maps a source's name and rank (zero-based, in code point order, nulls last) to its weights at two
# or more evenly spaced knots from the start to the end of training, with linear interpolation.
Schedule = Callable[[Column, Column], Sequence[Column]]


def rising_by_rank(source: Column, rank: Column) -> list[Column]:
    """Return weights that start equal and diverge, averaging 1, 2, 3, 1, 2, 3, ... by rank."""
    return [F.lit(1), 2 * (rank % 3) + 1]


def schedule_by_source(
    weights: Mapping[str | None, Sequence[float]], others: Sequence[float]
) -> Schedule:
    """Build a schedule from per-source weights, defaulting to ``others`` for unlisted sources."""
    if any(
        len(row) != len(others) or min(row) < 0 for row in (others, *weights.values())
    ):
        raise ValueError(
            "every source needs equally many weights, and none may be negative"
        )

    def schedule(source: Column, rank: Column) -> list[Column]:
        def get_weight(knot: int) -> Column:
            cases = (
                F.when(source.eqNullSafe(name), row[knot])
                for name, row in weights.items()
            )
            return F.coalesce(*cases, F.lit(others[knot]))

        return [get_weight(knot) for knot in range(len(others))]

    return schedule


@dataclass(frozen=True)
class Curriculum:
    """Configuration for mixing sources.

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to their
    mean weights. Each source is capped at ``max_epochs`` times its own word count, and the excess
    is redistributed among the others.
    """

    schedule: Schedule = rising_by_rank
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs a budget of at least 0 and at least one epoch"
            )


def plan_mix(docs: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Return one row per document, sorted by first sample position, with unsampled documents last.

    ``size`` is the word count of ``text``. ``source_size`` and ``target`` are the available and
    allocated word counts of its ``source``. ``positions`` lists the word offset of each sample in
    the training stream, and ``taken`` is ``size`` times the number of samples. Documents are never
    split, so a source can miss its target by up to half a document, though usually by far less.

    Null and empty texts have size 0 and are never sampled. A null source is treated like any other.
    Duplicate rows and rows with a null ``doc_id`` count as separate documents. The result depends
    only on the rows and the seed. Other columns are ignored, and empty input returns no rows.
    """
    plan = _build_mix_plan(docs.select("doc_id", "source", "text"), curriculum)
    ordered = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "key")
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return ordered.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "positions",
    )


def mix_documents(
    docs: DataFrame,
    curriculum: Curriculum = Curriculum(),
    position_column: str | None = None,
) -> DataFrame:
    """Return the full input row for each sample in :func:`plan_mix`, in training order.

    Ties are broken by ``doc_id``. The position is included only if ``position_column`` is set.
    """
    samples = _build_mix_plan(docs, curriculum).select(
        "key", F.explode("positions").alias("position")
    )
    ordered = deduplicate_with_key(docs).join(samples, "key").orderBy("position", "key")
    columns = {name: F.col("row")[name] for name in docs.columns}
    if position_column:
        columns[position_column] = F.col("position")
    return ordered.select(*(column.alias(name) for name, column in columns.items()))


def _build_mix_plan(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    word_count = coalesce_zero(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    ).cast("bigint")
    sort_hash = F.xxhash64(F.lit(curriculum.seed), "doc_id", "text")
    doc_sizes = checkpoint(
        docs.select(
            row_key(docs).alias("key"),
            F.col("source").cast("string"),
            word_count.alias("size"),
            sort_hash.alias("lot"),
        )
    )
    sources = checkpoint(
        _with_rates(_compute_source_weights(doc_sizes, curriculum), curriculum)
    )
    rate_cols = [name for name in sources.columns if name.startswith("rate_")]
    total_rates = [
        F.lit(float(rate or 0))
        for rate in sources.agg(*map(_exact_sum, rate_cols)).first()
    ]

    # Use about sqrt(n) slices per source to keep both the slice size and the slice count small.
    slice_id = F.pmod("lot", F.ceil(F.sqrt("documents")))
    sliced = join_null_safe(doc_sizes, sources, ["source"]).withColumn(
        "slice", slice_id
    )
    source_scan = OrderedScan(["source"], ["lot", "key"], sums=["size"])
    doc_demands = _with_cumulative_demand(
        checkpoint(source_scan.over_slices(sliced, "slice")), curriculum.max_epochs
    )
    rates = [F.col(name) for name in rate_cols]
    times = F.transform("demands", lambda demand: _time_at_demand(demand, rates))
    positions = F.transform(times, lambda time: F.floor(_demand_at(time, total_rates)))
    return doc_demands.select(
        "key", "source", "size", "source_size", "target", positions.alias("positions")
    )


def _with_cumulative_demand(df: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``demands``: the source's cumulative word count at the midpoint of each sample."""
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    last_epoch = apply_quotas(df.withColumn("quota", F.try_mod(target, source_size)))
    full_epochs = F.round(F.try_divide(target - F.col("quota"), source_size))

    def get_midpoint(epoch: Column) -> Column:
        end = F.when(epoch < full_epochs, F.col("running_size"))
        end = end.when(epoch == full_epochs, F.col("drawn_size"))
        return F.when(size > 0, epoch * source_size + end - size / 2)

    demands = F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), get_midpoint)
    return last_epoch.withColumn("demands", F.array_compact(demands))


def _compute_source_weights(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per source with its weights, their integral ``area`` and its word ``cap``."""
    totals = doc_sizes.groupBy(F.col("source").isNull().alias("unnamed"), "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    ranked = OrderedScan([], ["unnamed", "source"]).over_large_groups(totals)
    raw_weights = curriculum.schedule(F.col("source"), F.col("position") - 1)
    if len(raw_weights) < 2:
        raise ValueError("a schedule has weights for at least the start and the end")
    weights = [F.greatest(weight.cast("double"), F.lit(0.0)) for weight in raw_weights]
    return checkpoint(
        ranked.select(
            "source",
            "source_size",
            "documents",
            (F.col("source_size") * curriculum.max_epochs).alias("cap"),
            _cumulative_integrals(weights)[-1].alias("area"),
            *(weight.alias(f"rate_{knot}") for knot, weight in enumerate(weights)),
        )
    )


def _with_rates(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's ``target`` and scale its weights so that they integrate to it.

    Uses water-filling: words per unit weight increase until the uncapped sources absorb the
    remaining budget.
    """
    level = 0.0
    while True:
        is_capped = (F.col("area") > 0) & (F.col("area") * level >= F.col("cap"))
        total_words, capped_words, uncapped_area = sources.agg(
            coalesce_zero(F.sum("source_size")),
            coalesce_zero(F.sum(F.when(is_capped, F.col("cap")))),
            _exact_sum(F.when(~is_capped, F.col("area"))),
        ).first()
        next_level = (
            (curriculum.budget * total_words - capped_words) / float(uncapped_area)
            if uncapped_area
            else level
        )
        if next_level <= level:
            break
        level = next_level
    target = F.least(F.col("area") * level, F.col("cap").cast("double"))
    scale = coalesce_zero(F.try_divide(target, F.col("area")))
    rates = {
        name: F.col(name) * scale
        for name in sources.columns
        if name.startswith("rate_")
    }
    return sources.withColumns({"target": target, **rates}).drop("cap", "area")


def _exact_sum(value: Column | str) -> Column:
    """Sum doubles as decimals so the result does not depend on row order."""
    return F.sum(
        (F.col(value) if isinstance(value, str) else value).cast("decimal(38,18)")
    )


def _cumulative_integrals(rates: Sequence[Column]) -> list[Column]:
    """Integrate the schedule up to each knot, using the trapezoidal rule with unit spacing."""
    return list(
        accumulate(((a + b) / 2 for a, b in pairwise(rates)), initial=F.lit(0.0))
    )


def _demand_at(time: Column, rates: Sequence[Column]) -> Column:
    """Return cumulative demand by integrating the schedule up to ``time``."""
    demand = F.lit(0.0)
    for knot, (start_rate, end_rate) in enumerate(pairwise(rates)):
        elapsed = F.least(F.greatest(time - knot, F.lit(0.0)), F.lit(1.0))
        demand += elapsed * (start_rate + (end_rate - start_rate) * elapsed / 2)
    return demand


def _time_at_demand(demand: Column, rates: Sequence[Column]) -> Column:
    """Invert :func:`_demand_at` for a positive demand by solving the matching quadratic segment."""
    cases = []
    segments = zip(pairwise(rates), pairwise(_cumulative_integrals(rates)))
    for knot, ((start_rate, end_rate), (start_demand, end_demand)) in enumerate(
        segments
    ):
        remaining = demand - start_demand
        # This form of the quadratic formula is also valid when the weight is constant.
        rate = F.sqrt(
            F.greatest(
                start_rate * start_rate + 2 * (end_rate - start_rate) * remaining,
                F.lit(0.0),
            )
        )
        cases.append(
            F.when(
                demand <= end_demand,
                knot + F.try_divide(2 * remaining, start_rate + rate),
            )
        )
    return F.coalesce(*cases, F.lit(float(len(cases))))
