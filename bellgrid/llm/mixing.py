"""Sample a corpus to target weights by iterative proportional fitting.

Documents are counted into cells by source, language and topic. The cells' token weights are raked: scaled
to each marginal's targets in turn until all marginals fit. The weights share out a token budget, and a cell's
inclusion probability is its weight over the tokens it has. Cells that should give more than they have are kept
whole, and the others are fitted to the rest of the budget; so a rare value never decides how much is kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bellgrid.llm.storage import written

MARGINALS = ("source", "lang", "topic")

# Marks that tell what a text is about or made for; the first that occurs names its topic.
TOPIC_MARKS = (
    ("licensing", "licensed under|Licensed under|under the MIT License"),
    ("contact", "[A-Za-z0-9]@[A-Za-z0-9]"),
    ("listing", r" \| "),
)
OTHER_TOPIC = "prose"

# Targets follow the marginals' own shares raised to this power, which lifts the small at the cost of the large.
EVENNESS = 0.8
# The token budget: this share of all tokens is kept.
BUDGET = 0.8
SWEEPS = 12
# The fitted weights are written after so many sweeps, which keeps query plans short.
SWEEPS_PER_PLAN = 4


def topic_of(text: Column, marks: Sequence[tuple[str, str]] = TOPIC_MARKS, other: str = OTHER_TOPIC) -> Column:
    """The first topic whose mark occurs in the text; ``other`` without one or without a text."""
    topic = F.lit(other)
    for name, mark in reversed(marks):
        topic = F.when(text.rlike(mark), F.lit(name)).otherwise(topic)
    return topic


def spend(cells: DataFrame, wanted: str, budget: float) -> DataFrame:
    """Scale the column ``wanted`` so that it adds up to ``budget`` (a share of all tokens), no cell above its tokens.

    If the most wanted cells are whole, the rest of the budget over what the others want is their scale. The
    right number of whole cells is the one with the largest scale: any other would spend more than the budget.
    """
    everything = Window.partitionBy(F.lit(0))
    rising = everything.orderBy("_ratio").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tokens = F.sum("tokens").over(everything)
    return (
        cells.withColumn("_ratio", F.coalesce(F.try_divide(wanted, "tokens"), F.lit(0.0)))
        .withColumns({
            "_others": F.sum(wanted).over(rising),
            "_rest": F.lit(budget) * tokens - (tokens - F.sum("tokens").over(rising)),
        })
        .withColumn("_scale", F.max(F.try_divide("_rest", "_others")).over(everything))
        .withColumn(wanted, F.coalesce(F.least(F.col(wanted) * F.col("_scale"), F.col("tokens").cast("double")), F.lit(0.0)))
        .drop("_ratio", "_others", "_rest", "_scale")
    )


def rake(
    cells: DataFrame, marginals: Sequence[str] = MARGINALS, targets: Mapping[str, Mapping[str, float]] | None = None,
    evenness: float = EVENNESS, sweeps: int = SWEEPS, budget: float | None = None,
) -> DataFrame:
    """Add ``weight`` to ``cells`` (one row per combination, with its ``tokens``), fitted to the marginals' targets.

    ``targets`` gives a marginal's wanted share per value; values it leaves out get nothing. A marginal
    without targets gets its values' own shares raised to ``evenness``. With a ``budget`` (a share of all tokens)
    the weights are tokens that add up to it, and neither a cell nor a value gets more than it has. There is one
    row per combination of marginal values, however many documents there are, so the fitting runs in one
    partition without shuffles.
    """
    fitted = cells.coalesce(1).withColumn("weight", F.col("tokens").cast("double"))
    total = Window.partitionBy(F.lit(0))
    for name in marginals:
        given = (targets or {}).get(name)
        own = F.sum("tokens").over(Window.partitionBy(name))
        if given is None:
            wanted = F.pow(F.try_divide(own, F.sum("tokens").over(total)), F.lit(evenness))
        else:
            pairs = [F.lit(x) for value, share in given.items() for x in (value, float(share))]
            wanted = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(name)), F.lit(0.0))
        # Each value's target once, however many cells share it: the total is taken over cells' parts of it.
        part = F.coalesce(F.try_divide(F.col(f"_{name}") * F.col("tokens"), own), F.lit(0.0))
        fitted = fitted.withColumn(f"_{name}", F.coalesce(wanted, F.lit(0.0))).withColumn("_part", part).withColumn(
            f"_{name}", F.coalesce(F.try_divide(F.col(f"_{name}"), F.sum("_part").over(total)), F.lit(0.0))
        ).drop("_part")
        if budget is not None:
            part = F.coalesce(F.try_divide(F.col(f"_{name}") * F.col("tokens"), own), F.lit(0.0))
            fitted = spend(fitted.withColumn("_part", part), "_part", budget).withColumn(
                f"_{name}", F.sum("_part").over(Window.partitionBy(name))).drop("_part")
    most = F.lit(float("inf")) if budget is None else F.col("tokens").cast("double")
    for sweep in range(1, sweeps + 1):
        if sweep % SWEEPS_PER_PLAN == 1:
            fitted = written(fitted, "mixing-sweeps").coalesce(1)
        for name in marginals:
            now = F.sum("weight").over(Window.partitionBy(name))
            fitted = fitted.withColumn(
                "weight", F.when(now > 0, F.least(F.col("weight") * F.col(f"_{name}") / now, most)).otherwise(F.lit(0.0))
            )
    if budget is not None:
        fitted = spend(fitted, "weight", budget)
    return fitted.drop(*(f"_{name}" for name in marginals))


def mix_documents(
    documents: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
    evenness: float = EVENNESS, seed: int = 17, budget: float = BUDGET,
) -> DataFrame:
    """Every document with ``topic``, ``tokens`` (words), ``probability`` and whether it is ``kept``.

    The kept documents hold about ``budget`` of all tokens, or everything that ``targets`` name if that is less.
    Null sources and languages are values of their own. A document is kept when a number drawn from its
    doc_id and ``seed`` falls below its probability, so a repeated run keeps the same documents and repeated
    rows share one fate. Documents without words carry no tokens and take the probability of their cell (0
    if the whole cell has no tokens).
    """
    counted = documents.withColumns({
        "topic": topic_of(F.col("text")),
        "tokens": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
    })
    keys = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in MARGINALS]
    cells = written(counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    rates = written(
        rake(cells, targets=targets, evenness=evenness, budget=budget).select(
            *(F.col(name).alias(f"_{name}") for name in MARGINALS), F.try_divide("weight", "tokens").alias("probability")),
        "mixing-rates",
    )
    same_cell = [F.coalesce(F.col(name), F.lit("")) == F.col(f"_{name}") for name in MARGINALS]
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) / F.lit(float(2**53))
    return (
        counted.join(rates, same_cell, "left")
        .drop(*(f"_{name}" for name in MARGINALS))
        .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
        .withColumn("kept", draw < F.col("probability"))
    )
