"""Mix sources to target weights.

Natural shares of the words are raised to an exponent between 0 (all sources
alike) and 1 (as they are) and normalised.  The exponent is found by bisection:
the smallest at which no source repeats too often, or one at which the weights
reach a target entropy.  Each source then gives blocks of documents, in a new
random order for every pass over it, until its word budget is used up.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stmtrecon.llm.tables import stored
from stmtrecon.operators.joins import broadcast_if_small

#: Passes over a source after which more of it no longer helps.
MAX_REPEATS = 4.0
#: Evenness of the weights to reach, as a fraction of the entropy of equal ones.
ENTROPY = 0.9
#: Blocks that each source is cut into.
BLOCKS = 256
#: Exponents tried in one pass over the sources, worth five halvings, and passes.
_TRIED, _PASSES = 32, 4


def _bisect(sources: DataFrame, total: float, over: Callable[[float, float, float, float, int], bool]) -> tuple[float, float]:
    """Bounds of the exponent from which on ``over`` holds.

    ``over`` gets the exponent, the sums of the weights and of weight times log
    share, the smallest share and the number of sources.
    """
    share, low, high = F.col("words") / F.lit(total), 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * k / _TRIED for k in range(_TRIED + 1)]
        weights = [F.pow(share, F.lit(a)) for a in tried]
        sums = sources.agg(*map(F.sum, weights), *(F.sum(w * F.log(share)) for w in weights), F.min(share), F.count("*")).first()
        first = next(
            (k for k, a in enumerate(tried) if over(a, sums[k], sums[k + len(tried)], sums[-2], sums[-1])), _TRIED
        )
        low, high = tried[max(0, first - 1)], tried[first]
    return low, high


def fit_exponent(sources: DataFrame, budget: float = 1.0, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> float:
    """The exponent for ``sources``, which has the ``words`` of each.

    No source is read more than ``max_repeats`` times for ``budget`` times all
    words, if any exponent grants that.  ``entropy``, a fraction of the largest
    possible one, asks for weights no more even than needed to reach it.
    """
    total = float(sources.agg(F.sum("words")).first()[0])
    limit = _bisect(sources, total, lambda a, z, logs, least, n: budget * least ** (a - 1) / z <= max_repeats)[1]
    if entropy is None:
        return limit
    target = _bisect(sources, total, lambda a, z, logs, least, n: math.log(z) - a * logs / z < entropy * math.log(n))[0]
    return max(limit, target)


def mix_sources(
    docs: DataFrame,
    budget: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    entropy: float | None = ENTROPY,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` (``text``, ``source``) as often as the mix reads them.

    Each row has ``epoch`` (pass over its source, from 0), ``place`` (of its
    block in that pass) and ``weight`` (of its source); columns of these names
    are replaced.  Reading by ``epoch``, then ``place`` keeps the sources mixed.
    The words of a source add up to its weight times ``budget`` times all
    words, to within half a block; a block is a 256th of the source.  Null sources are one source, apart from the empty name.
    Texts without words go along with their block; sources without any words
    are left out.
    """
    name = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce(F.col("source").cast("string"), F.lit("")))
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    hashed = [F.col(c) for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
    keyed = docs.drop("epoch", "place", "weight").withColumns(
        {"mixed source": name, "mixed block": F.pmod(F.xxhash64(*hashed, F.lit(seed)), F.lit(BLOCKS))}
    )
    blocks = keyed.groupBy(F.col("mixed source").alias("name"), F.col("mixed block").alias("block")).agg(
        F.sum(F.when(F.col("text").isNotNull(), words).otherwise(0)).alias("n")
    )
    blocks = stored(blocks, "mix-blocks")
    sources = stored(blocks.groupBy("name").agg(F.sum("n").alias("words")).where("words > 0"), "mix-sources")
    total, power = float(sources.agg(F.sum("words")).first()[0] or 1), F.lit(1.0)
    if not sources.isEmpty():
        power = F.pow(F.col("words") / F.lit(total), F.lit(fit_exponent(sources, budget, max_repeats, entropy)))
    scale = float(sources.agg(F.sum(power)).first()[0] or 1)

    weighted = sources.withColumn("weight", power / F.lit(scale))
    passes = F.sequence(F.lit(0), F.floor(F.col("weight") * total * budget / F.col("words")).cast("int"))
    turns = weighted.withColumn("epoch", F.explode(passes)).join(blocks, "name")
    order = Window.partitionBy("name", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed)), "block")
    before = F.sum("n").over(order) - F.col("n") / 2 + F.col("epoch") * F.col("words")
    turns = turns.withColumns({"place": F.row_number().over(order) - 1, "before": before})
    turns = turns.where(F.col("before") <= F.col("weight") * total * budget).select(
        F.col("name").alias("mixed source"), F.col("block").alias("mixed block"), "epoch", "place", "weight"
    )
    turns = broadcast_if_small(stored(turns, "mix-turns"))
    return keyed.join(turns, ["mixed source", "mixed block"]).drop("mixed source", "mixed block")
