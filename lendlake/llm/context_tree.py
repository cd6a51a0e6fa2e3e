"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), with one table per tree depth.

A byte is encoded as eight binary decisions. Each decision, identified by the preceding bits, has a tree of byte
contexts with a Krichevsky-Trofimov (KT) estimator at each node. A node's weighted probability is the mean of its KT
estimate and the product of its children's weighted probabilities. This determines the mixing weight of its own estimate
relative to those of deeper contexts.

A gram is an integer with a byte in its lowest eight bits and the preceding bytes in the higher bits. Nodes have at most
256 children, so neither the bottom-up nor the top-down pass has a hot key. The model is never collected or broadcast.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sequence,
    shiftright,
    when,
)

from lendlake.scratch import ScratchSpace

_NODE_KEY = ["context", "decision"]
_STIRLING_SHIFT = 10


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument first for ten digits of accuracy."""
    z = x + _STIRLING_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    rising_factorial = reduce(operator.mul, (x + i for i in range(_STIRLING_SHIFT)))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _explode_bit_decisions(grams: DataFrame) -> DataFrame:
    """Explode each gram into eight rows, one per bit. The decision id is a 1 followed by the byte's preceding bits."""
    exploded = grams.withColumn("later_bits", explode(sequence(lit(0), lit(7))))
    bit_prefix = call_function("shiftright", col("gram") % 256 + 256, col("later_bits"))
    return exploded.withColumns(
        {
            "context": shiftright("gram", 8),
            "decision": shiftright(bit_prefix, 1),
            "bit": bit_prefix % 2,
        }
    )


def _compute_node_weights(children: DataFrame, is_deepest: bool) -> DataFrame:
    """Return the nodes at one depth, with their log weighted probability and their own mixing weight (``trust``)."""
    zeros, ones, node_log_prob, children_log_prob = (
        col(name) for name in ("zeros", "ones", "own", "deeper")
    )
    agg_exprs = [F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")]
    kt_log_prob = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    if is_deepest:
        weighted_log_prob = node_log_prob
        mixing_weight = lit(1.0)
    else:
        agg_exprs.append(F.sum("weighted").alias("deeper"))
        weighted_log_prob = (
            greatest(node_log_prob, children_log_prob)
            + log1p(exp(-F.abs(node_log_prob - children_log_prob)))
            - math.log(2)
        )
        mixing_weight = 1 / (1 + exp(children_log_prob - node_log_prob))
    nodes = children.groupBy(*_NODE_KEY).agg(*agg_exprs).withColumn("own", kt_log_prob)
    return nodes.select(
        *_NODE_KEY,
        "zeros",
        "ones",
        weighted_log_prob.alias("weighted"),
        mixing_weight.alias("trust"),
    )


def _mix_probabilities(nodes: DataFrame) -> DataFrame:
    """Mix each node's estimate into its ancestors' probabilities of 0 and 1, and update the remaining weight (``left``)."""
    weight_per_count = col("left") * col("trust") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        *_NODE_KEY,
        (col("p0") + weight_per_count * (col("zeros") + 0.5)).alias("p0"),
        (col("p1") + weight_per_count * (col("ones") + 0.5)).alias("p1"),
        (col("left") * (1 - col("trust"))).alias("left"),
    )


def compute_code_lengths(
    grams: DataFrame, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Return (gram, bits): the code length of each gram's last byte given ``depth`` bytes of context.

    :param grams: (gram, count), with the training frequency of each distinct gram. Use a count of 0 to score a gram
        without affecting the model.
    """
    decisions = _explode_bit_decisions(grams)
    ones = col("count") * col("bit")
    children = decisions.withColumns({"zeros": col("count") - ones, "ones": ones})
    levels = {}
    for context_len in range(depth, -1, -1):
        children = children.withColumn("context", col("context") % 256**context_len)
        children = levels[context_len] = scratch.table(
            _compute_node_weights(children, is_deepest=context_len == depth)
        )

    mixtures = _mix_probabilities(
        levels[0].withColumns({"p0": lit(0.0), "p1": lit(0.0), "left": lit(1.0)})
    )
    for context_len in range(1, depth + 1):
        nodes = levels[context_len].withColumn(
            "parent", col("context") % 256 ** (context_len - 1)
        )
        mixtures = _mix_probabilities(
            nodes.join(
                mixtures.withColumnRenamed("context", "parent"), ["parent", "decision"]
            )
        )

    probability = when(col("bit") == 1, col("p1")).otherwise(col("p0"))
    return (
        decisions.join(mixtures, _NODE_KEY)
        .groupBy("gram")
        .agg(F.sum(-log2(probability)).alias("bits"))
    )
