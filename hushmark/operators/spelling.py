"""Link misspellings that evade the lexicon to known terms through chains of single-character edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    left,
    lit,
    sequence,
    shiftright,
    substr,
)

from hushmark.functions.cleaning import distinct_forms
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.weights import Weights
from hushmark.runtime import materialize


def spelling_families(
    messages: DataFrame,
    lexicon: Lexicon,
    weights: Weights,
    min_score: float = 4.0,
    min_length: int = 3,
) -> DataFrame:
    """Find unlisted forms that score as toxic and reach a ``term`` in ``hops`` single edits via other such forms."""
    per_message = messages.select(
        distinct_forms("text", lexicon.alphabet).alias("_forms")
    )
    forms = per_message.select(explode("_forms").alias("form")).filter(
        F.length("form") >= min_length
    )
    form_counts = forms.groupBy("form").agg(count("*").alias("n_messages"))
    unlisted = form_counts.join(lexicon.terms, col("form") == col("term"), "left_anti")
    candidates = materialize(
        weights.score_words(unlisted, "form", is_cleaned=True).filter(
            col("score") >= min_score
        )
    )
    return nearest_terms(candidates, lexicon.terms).select(
        "form", "term", "hops", "score", "n_messages"
    )


def nearest_terms(candidates: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the candidates whose ``form`` is reachable from a term, with the nearest ``term`` and its ``hops``.

    Uses a multi-source breadth-first search; ties go to the first term in code point order. Neighbour pairs are never
    enumerated: the frontier is aggregated to one term per edit key before it is joined to the candidates.
    """
    frontier = terms.select(col("term").alias("form"), "term")
    levels = [candidates.limit(0).withColumns({"term": lit(""), "hops": lit(0)})]
    while lengths := frontier.select(F.length("form")).distinct().collect():
        frontier_keys = (
            _edit_join_keys(frontier)
            .groupBy("_before", "_after")
            .agg(F.min("term").alias("term"))
        )
        # One edit changes the length by at most one, and a neighbour of this level is at most one level back.
        length_filter = F.length("form").isin(
            {length + delta for (length,) in lengths for delta in (-1, 0, 1)}
        )
        recently_visited = reduce(DataFrame.unionByName, levels[-2:])
        unvisited = candidates.filter(length_filter).join(
            recently_visited, "form", "left_anti"
        )
        reached = (
            _edit_join_keys(unvisited)
            .join(frontier_keys, ["_before", "_after"])
            .groupBy(*candidates.columns)
        )
        frontier = materialize(
            reached.agg(F.min("term").alias("term"), lit(len(levels)).alias("hops"))
        )
        levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def _edit_join_keys(df: DataFrame) -> DataFrame:
    """Generate a (prefix, suffix) join key around each character and each insertion point of ``form``.

    Two distinct strings are one insertion, deletion or substitution apart if and only if they share a key.
    """
    form, slot = col("form"), col("_slot")
    exploded = df.withColumn("_slot", explode(sequence(lit(0), 2 * F.length(form))))
    keys = {
        "_before": left(form, shiftright(slot, 1)),
        "_after": substr(form, shiftright(slot + 1, 1) + 1),
    }
    return exploded.withColumns(keys).drop("_slot")
