"""Term frequencies, vocabulary indexing and sparse count vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline_outer,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from hushmark.functions.arrays import value_counts
from hushmark.functions.features import Features
from hushmark.functions.numeric import total
from hushmark.operators.lookup import SUPPORT, LookupTable
from hushmark.operators.ordering import running_totals


def term_counts(
    df: DataFrame,
    columns: Sequence[str],
    features: Features = Features(),
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per text and distinct ``ngram``, with its term frequency ``tf`` and the text's ``columns``.

    Counts come from run-length encoding each text's sorted features, as there are too many (text, n-gram) pairs to
    shuffle or hold in a hash table. With ``keep_empty``, a text without features yields a null ``ngram`` and ``tf``.
    """
    cleaned = df.select(*columns, features.cleaning.clean("text").alias("_cleaned"))
    inline = inline_outer if keep_empty else F.inline
    return cleaned.select(
        *columns,
        inline(value_counts(features.extract(col("_cleaned")))).alias("ngram", "tf"),
    )


def ngram_frequencies(
    df: DataFrame, group_cols: Sequence[str] = (), features: Features = Features()
) -> DataFrame:
    """Compute total occurrences (``term_count``) and document frequency (``doc_count``) per group and ``ngram``."""
    per_text = term_counts(df, group_cols, features)
    return per_text.groupBy(*group_cols, "ngram").agg(
        F.sum("tf").alias("term_count"), count("*").alias("doc_count")
    )


def build_vocabulary(train_df: DataFrame, features: Features = Features()) -> DataFrame:
    """Return all training n-grams, unpruned, with their counts and a 0-based ``feature_index`` in code point order."""
    ranked = running_totals(
        ngram_frequencies(train_df, features=features), [], ["ngram"], {"rank": lit(1)}
    )
    return ranked.select(
        "ngram", (col("rank") - 1).alias("feature_index"), "term_count", "doc_count"
    )


def build_vocabulary_lookup(vocabulary: DataFrame) -> LookupTable:
    """Build the lookup table for ``count_vectors`` from an indexed vocabulary."""
    return LookupTable.measure(
        vocabulary.select("ngram", "feature_index", col("doc_count").alias(SUPPORT)),
        "ngram",
    )


def count_vectors(
    df: DataFrame,
    keys: Sequence[str],
    vocabulary: LookupTable,
    features: Features = Features(),
) -> DataFrame:
    """Return each text's ascending ``feature_indexes``, their ``counts`` and out-of-vocabulary total ``n_unknown``."""
    indexed = vocabulary.attach(term_counts(df, keys, features, keep_empty=True))
    in_vocabulary = col("feature_index").isNotNull()
    vectors = indexed.groupBy(*keys).agg(
        sort_array(
            collect_list(when(in_vocabulary, struct("feature_index", "tf")))
        ).alias("_entries"),
        total(when(~in_vocabulary, col("tf"))).alias("n_unknown"),
    )
    entries = col("_entries")
    return vectors.select(
        *keys,
        entries["feature_index"].alias("feature_indexes"),
        entries["tf"].alias("counts"),
        "n_unknown",
    )


def euclidean_norm() -> Column:
    """Return an aggregate expression for the L2 norm of a text's count vector, over its ``term_counts`` rows."""
    return sqrt(F.sum(col("tf") * col("tf")))
