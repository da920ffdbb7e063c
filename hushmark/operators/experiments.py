"""Compare model variants by average precision on the dev split.

Variants share computation: the training text is aggregated once into a table with one weight column per
variant, and held-out text is joined to that table once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    split,
    struct,
    when,
)

from hushmark.functions.cleaning import OPTIONAL_STAGES, Cleaning
from hushmark.functions.features import KINDS, Features
from hushmark.functions.numeric import safe_divide
from hushmark.operators.corpus import COMMENT_KEY, class_counts
from hushmark.operators.curves import ranking_summary
from hushmark.operators.frames import create_small_df
from hushmark.operators.holdout import labelled_margins, threshold_from_summary
from hushmark.operators.model import Threshold
from hushmark.operators.moderation import MESSAGE_KEY
from hushmark.operators.naive_bayes import (
    ALPHA,
    WeightSpec,
    NaiveBayes,
    NgramCounts,
    add_up_counts,
    require_trainable,
)
from hushmark.operators.pieces import explode_features
from hushmark.operators.vocabulary import term_counts
from hushmark.runtime import repartition_for_fan_out, materialize

_CASE_COLUMNS = (*COMMENT_KEY, "label")
_EQUALITY_TOLERANCE = 1e-12


def grid_search(
    train: DataFrame,
    dev: DataFrame,
    ngram_ranges: Sequence[tuple[int, int]] = ((2, 3), (2, 4), (3, 5)),
    alphas: Sequence[float] = (0.1, 0.5, 1.0),
) -> DataFrame:
    """Evaluate every n-gram range and alpha pair. ``is_best`` marks the best; ties go to the lowest parameters."""
    grid = sorted(
        {
            (ngram_min, ngram_max, alpha)
            for ngram_min, ngram_max in ngram_ranges
            for alpha in alphas
        }
    )
    configs = {f"setting_{idx}": config for idx, config in enumerate(grid)}
    full_range_features = Features(
        ngram_min=grid[0][0], ngram_max=max(ngram_max for _, ngram_max in ngram_ranges)
    )
    weight_specs = {
        name: WeightSpec(alpha, keep=length("ngram").between(ngram_min, ngram_max))
        for name, (ngram_min, ngram_max, alpha) in configs.items()
    }
    weights, totals = NaiveBayes(train, full_range_features).counts.estimate_all(
        weight_specs
    )
    pr_auc = _average_precisions(weights.sum_texts(dev, _CASE_COLUMNS), list(configs))

    best = next(
        name
        for name in configs
        if max(pr_auc.values()) - pr_auc[name] <= _EQUALITY_TOLERANCE
    )
    results = [
        (*configs[name], totals[name].vocabulary_size, pr_auc[name], name == best)
        for name in configs
    ]
    schema = "ngram_min INT, ngram_max INT, alpha DOUBLE, vocabulary_size BIGINT, pr_auc DOUBLE, is_best BOOLEAN"
    return create_small_df(train.sparkSession, results, schema)


def cleaning_ablation(train: DataFrame, dev: DataFrame) -> DataFrame:
    """Evaluate the model with full cleaning (``none`` skipped) and with each optional stage skipped in turn."""
    variants = {"none": Cleaning()} | {
        stage: Cleaning(skip=(stage,)) for stage in OPTIONAL_STAGES
    }
    count_cols = {name: (f"clean_{name}", f"toxic_{name}") for name in variants} | {
        "none": ("n_clean", "n_toxic")
    }

    text = col("text")
    raw_segments = when(Cleaning().reaches_across_spaces(text), array(text)).otherwise(
        split(text, " ")
    )
    segments = (
        train.select("label", explode(raw_segments).alias("piece"))
        .groupBy("piece")
        .agg(*class_counts())
    )
    segments = _distinct_cleaned_texts(
        repartition_for_fan_out(segments), "piece", variants
    )
    variant_counts = (
        (col(source_col) * col("under")[name].cast("long")).alias(output_col)
        for name, output_cols in count_cols.items()
        for source_col, output_col in zip(("n_clean", "n_toxic"), output_cols)
    )
    counts = NgramCounts(
        materialize(
            add_up_counts(
                explode_features(
                    segments.select("cleaned", *variant_counts), Features()
                )
            )
        )
    )
    require_trainable(train, counts.totals)
    weights, totals = counts.estimate_all(
        {
            name: WeightSpec(
                keep=col(clean_col) + col(toxic_col) > 0,
                clean=clean_col,
                toxic=toxic_col,
            )
            for name, (clean_col, toxic_col) in count_cols.items()
        }
    )

    texts = _distinct_cleaned_texts(
        dev.select(*_CASE_COLUMNS, "text"), "text", variants
    )
    sums = weights.sum_words(
        texts, [*_CASE_COLUMNS, "under"], "cleaned", is_cleaned=True
    )
    margins = sums.withColumns(
        {name: when(col("under")[name], col(name)) for name in variants}
    )
    pr_auc = _average_precisions(margins, list(variants))
    results = [(name, totals[name].vocabulary_size, pr_auc[name]) for name in variants]
    return create_small_df(
        train.sparkSession,
        results,
        "skipped_stage STRING, vocabulary_size BIGINT, pr_auc DOUBLE",
    )


def _distinct_cleaned_texts(
    df: DataFrame, text_col: str, variants: dict[str, Cleaning]
) -> DataFrame:
    """Return one row per distinct ``cleaned`` form of each text; ``under`` flags the variants that produce it.

    Most texts are identical across nearly all cleaning variants, so this avoids extracting their n-grams repeatedly.
    """
    forms = df.withColumn(
        "_forms", array(*(cleaning.clean(text_col) for cleaning in variants.values()))
    )
    distinct_forms = forms.withColumn("cleaned", explode(array_distinct("_forms")))
    variant_flags = struct(
        *(
            (col("_forms")[idx] == col("cleaned")).alias(name)
            for idx, name in enumerate(variants)
        )
    )
    return distinct_forms.withColumn("under", variant_flags).drop(text_col, "_forms")


def evaluate_pruning(
    train: DataFrame,
    dev: DataFrame,
    threshold: Threshold,
    min_docs: Sequence[int] = (1, 2, 5, 20),
) -> DataFrame:
    """Report model size and quality after pruning n-grams at each minimum document frequency in ``min_docs``."""
    per_comment = term_counts(train, ["label"]).select(
        "ngram",
        (col("tf") * (1 - col("label"))).alias("n_clean"),
        (col("tf") * col("label")).alias("n_toxic"),
        lit(1).alias("doc_count"),
    )
    counts = NgramCounts(materialize(add_up_counts(per_comment)))
    require_trainable(train, counts.totals)
    cutoffs = {f"from_{cutoff}": cutoff for cutoff in min_docs}
    weight_specs = {
        name: WeightSpec(keep=col("doc_count") >= cutoff)
        for name, cutoff in cutoffs.items()
    }
    weights, totals = counts.estimate_all({"full": WeightSpec(), **weight_specs})

    margins = materialize(weights.sum_texts(dev, _CASE_COLUMNS))
    pr_auc = _average_precisions(margins, list(cutoffs))
    blocked_by_full_model = threshold.blocks(col("full"))
    change_aggs = (
        count_if(threshold.blocks(col(name)) != blocked_by_full_model).alias(name)
        for name in cutoffs
    )
    change_counts = margins.agg(*change_aggs).first()
    results = [
        (cutoff, totals[name].vocabulary_size, pr_auc[name], change_counts[name])
        for name, cutoff in cutoffs.items()
    ]
    schema = (
        "min_docs INT, vocabulary_size BIGINT, pr_auc DOUBLE, n_verdicts_changed BIGINT"
    )
    return create_small_df(train.sparkSession, results, schema)


def compare_feature_kinds(
    train: DataFrame, dev: DataFrame, hard_cases: DataFrame
) -> DataFrame:
    """Compare character n-grams with words on dev metrics and obfuscated-abuse recall, each at its own threshold."""
    toxic_cases = hard_cases.filter(col("label") == 1)
    results = []
    for kind in KINDS:
        model = NaiveBayes(train, Features(kind=kind)).model()
        summary = ranking_summary(labelled_margins(model, dev), score="margin").first()
        true_positives = count_if(threshold_from_summary(summary).blocks(col("margin")))
        recall = (
            model.margins(toxic_cases, ["case_id"])
            .agg(safe_divide(true_positives, count("*")))
            .first()[0]
        )
        dev_f1 = (
            2 * summary.best.tp / (summary.best.tp + summary.best.fp + summary.n_toxic)
        )
        results.append((kind, model.vocabulary_size, summary.pr_auc, dev_f1, recall))
    schema = "features STRING, vocabulary_size BIGINT, pr_auc DOUBLE, dev_f1 DOUBLE, hard_case_recall DOUBLE"
    return create_small_df(train.sparkSession, results, schema)


def shadow_comparison(
    train: DataFrame,
    dev: DataFrame,
    messages: DataFrame,
    current_alpha: float = ALPHA,
    candidate_alpha: float = 0.1,
) -> DataFrame:
    """Return messages whose block decision changes with ``candidate_alpha``. Each model uses its own dev threshold."""
    weight_specs = {
        "current_margin": WeightSpec(current_alpha),
        "candidate_margin": WeightSpec(candidate_alpha),
    }
    weights, _ = NaiveBayes(train).counts.estimate_all(weight_specs)
    summaries = _curve_summaries(
        weights.sum_texts(dev, _CASE_COLUMNS), list(weight_specs)
    )
    current_blocks, candidate_blocks = (
        threshold_from_summary(summaries.get(name)).blocks(col(name))
        for name in weight_specs
    )
    change_type = when(candidate_blocks, "newly_blocked").otherwise("newly_allowed")
    changed = weights.sum_texts(messages, MESSAGE_KEY).filter(
        current_blocks != candidate_blocks
    )
    return changed.select(*MESSAGE_KEY, change_type.alias("shift"), *weight_specs)


def _curve_summaries(margins: DataFrame, margin_cols: list[str]) -> dict[str, Row]:
    """Return the precision-recall curve summary for each margin column, ignoring null margins."""
    scores = margins.unpivot("label", margin_cols, "alternative", "score").filter(
        col("score").isNotNull()
    )
    return {
        row.alternative: row
        for row in ranking_summary(scores, ["alternative"]).collect()
    }


def _average_precisions(margins: DataFrame, margin_cols: list[str]) -> dict[str, float]:
    return dict.fromkeys(margin_cols, 0.0) | {
        name: row.pr_auc for name, row in _curve_summaries(margins, margin_cols).items()
    }
