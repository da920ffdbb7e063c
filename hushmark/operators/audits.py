"""Error analysis for the classifier and the lexicon on labelled text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    count,
    count_if,
    floor,
    forall,
    get,
    least,
    length,
    lit,
    min_by,
    posexplode_outer,
    split,
    struct,
    transform,
    trim,
    when,
)

from hushmark.functions.cleaning import lower_case
from hushmark.functions.numeric import safe_divide, sigmoid, total
from hushmark.functions.tokens import MASK, count_tokens, gaps, or_empty, tokens
from hushmark.operators.corpus import COMMENT_KEY, fill_missing_splits
from hushmark.operators.frames import (
    with_columns_no_inline,
    join_derived,
    alias_columns,
    create_small_df,
    stacked_aggregates,
)
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.moderation import flag_counts, with_flag_rate
from hushmark.operators.text import token_spans
from hushmark.operators.weights import Weights
from hushmark.runtime import repartition_for_fan_out, materialize

MUST_PASS = "must_pass"

# Above this margin, the probability rounds to 1 in double precision.
SATURATED_MARGIN = 37.0


def classifier_errors(predictions: DataFrame) -> DataFrame:
    """Return rows where ``blocked`` disagrees with ``label``, with ``outcome`` set to ``missed`` or ``over_blocked``."""
    label, blocked = col("label"), col("blocked")
    outcome = when((label == 1) & ~blocked, "missed").when(
        (label == 0) & blocked, "over_blocked"
    )
    return predictions.withColumn("outcome", outcome).filter(col("outcome").isNotNull())


def attribute_errors_to_tokens(
    errors: DataFrame, weights: Weights, keys: Sequence[str] = COMMENT_KEY
) -> DataFrame:
    """Add ``word``, ``start_pos`` and ``word_score`` for the token that contributed most to each misclassification."""
    errors = repartition_for_fan_out(materialize(errors), *keys)
    scores = weights.sum_words(
        token_spans(errors, keys), [*keys, "token_no", "start_pos"]
    )
    token = struct("token_no", "start_pos", "weight")
    extremes = scores.groupBy(*keys).agg(
        min_by(token, struct("weight", "token_no")).alias("_lowest"),
        min_by(token, struct(-col("weight"), "token_no")).alias("_highest"),
    )
    top_token = when(col("outcome") == "missed", col("_lowest")).otherwise(
        col("_highest")
    )
    attribution_cols = {
        "word": get(tokens("text"), top_token["token_no"] - 1),
        "start_pos": top_token["start_pos"],
        "word_score": top_token["weight"],
    }
    return join_derived(errors, extremes, keys, "left").select(
        *errors.columns, *alias_columns(attribution_cols)
    )


def token_cutoff_sweep(
    corpus: DataFrame, weights: Weights, cutoffs: Sequence[float] = (4.0, 5.0)
) -> DataFrame:
    """For each cutoff, measure how masking tokens that score at or above it affects clean and toxic comments."""
    comment_cols = [*COMMENT_KEY, "label"]
    exploded = corpus.select(
        *comment_cols, posexplode_outer(tokens("text")).alias("_at", "word")
    )
    is_token = col("_at").isNotNull()
    masked_counts = array(
        *(count_if(is_token & (col("weight") >= cutoff)) for cutoff in cutoffs)
    )
    scores = weights.sum_words(exploded, [*comment_cols, "_at"])
    per_comment = scores.groupBy(*comment_cols).agg(
        count_if(is_token).alias("n_tokens"), masked_counts.alias("n_masked")
    )

    is_clean = col("label") == 0
    is_toxic = col("label") == 1

    def build_metrics(cutoff: float, n_masked: Column) -> dict[str, Column]:
        return {
            "cutoff": lit(float(cutoff)),
            "clean_words_masked": safe_divide(
                F.sum(when(is_clean, n_masked)), F.sum(when(is_clean, col("n_tokens")))
            ),
            "clean_comments_touched": safe_divide(
                count_if(is_clean & (n_masked > 0)), count_if(is_clean)
            ),
            "toxic_comments_caught": safe_divide(
                count_if(is_toxic & (n_masked > 0)), count_if(is_toxic)
            ),
        }

    return stacked_aggregates(
        per_comment,
        [build_metrics(cutoff, col("n_masked")[i]) for i, cutoff in enumerate(cutoffs)],
    )


def lexicon_false_mask_rate(corpus: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the fraction of tokens in clean comments that the lexicon masks, per official split."""
    matched = lexicon.match(corpus.filter(col("label") == 0))
    counts = matched.groupBy("split").agg(
        total(count_tokens("text")).alias("n_tokens"), total("n_hits").alias("n_masked")
    )
    return fill_missing_splits(counts).withColumn(
        "false_mask_rate", safe_divide("n_masked", "n_tokens")
    )


def policy_comparison(moderated: DataFrame) -> DataFrame:
    """Compare flag counts, recall and false positive rate for the classifier, the lexicon, and the two combined."""
    is_clean = col("label") == 0
    is_toxic = col("label") == 1
    blocked = col("blocked")
    has_hit = col("n_hits") > 0
    policy_metrics = [
        {
            "policy": lit(policy),
            "toxic_flagged": count_if(is_flagged & is_toxic),
            "clean_flagged": count_if(is_flagged & is_clean),
            "recall": safe_divide(count_if(is_flagged & is_toxic), count_if(is_toxic)),
            "clean_flag_rate": safe_divide(
                count_if(is_flagged & is_clean), count_if(is_clean)
            ),
        }
        for policy, is_flagged in {
            "classifier": blocked,
            "lexicon": has_hit,
            "hybrid": blocked | has_hit,
        }.items()
    ]
    return stacked_aggregates(moderated, policy_metrics)


def obfuscation_catch_rates(moderated_cases: DataFrame) -> DataFrame:
    """Compute flag counts and rates for labelled hard cases by ``technique`` (the normalized note) and label."""
    labelled = moderated_cases.filter(col("label").isin(0, 1))
    normalized = labelled.withColumn("technique", trim(lower_case(or_empty("note"))))
    return with_flag_rate(
        flag_counts(normalized, ["technique", "label"], "n_cases"), "n_cases"
    )


def flag_rates_by_severity_and_length(moderated: DataFrame) -> DataFrame:
    """Compute flag rates by annotated ``label_id`` and ``length_band`` (token count rounded down to a power of two)."""
    n_tokens = count_tokens("text")
    band = (
        when(n_tokens > 0, F.pow(2, length(F.bin(n_tokens)) - 1))
        .otherwise(0)
        .cast("long")
    )
    counts = flag_counts(
        moderated.withColumn("length_band", band),
        ["label_id", "length_band"],
        "n_comments",
    )
    return with_flag_rate(counts, "n_comments")


def probability_reliability(margins: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute a calibration curve: mean predicted probability vs. observed toxic rate in ``n_bands`` equal-width bins."""
    p_toxic = sigmoid(col("margin"))
    band = least(floor(p_toxic * n_bands), lit(n_bands - 1)).cast("int")
    band_stats = margins.groupBy(band.alias("band")).agg(
        count("*").alias("n_comments"),
        F.sum("label").alias("n_toxic"),
        count_if(F.abs("margin") > SATURATED_MARGIN).alias("n_saturated"),
        avg(p_toxic).alias("mean_p"),
        avg("label").alias("toxic_share"),
    )
    bands = create_small_df(
        margins.sparkSession, [(band_no,) for band_no in range(n_bands)], "band INT"
    )
    return bands.join(band_stats, "band", "left").fillna(
        0, ["n_comments", "n_toxic", "n_saturated"]
    )


def evaluate_hard_cases(explained_cases: DataFrame) -> DataFrame:
    """Add ``judged`` (labelled 0 or 1), ``wrong`` (misclassified) and output consistency checks to explained hard cases.

    ``spans_fit`` checks that each span's offsets match its word in the original text. ``masks_fit`` checks that exactly
    the flagged spans are masked and whitespace is preserved. In the must-pass tier, the lexicon must also be correct.
    """
    is_toxic = col("label") == 1
    is_labelled = col("label").isNotNull() & col("label").isin(0, 1)
    is_lexicon_error = (col("tier") == MUST_PASS) & ((col("n_hits") > 0) != is_toxic)

    def span_matches_word(span: Column) -> Column:
        span_chars = F.slice(
            "_characters", span["start_pos"] + 1, span["end_pos"] - span["start_pos"]
        )
        return array_join(span_chars, "") == span["word"]

    expected_tokens = transform(
        "spans", lambda span: when(span["toxic"], MASK).otherwise(span["word"])
    )
    checks = {
        "judged": is_labelled,
        "wrong": is_labelled & ((col("blocked") != is_toxic) | is_lexicon_error),
        "spans_fit": forall("spans", span_matches_word),
        "masks_fit": (tokens("display") == expected_tokens)
        & (gaps("display") == gaps("text")),
    }
    return (
        with_columns_no_inline(explained_cases, _characters=split(or_empty("text"), ""))
        .withColumns(checks)
        .drop("_characters")
    )


def summarize_tiers(evaluated_cases: DataFrame) -> DataFrame:
    """Count total, labelled and misclassified cases per tier and add ``passed``. Only the must-pass tier can fail."""
    counts = evaluated_cases.groupBy("tier").agg(
        count("*").alias("n_cases"),
        count_if("judged").alias("n_judged"),
        count_if("wrong").alias("n_wrong"),
    )
    return counts.withColumn(
        "passed", (col("tier") != MUST_PASS) | (col("n_wrong") == 0)
    )
