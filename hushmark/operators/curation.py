"""Reports for lexicon maintainers. None of these functions modify a term list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    try_divide,
    when,
)

from hushmark.functions.cleaning import (
    FORM_SEPARATOR,
    VIETNAMESE_ALPHABET,
    strip_to_alphabet,
    token_forms,
    words,
)
from hushmark.functions.numeric import total
from hushmark.functions.tokens import tokens
from hushmark.operators.corpus import class_counts
from hushmark.operators.frames import with_columns_no_inline, create_small_df
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.weights import Weights
from hushmark.runtime import materialize


def term_report(
    lexicon_terms: DataFrame, corpus: DataFrame, alphabet: str = VIETNAMESE_ALPHABET
) -> DataFrame:
    """Report, per list and term, whether the term can ever match (``well_formed``) and how many comments contain it."""
    matched = Lexicon(lexicon_terms, alphabet).held_terms(corpus)
    term_counts = (
        matched.select("label", explode("held").alias("term"))
        .groupBy("term")
        .agg(*class_counts())
    )
    entries = lexicon_terms.groupBy("list_name", "term").agg(
        count("*").alias("n_entries")
    )
    well_formed = (col("term") != "") & (token_forms("term", alphabet) == array("term"))
    report = (
        entries.withColumn("well_formed", well_formed)
        .join(term_counts, "term", "left")
        .fillna(0)
    )
    return _with_toxic_share(
        report.select(
            "list_name", "term", "n_entries", "well_formed", "n_clean", "n_toxic"
        )
    )


def high_scoring_unlisted_words(
    corpus: DataFrame, lexicon: Lexicon, weights: Weights, min_score: float = 5.0
) -> DataFrame:
    """Return cleaned words that score as toxic but are not masked.

    ``toxic_share`` helps distinguish actual insults from false positives.
    """
    distinct_words = array_distinct(words(weights.features.cleaning.clean("text")))
    per_comment = corpus.select("label", distinct_words.alias("_words"))
    word_counts = (
        per_comment.select("label", explode("_words").alias("word"))
        .groupBy("word")
        .agg(*class_counts())
    )
    high_scoring = weights.score_words(word_counts, is_cleaned=True).filter(
        col("score") >= min_score
    )
    unlisted = high_scoring.join(
        lexicon.terms,
        strip_to_alphabet("word", lexicon.alphabet) == col("term"),
        "left_anti",
    )
    return _with_toxic_share(unlisted.select("word", "score", "n_clean", "n_toxic"))


def _with_toxic_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "toxic_share", try_divide("n_toxic", col("n_clean") + col("n_toxic"))
    )


def matched_spelling_variants(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return occurrence, message and session counts and ``first_seen`` for each raw ``word`` that matched a ``term``.

    Distinct messages and sessions are counted by rolling up one level at a time, so a very frequent spelling is
    partially aggregated in every task before the final shuffle, which avoids skew.
    """
    with_hits = lexicon.match(messages).filter(col("n_hits") > 0)
    term_word_pairs = inline(
        arrays_zip(col("token_terms").alias("term"), tokens("text").alias("word"))
    )
    hits = with_hits.select(
        "message_id", "session_id", "received_at", term_word_pairs
    ).filter(col("term").isNotNull())
    occurrences = F.sum("occurrences").alias("occurrences")
    first_seen = F.min("first_seen").alias("first_seen")
    per_message = hits.groupBy("term", "word", "session_id", "message_id").agg(
        count("*").alias("occurrences"), F.min("received_at").alias("first_seen")
    )
    per_session = per_message.groupBy("term", "word", "session_id").agg(
        occurrences, count("*").alias("n_messages"), first_seen
    )
    return per_session.groupBy("term", "word").agg(
        occurrences,
        F.sum("n_messages").alias("n_messages"),
        count("session_id").alias("n_sessions"),
        first_seen,
    )


def change_impact(corpus: DataFrame, current: Lexicon, edited: Lexicon) -> DataFrame:
    """Count, per term, the clean and toxic comments whose masking status would change after a lexicon edit.

    A comment is ``newly_masked`` if only the edited lexicon matches it, and ``no_longer_masked`` if only
    the current one does. It is counted once for each matching term.
    """
    current_matches = current.held_terms(corpus).withColumnRenamed("held", "_before")
    had_hit = size("_before") > 0
    has_hit = size("held") > 0
    changed = edited.held_terms(current_matches).filter(had_hit != has_hit)
    effect = when(has_hit, "newly_masked").otherwise("no_longer_masked")
    per_term = changed.select(
        "label",
        effect.alias("effect"),
        explode(concat("_before", "held")).alias("term"),
    )
    return _with_toxic_share(per_term.groupBy("term", "effect").agg(*class_counts()))


def spaced_out_terms(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count, per term, the messages that spell it one letter per token (``z a b``), which masking does not detect.

    The term may appear anywhere in a run of single letters, since one-letter words are common. A message is counted
    once per term, and ``n_unmasked`` counts those in which no other word is masked either.
    """
    forms = replace(
        array_join(token_forms("text", lexicon.alphabet), " "), lit(FORM_SEPARATOR)
    )
    letter_runs = regexp_extract_all(forms, lit(r"(?<![^ ])[^ ](?: [^ ](?![^ ]))++"), 0)
    collapsed_runs = array_join(
        transform(letter_runs, lambda run: replace(run, lit(" "))), " "
    )
    spaced_messages = lexicon.match(
        with_columns_no_inline(messages, _closed_up=collapsed_runs).filter(
            col("_closed_up") != ""
        )
    )
    term_lengths = sorted({len(term) for term in lexicon.matchable} - {1})
    substrings_by_length = (
        regexp_extract_all("_closed_up", lit(f"(?s)(?=([^ ]{{{length}}}))."), 1)
        for length in term_lengths
    )
    matched_terms = concat(
        array().cast("array<string>"),
        *(F.filter(substrings, lexicon.is_term) for substrings in substrings_by_length),
    )
    matches = spaced_messages.select(
        "n_hits", explode(array_distinct(matched_terms)).alias("term")
    )
    return matches.groupBy("term").agg(
        count("*").alias("n_messages"), count_if(col("n_hits") == 0).alias("n_unmasked")
    )


def select_terms_greedily(
    corpus: DataFrame, active: Lexicon, proposed_terms: DataFrame
) -> DataFrame:
    """Greedily select proposed terms by marginal gain: newly covered toxic comments minus newly covered clean ones.

    The corpus is scanned once and reduced to class counts per set of matched candidate terms. Each iteration
    is then one aggregation over that table, and only the selected term is collected to the driver.
    """
    candidates = Lexicon(
        proposed_terms.join(active.terms, "term", "left_anti"), active.alphabet
    )
    matched = candidates.held_terms(active.match(corpus))
    term_set_counts = materialize(
        matched.groupBy((col("n_hits") > 0).alias("covered"), "held").agg(
            *class_counts()
        )
    )
    toxic_covered = term_set_counts.filter("covered").agg(total("n_toxic")).first()[0]
    candidate_counts = term_set_counts.filter(~col("covered")).withColumn(
        "term", explode("held")
    )
    gain = col("n_toxic") - col("n_clean")

    selected_terms, result_rows = [], []
    while True:
        uncovered = candidate_counts.filter(
            ~arrays_overlap("held", lit(selected_terms).cast("array<string>"))
        )
        gains = uncovered.groupBy("term").agg(
            F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
        )
        best = gains.filter(gain > 0).orderBy(gain.desc(), "term").first()
        if best is None:
            break
        selected_terms.append(best.term)
        toxic_covered += best.n_toxic
        result_rows.append(
            (len(selected_terms), best.term, best.n_toxic, best.n_clean, toxic_covered)
        )
    schema = "round_no INT, term STRING, new_toxic BIGINT, new_clean BIGINT, toxic_covered BIGINT"
    return create_small_df(corpus.sparkSession, result_rows, schema)
