"""Scoring: extract features from text, join them to a weight table, and sum the weights."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hushmark.functions.cleaning import Cleaning
from hushmark.functions.features import Features
from hushmark.functions.numeric import split_fixed_point, total
from hushmark.functions.reuse import built_once
from hushmark.functions.tokens import or_empty, tokens
from hushmark.operators.frames import join_derived, alias_columns, sum_by
from hushmark.operators.lookup import HASH_ENTRY_BYTES, SUPPORT, LookupTable
from hushmark.operators.pieces import (
    PIECE_COLUMNS,
    cleaned_piece,
    explode_features,
    explode_pieces,
)
from hushmark.operators.task_sizes import estimate_input_bytes, estimate_num_partitions
from hushmark.runtime import (
    get_max_broadcast_bytes,
    repartition_for_fan_out,
    materialize,
    parallelism,
)

# Size limits for the table of precomputed token scores. It is broadcast up to the session's broadcast limit.
MAX_SHORTCUTS = 500_000
MAX_SHORTCUT_BYTES = 48

# Builds a boolean expression from a column name.
PiecePredicate = Callable[[str], Column]


@dataclass(frozen=True)
class Weights:
    """A lookup table of ``ngram`` and one or more weight columns, with its feature extraction settings.

    Multiple weight columns score multiple models in one pass. ``shortcuts`` holds precomputed sums for frequent
    tokens, so most tokens need a single lookup instead of cleaning and a dozen n-gram lookups.
    Sums are exact, so results are bit-identical with or without shortcuts.
    """

    table: LookupTable
    features: Features = Features()
    shortcuts: DataFrame | None = None

    def with_shortcuts(self, piece_counts: DataFrame, n_occurrences: int) -> Weights:
        """Precompute scores for the most frequent pieces in ``piece_counts`` (``piece``, ``n``).

        A piece is kept if it accounts for more than ``1 / MAX_SHORTCUTS`` of the total n-gram count, ``n_occurrences``,
        which bounds the table size. Pieces too rare to qualify at a typical length are filtered out before scoring.
        """
        min_occurrences = n_occurrences / MAX_SHORTCUTS
        candidates = piece_counts.filter(
            (col("n") > max(1.0, min_occurrences / 16))
            & (octet_length("piece") <= MAX_SHORTCUT_BYTES)
        )
        candidates = sum_by(
            repartition_for_fan_out(candidates.select("piece", "n"), "piece"), "piece"
        )
        cleaned = candidates.withColumn(
            "cleaned", self.features.cleaning.clean("piece")
        )
        # If cleaning leaves a piece unchanged, its score is also valid for an already cleaned word.
        flagged = cleaned.withColumn("is_word", col("cleaned") == col("piece"))
        parts = self._ngram_parts(
            flagged, ["piece"], ["piece", "is_word", "n"], self._amounts()
        )
        scored = self._add_up(parts, ["piece", "is_word", "n"])
        scored = scored.withColumn(
            "share", col("n") * col("n_ngrams") / max(n_occurrences, 1)
        )
        return replace(
            self, shortcuts=scored.filter(col("share") > 1 / MAX_SHORTCUTS).drop("n")
        )

    def sum_texts(
        self, df: DataFrame, keys: Sequence[str], text_col: str = "text"
    ) -> DataFrame:
        """Sum each weight column by ``keys`` over the n-grams of the text, which is cleaned as a whole.

        Unknown n-grams contribute 0 and every key is preserved. ``n_ngrams`` counts all n-grams and ``n_known`` the
        known ones. ``keys`` are hashed once per n-gram, so they should be narrow.
        """
        return self._add_up(
            self._piece_parts(
                explode_pieces(df, keys, self.features.cleaning, text_col), keys
            ),
            keys,
        )

    def sum_words(
        self,
        df: DataFrame,
        keys: Sequence[str],
        word_col: str = "word",
        is_cleaned: bool = False,
    ) -> DataFrame:
        """Like ``sum_texts`` for a column of single tokens, each cleaned individually unless ``is_cleaned`` is set."""
        pieces = df.select(
            *keys, col(word_col).alias("piece"), lit(is_cleaned).alias("is_cleaned")
        )
        return self._add_up(
            self._piece_parts(pieces, keys, has_tokens=not is_cleaned), keys
        )

    def score_words(
        self, df: DataFrame, word_col: str = "word", is_cleaned: bool = False
    ) -> DataFrame:
        """Add a ``score`` column: the sum of ``weight`` over the n-grams of ``word_col``."""
        # Grouping by a row ID keeps the cost linear in word length; the checkpoint keeps the IDs stable.
        indexed = repartition_for_fan_out(
            materialize(df.withColumn("_row", monotonically_increasing_id())), "_row"
        )
        scores = self.sum_words(indexed, ["_row"], word_col, is_cleaned).select(
            "_row", col("weight").alias("score")
        )
        return join_derived(indexed, scores, ["_row"]).drop("_row")

    def with_sums(
        self,
        df: DataFrame,
        keys: Sequence[str],
        per_token: bool = False,
        predicate: PiecePredicate | None = None,
    ) -> DataFrame:
        """Add ``text_score`` (the ``weight`` from ``sum_texts``) and, if ``per_token`` is set, ``token_scores``.

        For ``token_scores``, tokens are cleaned individually. Each text is split and looked up once, and the other
        columns pass through the aggregation instead of being joined back. Only texts that require whole-text cleaning
        are looked up both ways.

        If ``predicate`` is given, ``may_match`` is false when no piece of the text satisfies it. Frequent pieces are
        evaluated once for all texts, which can let most texts skip an expensive second pass.

        Large inputs are first repartitioned to a fixed amount of text per partition, so that the tokens fit in memory.
        """
        n_partitions = estimate_num_partitions(
            df.sparkSession, estimate_input_bytes(df)
        )
        df = df.repartition(n_partitions, *keys) if n_partitions else df
        passthrough = struct(*(name for name in df.columns if name not in keys)).alias(
            "_row"
        )
        pieces = df.select(
            *keys, passthrough, *_split_text(self.features.cleaning, per_token)
        )
        for projection in _piece_projections(per_token):
            pieces = pieces.select(*keys, *projection)
        scores = _text_score_aggregates(per_token, predicate is not None)
        if self.table.fits_broadcast:
            group_cols = [name for name in pieces.columns if name not in PIECE_COLUMNS]
            sums = sum_by(
                self._piece_parts(pieces, keys, per_token, predicate), *group_cols
            )
            scored = sums.groupBy(*keys).agg(
                _passthrough_row(), struct(*alias_columns(scores)).alias("_scores")
            )
        else:
            sums = self._common_sums(
                *self._cleaned_pieces(pieces, per_token, predicate)
            )
            n_partitions = n_partitions or parallelism(df.sparkSession)
            scored = self._completed_texts(
                sums, keys, per_token, predicate is not None, n_partitions
            )
        scored = scored.select(*keys, "_row.*", "_scores")
        return scored.withColumns({name: col("_scores")[name] for name in scores}).drop(
            "_scores"
        )

    def _completed_texts(
        self,
        sums: DataFrame,
        keys: Sequence[str],
        per_token: bool,
        tested: bool,
        n_partitions: int,
    ) -> DataFrame:
        """Return ``keys``, ``_row`` and ``_scores`` for each text, given the ``_common_sums`` of its pieces.

        Each text is aggregated to one row before the shuffle. Only its rare n-grams are shuffled as separate rows.
        """
        token_cols = ["_token_no", "_counts"] if per_token else []
        rare_ngram = when(
            col("ngram").isNotNull(), struct("ngram", "n_ngrams", *token_cols)
        )
        text_struct = struct(
            _passthrough_row(), *alias_columns(_partial_scores(per_token, tested))
        )
        resolved_cols = {
            name: when(col("ngram").isNull(), col(name)) for name in token_cols
        }
        tagged = sums.withColumns({"_rare": rare_ngram, **resolved_cols})
        aggregated = tagged.groupBy(*keys).agg(
            text_struct.alias("_text"), collect_list("_rare").alias("_rare")
        )
        # Element 0 holds the text struct and no n-gram; arrays_zip pads the other elements with null.
        zipped = arrays_zip(
            concat(array(lit(None)), "_rare").alias("_rare"),
            array("_text").alias("_text"),
        )
        probe = aggregated.select(*keys, inline(zipped)).select(
            *keys, "_rare.*", "_text"
        )

        def sum_rare_weights(
            matches: DataFrame, group_cols: Sequence[str]
        ) -> DataFrame:
            coarse, fine = (
                col("n_ngrams") * part
                for part in split_fixed_point(col("_found.weight"))
            )
            parts = matches.select(
                *group_cols,
                *token_cols,
                coarse.alias("weight"),
                fine.alias("_fine_weight"),
            )
            rare_sums = struct(*alias_columns(_exact_sums(per_token))).alias("_late")
            return (
                sum_by(parts, *group_cols, *token_cols)
                .groupBy(*group_cols)
                .agg(rare_sums)
            )

        texts = self.table.fetch_for_owners(probe, keys, sum_rare_weights, n_partitions)
        return texts.select(
            *keys,
            "_text._row",
            struct(*alias_columns(_finalize_scores(per_token, tested))).alias(
                "_scores"
            ),
        )

    def _piece_parts(
        self,
        pieces: DataFrame,
        keys: Sequence[str],
        has_tokens: bool = False,
        predicate: PiecePredicate | None = None,
    ) -> DataFrame:
        """Expand each piece into one or more rows of exact parts that sum to its weights and counts."""
        cleaned, passthrough_cols, measures = self._cleaned_pieces(
            pieces, has_tokens, predicate
        )
        return self._ngram_parts(cleaned, keys, passthrough_cols, measures)

    def _cleaned_pieces(
        self, pieces: DataFrame, has_tokens: bool, predicate: PiecePredicate | None
    ) -> tuple[DataFrame, list[str], dict[str, Column]]:
        """Return the pieces (``cleaned`` unless precomputed), the passthrough columns and the per-n-gram measures."""
        passthrough_cols = [
            name for name in pieces.columns if name not in PIECE_COLUMNS
        ] + (["_n_passed"] if predicate else [])
        joined, precomputed = self._with_shortcuts_applied(pieces, predicate)
        cleaned = when(
            col("piece").isNotNull(), cleaned_piece(self.features.cleaning, has_tokens)
        )
        measures = {
            name: coalesce(precomputed[name], measure)
            for name, measure in self._amounts().items()
        }
        return (
            joined.withColumn("cleaned", cleaned).drop(*PIECE_COLUMNS),
            passthrough_cols,
            measures,
        )

    def _with_shortcuts_applied(
        self, pieces: DataFrame, predicate: PiecePredicate | None
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the pieces, with ``piece`` set to null where a shortcut matches, and the precomputed measures."""
        measures = self._amounts()
        passed = predicate("piece") if predicate else lit(True)
        row_bytes = HASH_ENTRY_BYTES + 2 * MAX_SHORTCUT_BYTES + 8 * len(measures)
        max_rows = get_max_broadcast_bytes(pieces.sparkSession) // row_bytes
        joined = pieces
        precomputed = dict.fromkeys(measures, lit(None).cast("long"))
        if self.shortcuts is not None and max_rows:
            renames = {
                "piece": "_common",
                **{name: f"_ready_{name}" for name in measures},
            }
            lookup = self.shortcuts
            if max_rows < MAX_SHORTCUTS:
                lookup = lookup.orderBy(desc("share"), "piece").limit(max_rows)
            lookup = lookup.drop("share").withColumn("_passed", passed)
            join_condition = (col("piece") == col("_common")) & (
                col("is_word") | ~col("is_cleaned")
            )
            joined = pieces.join(
                broadcast(lookup.withColumnsRenamed(renames)), join_condition, "left"
            )
            joined = joined.withColumn(
                "piece", when(col("_common").isNull(), col("piece"))
            )
            precomputed = {name: col(renames[name]) for name in measures}
            passed = when(col("piece").isNull(), col("_passed")).otherwise(passed)
        # A cleaned word has lost its original spelling, so it is always treated as passing the predicate.
        return (
            joined.withColumn(
                "_n_passed", when(col("is_cleaned") | passed, 1).otherwise(0)
            ),
            precomputed,
        )

    def _amounts(self) -> dict[str, Column]:
        """Return the contribution of one n-gram occurrence to each output column."""
        weight_cols = self.table.values
        cols_to_count = {"n_ngrams": col("ngram"), "n_known": col(weight_cols[0])}
        counts = {
            name: column.isNotNull().cast("long")
            for name, column in cols_to_count.items()
        }
        return {name: col(name) for name in weight_cols} | counts

    def _parts(self, measures: dict[str, Column]) -> dict[str, Column]:
        parts = dict(measures)
        for name in self.table.values:
            parts[name], parts[f"_fine_{name}"] = split_fixed_point(measures[name])
        return parts

    def _ngram_parts(
        self,
        cleaned: DataFrame,
        keys: Sequence[str],
        passthrough_cols: Sequence[str],
        measures: dict[str, Column],
    ) -> DataFrame:
        """Explode ``cleaned`` into n-grams once and look up their weights.

        If the table is too large to broadcast, only its most frequent n-grams are broadcast and summed locally.
        Only those sums and the rare n-grams are shuffled: first for the table lookup, then back by ``keys``.
        """
        parts = self._parts(measures)
        if self.table.fits_broadcast:
            return self.table.attach(explode_features(cleaned, self.features)).select(
                *passthrough_cols, *alias_columns(parts)
            )
        partial_sums = self._common_sums(cleaned, passthrough_cols, measures)

        weights = {name: col("_found")[name] for name in self.table.values}
        per_occurrence = self._parts(
            {
                **weights,
                "n_known": weights[self.table.values[0]].isNotNull().cast("long"),
            }
        )
        is_resolved = col("ngram").isNull()
        n = col("n_ngrams")
        final_parts = {
            name: when(is_resolved, col(name)).otherwise(n * part)
            for name, part in per_occurrence.items()
        }
        return (
            self.table.fetch(partial_sums, keys)
            .withColumns(final_parts)
            .select(*passthrough_cols, *parts)
            .repartition(*keys)
        )

    def _common_sums(
        self, cleaned: DataFrame, group_cols: Sequence[str], measures: dict[str, Column]
    ) -> DataFrame:
        """Sum by ``group_cols``: one row with a null ``ngram`` for all broadcast n-grams, plus one per rare n-gram."""
        # The trailing space adds an empty word, so the null row exists even if all n-grams are rare.
        ngrams = explode_features(
            cleaned.withColumn("cleaned", concat("cleaned", lit(" "))), self.features
        )
        frequent_weights = broadcast(
            self.table.commonest().drop(SUPPORT).withColumn("_is_common", lit(True))
        )
        rare_ngram = when(col("_is_common").isNull(), col("ngram")).alias("ngram")
        parts = ngrams.join(frequent_weights, "ngram", "left").select(
            *group_cols, rare_ngram, *alias_columns(self._parts(measures))
        )
        return sum_by(parts, *group_cols, "ngram")

    def _add_up(self, parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        weights = {
            name: _combine_sum_parts(col(name), col(f"_fine_{name}"))
            for name in self.table.values
        }
        return sum_by(parts, *keys).select(
            *keys, *alias_columns(weights), "n_ngrams", "n_known"
        )


@built_once
def _split_text(cleaning: Cleaning, per_token: bool) -> Sequence[Column]:
    """Build the columns that split a text into pieces.

    ``_as_whole`` flags texts that require whole-text cleaning, ``_alone`` holds the pieces to clean individually,
    and ``_words`` holds the words produced by whole-text cleaning.
    """
    text = or_empty("text")
    clean_as_whole = cleaning.reaches_across_spaces(text)
    empty_array = array().cast("array<string>")
    raw_pieces = (
        tokens(text)
        if per_token
        else when(clean_as_whole, empty_array).otherwise(split(text, " "))
    )
    words = when(clean_as_whole, split(cleaning.clean("text"), " ")).otherwise(
        empty_array
    )
    return (
        clean_as_whole.alias("_as_whole"),
        raw_pieces.alias("_alone"),
        words.alias("_words"),
    )


@built_once
def _piece_projections(per_token: bool) -> Sequence[Sequence[Column | str]]:
    """Build the projections that explode ``_row`` and the ``_split_text`` columns into one row per piece."""
    # Element 0 holds the row struct and no piece; arrays_zip pads the other elements with null.
    pieces = concat(array(lit(None).cast("string")), "_alone", "_words")
    exploded = posexplode(
        arrays_zip(pieces.alias("piece"), array("_row").alias("_row"))
    )
    is_cleaned = col("pos") > col("_n_alone")
    group_cols = {"_row": col("col._row")}
    if per_token:
        token_no = when((col("pos") > 0) & ~is_cleaned, col("pos"))
        group_cols |= {"_token_no": token_no, "_counts": is_cleaned == col("_as_whole")}
    return (
        ("_row", "_as_whole", "_alone", "_words", size("_alone").alias("_n_alone")),
        ("_as_whole", "_n_alone", exploded),
        (*alias_columns(group_cols), "col.piece", is_cleaned.alias("is_cleaned")),
    )


@built_once
def _text_score_aggregates(per_token: bool, tested: bool) -> Mapping[str, Column]:
    """Build the aggregates that compute the ``with_sums`` output columns from a text's piece sums."""
    coarse = col("weight")
    fine = col("_fine_weight")
    in_text_score = col("_counts") if per_token else lit(True)
    scores = {
        "text_score": _combine_sum_parts(
            F.sum(when(in_text_score, coarse)), F.sum(when(in_text_score, fine))
        )
    }
    if tested:
        scores["may_match"] = F.sum("_n_passed") > 0
    if per_token:
        token_score = when(
            col("_token_no") > 0,
            struct("_token_no", _combine_sum_parts(coarse, fine).alias("score")),
        )
        scores["token_scores"] = sort_array(collect_list(token_score))["score"]
    return scores


def _passthrough_row() -> Column:
    # Avoid first(), which would copy the row for every token.
    return collect_list("_row")[0].alias("_row")


@built_once
def _exact_sums(per_token: bool) -> Mapping[str, Column]:
    """Like ``_text_score_aggregates``, with separate ``coarse`` and ``fine`` parts for the text and its ``tokens``."""
    parts = {"coarse": col("weight"), "fine": col("_fine_weight")}
    in_text_score = col("_counts") if per_token else lit(True)
    sums = {name: total(when(in_text_score, part)) for name, part in parts.items()}
    if per_token:
        token_parts = when(
            col("_token_no") > 0, struct("_token_no", *alias_columns(parts))
        )
        sums["tokens"] = sort_array(collect_list(token_parts))
    return sums


@built_once
def _partial_scores(per_token: bool, tested: bool) -> Mapping[str, Column]:
    """Compact ``_exact_sums`` for the shuffle by storing each token's score and its rounding error (usually 0)."""
    sums = dict(_exact_sums(per_token))
    if tested:
        sums["may_match"] = F.sum("_n_passed") > 0
    if per_token:
        parts = sums.pop("tokens")
        sums["scores"] = transform(
            parts, lambda token: _combine_sum_parts(token.coarse, token.fine)
        )
        sums["lost"] = transform(
            parts,
            lambda token: _combine_sum_parts(
                token.coarse - (token.coarse + token.fine), token.fine
            ),
        )
    return sums


@built_once
def _finalize_scores(per_token: bool, tested: bool) -> Mapping[str, Column]:
    """Merge the ``_partial_scores`` in ``_text`` with the rare n-grams' ``_exact_sums`` in ``_late``.

    The result is bit-identical to ``_text_score_aggregates``.
    """
    partial = col("_text")
    rare_sums = col("_late")
    coarse, fine = (
        partial[part] + coalesce(rare_sums[part], lit(0.0))
        for part in ("coarse", "fine")
    )
    scores = {"text_score": _combine_sum_parts(coarse, fine)}
    if tested:
        scores["may_match"] = partial.may_match

    def pad_with_nulls(token: Column, index: Column) -> Column:
        gap = (
            token["_token_no"]
            - coalesce(get(rare_sums.tokens, index - 1)["_token_no"], lit(0))
            - 1
        )
        return concat(array_repeat(when(lit(False), token), gap), array(token))

    def merge_token_score(token: Column, rare_parts: Column) -> Column:
        coarse, fine = split_fixed_point(token.score)
        return coalesce(
            (coarse + rare_parts.coarse) + (fine + token.lost + rare_parts.fine),
            token.score,
        )

    if per_token:
        partial_tokens = arrays_zip(
            partial.scores.alias("score"), partial.lost.alias("lost")
        )
        merged = zip_with(
            partial_tokens,
            flatten(transform(rare_sums.tokens, pad_with_nulls)),
            merge_token_score,
        )
        scores["token_scores"] = when(rare_sums.isNull(), partial.scores).otherwise(
            merged
        )
    return scores


def _combine_sum_parts(coarse: Column, fine: Column) -> Column:
    return coalesce(coarse + fine, lit(0.0))


def seed_weights(terms: DataFrame, features: Features = Features()) -> Weights:
    """Build fallback weights for when no trained ones exist: 1.0 for each distinct n-gram in the ``term`` column."""
    ngrams = explode_features(
        terms.select(features.cleaning.clean("term").alias("cleaned")), features
    )
    table = (
        ngrams.filter(col("ngram").isNotNull())
        .distinct()
        .withColumn("weight", lit(1.0))
    )
    return Weights(LookupTable.measure(table, "ngram"), features)
