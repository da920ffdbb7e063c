"""Compare reports and experiments with pure-Python reference implementations (no SQL) on the edge-case tables."""

import math
from collections import Counter, defaultdict, namedtuple
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from hushmark.queries.catalogue import all_queries
from tests import brute_force as plain
from tests.support import assert_same_rows, read_stored_rows

SHIPPED_MARGIN_THRESHOLD = math.log(0.9854087012828842 / (1 - 0.9854087012828842))
Fit = namedtuple("Fit", "weights margin cases pr_auc threshold")
EXPECTED_REPORTS = {}


def expects(function):
    """Register a function as the reference implementation for the query of the same name."""
    EXPECTED_REPORTS[function.__name__] = function
    return function


def char_ngrams(text, *sizes, skip=None):
    return plain.ngrams(plain.words(text, skip), *sizes)


def probability(margin):
    return (1 + math.tanh(margin / 2)) / 2


def share(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


class InMemoryTables:
    """Test tables loaded as Python objects, with the default model and lexicon."""

    def __init__(self, folder):
        self.folder = folder
        self.messages = plain.messages(folder)
        self.terms = plain.terms(folder, "active")
        self.splits = {
            split: list(plain.comments(folder, split).values())
            for split in ("train", "dev", "test")
        }
        self.train, self.dev = self.splits["train"], self.splits["dev"]
        self.model = self.fit()

    def fit(self, extract_features=char_ngrams, alpha=1.0, train=None):
        weights = plain.fit_weights(train or self.train, extract_features, alpha)

        def compute_margin(text):
            return round(
                math.fsum(
                    weights.get(feature, 0.0)
                    for feature in extract_features(text).elements()
                ),
                9,
            )

        cases = [(compute_margin(text), label) for text, label in self.dev]
        threshold = max(
            sorted(score for score, _ in cases),
            key=lambda cutoff: plain.f1(cases, cutoff),
        )
        return Fit(
            weights, compute_margin, cases, plain.average_precision(cases), threshold
        )

    def hits(self, text):
        """Return (token, start offset, leftmost matching term) for each token that matches the lexicon."""
        return [
            (word, start, terms[0])
            for word, start, _ in plain.spans(text)
            if (
                terms := [
                    token
                    for token in plain.normalize_tokens(word)
                    if token in self.terms
                ]
            )
        ]

    def flagged(self, text):
        return self.model.margin(text) >= SHIPPED_MARGIN_THRESHOLD or bool(
            self.hits(text)
        )

    def messages_by(self, key):
        groups = defaultdict(list)
        for row in sorted(
            self.messages, key=lambda row: (row["received_at"], row["message_id"])
        ):
            groups[row["received_at"].date() if key == "day" else row[key]].append(row)
        return groups.items()

    def verdicts(self):
        decisions = read_stored_rows(self.folder, "moderator_decisions")
        decisions.sort(key=lambda row: (row["decided_at"], row["decision_id"]))
        return {
            row["message_id"]: row["upheld"]
            for row in decisions
            if row["upheld"] is not None
        }

    def document_model(self):
        labels = {
            row["doc_id"]: row["toxic"]
            for row in read_stored_rows(self.folder, "labels")
            if row["toxic"] in (0, 1)
        }
        texts = {
            row["doc_id"]: row["text"]
            for row in read_stored_rows(self.folder, "documents")
        }
        return (
            texts,
            labels,
            self.fit(
                train=[
                    (texts[doc_id], labels[doc_id]) for doc_id in labels.keys() & texts
                ]
            ),
        )


@expects
def error_audit(tables):
    for case in read_stored_rows(tables.folder, "hard_cases"):
        margin = tables.model.margin(case["text"])
        if outcome := {(1, False): "missed", (0, True): "over_blocked"}.get(
            (case["label"], margin >= SHIPPED_MARGIN_THRESHOLD)
        ):
            yield case["case_id"], outcome, case["text"], case["note"], case[
                "tier"
            ], probability(margin)


@expects
def token_cutoff_sweep(tables):
    for cutoff in (4.0, 5.0):
        clean, toxic = flags_by_label = [], []
        for text, label in tables.dev:
            flags_by_label[label].append(
                [tables.model.margin(token) >= cutoff for token in text.split()]
            )
        yield cutoff, share(flag for flags in clean for flag in flags), share(
            map(any, clean)
        ), share(map(any, toxic))


@expects
def lexicon_false_mask_rate(tables):
    for split, comments in tables.splits.items():
        clean_text = " ".join(text for text, label in comments if not label)
        yield split, len(clean_text.split()), len(tables.hits(clean_text)), len(
            tables.hits(clean_text)
        ) / len(clean_text.split())


@expects
def policy_comparison(tables):
    blocked = {
        i
        for i, (margin, _) in enumerate(tables.model.cases)
        if margin >= tables.model.threshold
    }
    masked = {i for i, (text, _) in enumerate(tables.dev) if tables.hits(text)}
    class_counts = Counter(label for _, label in tables.dev)
    for policy, flagged in {
        "classifier": blocked,
        "lexicon": masked,
        "hybrid": blocked | masked,
    }.items():
        n_flagged = Counter(tables.dev[i][1] for i in flagged)
        yield policy, n_flagged[1], n_flagged[0], n_flagged[1] / class_counts[
            1
        ], n_flagged[0] / class_counts[0]


@expects
def top_ngrams_by_class(tables):
    for label in (0, 1):
        counts_per_doc = [
            plain.ngrams(text.lower().split())
            for text, doc_label in tables.train
            if doc_label == label
        ]
        term_freq, doc_freq = sum(counts_per_doc, Counter()), Counter(
            ngram for counts in counts_per_doc for ngram in counts
        )
        ranked = sorted(
            (ngram for ngram in term_freq if doc_freq[ngram] >= 5),
            key=lambda ngram: (-term_freq[ngram], ngram),
        )
        yield from (
            (label, rank, ngram, term_freq[ngram], doc_freq[ngram])
            for rank, ngram in enumerate(ranked[:20], 1)
        )


@expects
def top_toxic_ngrams(tables):
    clean, toxic = (
        sum(
            (char_ngrams(text) for text, label in tables.train if label == y), Counter()
        )
        for y in (0, 1)
    )
    top_ngrams = sorted(
        toxic, key=lambda ngram: (-(toxic[ngram] + 1) / (clean[ngram] + 1), ngram)
    )[:20]
    return [
        (rank, ngram, clean[ngram], toxic[ngram], tables.model.weights[ngram])
        for rank, ngram in enumerate(top_ngrams, 1)
    ]


@expects
def rank_flagged_words(tables):
    for row in tables.messages:
        hits = sorted(
            (-tables.model.margin(word), start, word)
            for word, start, _ in tables.hits(row["text"])
        )
        for rank, (neg_margin, start, word) in enumerate(hits, 1):
            yield row["message_id"], rank, word, start, round(-neg_margin, 3)


@expects
def settings_grid_search(tables):
    grid = [
        (*sizes, alpha)
        for sizes in ((2, 3), (2, 4), (3, 5))
        for alpha in (0.1, 0.5, 1.0)
    ]
    models = [
        tables.fit(lambda text, sizes=sizes: char_ngrams(text, *sizes), alpha)
        for *sizes, alpha in grid
    ]
    best_model = max(models, key=lambda model: model.pr_auc)
    return [
        (*params, len(model.weights), model.pr_auc, model is best_model)
        for params, model in zip(grid, models)
    ]


@expects
def cleaning_ablation(tables):
    for stage in ("none", "nfc", "lower", "links", "tags", "emoji", "runs"):
        model = tables.fit(lambda text, stage=stage: char_ngrams(text, skip=stage))
        yield stage, len(model.weights), model.pr_auc


@expects
def word_model_comparison(tables):
    obfuscated_texts = [
        case["text"]
        for case in read_stored_rows(tables.folder, "hard_cases")
        if case["label"] == 1
    ]
    models = {
        "char_ngrams": tables.model,
        "words": tables.fit(lambda text: Counter(plain.words(text))),
    }
    for feature_type, model in models.items():
        recall = share(
            model.margin(text) >= model.threshold for text in obfuscated_texts
        )
        yield feature_type, len(model.weights), model.pr_auc, plain.f1(
            model.cases, model.threshold
        ), recall


@expects
def pruned_model_check(tables):
    doc_freq = Counter(ngram for text, _ in tables.train for ngram in char_ngrams(text))
    for min_doc_freq in (1, 2, 5, 20):
        vocab = {ngram for ngram, n_docs in doc_freq.items() if n_docs >= min_doc_freq}
        model = tables.fit(
            lambda text, vocab=vocab: Counter(
                filter(vocab.__contains__, char_ngrams(text).elements())
            )
        )
        n_changed = sum(
            (model.margin(text) >= SHIPPED_MARGIN_THRESHOLD)
            != (tables.model.margin(text) >= SHIPPED_MARGIN_THRESHOLD)
            for text, _ in tables.dev
        )
        yield min_doc_freq, len(vocab), model.pr_auc, n_changed


@expects
def shadow_model_comparison(tables):
    models = tables.model, tables.fit(alpha=0.1)
    for row in tables.messages:
        margins = [model.margin(row["text"]) for model in models]
        live_blocked, shadow_blocked = (
            margin >= model.threshold for margin, model in zip(margins, models)
        )
        if live_blocked != shadow_blocked:
            yield row["message_id"], (
                "newly_blocked" if shadow_blocked else "newly_allowed"
            ), *margins


@expects
def session_history(tables):
    for session_id, rows in tables.messages_by("session_id"):
        flags = [tables.flagged(row["text"]) for row in rows]
        for i, row in enumerate(rows if session_id is not None else []):
            display = plain.mask_terms(row["text"], tables.terms)
            yield session_id, i + 1, row["message_id"], display, flags[i], sum(
                flags[: i + 1]
            )


@expects
def daily_review_queue(tables):
    for day, rows in tables.messages_by("day"):
        flagged = [
            (-tables.model.margin(row["text"]), *row.values())
            for row in rows
            if tables.flagged(row["text"])
        ]
        for rank, (neg_margin, message_id, session_id, _, _, text) in enumerate(
            sorted(flagged)[:20], 1
        ):
            yield day, rank, message_id, session_id, -neg_margin, len(
                tables.hits(text)
            ), plain.mask_terms(text, tables.terms)


@expects
def vocabulary_drift(tables):
    for day, rows in tables.messages_by("day"):
        oov_flags = [
            [
                ngram not in tables.model.weights
                for ngram in char_ngrams(row["text"]).elements()
            ]
            for row in rows
        ]
        n_ngrams = sum(map(len, oov_flags))
        n_oov = sum(map(sum, oov_flags))
        n_blocked = sum(
            tables.model.margin(row["text"]) >= SHIPPED_MARGIN_THRESHOLD for row in rows
        )
        yield day, len(rows), n_ngrams, n_oov, n_oov / n_ngrams, sum(
            map(all, oov_flags)
        ), n_blocked


@expects
def threshold_traffic_impact(tables):
    cutoffs = {"shipped": SHIPPED_MARGIN_THRESHOLD, "best_f1": tables.model.threshold}
    cases = tables.model.cases
    if eligible_cutoffs := [
        cutoff
        for cutoff, _ in cases
        if share(label for margin, label in cases if margin >= cutoff) >= 0.8
    ]:
        cutoffs["precision_floor"] = min(eligible_cutoffs)
    for day, rows in tables.messages_by("day"):
        for rule, cutoff in cutoffs.items():
            n_blocked = sum(tables.model.margin(row["text"]) >= cutoff for row in rows)
            yield day, rule, cutoff, len(rows), n_blocked, n_blocked / len(rows)


@expects
def lexicon_change_impact(tables):
    proposed_terms = plain.terms(tables.folder, "proposed")
    labels_by_change = defaultdict(list)
    for text, label in tables.train:
        before, after = (
            terms.intersection(plain.normalize_tokens(text))
            for terms in (tables.terms, proposed_terms)
        )
        for term in () if before and after else before | after:
            labels_by_change[
                term, "newly_masked" if after else "no_longer_masked"
            ].append(label)
    return [
        (*key, labels.count(0), labels.count(1), share(labels))
        for key, labels in labels_by_change.items()
    ]


@expects
def triage_documents(tables):
    texts, labels, model = tables.document_model()
    top_docs = sorted((-model.margin(text), doc_id) for doc_id, text in texts.items())[
        :20
    ]
    return [
        (rank, doc_id, -neg_margin, probability(-neg_margin), doc_id in labels)
        for rank, (neg_margin, doc_id) in enumerate(top_docs, 1)
    ]


@expects
def score_pages(tables):
    compute_margin = tables.document_model()[2].margin
    for page_id, html in map(dict.values, read_stored_rows(tables.folder, "pages")):
        yield page_id, " ".join(plain.words(html)), len(
            plain.words(html)
        ), compute_margin(html), probability(compute_margin(html))


@expects
def moderator_overturn_rates(tables):
    verdicts = tables.verdicts()
    groups = defaultdict(list)
    for row in tables.messages:
        terms = {term for _, _, term in tables.hits(row["text"])}
        blocked = tables.model.margin(row["text"]) >= SHIPPED_MARGIN_THRESHOLD
        reason = "both" if terms and blocked else "lexicon" if terms else "classifier"
        for term in ["", *terms] if terms or blocked else []:
            groups[reason, term].append(verdicts.get(row["message_id"]))
    for key, outcomes in groups.items():
        n_decided = len(outcomes) - outcomes.count(None)
        yield *key, len(outcomes), n_decided, outcomes.count(False), (
            outcomes.count(False) / n_decided if n_decided else None
        )


@expects
def retrain_from_decisions(tables):
    texts = {row["message_id"]: row["text"] for row in tables.messages}
    reviewed = [
        (texts[message_id], int(upheld))
        for message_id, upheld in tables.verdicts().items()
        if message_id in texts
    ]
    models = {
        "current": (tables.model, 0),
        "retrained": (tables.fit(train=tables.train + reviewed), len(reviewed)),
    }
    selected_name = (
        "retrained"
        if models["retrained"][0].pr_auc - tables.model.pr_auc > 0.01
        else "current"
    )
    for name, (model, n_added) in models.items():
        metrics = (
            len(model.weights),
            model.pr_auc,
            model.threshold,
            plain.f1(model.cases, model.threshold),
        )
        yield name, len(tables.train) + n_added, *metrics, name == selected_name


@expects
def serve_custom_naive_bayes(tables):
    model = tables.fit(lambda text: char_ngrams(text, 4, 5))
    for row in tables.messages:
        margin = model.margin(row["text"])
        scores = [model.margin(token) for token in (row["text"] or "").split()]
        yield row[
            "message_id"
        ], margin, model.threshold, margin >= model.threshold, scores, len(
            model.weights
        )


@pytest.fixture(scope="module")
def tables(awkward_folder):
    return InMemoryTables(awkward_folder)


@pytest.fixture(scope="module")
def results(spark, awkward_folder):
    """Run the queries concurrently, since each uses only about one core on data this small."""
    pool = ThreadPoolExecutor(4)
    queries = all_queries()
    yield {
        name: pool.submit(
            lambda query: query(spark, awkward_folder).toArrow(), queries[name]
        )
        for name in EXPECTED_REPORTS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_query_matches_brute_force(results, tables, name):
    expected = list(EXPECTED_REPORTS[name](tables))
    assert expected
    assert_same_rows(results[name].result(), expected)


def test_stored_threshold_and_blocked_count_match_evaluation(spark, awkward, tables):
    stored = all_queries()["threshold_store"](spark, awkward.folder).first()
    threshold = tables.model.threshold
    assert (stored.margin_threshold, stored.operating_threshold) == pytest.approx(
        (threshold, probability(threshold))
    )
    assert (
        stored.model_id == awkward.model.model_id
        and (date.today() - stored.locked_on).days <= 1
    )
    metrics_df = all_queries()["tune_and_evaluate"](spark, awkward.folder)
    dev_metrics = metrics_df.filter("predictor = 'model' AND split = 'dev'").first()
    assert (
        stored.n_dev_blocked
        == dev_metrics.tp + dev_metrics.fp
        == sum(margin >= threshold for margin, _ in tables.model.cases)
    )
