"""The searches that help edit the lexicon, against exhaustive versions. The words are made up for the tests."""

import random
from collections import Counter

from hushmark import Lexicon
from hushmark.operators.curation import select_terms_greedily, spaced_out_terms
from hushmark.operators.frames import create_small_df
from hushmark.operators.lexicon import create_term_table
from hushmark.operators.spelling import nearest_terms
from hushmark.queries import curation
from tests import brute_force
from tests.support import assert_same_rows, make_labelled_df, make_messages_df


def reference_greedy_cover(comments, active, proposed):
    tokenized_comments = [
        (set(brute_force.normalize_tokens(text)), label) for text, label in comments
    ]
    selected, rows = set(active), []
    while True:
        uncovered = [
            (forms, label)
            for forms, label in tokenized_comments
            if not forms & selected
        ]
        label_counts = {
            term: Counter(label for forms, label in uncovered if term in forms)
            for term in sorted(proposed)
        }
        best = max(
            label_counts,
            key=lambda term: label_counts[term][1] - label_counts[term][0],
            default=None,
        )
        if best is None or label_counts[best][1] <= label_counts[best][0]:
            return rows
        selected.add(best)
        n_toxic_covered = sum(
            label for forms, label in tokenized_comments if forms & selected
        )
        rows.append(
            (
                len(rows) + 1,
                best,
                label_counts[best][1],
                label_counts[best][0],
                n_toxic_covered,
            )
        )


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def reference_term_variants(forms, terms):
    frontier, variants, hops = {term: term for term in terms}, {}, 0
    while frontier:
        unvisited = forms - set(variants)
        candidates = {
            form: [
                term for node, term in frontier.items() if is_one_edit_apart(form, node)
            ]
            for form in unvisited
        }
        frontier, hops = {
            form: min(source_terms)
            for form, source_terms in candidates.items()
            if source_terms
        }, hops + 1
        variants |= {form: (term, hops) for form, term in frontier.items()}
    return variants


def test_greedy_additions(spark, folder):
    term_lists = brute_force.terms(folder, "active"), brute_force.terms(
        folder, "proposed"
    )
    expected = reference_greedy_cover(
        brute_force.comments(folder, "train").values(), *term_lists
    )
    assert len(expected) > 2
    assert_same_rows(curation.greedy_lexicon_additions(spark, folder), expected)


def test_greedy_additions_with_heavy_overlap_and_ties(any_spark):
    rng = random.Random(6)
    terms = [f"t{i}" for i in range(25)]
    comments = [
        (" ".join(rng.sample(terms, rng.randint(0, 4))), rng.randint(0, 1))
        for _ in range(120)
    ]
    active = Lexicon.of(any_spark, ["t0"])
    proposed = create_term_table(any_spark, terms)
    actual_df = select_terms_greedily(
        make_labelled_df(any_spark, comments), active, proposed
    )
    assert_same_rows(actual_df, reference_greedy_cover(comments, {"t0"}, terms))


def test_greedy_selects_term_once_its_false_positives_are_covered(spark):
    comments = [
        ("a b", 0),
        ("a b", 0),
        ("b", 1),
        ("a", 1),
        ("a", 1),
        ("a", 1),
        (None, 1),
    ]
    actual_df = select_terms_greedily(
        make_labelled_df(spark, comments),
        Lexicon.of(spark, []),
        create_term_table(spark, ["a", "b"]),
    )
    assert_same_rows(actual_df, [(1, "a", 3, 2, 3), (2, "b", 1, 0, 4)])


def test_spelling_families(spark, folder):
    weights = brute_force.model(folder)
    terms = brute_force.terms(folder, "active")
    doc_freqs = Counter(
        form
        for row in brute_force.messages(folder)
        for form in set(brute_force.normalize_tokens(row["text"]))
    )
    scores = {
        form: brute_force.score([form], weights)
        for form in doc_freqs
        if len(form) >= 3 and form not in terms
    }
    variants = reference_term_variants(
        {form for form, score in scores.items() if score >= 4}, terms
    )
    assert max(hops for _, hops in variants.values()) > 1
    expected = [
        (form, *nearest, scores[form], doc_freqs[form])
        for form, nearest in variants.items()
    ]
    assert_same_rows(curation.lexicon_spelling_families(spark, folder), expected)


def test_nearest_terms_on_dense_graph_and_long_path(any_spark):
    rng = random.Random(7)
    terms = ["aaa", "b𝐳b", "x", "y" * 300]
    forms = {
        "".join(rng.choices("ab𝐳", k=rng.randint(2, 6))) for _ in range(150)
    } - set(terms)
    forms |= {"x" * length for length in range(2, 14)} | {"q" * 5000, "y" * 299}
    candidates_df = create_small_df(
        any_spark, [(form,) for form in forms], "form STRING"
    )
    actual_df = nearest_terms(candidates_df, create_term_table(any_spark, terms))
    assert_same_rows(
        actual_df,
        [
            (form, *nearest)
            for form, nearest in reference_term_variants(forms, terms).items()
        ],
    )


def test_nearest_terms_returns_no_rows_for_empty_term_table(spark):
    assert (
        nearest_terms(
            create_small_df(spark, [("a",)], "form STRING"),
            create_term_table(spark, []),
        ).count()
        == 0
    )


def test_spaced_out_terms_match_at_any_offset_and_count_once_per_message(spark):
    matching = [
        "z a b",
        "ừ z a b",
        "z a b à",
        "z a b z a b",
        "Z  a\tb! vux",
        "v u x z a b",
    ]
    non_matching = ["z ab", "z a lam b", "zab", "b a z", "o", None]
    messages_df = make_messages_df(spark, matching + non_matching)
    lexicon = Lexicon.of(spark, ["zab", "vux", "o", "zabzabzab"])
    assert_same_rows(
        spaced_out_terms(messages_df, lexicon), [("zab", 6, 5), ("vux", 1, 1)]
    )
    assert spaced_out_terms(messages_df, Lexicon.of(spark, [])).collect() == []
