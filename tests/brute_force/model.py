import itertools
import math
from collections import Counter
from functools import cache

import numpy as np
import regex

from tests.brute_force.tables import mean, safe_divide
from tests.brute_force.text import clean, labeled, terms


class NaiveBayes:
    """Multinomial Naive Bayes over ``(label, term counts, weight)`` documents."""

    def __init__(self, documents, alpha=1.0):
        self.alpha = alpha
        self.docs = Counter()
        self.size = Counter()
        self.n = Counter()
        for label, counts, weight in documents:
            self.docs[label] += weight
            for term, tf in counts.items():
                self.n[term, label] += tf * weight
                self.size[label] += tf * weight
        self.labels, self.vocabulary = sorted(self.docs), {term for term, _ in self.n}
        self.positive = self.labels[1] if len(self.labels) > 1 else None

    def prior(self, label):
        return self.docs[label] / self.docs.total()

    def likelihood(self, term, label):
        return (self.n[term, label] + self.alpha) / (
            self.size[label] + self.alpha * len(self.vocabulary)
        )

    def weight(self, term):
        return math.log(
            self.likelihood(term, self.positive) / self.likelihood(term, self.labels[0])
        )

    def known(self, counts):
        return {term: tf for term, tf in counts.items() if term in self.vocabulary}

    def probabilities(self, counts):
        in_vocab_counts = self.known(counts).items()
        log_probs = {
            label: math.log(self.prior(label))
            + math.fsum(
                tf * math.log(self.likelihood(term, label))
                for term, tf in in_vocab_counts
            )
            for label in self.labels
        }
        weights = {
            label: math.exp(log_prob - max(log_probs.values()))
            for label, log_prob in log_probs.items()
        }
        return {
            label: weight / sum(weights.values()) for label, weight in weights.items()
        }

    def score(self, counts):
        return self.probabilities(counts).get(self.positive)

    def predict(self, counts):
        probs = self.probabilities(counts)
        return min(
            (
                label
                for label in probs
                if probs[label] >= max(probs.values()) * (1 - 1e-9)
            ),
            default=None,
        )


def documents(t, table, *flags):
    return [(label, terms(t, text, *flags), 1) for _, label, text in labeled(t, table)]


@cache
def trained(t):
    return NaiveBayes(documents(t, "train_lines"))


@cache
def score(t, text):
    return None if text is None else trained(t).score(terms(t, text))


def train_sentiment_model(t):
    model = trained(t)
    return [
        (
            term,
            label,
            model.n[term, label],
            model.likelihood(term, label),
            model.prior(label),
        )
        for term, label in itertools.product(model.vocabulary, model.labels)
    ]


def stream_model_update(t):
    return [row for row in train_sentiment_model(t) if row[2] > 0]


@cache
def predict_test_labels(t):
    lines = labeled(t, "test_lines")
    return [
        (line_id, label, trained(t).predict(terms(t, text)), score(t, text))
        for line_id, label, text in lines
    ]


def _get_label_pairs_and_classes(t):
    pairs = [row[1:3] for row in predict_test_labels(t)]
    return pairs, {label for pair in pairs for label in pair if label is not None}


def evaluate_sentiment_model(t):
    pairs, classes = _get_label_pairs_and_classes(t)
    rows = []
    for label in classes:
        support = sum(actual == label for actual, _ in pairs)
        precision = safe_divide(
            pairs.count((label, label)),
            sum(predicted == label for _, predicted in pairs),
        )
        recall = safe_divide(pairs.count((label, label)), support)
        rows.append(
            (
                str(label),
                precision,
                recall,
                safe_divide(2 * precision * recall, precision + recall),
                support,
            )
        )
    if rows:
        macro_avg = [mean(row[field] for row in rows) for field in (1, 2, 3)]
        weighted_avg = [
            sum(row[field] * row[4] for row in rows) / len(pairs) for field in (1, 2, 3)
        ]
        rows += [
            ("macro avg", *macro_avg, len(pairs)),
            ("weighted avg", *weighted_avg, len(pairs)),
        ]
    return [
        (*row, mean(actual == predicted for actual, predicted in pairs)) for row in rows
    ]


def confusion_matrix(t):
    pairs, classes = _get_label_pairs_and_classes(t)
    for cell in itertools.product(classes, classes):
        yield *cell, pairs.count(cell), safe_divide(
            pairs.count(cell), sum(actual == cell[0] for actual, _ in pairs)
        )


def _get_targets_and_scores(t):
    return [
        (label == trained(t).positive, prob)
        for _, label, _, prob in predict_test_labels(t)
    ]


def threshold_curve(t):
    for threshold_pct in range(101):
        counts = Counter(
            (target, prob is not None and round(prob, 9) >= threshold_pct / 100)
            for target, prob in _get_targets_and_scores(t)
        )
        tp = counts[True, True]
        fp = counts[False, True]
        fn = counts[True, False]
        tn = counts[False, False]
        yield threshold_pct, tp, fp, fn, tn, safe_divide(tp, tp + fp), safe_divide(
            tp, tp + fn
        )


def held_out_auc(t):
    samples = [
        (target, prob and round(prob, 9)) for target, prob in _get_targets_and_scores(t)
    ]
    positives, negatives = (
        [prob for target, prob in samples if target == is_positive]
        for is_positive in (True, False)
    )
    auc = mean((p > n) + (p == n) / 2 for p in positives for n in negatives)
    brier = mean((prob - target) ** 2 for target, prob in samples if prob is not None)
    return [(len(positives), len(negatives), auc, brier)]


def score_calibration(t):
    samples = [sample for sample in _get_targets_and_scores(t) if sample[1] is not None]
    for bin_index in range(10):
        bin_samples = [
            sample
            for sample in samples
            if min(int(10 * round(sample[1], 9)), 9) == bin_index
        ]
        yield bin_index, len(bin_samples), mean(prob for _, prob in bin_samples), mean(
            target for target, _ in bin_samples
        )


def most_telling_terms(t):
    model = trained(t)
    for polarity, sign in (
        (("positive", -1), ("negative", 1)) if model.positive is not None else ()
    ):
        ranked_terms = sorted(
            model.vocabulary,
            key=lambda term: (sign * round(model.weight(term), 9), term),
        )
        for rank, term in enumerate(ranked_terms[:50], start=1):
            yield polarity, rank, term, model.weight(term)


def cross_validate_smoothing(t):
    samples = [
        (line_id % 5, label, terms(t, text))
        for line_id, label, text in labeled(t, "train_lines")
    ]
    correct_by_alpha = dict.fromkeys((0.1, 0.5, 1.0, 2.0, 5.0), 0)
    for alpha, held_out in itertools.product(correct_by_alpha, range(5)):
        model = NaiveBayes(
            [(label, counts, 1) for fold, label, counts in samples if fold != held_out],
            alpha,
        )
        correct_by_alpha[alpha] += sum(
            model.predict(counts) == label
            for fold, label, counts in samples
            if fold == held_out
        )
    best_alpha = max(correct_by_alpha, key=correct_by_alpha.get)
    return [
        (alpha, len(samples), n, safe_divide(n, len(samples)), alpha == best_alpha)
        for alpha, n in correct_by_alpha.items()
    ]


def compare_preprocessing(t):
    for flags in itertools.product((False, True), repeat=3):
        model, test_docs = NaiveBayes(documents(t, "train_lines", *flags)), documents(
            t, "test_lines", *flags
        )
        n_correct = sum(
            model.predict(counts) == label for label, counts, _ in test_docs
        )
        yield *flags, len(model.vocabulary), n_correct, safe_divide(
            n_correct, len(test_docs)
        )


def count_char_bigrams(text):
    runs = regex.findall(r"\p{L}+", clean(text).lower())
    return Counter(
        run[start : start + 2] for run in runs for start in range(max(len(run) - 1, 1))
    )


def custom_tokenizer_model(t):
    model = NaiveBayes(
        [
            (label, count_char_bigrams(text), 1)
            for _, label, text in labeled(t, "train_lines")
        ]
    )
    for line_id, label, text in labeled(t, "test_lines"):
        yield line_id, label, model.predict(count_char_bigrams(text)), model.score(
            count_char_bigrams(text)
        )


def compute_logistic_scores(t, l2_penalty=0.005):
    """Fit logistic regression to convergence with accelerated gradient descent and return test scores by line id."""
    term_index = {
        term: index for index, term in enumerate(trained(t).vocabulary, start=1)
    }

    def build_sparse_matrix(table):
        """Return the feature matrix in COO format (rows, columns, values). Column 0 is the intercept."""
        counts = [
            {0: 1}
            | {term_index[term]: tf for term, tf in trained(t).known(doc[1]).items()}
            for doc in documents(t, table)
        ]
        return np.array(
            [
                (row, *entry)
                for row, entries in enumerate(counts)
                for entry in entries.items()
            ]
        ).T

    def predict_proba(matrix, weights):
        rows, columns, values = matrix
        return 0.5 + 0.5 * np.tanh(np.bincount(rows, values * weights[columns]) / 2)

    rows, columns, values = train_matrix = build_sparse_matrix("train_lines")
    targets = np.array(
        [label == trained(t).positive for label, _, _ in documents(t, "train_lines")]
    )
    weight_decay = 2 * l2_penalty * (np.arange(len(term_index) + 1) > 0)
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows])
        / (4 * len(targets))
        + weight_decay
    )
    weights = prev_weights = np.zeros(len(weight_decay))
    while True:
        lookahead = weights + 0.95 * (weights - prev_weights)
        errors = predict_proba(train_matrix, lookahead) - targets
        gradient = (
            np.bincount(columns, values * errors[rows]) / len(targets)
            + weight_decay * lookahead
        )
        if np.abs(gradient).max() < 1e-8:
            return dict(
                zip(
                    (line[0] for line in labeled(t, "test_lines")),
                    predict_proba(build_sparse_matrix("test_lines"), lookahead),
                )
            )
        weights, prev_weights = lookahead - gradient / curvature, weights
