import itertools
import math
import re
from collections import Counter
from functools import cache
from types import SimpleNamespace

import numpy as np

from tests.brute_force.model import (
    NaiveBayes,
    documents,
    count_char_bigrams,
    predict_test_labels,
    score,
    trained,
)
from tests.brute_force.tables import MICROS_PER_SECOND, group_by, mean
from tests.brute_force.text import (
    clean,
    labeled,
    lexicon_freqs,
    posts_with_text,
    sentences,
    stop_list,
    terms,
    tokenizer,
)


def group_posts_by_title(t):
    return group_by(
        [post for post in posts_with_text(t) if post.title is not None],
        lambda post: post.title,
    )


def score_posts(t):
    return [(post.post_id, post.title, score(t, post.text)) for post in t["posts"]]


def class_probabilities(t):
    for post in posts_with_text(t):
        predicted = trained(t).predict(terms(t, post.text))
        for label, probability in trained(t).probabilities(terms(t, post.text)).items():
            yield post.post_id, label, probability, label == predicted


def sentence_mean_sentiment(t):
    for post in t["posts"]:
        scores = [score(t, sentence) for sentence in sentences(post.text)]
        yield post.post_id, len(scores), (
            mean(scores) if scores or post.text is None else 0.5
        )


def _rank_term_contributions(t, counts):
    """Return ``(term, occurrences, contribution)`` tuples in descending order of absolute contribution."""
    model = trained(t)
    in_vocab_counts = model.known(counts) if model.positive is not None else {}
    rows = [(term, tf, tf * model.weight(term)) for term, tf in in_vocab_counts.items()]
    return sorted(rows, key=lambda row: (-round(abs(row[2]), 9), row[0]))


def explain_post_scores(t):
    for post in posts_with_text(t):
        for rank, row in enumerate(
            _rank_term_contributions(t, terms(t, post.text))[:3], start=1
        ):
            yield post.post_id, rank, *row


def topic_driver_terms(t):
    for title, posts in group_posts_by_title(t).items():
        rows = _rank_term_contributions(
            t,
            Counter(term for post in posts for term in terms(t, post.text).elements()),
        )
        for polarity, sign in (("positive", 1), ("negative", -1)):
            for rank, row in enumerate(
                [row for row in rows if sign * row[2] > 0][:5], start=1
            ):
                yield title, polarity, rank, *row


def repeat_sighting_effect(t):
    for title, posts in group_posts_by_title(t).items():
        texts = [post.text for post in posts]
        means = [
            mean(score(t, text) for text in corpus) for corpus in (texts, set(texts))
        ]
        yield title, len(texts), len(set(texts)), *means


def topic_extreme_posts(t):
    for title, posts in group_posts_by_title(t).items():
        post_ids_by_text = group_by(
            posts, lambda post: post.text, lambda post: post.post_id
        )
        scored_posts = [
            (min(ids), score(t, text)) for text, ids in post_ids_by_text.items()
        ]
        for polarity, sign in (("positive", -1), ("negative", 1)):
            ranked_posts = sorted(
                scored_posts, key=lambda row: (sign * round(row[1] or 0, 9), row[0])
            )
            for rank, row in enumerate(ranked_posts[:3], start=1):
                yield title, polarity, rank, *row


def rescore_after_retraining(t):
    model = NaiveBayes(documents(t, "train_lines") + documents(t, "test_lines"))
    for post in posts_with_text(t):
        old_score = score(t, post.text)
        new_score = model.score(terms(t, post.text))
        yield post.post_id, old_score, new_score, (round(old_score or 0, 9) >= 0.5) != (
            round(new_score or 0, 9) >= 0.5
        )


def self_trained_scores(t):
    model = trained(t)
    unlabeled_docs = [model.known(terms(t, post.text)) for post in posts_with_text(t)]
    for _ in range(5):
        soft_labeled_docs = [
            (label, counts, 0.1 * p)
            for counts in unlabeled_docs
            for label, p in model.probabilities(counts).items()
        ]
        model = NaiveBayes(documents(t, "train_lines") + soft_labeled_docs)
    return [
        (post.post_id, score(t, post.text), model.score(terms(t, post.text)))
        for post in posts_with_text(t)
    ]


def _extract_hashtags(post):
    return sorted(set(re.findall("#([^#\n]+)#", post.text)))


def _group_posts_by_hashtag(t):
    tag_post_pairs = [
        (tag, post) for post in posts_with_text(t) for tag in _extract_hashtags(post)
    ]
    return group_by(tag_post_pairs, lambda pair: pair[0], lambda pair: pair[1])


def hashtag_sentiment(t):
    for tag, posts in _group_posts_by_hashtag(t).items():
        yield tag, len(posts), len({post.title for post in posts} - {None}), mean(
            score(t, p.text) for p in posts
        )


def related_hashtags(t):
    posts_by_tag = _group_posts_by_hashtag(t)
    cooccurrences = Counter(
        pair
        for post in posts_with_text(t)
        for pair in itertools.combinations(_extract_hashtags(post), 2)
    )
    return [
        (a, b, n, n / len({*posts_by_tag[a], *posts_by_tag[b]}))
        for (a, b), n in cooccurrences.items()
        if n >= 2
    ]


def hashtag_stories(t):
    posts_by_tag = _group_posts_by_hashtag(t)
    components = {tag: frozenset([tag]) for tag in posts_by_tag}
    for a, b, _, _ in related_hashtags(t):
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    n_posts = {
        tags: len({post for tag in tags for post in posts_by_tag[tag]})
        for tags in set(components.values())
    }
    return [
        (tag, min(tags), len(tags), n_posts[tags]) for tag, tags in components.items()
    ]


def stream_score_posts(t):
    for title, posts in group_posts_by_title(t).items():
        for start, group in group_by(
            posts, lambda post: post.seen_at - post.seen_at % (600 * MICROS_PER_SECOND)
        ).items():
            yield start, title, len(group), mean(score(t, post.text) for post in group)


def pretrained_sentence_sentiment(t):
    entries = [
        (row.word, row.n_negative, row.n_positive) for row in t["pretrained_words"]
    ]
    model = NaiveBayes(
        [
            (label, {word: max(counts[label] or 0, 0)}, 1)
            for word, *counts in entries
            for label in (0, 1)
        ]
    )
    for post in t["posts"]:
        scores = [
            model.score(Counter(tokenizer(t)(sentence)))
            for sentence in sentences(post.text)
        ]
        yield post.post_id, len(scores), (
            mean(scores) if scores or post.text is None else 0.5
        )


def calibrate_topic_sentiment(t):
    samples = [
        (round(prob, 9), label == trained(t).positive)
        for _, label, _, prob in predict_test_labels(t)
    ]
    thresholds = sorted({prob for prob, _ in samples})

    @cache
    def compute_positive_rate(low, high):
        return mean(target for prob, target in samples if low <= prob <= high)

    pools = []
    for threshold in thresholds:
        pools.append((threshold, threshold))
        while len(pools) > 1 and compute_positive_rate(
            *pools[-2]
        ) > compute_positive_rate(*pools[-1]):
            pools[-2:] = [(pools[-2][0], threshold)]
    isotonic_curve = [
        compute_positive_rate(low, high)
        for low, high in pools
        for threshold in thresholds
        if low <= threshold <= high
    ]
    for title, group in group_posts_by_title(t).items():
        raw_scores = [score(t, post.text) for post in group]
        yield title, len(raw_scores), mean(raw_scores), mean(
            float(np.interp(round(prob, 9), thresholds, isotonic_curve))
            for prob in raw_scores
        )


def retrain_with_new_words(t):
    def is_candidate_char(token):
        return (
            len(token) == 1
            and "\u4e00" <= token <= "\u9fff"
            and token != "不"
            and token not in stop_list(t)
        )

    texts = {post.text for post in posts_with_text(t)} | {
        line[2] for line in labeled(t, "train_lines")
    }
    token_groups = (
        itertools.groupby(tokenizer(t)(part), is_candidate_char)
        for text in texts
        for part in clean(text).split()
    )
    candidate_counts = Counter(
        "".join(run)
        for groups in token_groups
        for is_candidate, run in groups
        if is_candidate
    )
    char_counts = Counter("".join(candidate_counts.elements()))
    lexicon = lexicon_freqs(t)
    n_chars = char_counts.total()
    new_words = {
        word: n
        for word, n in candidate_counts.items()
        if len(word) > 1
        and word not in lexicon
        and n
        >= max(5, 10 * n_chars * math.prod(char_counts[c] / n_chars for c in word))
    }

    class ExtendedLexiconTables(type(t)):
        def __getitem__(self, name):
            return t[name] + [
                SimpleNamespace(word=word, freq=n)
                for word, n in new_words.items()
                if name == "lexicon"
            ]

    extended_tables = ExtendedLexiconTables(t.folder)
    for post in t["posts"]:
        matched_words = (
            None
            if post.text is None
            else [
                token
                for token in tokenizer(extended_tables)(clean(post.text))
                if token in new_words
            ]
        )
        yield post.post_id, matched_words, score(extended_tables, post.text)


def stream_shadow_scoring(t):
    shadow_model = NaiveBayes(
        [
            (label, count_char_bigrams(text), 1)
            for _, label, text in labeled(t, "train_lines")
        ]
    )
    for post in posts_with_text(t):
        models_and_counts = (trained(t), terms(t, post.text)), (
            shadow_model,
            count_char_bigrams(post.text),
        )
        for label in shadow_model.labels:
            probabilities = [
                model.probabilities(counts)[label]
                for model, counts in models_and_counts
            ]
            yield post.post_id, label, *probabilities, *(
                model.predict(counts) for model, counts in models_and_counts
            )
