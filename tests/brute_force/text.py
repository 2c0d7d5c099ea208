import math
from collections import Counter
from functools import cache

import regex

from tests.brute_force.tables import group_by, to_utc_datetime


def clean(text):
    for pattern in (r"\{%[^\n]+?%\}", r"@[^\n]+?(?: |(?=\n?\Z))", r"【[^\n]+?】"):
        text = regex.sub(pattern, " ", text)
    return text.replace("\u200b", " ")


def segment_run(run, freqs, total_freq, max_word_len):
    """Return the most probable word segmentation, using dynamic programming over suffixes, shortest first."""
    best = {len(run): (0.0, None)}
    for start in reversed(range(len(run))):
        candidates = []
        for end in range(start + 1, min(start + max_word_len, len(run)) + 1):
            if freq := freqs.get(run[start:end], end == start + 1):
                candidates.append((math.log(freq / total_freq) + best[end][0], end))
        max_log_prob = max(candidates)[0]
        best[start] = max_log_prob, max(
            end for log_prob, end in candidates if log_prob >= max_log_prob - 1e-9
        )
    tokens, start = [], 0
    while start < len(run):
        tokens.append(run[start : best[start][1]])
        start = best[start][1]
    return tokens


def build_tokenizer(freqs):
    total_freq = sum(freqs.values()) or 1
    max_word_len = max(map(len, freqs), default=1)

    @cache
    def tokenize(text):
        tokens = []
        for index, part in enumerate(regex.split("([\u4e00-\u9fff]+)", text)):
            if index % 2:
                tokens += segment_run(part, freqs, total_freq, max_word_len)
            else:
                tokens += [
                    token
                    for token in regex.findall(r"(?s)[\p{L}\p{N}_]+|.", part)
                    if not token.isspace()
                ]
        return tokens

    return tokenize


def lexicon_freqs(t):
    valid_rows = [row for row in t["lexicon"] if (row.freq or 0) > 0]
    return {
        word: sum(freqs)
        for word, freqs in group_by(
            valid_rows, lambda r: r.word, lambda r: r.freq
        ).items()
    }


@cache
def tokenizer(t):
    return build_tokenizer(lexicon_freqs(t))


def words(t, text, cleaning=True, negation=True):
    token_iter = iter(
        [
            token
            for token in tokenizer(t)(clean(text) if cleaning else text)
            if token.isalpha()
        ]
    )
    return [
        token + next(token_iter, "") if negation and token == "不" else token
        for token in token_iter
    ]


@cache
def stop_list(t):
    return Counter(
        row.raw_line.strip() for row in t["stopword_lines"] if row.raw_line.strip()
    )


@cache
def terms(t, text, cleaning=True, negation=True, stopwords=True) -> Counter:
    tokens = regex.findall(
        r"[\p{L}\p{N}_]+", " ".join(words(t, text or "", cleaning, negation)).lower()
    )
    excluded_terms = stop_list(t) if stopwords else ()
    return Counter(term for term in tokens if term not in excluded_terms)


def sentences(text):
    return [
        sentence.strip()
        for sentence in regex.split("。|！|？", text or "")
        if sentence.strip()
    ]


def parse_line(line):
    match = regex.fullmatch(
        r"(?s)([^,]*),\p{White_Space}*([+-]?[0-9]+)\p{White_Space}*,(.*)", line
    )
    return (
        (match[1], int(match[2]), match[3])
        if match and -(2**31) <= int(match[2]) < 2**31
        else None
    )


@cache
def labeled(t, table):
    """Return ``(line_id, label, text)`` for each valid line in ``table``."""
    return [
        (row.line_id, *fields[1:])
        for row in t[table]
        if (fields := parse_line(row.raw_line))
    ]


def posts_with_text(t):
    return [post for post in t["posts"] if post.text is not None]


def read_labeled_corpus(t):
    lines = [
        (split, row.line_id, parse_line(row.raw_line))
        for split in ("train", "test")
        for row in t[f"{split}_lines"]
    ]
    return [
        (split, line_id, bool(fields), *(fields or [None] * 3))
        for split, line_id, fields in lines
    ]


def read_stopwords(t):
    return list(stop_list(t).items())


def clean_text(t):
    return [(post.post_id, post.text and clean(post.text)) for post in t["posts"]]


def split_sentences(t):
    return [
        (post.post_id, *indexed_sentence)
        for post in t["posts"]
        for indexed_sentence in enumerate(sentences(post.text))
    ]


def segment_text(t):
    return [
        (post_id, None if text is None else tokenizer(t)(text))
        for post_id, text in clean_text(t)
    ]


def preprocess_text(t):
    tokens_by_post = {post.post_id: words(t, post.text) for post in posts_with_text(t)}
    null_text_rows = [
        (post.post_id, None, None) for post in t["posts"] if post.text is None
    ]
    return [
        (post_id, " ".join(tokens), len(tokens))
        for post_id, tokens in tokens_by_post.items()
    ] + null_text_rows


def term_counts(t):
    return [
        (post.post_id, *entry)
        for post in t["posts"]
        for entry in terms(t, post.text).items()
    ]


def build_vocabulary(t):
    entries = [
        entry
        for _, _, text in labeled(t, "train_lines")
        for entry in terms(t, text).items()
    ]
    tfs = group_by(entries, lambda entry: entry[0], lambda entry: entry[1])
    return [
        (term, index, sum(tfs[term]), len(tfs[term]))
        for index, term in enumerate(sorted(tfs))
    ]


def match_vocabulary(t):
    term_index = {term: index for term, index, _, _ in build_vocabulary(t)}
    for post in t["posts"]:
        counts = terms(t, post.text)
        in_vocab_terms = sorted(term for term in counts if term in term_index)
        tfs = [counts[term] for term in in_vocab_terms]
        yield post.post_id, [
            term_index[term] for term in in_vocab_terms
        ], tfs, counts.total() - sum(tfs)


def vocabulary_drift(t):
    vocabulary = {row[0] for row in build_vocabulary(t)}
    for day, post_terms in group_by(
        posts_with_text(t),
        lambda p: to_utc_datetime(p.seen_at).date(),
        lambda p: terms(t, p.text),
    ).items():
        oov_counts = Counter(
            term
            for counts in post_terms
            for term in counts.elements()
            if term not in vocabulary
        )
        top_oov_term = min(
            oov_counts, key=lambda term: (-oov_counts[term], term), default=None
        )
        n_terms = sum(counts.total() for counts in post_terms)
        n_unmatched_posts = sum(map(vocabulary.isdisjoint, post_terms))
        yield day, len(post_terms), n_terms, oov_counts.total(), len(
            oov_counts
        ), n_unmatched_posts, top_oov_term


def refit_lexicon(t):
    old_freqs = new_freqs = lexicon_freqs(t)
    for _ in range(3):
        tokenize = build_tokenizer(new_freqs)
        token_counts = Counter(
            token for post in posts_with_text(t) for token in tokenize(clean(post.text))
        )
        new_freqs = {word: 1 + token_counts[word] for word in old_freqs}
    return [(word, old_freqs[word], new_freqs[word]) for word in old_freqs]
