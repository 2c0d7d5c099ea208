"""Reference implementations of the corpus operators, using brute force or the upstream tokenizer libraries."""

import base64
import hashlib
import math
import re
import string
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendmood.llm.byte_bpe import SPLIT_PATTERN
from trendmood.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, WORD_VOCABULARY
from trendmood.llm.words import resolve_tokenizer_path

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def byte_encoding(name: str = BYTE_VOCABULARY) -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def piece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_VOCABULARY))
    )


def encode_with_reference_tokenizer(
    texts: list[str | None], name: str = WORD_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


_PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(part) <= 255 for part in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def mentions(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def sanitize_texts(
    texts: list[str | None], pii_spans: list[list[tuple[str, int, int]]] | None = None
) -> list[str | None]:
    """Redact ``pii_spans`` (detected if omitted) and mask any term that discloses an entity in the same text."""
    pii_spans = pii_spans or list(map(mentions, texts))
    term_pattern = regex.compile(r"[\p{L}\p{M}\p{N}]+")
    postings = defaultdict(set)
    entities_by_doc = []
    masked_texts = []
    for doc_index, (text, spans) in enumerate(zip(texts, pii_spans, strict=True)):
        masked = list(text or "")
        for _, start, end in spans:
            masked[start:end] = " " * (end - start)
        masked_texts.append("".join(masked))
        entities_by_doc.append(
            {
                (kind, re.sub("[ ()-]", "", text[start:end].lower()))
                for kind, start, end in spans
            }
        )
        terms = {term.lower() for term in term_pattern.findall(masked_texts[-1])}
        for key in entities_by_doc[-1] | terms | {term[:3] + "*" for term in terms}:
            postings[key].add(doc_index)

    def discloses(term: str, entity: tuple) -> bool:
        entity_info, disclosed_info = (
            math.log(len(texts) / len(postings[key])) for key in (entity, term)
        )
        if len({texts[doc_index] for doc_index in postings[entity]}) >= 3:
            disclosed_info = (
                math.log(len(postings[term] & postings[entity]) / len(postings[term]))
                + entity_info
            )
        return entity_info > 0 and disclosed_info > 0.85 * entity_info + 1e-12

    results = []
    for text, spans, masked, entities in zip(
        texts, pii_spans, masked_texts, entities_by_doc
    ):
        replacements = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
        for match in term_pattern.finditer(text or ""):
            word, stem = match[0], match[0][:3] + "*"
            if masked[match.start() : match.end()] == word and any(
                discloses(word.lower(), e) for e in entities
            ):
                is_safe = len(word) > 3 and not any(
                    discloses(stem.lower(), e) for e in entities
                )
                replacements.append((*match.span(), stem if is_safe else "[REMOVED]"))
        segments, cursor = [], 0
        for start, end, replacement in sorted(replacements):
            segments += text[cursor:start], replacement
            cursor = max(cursor, end)
        results.append(text and "".join(segments) + text[cursor:])
    return results


def find_connected_components(ids, edges) -> dict:
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in ids}


def find_near_duplicates(docs: list[tuple], threshold_percent: int = 75) -> list[tuple]:
    shingle_sets, postings = [], defaultdict(list)
    for doc_index, (_, text) in enumerate(docs):
        tokens = words((text or "").translate(_ASCII_LOWERCASE_MAP))
        shingle_sets.append(
            {
                " ".join(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
        for shingle in shingle_sets[-1]:
            postings[shingle].append(doc_index)
    intersection_sizes = Counter()
    for doc_indices, n_shingles in Counter(map(tuple, postings.values())).items():
        intersection_sizes.update(
            dict.fromkeys(combinations(doc_indices, 2), n_shingles)
        )
    edges = [
        (docs[left][0], docs[right][0])
        for (left, right), n in intersection_sizes.items()
        if 100 * n
        >= threshold_percent * (len(shingle_sets[left]) + len(shingle_sets[right]) - n)
    ]
    roots = find_connected_components([doc_id for doc_id, _ in docs], edges)
    return [
        (doc_id, len(s), roots[doc_id], roots[doc_id] == doc_id)
        for (doc_id, _), s in zip(docs, shingle_sets)
    ]


def _is_finite(vector) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def find_embedding_duplicates(
    rows: list[tuple], threshold: float = 0.98
) -> list[tuple]:
    by_label, edges = defaultdict(list), []
    for vec_id, vector, label in rows:
        if label is not None and _is_finite(vector) and any(vector):
            by_label[label].append((vec_id, vector))
    for members in by_label.values():
        dim = max(len(vector) for _, vector in members)
        matrix = np.array(
            [np.pad(vector, (0, dim - len(vector))) for _, vector in members],
            np.float32,
        ).astype(float)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        pairs = np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1)).tolist()
        edges += [(members[left][0], members[right][0]) for left, right in pairs]
    roots = find_connected_components([row[0] for row in rows], edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def find_nearest_neighbours(rows: list[tuple], stride: int, k: int) -> list[tuple]:
    vectors = {
        row[0]: [math.floor(1024 * float(np.float32(x))) for x in row[1]]
        for row in rows
        if _is_finite(row[1])
    }
    neighbours, limit = [], 2**63 - 1
    for query_id in (vec_id for vec_id in vectors if vec_id % stride == 0):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-max(-limit, min(limit, s)), vec_id)
            for vec_id, s in scores.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -negated)
            for rank, (negated, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return neighbours


def compute_source_targets(
    sizes: dict, weights: dict, total_share: float, max_repeats: float
) -> dict:
    targets, remaining = {}, total_share * sum(sizes.values())
    while pending_sources := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        scale = remaining / sum(weights[source] for source in pending_sources)
        capped = [
            source
            for source in pending_sources
            if weights[source] * scale > max_repeats * sizes[source]
        ]
        targets |= {
            src: min(weights[src] * scale, max_repeats * sizes[src])
            for src in capped or pending_sources
        }
        remaining -= sum(targets[source] for source in capped)
    return {source: float(targets.get(source, 0)) for source in sizes}


def assign_cyclic_weights(sources) -> dict:
    ordered = sorted(sources, key=lambda source: (source is None, source))
    return {source: (3, 1, 2)[i % 3] for i, source in enumerate(ordered)}
