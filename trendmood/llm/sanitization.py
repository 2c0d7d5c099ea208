"""Redact personal data (PII) and the co-occurring terms that could disclose it, using built-in Spark functions.

Based on Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization", 2016.
An entity c, such as an email address, has information content IC(c) = -log P(c). A term t discloses the fraction

    disclosure(t, c) = PMI(c; t) / IC(c) = log(P(c | t) / P(c)) / -log P(c)

of it: 0 for an unrelated term and 1 for a term that occurs only with c. Probabilities are relative document
frequencies over the whole corpus. A term and an entity co-occur if they appear in the same document, at any distance.
Their co-occurrence count cannot exceed either document frequency, and a pair is pruned before counting only if it
would be safe even at that upper bound.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmood import settings
from trendmood.llm.frames import PassthroughColumns, let
from trendmood.llm.personal_data import (
    DETECTORS,
    TERM_CHARACTER,
    Detector,
    find_mentions,
)
from trendmood.llm.spans import (
    find_spans,
    text_between_spans,
    non_overlapping_spans,
    empty_spans,
    replace_spans,
)
from trendmood.operators.columns import with_column_once
from trendmood.operators.skew import broadcast_if_small, salted_join
from trendmood.workspace import materialize

GENERALISED, REMOVED = "generalised", "removed"
_TERM_PATTERN = f"{TERM_CHARACTER}+"
# Approximate entities per tile in the entity-term join. Tiling spreads an entity-heavy document, such as a
# contact directory, across tasks.
_TILE_ENTITIES = 64


@dataclass(frozen=True)
class DisclosurePolicy:
    """Rules for deciding whether a term discloses an entity.

    A term may disclose at most the fraction ``max_disclosure`` of an entity's information content. An entity in fewer
    than ``min_contexts`` distinct texts is too rare for reliable co-occurrence statistics. In that case a term is
    assumed to disclose its full information content, and is risky if IC(t) > max_disclosure * IC(c). Both tests can
    produce false positives on rare words. A term is generalised to its first ``stem_length`` characters plus ``*``,
    much like truncating a postcode to its district.
    """

    max_disclosure: float = 0.85
    min_contexts: int = 3
    stem_length: int = 3

    def generalise(self, term: Column) -> Column:
        return F.concat(F.substring(term, 1, self.stem_length), F.lit("*"))

    def forms(self, terms: Column) -> Column:
        """Return the distinct terms and their generalisations."""
        return let(
            terms,
            lambda term_array: F.array_union(
                term_array, F.transform(term_array, self.generalise)
            ),
        )

    def discloses(
        self, n_both: Column, n_form: Column, n_entity: Column, n_docs: int
    ) -> Column:
        """Check whether a form exceeds an entity's disclosure threshold, given joint and individual document counts."""
        entity_ic = F.log(n_docs / n_entity)
        return (
            F.log(n_both / n_form) + entity_ic > self.max_disclosure * entity_ic + 1e-12
        )

    def could_disclose(self, n_form: Column, n_entity: Column, n_docs: int) -> Column:
        """Check whether a form would exceed the threshold at the maximum co-occurrence count (the IC(t) test)."""
        return self.discloses(F.least(n_form, n_entity), n_form, n_entity, n_docs)


def sanitize(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> DataFrame:
    """Add ``sanitized_text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` (offsets in code points).

    Each detected mention produces a span and is replaced by its kind in brackets. In a document that mentions an
    entity, each occurrence of a term that exceeds its disclosure threshold also produces a span. The term is
    ``generalised`` if its generalisation is safe under the same test, and ``removed`` otherwise. Spans are ordered by
    kind (detector kinds first), then by start. Spans may overlap, and all text covered by any span is replaced.

    Returns one row per input row, and duplicate rows are counted separately. Documents without mentions are never
    modified or shuffled; a null text has no spans and stays null. There is no limit on text length. Disclosure equal
    to the threshold is allowed, and an entity mentioned in every document has no information to disclose.
    """
    passthrough = PassthroughColumns(docs, ["spans", "sanitized_text"], used=["text"])
    scanned = with_column_once(
        docs.select(passthrough.hidden),
        "mentions",
        find_mentions(F.col("text"), detectors),
    )
    clean_docs = scanned.filter("size(mentions) = 0")
    pii_docs = materialize(
        scanned.filter("size(mentions) > 0").withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )

    risky_forms = broadcast_if_small(
        _find_risky_forms(pii_docs, clean_docs, docs.count(), policy)
    )
    term_spans = F.when(F.isnull("risky"), empty_spans()).otherwise(
        _find_risky_term_spans(policy)
    )
    redacted = with_column_once(
        pii_docs.join(risky_forms, "row_id", "left"),
        "spans",
        F.concat("mentions", term_spans),
    )
    redacted = redacted.withColumn(
        "sanitized_text", replace_spans(F.col("text"), F.col("spans"))
    )
    unchanged = clean_docs.withColumns(
        {"spans": empty_spans(), "sanitized_text": F.col("text")}
    )
    spans = F.expr(
        "transform(spans, span -> struct(span.kind AS kind, span.start AS start, span.end AS end)) AS spans"
    )
    return (
        redacted.select(unchanged.columns)
        .union(unchanged)
        .select(*passthrough.restored, spans, "sanitized_text")
    )


def _extract_terms(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), lambda term: F.lower(term)
    )


def _entity_key(mention: Column) -> Column:
    return F.concat_ws(
        ":", mention["kind"], F.regexp_replace(F.lower(mention["value"]), "[ ()-]", "")
    )


def _find_risky_forms(
    pii_docs: DataFrame, clean_docs: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``risky`` per ``row_id``: the forms that disclose one of its entities, sorted and space-separated."""
    with_sorted_mentions = pii_docs.select(
        "row_id", "text", F.sort_array("mentions").alias("mentions")
    )
    with_gaps = with_column_once(
        with_sorted_mentions,
        "gaps",
        text_between_spans(F.col("text"), F.col("mentions")),
    )
    entities = F.array_distinct(F.transform("mentions", _entity_key)).alias("entities")
    forms = policy.forms(_extract_terms(F.array_join("gaps", " "))).alias("forms")
    parsed_docs = materialize(
        with_gaps.select("row_id", F.xxhash64("text").alias("text_id"), entities, forms)
    )

    mentions = _count_entity_mentions(parsed_docs, n_docs, policy)
    candidates = _candidates(
        parsed_docs,
        mentions,
        _compute_document_frequencies(parsed_docs, clean_docs, policy),
        n_docs,
        policy,
    )
    high_ic_forms = candidates.filter("is_too_informative").select("row_id", "form")
    risky_forms = high_ic_forms.union(
        _filter_disclosing_forms(
            candidates, mentions.filter("is_supported"), n_docs, policy
        )
    )
    serialized_forms = F.array_join(F.sort_array(F.collect_set("form")), " ")
    return materialize(
        risky_forms.groupBy("row_id").agg(serialized_forms.alias("risky"))
    )


def _count_entity_mentions(
    parsed_docs: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return each document's entities with ``n_entity`` and ``is_supported``, excluding those in every document."""
    mentions = parsed_docs.select(
        "row_id", "text_id", F.explode("entities").alias("entity")
    )
    is_supported = F.count_distinct("text_id") >= policy.min_contexts
    entity_counts = mentions.groupBy("entity").agg(
        F.count("*").alias("n_entity"), is_supported.alias("is_supported")
    )
    return materialize(
        salted_join(
            mentions, entity_counts.filter(F.col("n_entity") < n_docs), ["entity"]
        )
    )


def _compute_document_frequencies(
    parsed_docs: DataFrame, clean_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Count the documents containing each ``form``. Map-side aggregation keeps common words from becoming hot keys."""
    forms = clean_docs.select(
        F.explode(policy.forms(_extract_terms(F.col("text")))).alias("form")
    )
    forms = forms.union(parsed_docs.select(F.explode("forms")))
    return materialize(forms.groupBy("form").agg(F.count("*").alias("n_form")))


def _candidates(
    parsed_docs: DataFrame,
    mentions: DataFrame,
    form_counts: DataFrame,
    n_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return each document's forms that could disclose its most frequent entity, which is the easiest to disclose.

    ``is_too_informative`` flags forms that could disclose an entity below the minimum support. This check does not
    generate entity-form pairs, however many there would be.
    """
    doc_stats = mentions.groupBy("row_id").agg(
        F.max("n_entity").alias("n_commonest"),
        F.max(F.when(~F.col("is_supported"), F.col("n_entity"))).alias("n_unsupported"),
        F.ceil(F.count_if("is_supported") / _TILE_ENTITIES).alias("n_tiles"),
    )
    docs_with_stats = parsed_docs.join(
        broadcast_if_small(materialize(doc_stats)), "row_id"
    )
    form = F.explode("forms").alias("form")
    forms = docs_with_stats.select(*doc_stats.columns, form)
    forms_with_counts = salted_join(
        forms, form_counts, ["form"], counted=parsed_docs.select("row_id", form)
    )

    def could_disclose(count_col: str) -> Column:
        return F.isnotnull(count_col) & policy.could_disclose(
            F.col("n_form"), F.col(count_col), n_docs
        )

    candidates = forms_with_counts.filter(could_disclose("n_commonest"))
    return materialize(
        candidates.withColumn("is_too_informative", could_disclose("n_unsupported"))
    )


def _filter_disclosing_forms(
    candidates: DataFrame, mentions: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return ``row_id`` and ``form`` for candidates that disclose an entity in their document by co-occurrence."""
    n_form = F.col("n_form")
    n_entity = F.col("n_entity")
    eligible_forms = candidates.filter("n_tiles > 0")
    replicated = eligible_forms.select(
        "row_id", "form", "n_form", F.expr("explode(sequence(0, n_tiles - 1)) AS tile")
    )
    eligible_mentions = mentions.join(
        eligible_forms.select("row_id", "n_tiles").distinct(), "row_id"
    )
    tiles = eligible_mentions.groupBy(
        "row_id", F.pmod(F.xxhash64("entity"), "n_tiles").alias("tile")
    )
    tiles = tiles.agg(F.collect_list(F.struct("entity", "n_entity")).alias("entities"))
    # Repartition explicitly: tiles are small until exploded, so Spark would otherwise coalesce many into one task.
    replicated = replicated.repartition(
        settings.shuffle_partitions(replicated.sparkSession), "row_id", "tile"
    )
    pairs = replicated.join(tiles, ["row_id", "tile"]).select(
        "row_id", "form", "n_form", F.inline("entities")
    )
    pairs = materialize(pairs.filter(policy.could_disclose(n_form, n_entity, n_docs)))

    pair_counts = pairs.groupBy("entity", "form", "n_entity", "n_form").agg(
        F.count("*").alias("n_both")
    )
    risky_pairs = pair_counts.filter(
        policy.discloses(F.col("n_both"), n_form, n_entity, n_docs)
    ).select("entity", "form")
    matches = salted_join(
        pairs.select("row_id", "entity", "form"),
        risky_pairs,
        ["entity", "form"],
        "semi",
    )
    return matches.select("row_id", "form")


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search, since a long text has both many terms and many risky forms."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, level: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), level)
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        levels = F.sequence(
            F.log2(F.size(sorted_array)).cast("int"), F.lit(0), F.lit(-1)
        )
        return F.get(sorted_array, F.aggregate(levels, F.lit(0), advance)) == target

    return let(value, binary_search)


def _find_risky_term_spans(policy: DisclosurePolicy) -> Column:
    """Return the spans of ``risky`` terms in ``text`` that do not overlap ``mentions``, generalised spans first."""

    def build_term_spans(risky_forms: Column) -> Column:
        def redact_span(span: Column) -> Column:
            stem = policy.generalise(span["value"])
            is_safe = (
                F.length(span["value"]) > policy.stem_length
            ) & ~_sorted_array_contains(risky_forms, F.lower(stem))
            kind = F.when(is_safe, GENERALISED).otherwise(REMOVED)
            replacement = F.when(is_safe, stem).otherwise(span["replacement"])
            return span.withField("kind", kind).withField("replacement", replacement)

        terms = find_spans(F.col("text"), _TERM_PATTERN, REMOVED)
        return F.transform(
            F.filter(
                terms,
                lambda span: _sorted_array_contains(
                    risky_forms, F.lower(span["value"])
                ),
            ),
            redact_span,
        )

    def order_by_kind(spans: Column) -> Column:
        generalised = F.filter(spans, lambda span: span["kind"] == GENERALISED)
        return F.concat(
            generalised, F.filter(spans, lambda span: span["kind"] == REMOVED)
        )

    return let(
        non_overlapping_spans(
            F.concat("mentions", let(F.split("risky", " "), build_term_spans))
        ),
        order_by_kind,
    )
