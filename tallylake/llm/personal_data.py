"""Redact personal data (PII) and the terms that could be used to re-identify it.

Masking an address achieves little if the surrounding words identify its owner. How much a term *t*
discloses about a protected entity *c* is estimated from their document co-occurrence (Sánchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016):

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

The score is 0 if the term is independent of the entity, and 1 if it implies the entity. A term that
reaches the threshold is generalised, or removed if its generalisation still discloses too much.

Most identifiers occur in a single text, so by raw counts they are implied by every singleton term
in that text (a term found in no other text). The estimate is therefore smoothed when a term and an
entity co-occur in few texts:

    p(c | t) = documents with both / (documents with t + 1/2 + singleton_rate * gap)

``gap`` is the minimum character distance between the two, and ``singleton_rate`` is the number of
singleton terms per character in texts without entities. A name next to an address keeps most of its
score, while a rare word further away needs more supporting documents.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.columns import OperatorInput, let, evaluate_once, prefix_scan
from tallylake.llm.identifiers import (
    IDENTIFIER_FORMATS,
    SPANS_SCHEMA,
    find_identifier_spans,
    find_matches,
)
from tallylake.llm.sieve import left_join_sparse, apply_bloom_filter
from tallylake.operators.hot_keys import skew_join
from tallylake.storage import Workspace, workspace

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_EDITS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)
_PSEUDO_COUNT = 0.5


def shortened(term: Column) -> Column:
    """Truncate a number to its first half (1987 becomes ``19*``) and a word to its initial."""
    half_length = F.floor(F.length(term) / 2).cast("int")
    prefix_length = F.when(F.ascii(term).between(48, 57), half_length).otherwise(1)
    return F.concat(F.left(term, prefix_length), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Redaction targets and thresholds. Terms are lowercased runs of letters and digits.

    ``max_disclosure``   disclosure score at or above which a term is redacted
    ``min_texts``        distinct texts in which a term and entity must co-occur to skip smoothing
    ``protected_terms``  terms to protect in addition to identifiers, such as disease names
    ``generalise``       maps a term to a more general one, such as its parent in a taxonomy
    ``everywhere``       also redact a term in documents that lack the entity it discloses
    """

    max_disclosure: float = 0.9
    min_texts: int = 3
    protected_terms: tuple[str, ...] = ()
    generalise: Callable[[Column], Column] = shortened
    everywhere: bool = False


def _find_entity_spans(text: Column, policy: RedactionPolicy) -> Column:
    spans = find_identifier_spans(text)
    if not policy.protected_terms:
        return spans
    protected = [term.lower() for term in policy.protected_terms]
    protected_spans = F.transform(
        F.filter(
            find_matches(text, _TERM_PATTERN),
            lambda match: F.lower(match["value"]).isin(protected),
        ),
        lambda m: F.struct(
            m["start"],
            F.lit(len(IDENTIFIER_FORMATS)),
            m["end"],
            F.lit("protected"),
            F.lower(m["value"]),
        ),
    )
    return F.sort_array(F.concat(spans, protected_spans.cast(SPANS_SCHEMA)))


def _hash_terms(policy: RedactionPolicy) -> Column:
    """Hash a text's distinct terms and their generalisations."""
    raw_terms = F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0))
    terms = let(
        F.transform(raw_terms, lambda term: F.lower(term)),
        lambda lowercased: F.array_union(
            lowercased, F.transform(lowercased, lambda term: policy.generalise(term))
        ),
    )
    return F.transform(terms, lambda term: F.xxhash64(term))


def _locate_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each ``term`` occurrence with its ``replacement`` and that value's hash, ``general``."""
    lowercased = F.lower("value")
    occurrences = texts.select(
        "digest", F.inline(find_matches(F.col("text"), _TERM_PATTERN))
    )
    occurrences = occurrences.withColumn(
        "replacement", F.coalesce(policy.generalise(lowercased), lowercased)
    )
    return occurrences.withColumns(
        {"term": F.xxhash64(lowercased), "general": F.xxhash64("replacement")}
    )


def _find_entity_mentions(pii_texts: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per ``digest`` and ``entity``, with its spans (``places``) and ``n_entity``.

    Entities that occur in exactly the same texts, such as the entries of a directory, have
    identical statistics and are merged into one.
    """
    spans = pii_texts.select("digest", "copies", F.inline("entities"))
    mentions = spans.groupBy(
        "digest", "copies", F.xxhash64("kind", "value").alias("id")
    )
    mentions = mentions.agg(F.collect_list(F.struct("start", "end")).alias("places"))
    entities = mentions.groupBy("id").agg(
        F.sum("copies").alias("n_entity"),
        F.bit_xor(F.xxhash64("digest")).alias("entity"),
    )
    mentions = (
        skew_join(
            mentions,
            work.store(entities, "entities"),
            ["id"],
            "inner",
            spread_by=["digest"],
        )
        .groupBy("digest", "entity", "n_entity")
        .agg(F.flatten(F.collect_list("places")).alias("places"))
    )
    return work.store(mentions, "mentions")


def _count_candidate_terms(
    docs: DataFrame, pii_texts: DataFrame, policy: RedactionPolicy, work: Workspace
) -> tuple[DataFrame, int]:
    """Return each ``term`` in ``pii_texts`` with ``n_term``, and the other texts' singleton count."""
    term = F.explode(_hash_terms(policy)).alias("term")
    frequencies = (
        docs.withColumn("holder", F.xxhash64("digest"))
        .select("holder", term)
        .groupBy("term")
        .agg(
            F.count("*").alias("n_term"), F.expr("min(holder) = max(holder) AS one_off")
        )
    )
    frequencies, corpus_metrics = work.store_and_measure(
        frequencies, "frequencies", one_offs="coalesce(sum(if(one_off, n_term, 0)), 0)"
    )
    candidates = work.store(pii_texts.select("digest", "copies", term), "exposed-terms")
    candidates, pii_metrics = work.store_and_measure(
        skew_join(candidates, frequencies, ["term"], "inner"),
        "nearby-terms",
        one_offs="coalesce(sum(if(one_off, copies, 0)), 0)",
    )
    return candidates, corpus_metrics["one_offs"] - pii_metrics["one_offs"]


def _compute_term_entity_distances(
    cooccurrences: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each term-entity pair with its counts and minimum character distance, ``gap``."""
    group_cols = ["entity", "term", "n_entity", "n_term", "together"]
    term_spans = _locate_terms(
        pii_texts.join(cooccurrences, "digest", "left_semi"), policy
    )
    term_spans = term_spans.selectExpr(
        "digest", "start", "end", "explode(array(term, general)) AS term"
    )
    entity_spans = mentions.select("digest", "entity", F.inline("places"))
    spans = term_spans.join(cooccurrences, ["digest", "term"]).unionByName(
        entity_spans, allowMissingColumns=True
    )
    start = F.col("start")
    end = F.col("end")
    is_entity = F.col("term").isNull()
    window = Window.partitionBy("digest", "entity")
    prev_end = F.max(F.when(is_entity, end)).over(window.orderBy(start))
    next_start = F.min(F.when(is_entity, start)).over(window.orderBy(start.desc()))
    spans = spans.withColumn(
        "gap", F.greatest(F.least(start - prev_end, next_start - end), F.lit(0))
    )
    return spans.filter(~is_entity).groupBy(group_cols).agg(F.min("gap").alias("gap"))


def _find_risky_terms(
    docs: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    policy: RedactionPolicy,
    work: Workspace,
) -> DataFrame:
    """Return the (``digest``, ``term``) pairs where the term discloses an entity in that text."""
    n_docs, n_chars = docs.selectExpr(
        "count(*)", "coalesce(sum(length(text)), 0)"
    ).first()
    (n_pii_text_chars,) = pii_texts.selectExpr(
        "coalesce(sum(copies * length(text)), 0)"
    ).first()
    candidates, n_singletons = _count_candidate_terms(docs, pii_texts, policy, work)
    singleton_rate = n_singletons / max(n_chars - n_pii_text_chars, 1)

    def is_risky(joint_count_col: str, smoothing: Column | int = 0) -> Column:
        prior = F.col("n_entity") / n_docs
        posterior = F.col(joint_count_col) / (F.col("n_term") + smoothing)
        return (prior < 1) & (posterior >= F.pow(prior, 1 - policy.max_disclosure))

    # Prune early: most terms are too frequent to disclose an entity even if they always co-occur.
    cooccurrences = candidates.join(mentions.drop("places"), "digest").filter(
        is_risky("n_entity")
    )
    cooccurrences = work.store(cooccurrences, "meetings")
    pairs = cooccurrences.groupBy("entity", "n_entity", "term", "n_term").agg(
        (F.count("*") >= policy.min_texts).alias("recurs"),
        F.sum("copies").alias("together"),
    )
    pairs = work.store(pairs.filter(is_risky("together")), "pairs")
    join_keys = ["entity", "term"]
    cooccurrences = cooccurrences.select("digest", *join_keys)
    rare_pairs = work.store(
        skew_join(cooccurrences, pairs.filter("NOT recurs"), join_keys, "inner"), "rare"
    )
    nearby_pairs = _compute_term_entity_distances(
        rare_pairs, pii_texts, mentions, policy
    )
    nearby_pairs = nearby_pairs.filter(
        is_risky("together", _PSEUDO_COUNT + singleton_rate * F.col("gap"))
    )
    risky_pairs = work.store(
        pairs.filter("recurs").select(join_keys).union(nearby_pairs.select(join_keys)),
        "related",
    )
    risky_terms = skew_join(
        cooccurrences, risky_pairs, join_keys, "left_semi", spread_by=["digest"]
    )
    return risky_terms.select("digest", "term").distinct()


def _build_term_edits(
    texts: DataFrame, risky_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Build the ``edits`` that redact ``risky_terms`` for each ``digest`` in ``texts``."""
    occurrences = _locate_terms(texts.join(risky_terms, "digest", "left_semi"), policy)
    risky_replacements = risky_terms.selectExpr(
        "digest", "term AS general", "true AS remove"
    )
    edit = F.struct(
        "start",
        F.lit(len(IDENTIFIER_FORMATS) + 1),
        "end",
        F.when(F.col("remove"), "removed").otherwise("generalised"),
        F.when(F.col("remove"), "").otherwise(F.col("replacement")),
    )
    return (
        occurrences.join(risky_terms, ["digest", "term"], "left_semi")
        .join(risky_replacements, ["digest", "general"], "left")
        .groupBy("digest")
        .agg(F.collect_set(edit).cast(_EDITS_SCHEMA).alias("edits"))
    )


def _build_all_edits(
    docs: DataFrame, policy: RedactionPolicy, work: Workspace
) -> DataFrame:
    """Build the sorted ``edits`` for each text that needs redaction, keyed by ``digest``."""
    with_entities = docs.select(
        "*", evaluate_once(_find_entity_spans(F.col("text"), policy)).alias("entities")
    )
    pii_texts = with_entities.filter("size(entities) > 0").groupBy(
        "digest", "text", "entities"
    )
    pii_texts = work.store(pii_texts.agg(F.count("*").alias("copies")), "exposed")
    masks = F.transform(
        "entities",
        lambda span: span.withField(
            "value", F.format_string("[%s]", F.upper(span["kind"]))
        ),
    )
    mentions = _find_entity_mentions(pii_texts, work)
    texts = pii_texts
    risky_terms = work.store(
        _find_risky_terms(docs, pii_texts, mentions, policy, work), "risky"
    )
    if policy.everywhere:
        terms = docs.select("digest", F.explode(_hash_terms(policy)).alias("term"))
        terms = work.store(
            apply_bloom_filter(terms, risky_terms, "term").distinct(), "terms"
        )
        corpus_matches = skew_join(
            terms, risky_terms.select("term").distinct(), ["term"], "left_semi"
        )
        texts = docs
        risky_terms = work.store(corpus_matches, "risky")
    edits = pii_texts.select("digest", masks.cast(_EDITS_SCHEMA).alias("edits"))
    edits = edits.union(_build_term_edits(texts, risky_terms, policy)).groupBy("digest")
    return edits.agg(F.sort_array(F.flatten(F.collect_list("edits"))).alias("edits"))


def _drop_nested_terms(edits: Column) -> Column:
    """Drop term edits nested in an entity, and add ``reached``, the maximum end of earlier edits."""

    def add_prev_end(max_ends: Column) -> Column:
        prev_ends = F.concat(
            F.array(F.lit(0)), F.slice(max_ends, 1, F.size(max_ends) - 1)
        )
        return F.zip_with(
            edits, prev_ends, lambda edit, end: edit.withField("reached", end)
        )

    return F.filter(
        let(
            let(edits["end"], lambda ends: prefix_scan(ends, F.greatest)), add_prev_end
        ),
        lambda edit: (edit["rank"] <= len(IDENTIFIER_FORMATS))
        | (edit["end"] > edit["reached"]),
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply ``edits`` to ``text``, slicing it as UTF-32 for constant-time offset lookups."""

    def rebuild_text(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            chunk = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")

        segments = F.transform(
            edits,
            lambda e: F.concat(
                decode_slice(e["reached"], e["start"]), e["replacement"]
            ),
        )
        suffix = decode_slice(F.array_max(edits["end"]), F.length(text))
        return F.concat(F.array_join(segments, ""), suffix)

    return let(F.encode(text, "UTF-32"), rebuild_text)


def redact_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact personal data in ``text``, and add the ``spans`` of the input text that were changed.

    Each span has a ``kind``, and ``start`` and ``end`` offsets in code points. Identifiers use the
    kinds in ``identifiers.IDENTIFIER_FORMATS`` and are replaced with placeholders like ``[EMAIL]``.
    The other kinds are ``protected``, ``generalised`` and ``removed``. Spans are sorted by start,
    then by kind in the order listed.

    The result depends only on the texts. A null text stays null and has no spans. Duplicate texts
    all count towards the probabilities, but only once towards ``min_texts``. An entity that occurs
    in every document carries no information, so no term discloses it.
    """
    source = OperatorInput(docs, "text")
    hashed_docs = source.rows.withColumn("digest", F.unhex(F.md5("text")))
    with workspace(docs.sparkSession, "personal-data") as work:
        edits = _build_all_edits(hashed_docs.select("digest", "text"), policy, work)
        edits = edits.withColumn("edits", let(F.col("edits"), _drop_nested_terms))
        edits = work.keep(edits, "edits")
    is_unchanged = F.col("edits").isNull()
    spans = F.transform(
        "edits",
        lambda edit: F.struct(
            *(edit[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return source.restore(
        left_join_sparse(hashed_docs, edits, "digest", salted=True),
        text=F.when(is_unchanged, F.col("text")).otherwise(
            _apply_edits(F.col("text"), F.col("edits"))
        ),
        spans=F.when(is_unchanged, F.array()).otherwise(spans),
    )
