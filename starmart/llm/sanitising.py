"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

Every identifier in the corpus is a protected entity. Masking it is not enough if surrounding words,
such as a name or a street, still allow re-identification. A term's *disclosure* of an entity is the
fraction of the entity's information content that the term reveals:

    log(P(entity | term) / P(entity)) / -log P(entity)

It is 0 for an unrelated term and 1 for a term that only occurs with the entity. Probabilities are
relative document frequencies, and co-occurrence is counted per document, regardless of distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import texts
from starmart.llm.identifiers import (
    utf32_substring,
    find_matches,
    identifier_spans,
    encode_utf32,
    let,
    empty_spans,
    replace_spans,
)
from starmart.operators.joins import lookup, filter_by_keys
from starmart.plans.checkpoints import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_STEM_LENGTH = 3
# Broadcast threshold (about 64 MB of text hashes). Above it, a shuffle join gives the same result.
_BROADCAST_VERSIONS = 2 << 20


def generalisation(term: Column) -> Column:
    """Generalise a term to its prefix plus a wildcard, e.g. 75011 becomes 750*."""
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _terms(text: Column) -> Column:
    """Return a text's distinct lowercase terms and their generalisations."""
    return let(
        _distinct_terms(text),
        lambda terms: F.concat(
            terms, F.array_distinct(F.transform(terms, generalisation))
        ),
    )


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.9, min_documents: int = 2
) -> DataFrame:
    """Return (doc_id, spans, text) for every row, with the detected spans and the redacted text.

    Identifiers become `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`. In any document, a term is a span
    of kind `term` if its disclosure of any entity in the corpus exceeds `max_disclosure`. It is
    generalised, or becomes `[TERM]` if its generalisation also exceeds the threshold.

    A rare word can score highly through chance co-occurrence, so a term must co-occur with the entity
    in at least `min_documents` documents that are not all identical. One document is enough for a
    part of the identifier itself, such as the surname in an email address. Near-duplicates share rare
    words anyway, so one such pair alone does not trigger redaction in documents without identifiers.

    Documents without spans are returned unchanged, except that null texts become empty strings. Each
    row is treated as a separate document, and null and duplicate ids pass through unchanged.
    """
    corpus = texts(docs)
    annotated = corpus.withColumn("spans", identifier_spans(F.col("text")))
    masked_text = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda _, value: F.repeat(F.lit(" "), F.length(value)),
    )
    pii_docs = materialize(
        annotated.filter("size(spans) > 0").withColumns(
            {"rest": masked_text, "row": F.monotonically_increasing_id()}
        )
    )
    revealing_terms = materialize(
        _find_revealing_terms(corpus, pii_docs, max_disclosure, min_documents)
    )
    other_docs = _redact_docs_without_identifiers(
        corpus, revealing_terms.filter("everywhere").select("term")
    )
    return _redact_docs_with_identifiers(
        pii_docs, revealing_terms.select("term")
    ).unionByName(other_docs)


def _extract_mentions_and_terms(pii_docs: DataFrame) -> DataFrame:
    """Return (row, copies, mentions, terms) for each distinct text, where a mention is (entity, value).

    An identifier may begin or end inside a term, so the fragments on either side count as terms too.
    """

    def to_mention(encoded: Column, span: Column) -> Column:
        value = F.lower(utf32_substring(encoded, span["start"], span["end"]))
        normalised = F.when(
            span["kind"].isin("card", "phone"), F.regexp_replace(value, "[^0-9]", "")
        ).otherwise(value)
        return F.struct(
            F.xxhash64(span["kind"], normalised).alias("entity"), value.alias("value")
        )

    mentions = let(
        encode_utf32(F.col("text")),
        lambda encoded: F.transform("spans", lambda span: to_mention(encoded, span)),
    )
    text_counts = pii_docs.groupBy(F.sha2("text", 256)).agg(
        F.min("row").alias("row"), F.count("*").alias("copies")
    )
    deduplicated = pii_docs.join(text_counts.select("row", "copies"), "row").withColumn(
        "mentions", mentions
    )
    terms = _terms(F.concat_ws(" ", "text", "rest", "mentions.value"))
    return deduplicated.select("row", "copies", "mentions", terms.alias("terms"))


def _find_revealing_terms(
    corpus: DataFrame, pii_docs: DataFrame, max_disclosure: float, min_documents: int
) -> DataFrame:
    """Return (term, everywhere) for terms that pass the disclosure and co-occurrence thresholds for an entity.

    `everywhere` is false if the term co-occurs with each such entity in only two near-duplicate texts.
    """
    prior = F.col("with_entity") / corpus.count()

    def is_revealing(joint_count: Column) -> Column:
        return (
            F.try_divide(F.log(joint_count / F.col("with_term") / prior), -F.log(prior))
            > max_disclosure
        )

    parsed_docs = materialize(_extract_mentions_and_terms(pii_docs))
    mentions = parsed_docs.select("row", "copies", F.inline("mentions"))
    doc_terms = parsed_docs.select("row", F.explode("terms").alias("term"))
    doc_entities = mentions.select("row", "copies", "entity").distinct()
    entity_counts = materialize(
        doc_entities.groupBy("entity").agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            F.struct(
                F.min("row").alias("first"), F.bit_xor(F.xxhash64("row")).alias("all")
            ).alias("places"),
        )
    )
    term_counts = materialize(_term_counts(corpus, parsed_docs))

    parts = (
        mentions.select(
            "row", "copies", "entity", F.explode(_terms(F.col("value"))).alias("term")
        )
        .distinct()
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("together"))
    )
    parts = lookup(
        lookup(parts, term_counts, ["term"]), entity_counts, ["entity"]
    ).filter(is_revealing(F.col("together")))

    # Entities that occur in exactly the same texts have the same disclosure, so keep one representative.
    recurring_entities = (
        entity_counts.filter(
            (F.col("texts") > 1) & (F.col("with_entity") >= min_documents)
        )
        .groupBy("places", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    candidates = lookup(
        doc_terms,
        term_counts.filter(F.col("with_term") >= min_documents),
        ["term"],
        "inner",
    )
    # Prune pairs before aggregating, using the smaller document frequency as an upper bound on co-occurrence.
    pairs = materialize(
        lookup(doc_entities, recurring_entities, ["entity"], "inner")
        .join(candidates, "row")
        .filter(is_revealing(F.least("with_entity", "with_term")))
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(
            F.sum("copies").alias("together"),
            F.count("*").alias("texts"),
            F.min("row").alias("first"),
            F.max("row").alias("last"),
        )
        .filter(
            (F.col("texts") > 1)
            & (F.col("together") >= min_documents)
            & is_revealing(F.col("together"))
        )
    )
    overlaps = _compare_term_overlap(
        pairs.filter("texts = 2").select("first", "last").distinct(), pii_docs
    )
    context_terms = lookup(pairs, overlaps, ["first", "last"]).selectExpr(
        "term", "texts > 2 OR NOT alike AS everywhere"
    )
    revealing_terms = context_terms.union(parts.select("term", F.lit(True)))
    return revealing_terms.groupBy("term").agg(
        F.bool_or("everywhere").alias("everywhere")
    )


def _compare_term_overlap(row_pairs: DataFrame, pii_docs: DataFrame) -> DataFrame:
    """Return (first, last, alike), where `alike` means the rows' terms have a Jaccard similarity above 0.5."""
    terms = pii_docs.select("row", _distinct_terms(F.col("rest")))
    for side in ("first", "last"):
        row_pairs = row_pairs.join(terms.toDF(side, f"{side}_terms"), side)
    intersection = F.array_intersect("first_terms", "last_terms")
    union = F.array_union("first_terms", "last_terms")
    return row_pairs.select(
        "first", "last", (2 * F.size(intersection) > F.size(union)).alias("alike")
    )


def _term_counts(corpus: DataFrame, parsed_docs: DataFrame) -> DataFrame:
    """Return (term, with_term): the corpus-wide document frequency of each term in texts with identifiers."""
    other_docs = corpus.filter(F.size(identifier_spans(F.col("text"))) == 0)
    other_doc_terms = other_docs.select(
        F.explode(_terms(F.col("text"))), F.lit(1), F.lit(False)
    )
    pii_doc_terms = parsed_docs.select(
        F.explode("terms").alias("term"), "copies", F.lit(True).alias("carried")
    )
    counts = pii_doc_terms.union(other_doc_terms).groupBy("term")
    counts = counts.agg(
        F.sum("copies").alias("with_term"), F.bool_or("carried").alias("carried")
    )
    return counts.filter("carried").drop("carried")


def _term_spans(docs: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return (row, terms): the spans of revealing terms, with kind `stem` where the generalisation is safe."""
    doc_terms = docs.select("row", F.explode(_terms(F.col("rest"))).alias("term"))
    affected_rows = filter_by_keys(doc_terms, revealing_terms).select("row").distinct()
    matches = (
        docs.join(affected_rows, "row", "left_semi")
        .select("row", F.inline(find_matches(F.col("rest"), TERM_PATTERN)))
        .withColumn("term", F.lower("match"))
    )
    to_redact = (
        filter_by_keys(matches, revealing_terms)
        .withColumn("term", generalisation(F.col("term")))
        .join(revealing_terms.withColumn("kind", F.lit("term")), "term", "left")
    )
    spans = F.collect_list(
        F.struct(F.coalesce("kind", F.lit("stem")).alias("kind"), "start", "end")
    )
    return to_redact.groupBy("row").agg(
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]).alias("terms")
    )


def _redact_docs_with_identifiers(
    docs: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    def redact_span(kind: Column, original: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(kind), F.lit("]"))
        return F.when(kind == "stem", generalisation(original)).otherwise(placeholder)

    term_spans = F.coalesce("terms", empty_spans())
    return docs.join(_term_spans(docs, revealing_terms), "row", "left").select(
        "doc_id",
        F.concat(
            "spans",
            F.transform(term_spans, lambda span: span.withField("kind", F.lit("term"))),
        ).alias("spans"),
        replace_spans(F.col("text"), F.concat("spans", term_spans), redact_span).alias(
            "text"
        ),
    )


def _redact_docs_without_identifiers(
    corpus: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Return all documents without identifiers, materialising and redacting only those with a revealing term."""
    keyed_docs = corpus.withColumns(
        {"version": F.xxhash64("text"), "spans": empty_spans()}
    )
    doc_terms = keyed_docs.select(
        "version", F.explode(_distinct_terms(F.col("text"))).alias("term")
    )
    affected_hashes = materialize(
        filter_by_keys(doc_terms, revealing_terms).select("version").distinct()
    )
    if affected_hashes.count() <= _BROADCAST_VERSIONS:
        affected_hashes = F.broadcast(affected_hashes)
    affected = keyed_docs.join(affected_hashes, "version", "left_semi")
    affected = materialize(affected.withColumn("row", F.monotonically_increasing_id()))

    no_identifier = F.size(identifier_spans(F.col("text"))) == 0
    redacted = _redact_docs_with_identifiers(
        affected.filter(no_identifier).withColumn("rest", F.col("text")),
        revealing_terms,
    )
    unaffected = keyed_docs.filter(no_identifier).join(
        affected_hashes, "version", "left_anti"
    )
    return redacted.unionByName(unaffected.drop("version"))
