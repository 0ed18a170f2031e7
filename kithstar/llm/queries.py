"""Report queries that run the corpus operators on a data directory's documents, labels, benchmark and pages tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from kithstar.llm import bpe
from kithstar.llm.decontamination import find_leaks
from kithstar.llm.divergence import SourceAudit
from kithstar.llm.extraction import extract_main_text, infer_wrappers
from kithstar.llm.jaccard import JaccardJoin
from kithstar.llm.language import fit_language_model, identify_languages
from kithstar.llm.latent import fit_latent_space
from kithstar.llm.packing import assign_pieces_to_sequences
from kithstar.llm.pieces import encode_into_pieces
from kithstar.llm.pii import PATTERNS, bootstrap_tagger, find_personal_data
from kithstar.llm.repeats import remove_repeated_substrings
from kithstar.llm.search import search
from kithstar.llm.toxicity import fit_toxicity_model, score_toxicity
from kithstar.llm.warc_reader import read_index, read_records
from kithstar.llm.warc_writer import write_packages
from kithstar.sources.scratch import new_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), load_multilingual_tokenizer()
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 over five-word shingles."""
    return JaccardJoin.of(read_corpus_table(spark, data_dir, "documents")).components()


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC packages, read them back and return each record's metadata."""
    packages = write_packages(
        read_corpus_table(spark, data_dir, "pages"), new_folder(spark, "archive")
    )
    return read_records(read_index(packages)).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "if(record_type = 'revisit', bigint(http_headers['content-length']), length(payload)) AS payload_bytes",
        "if(record_type = 'revisit', substr(headers['warc-payload-digest'], 6), sha1(payload)) AS payload_digest",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(1, 3).alias("held_out")
    )
    predictions_df = identify_languages(
        docs,
        fit_language_model(docs.filter("NOT held_out")),
        keep=("doc_id", "held_out"),
    )
    return predictions_df.withColumn("n_spans", size("lang_spans")).drop("lang_spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match counts by kind, a digest of the matches, and all pattern and tagger spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth are marked ``held_out``, and their labels are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(0, 5).alias("held_out")
    )
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    return score_toxicity(docs, model, keep=("doc_id", "held_out")).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(offending) AS n_offending",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes that occur earlier in the corpus.

    Returns the amount removed from each document and a digest of the remaining text.
    """
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and largest in-order overlap with an item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark"), fit_latent_space(docs)
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.in_order), 0) AS score",
        "array_join(cast(leaks.item_id AS array<string>), ',') AS items",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    return search(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


_LOWERED_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_SEARCH_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, text FROM documents),
counts AS (SELECT *, count(*) AS tf FROM (SELECT doc, doc_id, {_SEARCH_TERMS_SQL} AS term FROM docs) GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc) AS n_docs, sum(tf) AS n_terms FROM counts),
norms AS (SELECT doc, 75 + 25 * sum(tf) * n_docs // n_terms AS m FROM counts, corpus GROUP BY doc, n_docs, n_terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, n_docs
),
asked AS (SELECT item_id, text, {_SEARCH_TERMS_SQL} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)),
scores AS (
    SELECT item_id, text, doc, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its top 200 overrepresented terms."""
    audit = SourceAudit.of(read_corpus_table(spark, data_dir, "documents"))
    pairs_df = audit.pairs().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs_df.union(
        audit.telling_terms().selectExpr(
            "lang", "source", "'term'", "term", "value", "rank"
        )
    )


_AUDIT_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERED_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'))"

SOURCE_DIVERGENCE_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
),
sources AS (SELECT DISTINCT lang, source FROM docs),
occurrences AS (SELECT doc, lang, source, {_AUDIT_TERMS_SQL} AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT + 1 AS n FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS found FROM occurrences GROUP BY ALL),
lang_shares AS (SELECT lang, term, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang) AS q FROM kept),
shares AS (
    SELECT lang, source, term, found,
        1 + 1000000000 * coalesce(found + 1, 1) // sum(coalesce(found + 1, 1)) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares JOIN lang_shares USING (lang, term) WHERE found > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence, offset and token id checksum."""
    tokenizer_file = Path(os.environ["TOKENIZER_DIR"]) / WORD_VOCABULARY_FILE
    pieces_df = encode_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )
    return assign_pieces_to_sequences(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )
