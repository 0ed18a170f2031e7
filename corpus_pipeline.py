"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate, mask PII, and tokenize.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including any besides ``doc_id``, ``text`` and ``lang``. Empty input gives empty output.
No stage truncates long texts or treats a null ``doc_id`` specially. Only the second stage removes duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from kithstar.llm import bpe
from kithstar.llm.decontamination import find_leaks
from kithstar.llm.jaccard import JaccardJoin
from kithstar.llm.language import fit_language_model, identify_languages
from kithstar.llm.latent import fit_latent_space
from kithstar.llm.pii import bootstrap_tagger, mask_personal_data
from kithstar.llm.queries import read_corpus_table, load_multilingual_tokenizer
from kithstar.llm.tasks import named
from kithstar.sources.scratch import scratch_scope, snapshot

MIN_LANGUAGE_SCORE = 0.35

CARRIED = ("text", "others")


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "text",
        struct(*[named(name) for name in docs.columns if name != "text"]).alias(
            "others"
        ),
    )


def _unnest_other_columns(nested: DataFrame, docs: DataFrame) -> DataFrame:
    return nested.select("text", "others.*").select(*map(named, docs.columns))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are not predominantly in one of the corpus's labelled languages.

    Texts that are null or contain no letters are also dropped. A null ``lang`` only excludes a row from training.
    """
    labelled = identify_languages(
        _nest_other_columns(docs), fit_language_model(docs), keep=CARRIED
    )
    return _unnest_other_columns(
        labelled.filter(col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates. Rows with no words are kept."""
    return JaccardJoin.of(docs).one_per_component(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``, verbatim or paraphrased.

    Null and empty texts are kept, as are all duplicates of an uncontaminated row.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    with_leaks = find_leaks(
        _nest_other_columns(docs), benchmark, fit_latent_space(docs), keep=CARRIED
    )
    return _unnest_other_columns(with_leaks.filter("size(leaks) = 0"), docs)


def mask_private_details(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars``. Rows without PII are unchanged."""
    masked = mask_personal_data(
        _nest_other_columns(docs), bootstrap_tagger(docs), keep=CARRIED
    )
    if "n_chars" in docs.columns:
        n_chars = coalesce(
            length("masked").cast(docs.schema["n_chars"].dataType), "others.n_chars"
        )
        masked = masked.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unnest_other_columns(
        masked.withColumn("text", coalesce("masked", "text")), docs
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and return ``doc_id, token_ids, n_tokens, round_trips``.

    ``round_trips`` is true if the ids decode back to the text. Null text is treated as empty.
    """
    encoded = bpe.encode_and_verify(docs, load_multilingual_tokenizer())
    return encoded.selectExpr(
        "doc_id", "token_ids", "bigint(size(token_ids)) AS n_tokens", "round_trips"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private_details),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``.

    Each stage's output is materialized in the shared scratch directory and deleted once the next one is written.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    previous = None
    for _, stage in STAGES:
        with scratch_scope() as tables:
            stage_output = snapshot(stage(spark, docs, data_dir))
            tables.pop()
        if previous:
            previous.release()
        docs, previous = stage_output.frame, stage_output
    return docs
