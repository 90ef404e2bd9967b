"""Queries that run each operator on a full table in a data directory, using production settings.

Large outputs, such as texts and token ids, are reported as digests for easy comparison.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import with_computed_columns
from orderlens.llm.digest_index import DigestIndex
from orderlens.llm.documents import text_or_empty
from orderlens.llm.embedding_dedup import embedding_components
from orderlens.llm.exact_dedup import find_exact_duplicates
from orderlens.llm.language_id import identify_languages, train_language_filters
from orderlens.llm.line_dedup import drop_repeated_lines
from orderlens.llm.packing import pack_documents
from orderlens.llm.sentencepiece_bpe import encode_texts
from orderlens.llm.simhash import simhash_components
from orderlens.llm.substring_dedup import remove_repeated_passages
from orderlens.llm.token_shards import read_token_shards, write_token_shards
from orderlens.llm.tokenization import id_checksums, tokenizer_file
from orderlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    match_rules,
    train_url_model,
)
from orderlens.schema import LONG, schema_of
from orderlens.sources.tables import require_columns, table_path
from orderlens.workspace import scratch_folder

# Fixed allow/block rules, keyed by host (including subdomains) and path prefix.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Tokenizer files and, where applicable, their end-of-document token ids.
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 2
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Number of batches used to index a full table. Each batch is durable once written.
INDEX_BATCHES = 3


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its component."""
    components = simhash_components(_read_texts(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors by cosine similarity >= 0.9, marking each cluster's smallest id as kept."""
    return embedding_components(
        _read(spark, data_dir, "embeddings", "vec_id", "embedding")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on the rule labels."""
    pages = _read(spark, data_dir, "pages", "page_id", "url")
    model = train_url_model(match_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def repeated_lines(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count lines duplicated from earlier documents, and hash each document's remaining text."""
    index = DigestIndex(spark, index_dir or scratch_folder(spark))
    deduplicated = drop_repeated_lines(
        _read_texts(spark, data_dir), index, batches=INDEX_BATCHES
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group documents with identical text, marking each group's largest ``doc_id`` as kept."""
    index = DigestIndex(spark, index_dir or scratch_folder(spark))
    return find_exact_duplicates(
        _read_texts(spark, data_dir), index, "largest", batches=INDEX_BATCHES
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, and predict the language of every document."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    filters = train_language_filters(documents.filter(~held_out))
    unlabelled = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(unlabelled, filters).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences using best-fit decreasing."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        _read_texts(spark, data_dir), tokenizer_path, PACKING_END_ID, with_ids=False
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 50-word passages duplicated from earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    # The pattern skips single spaces, which are the common case and need no replacement.
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece, decode it again, and hash both results."""
    model_path = tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir)
    return encode_texts(_read_texts(spark, data_dir), model_path, decode=True).select(
        "doc_id",
        F.size("ids").cast(LONG).alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ORC, read them back, and return each document's location and checksum."""
    shard_dir = output_dir or scratch_folder(spark)
    tokenizer_path = tokenizer_file(SHARD_TOKENIZER, tokenizer_dir)
    write_token_shards(
        _read_texts(spark, data_dir), shard_dir, tokenizer_path, SHARD_END_ID
    )
    return with_computed_columns(
        read_token_shards(spark, shard_dir),
        ["ids"],
        lambda ids: [id_checksums(ids)],
        schema_of(ids_crc32=LONG),
        dropping=["ids"],
    )


QUERIES = (
    url_verdicts,
    language_predictions,
    exact_duplicates,
    repeated_lines,
    near_duplicate_texts,
    near_duplicate_embeddings,
    repeated_passages,
    sentencepiece_round_trip,
    packed_pieces,
    token_shards,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "documents", "doc_id", "text")


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    require_columns(df, columns, path)
    return df.select(*columns)
