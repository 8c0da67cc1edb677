"""Jobs that run each corpus operator with its production settings on a full table from the input directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.files import output_folder
from rimecast.llm import (
    decontamination,
    language,
    line_dedup,
    neighbours,
    ngram_model,
    pieces,
    repeats,
    sharding,
    simhash,
    warc,
)
from rimecast.llm.frames import stage_to_parquet
from rimecast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table (documents, benchmark, embeddings or pages) without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def load_corpus_sql(name: str) -> str:
    """Load a job's equivalent DuckDB query from the ``sql`` directory. The queries assume unique document ids."""
    return (files("rimecast.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of the document id as a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.where(F.col("vec_id") % 20 == 0)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in a new 'archive' subdirectory, then read back each record's metadata."""
    archive_dir = f"{output_folder(spark, output_dir)}/archive"
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records_df = stage_to_parquet(
        warc.read_archive(spark, archive_dir)
        .withColumn("size", F.length("payload"))
        .drop("payload", "url")
    )
    responses_df = (
        records_df.where("record_type = 'response'")
        .select("record_id", "page_id", "size")
        .distinct()
    )
    return records_df.join(
        stage_to_parquet(responses_df.toDF("refers_to", "response", "full_size")),
        "refers_to",
        "left",
    ).select(
        "page_id",
        F.coalesce("size", "full_size").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("response").alias("refers_to"),
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 16 shards clustered by language, source and size to a new 'corpus' subdirectory, and list their rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    sized_df = docs.withColumn("size", F.length(text_bytes).cast("long") + 1)
    sharded_df = sharding.write_shards(
        sized_df,
        f"{output_folder(spark, output_dir)}/corpus",
        ["lang", "source", "size"],
    )
    return sharded_df.select(
        "doc_id",
        "size",
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents flagged and held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = _in_fold(2, 4)
    predictions_df = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return each document's removal counts and remaining content hash."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained with a 10% holdout."""
    blocks = ngram_model.tokenize(
        read_corpus_table(spark, data_dir, "documents"), held_out=_in_fold(0, 10)
    )
    model = ngram_model.train_ngram_model(blocks)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores_df = ngram_model.score_documents(blocks, model)
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match benchmark text, with a count and hash of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and return each document's remaining text and removed line count."""
    deduplicated_df = line_dedup.delete_repeated_runs(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        F.size("deleted_lines").cast("long").alias("n_removed"),
        "text",
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, token count, and whether the ids decode back to its text."""
    encoded_df = pieces.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), model_path
    )
    return encoded_df.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    )


CORPUS_JOBS = {
    job.__name__: job
    for job in (
        simhash_groups,
        nearest_vectors,
        archived_pages,
        hilbert_shards,
        language_predictions,
        repeated_substrings,
        ngram_scores,
        benchmark_contamination,
        deduplicated_lines,
        piece_tokens,
    )
}
