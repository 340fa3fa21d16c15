"""The operators applied to whole tables: each function takes a session and
the folder of the tables and returns one row per document, page or vector."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from deedflow.llm import alignment, code_search, jaccard_join, main_text, mixing, packing, personal_data, repeated_text, token_files, toxicity, url_filter, vector_links
from deedflow.llm.tokens import crc32_of_ids
from deedflow.session import scratch_path

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@F.pandas_udf(LongType())
def _ids_crc32(ids: pd.Series) -> pd.Series:
    return ids.map(crc32_of_ids)


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors at cosine 0.9."""
    return vector_links.link_vectors(_table(spark, sf_dir, "embeddings"), cosine=0.9)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    text = main_text.extracted_text("html").alias("text")
    return _table(spark, sf_dir, "pages").select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's pieces lie in sequences of 2,048 tokens."""
    pieces = packing.tokenized_pieces(
        _table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048
    )
    digests = pieces.select("doc_id", "piece", "start", "length", _ids_crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(digests, capacity=2048)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(
        _table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2, path=path
    )
    return token_files.read_token_files(spark, path)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return jaccard_join.jaccard_components(_table(spark, sf_dir, "documents"), words=4, percent=85)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix weighted 5, 2, 1 takes."""
    sized = mixing.document_sizes(_table(spark, sf_dir, "documents"))
    return mixing.mix_sources(sized, weights=(5, 2, 1), total_share=1.5, max_repeat=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, never teaches."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out ones."""
    scores = toxicity.score_toxicity(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), teaches=~held_out()
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of each document without text repeated elsewhere."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth vector."""
    codes = code_search.sign_codes(_table(spark, sf_dir, "embeddings"))
    return code_search.top_k_by_hamming(codes, codes.where("id % 100 = 0"), k=10)


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's URL by rules and language models."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "difference")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    aligned = alignment.align_documents(
        _table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    return alignment.link_statistics(aligned).withColumnRenamed("digest", "groups_sha256")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what plain
    patterns find, and all spans with those that the trained field adds."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"), personal_data.labelled_table(spark))
    base = F.filter("spans", lambda s: s.base)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
