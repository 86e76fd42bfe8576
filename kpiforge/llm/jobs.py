"""One function per text job: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.arrays import NO_ID
from kpiforge.llm.codes import encode_vectors, fit_codebooks
from kpiforge.llm.contamination import find_items
from kpiforge.llm.fertility import judge_texts, measure_texts
from kpiforge.llm.fingerprints import as_text, likeness, with_next, with_samples
from kpiforge.llm.packed import read_token_files, write_token_files
from kpiforge.llm.quality import fit_quality, score_quality
from kpiforge.llm.repeats import remove_repeats
from kpiforge.llm.shards import shuffle_into_shards
from kpiforge.llm.similar import similar_groups
from kpiforge.llm.storage import stored
from kpiforge.llm.tokens import piece_round_trip
from kpiforge.llm.urls import judge_urls
from kpiforge.llm.vectors import usable_vectors
from kpiforge.llm.whitening import fit_whitening, whiten
from kpiforge.session import shared_dir


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def words_by_space(text: str) -> F.Column:
    """The text's words joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its words, how many lie in passages of 20 words that occur earlier, and a digest of the rest."""
    kept = remove_repeats(_table(spark, source, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words_by_space("text"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its distinct shingles of 4 words, and the group it belongs to by links of 85 % similarity."""
    return similar_groups(_table(spark, source, "documents"), length=4, percent=85)


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all texts as byte-level token ids in Huffman-coded files, and reads back where each document lies."""
    path = f"{shared_dir(spark)}/kpiforge-llm/tokens-{uuid.uuid4().hex}"
    write_token_files(_table(spark, source, "documents"), path, tokenizer or vocabulary("byte_bpe_50k.json"), end_id=2)
    out = read_token_files(spark, path)
    return out.withColumn("doc_id", F.expr(f"nullif(doc_id, {NO_ID}L)"))


def piece_ids(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Per document: the number and a digest of its sentencepiece ids, and a digest of the text decoded from them."""
    coded = piece_round_trip(_table(spark, source, "documents"), model or vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def _held_out() -> F.Column:
    """A fifth of all ids, kept apart from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def scored_documents(documents: DataFrame, labels: DataFrame, score: str = "score") -> DataFrame:
    """The documents with a quality score learnt from the labels (doc_id, quality) that aren't held out."""
    learnt = labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return score_quality(documents, fit_quality(documents, learnt), score)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Per document: a quality score from 0 to 1, and 1 if that keeps the document."""
    documents = _table(spark, source, "documents").select("doc_id", "text")
    return (scored_documents(documents, _table(spark, source, "labels"))
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")))


def benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """The benchmark table's items with their last sentence as the answer, and all before it as the question."""
    last = r"(?s)^(.*[.!?]\s+)?(\S.*)$"
    text = F.rtrim(F.col("text"))
    return _table(spark, source, "benchmark").select(
        "item_id", F.regexp_extract(text, last, 1).alias("question"), F.regexp_extract(text, last, 2).alias("answer"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in the documents: doc_id, item_id, BM25 score and the overlap of question and answer."""
    return find_items(_table(spark, source, "documents"), benchmark_items(spark, source))


#: Host, path and verdict of each rule.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Per page: the host and path of its url, the rule that fits best, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, source, "pages").select("page_id", "url"), rules).drop("url")


def training_shards(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its place in one of 8 shards of equally many documents, in uniform random order, and its size and checksum there."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(_table(spark, source, "documents"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its fingerprint, and its likeness to an edited version of itself and to the next document.

    The edited text ends with the start of the next document in place of its own second half.
    """
    given = _table(spark, source, "documents").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows, order = with_next(given)
    half = "length(text) div 2"
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn(
        "edited", F.expr(f"concat(substring(text, 1, cast(length(text) - {half} as int)), substring(coalesce(next_text, ''), 1, cast({half} as int)))")).drop("next_text")
    rows = with_samples(with_samples(rows, "text", "samples"), "edited", "edited_samples")
    rows = rows.select("doc_id", "guest", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       "samples", "edited_samples", F.lead("samples").over(order).alias("next_samples"))
    return rows.where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", as_text("samples").alias("fingerprint"), as_text("edited_samples").alias("edited_fingerprint"),
        likeness("samples", "edited_samples").alias("near_edited"), likeness("samples", "next_samples").alias("near_next"))


def fertility_verdicts(spark: SparkSession, source: str, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Per document: counts of words, symbols and repetitions, and whether two public vocabularies fit its text as they should."""
    documents = _table(spark, source, "documents").select("doc_id", "lang", "text")
    measured = measure_texts(documents, ranks or vocabulary("byte_bpe_multi_50k.tiktoken"), pieces or vocabulary("piece_bpe_32k.model"))
    return judge_texts(stored(measured.drop("text"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "byte_share", "token_entropy")


def vector_codes(spark: SparkSession, source: str) -> DataFrame:
    """Per embedding: its code of 16 bytes, the squared error of that, and the error of all vectors with its label."""
    rows, size = usable_vectors(_table(spark, source, "embeddings"), "embedding")
    books = fit_codebooks(rows, "embedding", size, "vec_id")
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    coded = stored(encode_vectors(rows, "embedding", books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, source: str, components: int = 16) -> DataFrame:
    """Per embedding and principal axis: its whitened coordinate, and how much of the variance the axis explains."""
    rows, size = usable_vectors(_table(spark, source, "embeddings").select("vec_id", "embedding"), "embedding")
    fitted = fit_whitening(rows, "embedding", size, components)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return (whiten(rows, "embedding", size, fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))
