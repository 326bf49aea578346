"""Corpus jobs of ``(spark, data_dir)`` over the ``<table>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartflow.llm import (boilerplate, byte_bpe, chat, exact, filter_audit, language, mixing, near, passages, quality,
                          token_files, whitening)
from cartflow.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted, then read back: digests of turns and of learned text."""
    formatted = chat.format_reply_trees(chat.threads(turns))
    back = formatted.select(
        F.col("tree").alias("conv_id"), "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(chat.read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    scored = quality.score_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "broken_rules")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one kept of its group of equal texts."""
    marked = exact.mark_copies(table(spark, data_dir, "documents").select("doc_id", "text"))
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def site_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every web page without the lines its site repeats."""
    pages = table(spark, data_dir, "pages").select(
        "page_id", boilerplate.url_host(F.col("url")).alias("host"),
        boilerplate.html_lines(F.col("html")).alias("text"))
    return boilerplate.drop_site_lines(pages).select(
        "page.page_id", "page.host", "text", "n_lines", "n_dropped")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix = mixing.mix_sources(docs, weights_in_turn())
    return mix.select("doc.doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def weights_in_turn() -> Column:
    """Sources weigh 1, 2 and 3 in turn, in the order of their names."""
    return (F.col("position") - 1) % 3 + 1


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    encoded = byte_bpe.encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"))
    back = byte_bpe.decode_ids(encoded.select("doc.doc_id", "ids"))
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files written for all documents and read back: places and checksums."""
    docs, folder = table(spark, data_dir, "documents"), fresh_dir(spark, "token-files")
    token_files.write_tokens(docs, folder)
    back = token_files.read_tokens(spark, folder, docs.schema["doc_id"].dataType.simpleString())
    return back.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"),
                       token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = language.train_filters(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return language.identify(docs.select("doc_id", "text"), filters).select(
        "doc.doc_id", F.col("language").alias("lang_pred"), "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document: three-word runs, 85 percent."""
    return near.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents have from earlier ones."""
    return passages.repeated_passages(table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every source, in all orders of the five."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(
        *(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    judged = filter_audit.text_masks(docs).select("doc.*", "digest", "mask").join(labels, "doc_id", "left")
    masks = filter_audit.with_repeats(judged, "doc_id", "digest", "mask", 16, ["good", "toxic"], ["part"])
    return filter_audit.audit_filters(masks, "ABCDE", of_interest=["good", "toxic"])


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in 32 uncorrelated components of equal variance, a row for each component."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding")).alias("vector"))
    model = whitening.fit_whitening(vectors)
    error = whitening.identity_error(whitening.whiten(vectors, model))
    return whitening.whiten(vectors, model).select(
        "doc.vec_id", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(list(model.explained)), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"))
