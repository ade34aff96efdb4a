"""The operators of this package applied to whole tables, with production settings.

Each job takes the session and the folder of the tables and returns its report lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouprisk.llm import chat_format
from grouprisk.llm.collocations import find_collocations
from grouprisk.llm.decontamination import find_contamination
from grouprisk.llm.exact_copies import find_copies
from grouprisk.llm.language_id import fold, label_languages, learn_languages
from grouprisk.llm.lexical_search import index_documents, search
from grouprisk.llm.mixing import mix_sources
from grouprisk.llm.near_duplicates import join_similar
from grouprisk.llm.piece_encoding import decode_ids, encode_texts
from grouprisk.llm.quality_resampling import resample
from grouprisk.llm.repeated_text import find_repeats
from grouprisk.llm.sharding import assign_shards
from grouprisk.llm.token_counts import count_tokens
from grouprisk.sources.tables import read_table

#: Shards of the training corpus.
SHARDS = tuple(f"shard-{k:04d}" for k in range(1024))
#: Labelled good documents that the importance weights are learned from, at most.
TARGET_DOCS = 100_000
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats text that starts earlier in the corpus, and what is left."""
    return find_repeats(documents(spark, data_dir)).drop("spans")


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and which items."""
    found = find_contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "spans",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the shard it belongs to."""
    return assign_shards(documents(spark, data_dir), SHARDS)


def sample_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by how much they read like good ones, and keep as many as are good.

    Good are documents labelled as of high quality and not toxic. Their share of all labelled
    documents is the share of the corpus that is kept. At most :data:`TARGET_DOCS` good documents, picked by
    the hash of their id, are read to learn what good ones are like.
    """
    docs = documents(spark, data_dir)
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    labels = read_table(spark, data_dir, "labels").where("quality is not null").select("doc_id", good.alias("good"))
    share = labels.agg(F.avg(F.col("good").cast("double"))).first()[0]
    target = labels.where("good").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCS)
    target = docs.join(F.broadcast(target), "doc_id", "left_semi")
    return resample(docs, target, 1.0 if share is None else share)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document. The tokenizer's folder defaults to the variable TOKENIZER_DIR."""
    return count_tokens(documents(spark, data_dir), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. A fifth of them is held out from what the model learns."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id")) == 0
    labelled = label_languages(docs, learn_languages(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations as formatted for training, read back from the formatted text."""
    return chat_format.summarise_conversations(chat_format.format_turns(conversations))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many copies of each document the training mix takes, so that sources meet their targets."""
    return mix_sources(documents(spark, data_dir))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-identical documents that each document belongs to."""
    return join_similar(documents(spark, data_dir))


def find_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another but for whitespace."""
    return find_copies(documents(spark, data_dir))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to.

    The model's folder defaults to the variable TOKENIZER_DIR.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return decode_ids(encode_texts(documents(spark, data_dir), model), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return search(index_documents(documents(spark, data_dir)), read_table(spark, data_dir, "benchmark"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most firmly."""
    return find_collocations(documents(spark, data_dir))
