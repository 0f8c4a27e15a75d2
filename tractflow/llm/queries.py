"""The text operators applied to whole tables: each query takes (spark, folder with the tables) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.llm import contamination, hamming, interactions, language, lines, mixing, ngrams, quality, secrets, simhash, turns, urls
from tractflow.llm.frames import in_fold, stored, table

#: Target shares of a mixture's characters. The other sources divide the rest in proportion to their sizes.
SHARES = {"src0": 0.25, "src1": 0.10, "src2": 0.10}

URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated or thinned so that sources have their target shares, in random order."""
    return mixing.mix(table(spark, folder, "documents"), SHARES)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every long token and every value of a credential in the documents, with the probability that it is a key or password."""
    docs = table(spark, folder, "documents")
    return secrets.findings(docs, secrets.scanner(docs))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 4, 2)
    found = language.languages(docs, language.dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding among all."""
    codes = stored(hamming.sign_codes(table(spark, folder, "embeddings"), "vec_id", "embedding"), "hamming_codes")
    return hamming.nearest(codes, codes.where("id % 20 = 0"), k=10)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.length(F.translate(F.col("hit").cast("string"), "\0", "")).cast("long")
    ids = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), ids.alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a trigram model of six sevenths of them."""
    found = ngrams.scores(table(spark, folder, "documents"), ~in_fold("doc_id", 7, 2))
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels of two thirds of them."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = quality.scores(docs, quality.fit(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's url, and whether the page is allowed."""
    return urls.judge(table(spark, folder, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), width=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, signs and repetition in every document, and whether it is kept after its lines are cleaned."""
    found = lines.verdicts(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repaired_conversations(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The faults of every conversation in ``ids``, the cheapest edits that mend it, and a digest of the turns left."""
    found = turns.repaired(conversations, ids)
    left = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    return found.withColumn("repaired_sha256", F.sha2(left, 256)).drop("turns")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language in all 120 orders."""
    return interactions.interactions(interactions.failures(table(spark, folder, "documents"), table(spark, folder, "labels")))
