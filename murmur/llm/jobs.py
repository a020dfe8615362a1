"""Jobs over stored tables: each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import alignment, bpe, decontaminate, hosts, html_text, jaccard, langid, packing, quality, secrets, shards, urls, vectors, whitening
from murmur.llm.tables import stored
from murmur.session import read_table

#: A document is predicted good from this score on.
GOOD_SCORE = 0.3
#: The corpus was dealt to so many shards by a hash of the text, and now gets more.
OLD_SHARDS, NEW_SHARDS = 6, 8


def _fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number that depends on the id alone."""
    return F.crc32(doc_id.cast("string")) % folds


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; digests prove both directions."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode(documents, tokens="ids", decoded="plain")
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("plain", 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of three-word runs agree in 90 % or more."""
    return jaccard.near_duplicates(read_table(spark, root, "documents"), words=3, percent=90)


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules, and by its host's links where none fits."""
    return urls.judge(read_table(spark, root, "pages"))


def grow_shards(spark: SparkSession, root: str) -> DataFrame:
    """Move documents from six hash shards to eight of equal size, with the fewest moved bytes."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held = documents.withColumn("old_shard", F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(OLD_SHARDS)).cast("int"))
    moved = shards.reshard(held, NEW_SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard"
    )
    return shards.number_rows(moved).withColumn("grown_shard", F.lit(None).cast("int"))


def group_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings of equal label whose cosine is 0.93 or more."""
    return vectors.near_duplicates(read_table(spark, root, "embeddings"), cosine=0.93)


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat test passages, and of which items.

    ``n_near`` counts the items that only come close, with words moved by up
    to two places.
    """
    found = decontaminate.find_test_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    exact = F.filter("matches", lambda m: m.exact)
    hit = F.array_distinct(F.flatten(F.transform(exact, lambda m: F.sequence(m.start, m.end - 1))))
    items = F.array_distinct(F.transform(exact, lambda m: m.item_id.cast("string")))
    near = F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size(hit).cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.size(exact) > 0).alias("contaminated"),
        F.size(F.array_except(near, items)).cast("bigint").alias("n_near"),
    )


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract(pages, html_text.learn_weights(pages)).withColumn("n_chars", F.length("text").cast("bigint"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a third of the ids is held out of training."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold(F.col("doc_id"), 3) == 1, F.lit(False))
    models = langid.train(documents.where(~held_out))
    return langid.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), models).drop("text")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a fifth of the ids is held out of training."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = quality.fit(documents, read_table(spark, root, "labels").where(~held_out))
    scored = quality.score(documents.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count the secrets of every document and list where they stand."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.scan(documents, spans="found").select("doc_id", "found")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.listed(F.filter("found", lambda s: s.kind != "guess")), 256).alias("base_sha256"),
        secrets.listed(F.col("found")).alias("spans"),
    )


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight widest whitened components of every usable embedding, one row each.

    ``identity_error`` says how far the whitened table's own covariance is
    from the identity.
    """
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    rows = stored(whitening.transform(vectors, model, kept=8).drop("embedding"), "whitened")
    error = whitening.identity_error(rows, min(8, len(model.explained)))
    shares = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    long = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
    return long.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document go in training sequences of 4,096 tokens."""
    pieces = packing.cut(read_table(spark, root, "documents").select("doc_id", "text"))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(checked, order=["doc_id", "piece", "ids_crc32"])


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual the matches are in the corpus."""
    aligned = alignment.align(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"}).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def host_trust_report(spark: SparkSession, root: str) -> DataFrame:
    """Trust and distrust of every host that linked pages name, to review whom to block."""
    return hosts.report(read_table(spark, root, "linked_pages"), read_table(spark, root, "host_reviews"))
