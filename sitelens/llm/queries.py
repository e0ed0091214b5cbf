"""The corpus operations over a folder of stored tables.

Each function takes a session and the folder, applies one operation to all of
``documents`` and returns what it decided or made for each document, piece or
finding.  Long outputs (ids, texts) are reduced to their checksums.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens import workspace
from sitelens.llm import (
    byte_language,
    harmonic_packing,
    order_minhash,
    quality_outliers,
    ranked_search,
    secret_forest,
    set_sketch,
    shuffled_shards,
    token_counts,
    training_order,
    unigram_pieces,
    url_rules,
    whitening,
)
from sitelens.llm.native import let
from sitelens.llm.storage import load

SHARDS = 40
TOKEN_LIMIT = 4096


def reference_sql(name: str) -> str:
    """The SQL text ``sql/<name>.sql``, which states what a query returns."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "documents")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts, base limits and the outlier verdict per document."""
    return quality_outliers.quality_verdicts(_documents(spark, base_dir), "doc_id")


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each 2048-token sequence lies in the shards written in training order."""
    path = workspace.fresh_dir(spark, "training-order")
    index = training_order.materialised(_documents(spark, base_dir), path)
    return index.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def shuffled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of each document after the shuffle into 40 shards, and
    its shard if there were 41."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, base_dir).withColumn("size", (F.octet_length(text) + 16).cast("long"))
    return shuffled_shards.shuffled(docs, "doc_id", "size", SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        shuffled_shards.shard_of(F.col("doc_id"), SHARDS + 1, 0).alias("grown_shard"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language per document; the network learns from four fifths."""
    docs = _documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net = byte_language.fitted(docs.where(~held_out))
    return byte_language.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), net).drop("text")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count per document, and whether it is over 4096."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, token_counts.model_file())
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component per document, by sets of two-word shingles."""
    return set_sketch.near_duplicates(_documents(spark, base_dir), words=2)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of each document's unigram pieces, and whether they
    spell the text again."""
    model = token_counts.model_file()
    docs = _documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = unigram_pieces.decoded(unigram_pieces.encoded(docs, model), model)
    return both.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        F.xxhash64("piece_ids").alias("ids_hash"),
        (F.col("decoded_text") == F.col("text")).alias("round_trip"),
    )


#: documents in a range of ids, and the most ranges there are: beyond that they
#: grow, and their sorts spill
ROWS_PER_RANGE = 4096
MAX_RANGES = 1 << 16


def _constant(numbers: list, kind: str) -> Column:
    """One array literal, however many numbers it has."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")


def _range_of(number: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` behind the first are at most
    ``number``, found in two steps of about the root of their count."""
    step = int(len(cuts) ** 0.5) + 1
    below = lambda some: F.size(F.filter(some, lambda c: c <= number))
    coarse = below(_constant(cuts[::step], "long")) - 1
    return let(coarse, lambda c: c * step + below(F.slice(_constant(cuts, "long"), c * step + 1, F.lit(step))) - 1)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint per document and of an edited copy, whose last quarter is
    replaced by the beginning of the next document, with their likeness and
    that of the next document.

    Documents meet their successors in ranges of ids: the first document of a
    range also goes to the end of the range before it.
    """
    docs = _documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, least = docs.agg(F.count("*"), F.min("doc_id")).first()
    ranges = max(1, min(rows // ROWS_PER_RANGE, MAX_RANGES))
    shares = _constant([i / ranges for i in range(1, ranges)], "double")
    inner = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] if ranges > 1 else []
    cuts = sorted({least or 0, *inner})

    place = _range_of(F.col("doc_id"), cuts)
    before = F.when(F.get(_constant(cuts, "long"), F.col("range")) == F.col("doc_id"), F.pmod(F.col("range") - 1, F.lit(len(cuts))))
    marked = order_minhash.with_fingerprint(docs, "text", "print").withColumn("range", place.cast("int"))
    copies = F.array_compact(F.array(F.struct(F.col("range"), F.lit(False).alias("copy")), F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("copy")))))
    spread = marked.withColumn("to", F.explode(copies)).select("doc_id", "text", "print", "to.*")
    ahead = Window.partitionBy("range").orderBy("copy", "doc_id")
    following = spread.withColumns({"next_text": F.lead("text").over(ahead), "next_print": F.lead("print").over(ahead)})

    n, kept = F.length("text"), F.length("text") - F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), kept), F.substring("next_text", F.lit(1), n - kept))
    both = following.where("NOT copy").select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    return order_minhash.with_fingerprint(both, "edited", "edited_print").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("print")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        order_minhash.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate for a credential, with the forest's verdict."""
    return secret_forest.scanned(_documents(spark, base_dir))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = harmonic_packing.packed(_documents(spark, base_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


#: host, beginning of the path, verdict
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row per vector and leading component with the whitened value."""
    vectors = load(spark, base_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fitted(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    found = whitening.with_whitening(vectors, model)
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, model.explained))[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search.best_documents(_documents(spark, base_dir), load(spark, base_dir, "benchmark"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged(load(spark, base_dir, "pages"), rules, "page_id")
