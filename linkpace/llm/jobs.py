"""Predefined jobs that run each operator on a full table from a `<table>.parquet` file directory, as in production."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from linkpace.llm.bpe import encode_texts
from linkpace.llm.embedding_dedup import dedup_embeddings
from linkpace.llm.jaccard_join import jaccard_components
from linkpace.llm.language import identify_languages, train_language_model
from linkpace.llm.line_dedup import dedup_lines
from linkpace.llm.mixing import ANY, MixtureConfig, mix_sources
from linkpace.llm.neighbours import nearest_neighbours
from linkpace.llm.pii import pseudonymize
from linkpace.llm.suffix_dedup import dedup_substrings
from linkpace.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, is_low_quality

# Session config holding the pseudonymization key. Spark redacts configs with `secret` in their name from its logs.
PSEUDONYM_SECRET_CONF = "spark.linkpace.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "anyone who reads this can undo the pseudonyms"

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

TRAINING_MIX = MixtureConfig(
    domains={f"src{n}": "news" if n < 16 else "books" for n in range(10, 20)},
    weights={("web",): 5, ("news",): 3, ("books",): 2, (ANY, "en"): 3},
    corpus_share=0.8,
    max_epochs=2,
)


def get_word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the BPE vocabulary with end-of-word markers in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        get_word_tokenizer_path(),
        packed=True,
        decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors at a cosine similarity of at least 0.98, and flag one per group to keep."""
    return dedup_embeddings(read_table(spark, data_dir, "embeddings"), min_cosine=0.98)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400 bytes or more, returning removal counts and a digest of the remaining text."""
    return dedup_substrings(
        read_table(spark, data_dir, "documents"), min_length=400
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "bigint(nvl(octet_length(text), 0) - octet_length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product, excluding self-matches, for each vector id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled for the training mix, with one row per occurrence."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def held_out() -> Column:
    """Return a predicate for the held-out split, the third of the documents excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, using a model trained without the held-out split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing lines with a word similarity of at least 0.8 to an earlier line."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"), similarity=0.8)
    return deduplicated.select("doc_id", "text", "n_lines", "n_lines_removed")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), words=3, similarity=0.9
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document. Falls back to an insecure public key if no session secret is configured."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, _INSECURE_DEFAULT_KEY).encode()
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(replaced)) AS n_replaced", "replaced"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its path template's share of low-quality pages."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), is_low_quality(col("html")), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )
