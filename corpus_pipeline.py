"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
return the `documents` schema; extra columns are dropped. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from linkpace.llm.bpe import encode_texts
from linkpace.llm.jaccard_join import drop_near_duplicates
from linkpace.llm.jobs import TRAINING_MIX, read_table, get_word_tokenizer_path
from linkpace.llm.language import UNDETERMINED, identify_languages, train_language_model
from linkpace.llm.line_dedup import dedup_lines
from linkpace.llm.mixing import mix_sources
from linkpace.llm.scratch import keep

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to keep bilingual documents, such as those with long quotations.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language and drop documents with no dominant language.

    The model is trained on the input's labels. Texts that are null, empty or contain no letters are dropped,
    a null `lang` is filled in, and duplicate rows are preserved.
    """
    predictions_df = identify_languages(docs, train_language_model(docs))
    valid_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return valid_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    `n_chars` is recomputed. Texts that were already null or empty pass through, as do duplicate rows.
    """
    deduped_df = dedup_lines(docs).filter(
        (col("n_lines_removed") == 0) | col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and empty texts never match and pass through. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), words=5, similarity=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix. Documents appear once per epoch that uses them; those with no words are excluded."""
    return mix_sources(docs, TRAINING_MIX).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and the round-tripped `decoded` text. A null text has no tokens."""
    return encode_texts(
        docs.select(*DOCUMENT_COLUMNS), get_word_tokenizer_path(), decoded=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("mix_sources", mix_to_target_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each output as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
