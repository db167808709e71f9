"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Extra
columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.bpe import encode_texts
from loadlens.llm.exact_dedup import mark_duplicates
from loadlens.llm.frames import named, pack, unpack
from loadlens.llm.jaccard import drop_near_duplicates
from loadlens.llm.jobs import SOURCE_WEIGHTS, load_vocabulary
from loadlens.llm.language_id import fit_languages, identify_languages
from loadlens.llm.mixing import mix_sources, repeating_weights
from loadlens.runtime import materialize_table
from loadlens.sources.tables import read_table


def _pack_hidden_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only ``text`` and the given columns, packing the rest so that an operator cannot overwrite them."""
    return pack(docs, "text", **{name: F.col(name) for name in ("text", *columns)})


def _restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return unpack(packed_df, "text").select(*map(named, docs.columns))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are ambiguous to a model trained on the ``lang`` labels.

    Unlabelled rows are classified like the others, and duplicate rows get the same result. If no row has a label,
    no model can be trained and every text containing a letter is kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return _restore_columns(
        identify_languages(_pack_hidden_columns(docs), model).filter("NOT ambiguous"),
        docs,
    )


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return _restore_columns(
        mark_duplicates(_pack_hidden_columns(docs, "doc_id")).filter("kept"), docs
    )


def keep_dissimilar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts are always kept."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the words, then shuffle."""
    return _restore_columns(
        mix_sources(
            _pack_hidden_columns(docs, "doc_id", "source"),
            repeating_weights(SOURCE_WEIGHTS),
        ).rows,
        docs,
    )


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decoded_sha256``. Null text produces no tokens.

    The hash is computed on the decoded text, so consumers can verify that they have the right vocabulary. Existing
    columns with these names are overwritten, and a column named ``decoded`` is dropped.
    """
    encoded_df = encode_texts(docs, load_vocabulary(), round_trip=True)
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_distinct_texts),
    ("ngram_jaccard_join", keep_dissimilar_texts),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
