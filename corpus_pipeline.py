"""From raw documents to packed training sequences: filter twice, deduplicate, pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes every row of ``docs``. Both filters are
fitted on the labelled documents in the ``sf_dir`` directory, independently of ``docs``, so the
classifier still trains on negative examples that the rule-based filter has removed.

Every stage treats null text as empty, never truncates long text, and returns an empty result for
empty input. The first three stages preserve all input columns, including extras, and their values.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, struct

from lapsewise.functions.numbers import quoted
from lapsewise.llm.jaccard_join import drop_near_duplicates
from lapsewise.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from lapsewise.llm.quality_classifier import score_quality, train_quality_classifier
from lapsewise.llm.quality_rules import apply_rules, calibrate_rules
from lapsewise.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    WORD_VOCABULARY,
    read_documents,
    read_labels,
)
from lapsewise.llm.signals import with_signals
from lapsewise.llm.subwords import Subwords, vocabulary_path
from lapsewise.session import create_session
from lapsewise.sources.scratch import make_key_filter, materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Drops null and short texts, but not duplicates.

    Falls back to corpus-wide thresholds when the language is null, missing or has too few labels.
    Without labels, only the base rules apply.
    """
    labels_df = read_labels(spark, sf_dir)
    labelled_docs = make_key_filter(labels_df, ["doc_id"])(
        read_documents(spark, sf_dir)
    )
    thresholds = calibrate_rules(with_signals(labelled_docs), labels_df)
    input_df = docs.select(
        *({"lang"} & set(docs.columns)), "text", _pack_other_columns(docs)
    )
    return _restore_input_columns(
        apply_rules(with_signals(input_df), thresholds).where("kept"), docs
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a quality score of at least 0.7. Duplicates get the same score.

    If either class is missing from the labels, the model is constant and all documents are kept.
    """
    model = train_quality_classifier(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    if not model.tables:
        return docs
    input_df = docs.select("text", _pack_other_columns(docs))
    return _restore_input_columns(
        score_quality(input_df, model).where("predicted = 1"), docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster.

    Null ids sort last, and ties are broken by a hash of the text. Null and blank texts never match
    other documents and are kept, except that rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``ids`` and position in a 4,096-token sequence.

    Every row is packed, including empty and duplicate ones. Chunks of equal length are
    interchangeable, and each is assigned one of the slots of that length. Other columns are dropped.
    """
    tokenizer = Subwords.load(vocabulary_path(WORD_VOCABULARY))
    chunks_df = split_into_pieces(docs, tokenizer, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    return pack_pieces(chunks_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", deduplicate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame) -> Column:
    """Nest all columns except ``text`` in a struct so that operators cannot overwrite them."""
    return struct("*").dropFields("text").alias("others")


def _restore_input_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select("text", "others.*").select(*map(quoted, docs.columns))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(create_session(), args.data)).write.parquet(args.out)


if __name__ == "__main__":
    main()
