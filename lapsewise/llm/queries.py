"""Named corpus queries, each a function of ``(spark, data_dir)``.

Queries read ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``) and
``labels.parquet`` (``doc_id``, ``quality``) from ``data_dir``, and vocabularies from TOKENIZER_DIR.
Large outputs such as token ids are reported as checksums, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from lapsewise.llm.fingerprints import containment, fingerprint
from lapsewise.llm.frames import (
    assign_fold,
    hash_sorted_values,
    sanitize_text,
    with_struct_fields,
)
from lapsewise.llm.jaccard_join import similar_groups
from lapsewise.llm.language_id import identify_languages, train_language_profiles
from lapsewise.llm.language_model import (
    score_by_language_model,
    subword_ids,
    train_language_model,
)
from lapsewise.llm.packing import split_into_pieces, pack_pieces
from lapsewise.llm.piece_codec import PieceCodec
from lapsewise.llm.prefix_trie import prefix_trie
from lapsewise.llm.quality_classifier import score_quality, train_quality_classifier
from lapsewise.llm.quality_rules import apply_rules, calibrate_rules
from lapsewise.llm.secret_scan import BASE_RULES, REPORT_RULES, scan_secrets
from lapsewise.llm.sharding import assign_shards
from lapsewise.llm.signals import with_signals
from lapsewise.llm.source_divergence import source_divergence
from lapsewise.llm.subwords import Subwords, vocabulary_path
from lapsewise.llm.token_files import read_token_files, write_token_files
from lapsewise.llm.unigram import WordLookup, count_words
from lapsewise.sources import files
from lapsewise.sources.scratch import materialize, new_scratch_path
from lapsewise.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

FILE_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_TOKENS = 4096
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_documents(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    columns = ["doc_id", "text", *required_cols]
    return read_table(spark, files.join(data_dir, "documents.parquet"), columns)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, files.join(data_dir, "labels.parquet"), ["doc_id", "quality"]
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["conv_id", "turn", "role", "text"]
    return read_table(spark, files.join(data_dir, "conversations.parquet"), columns)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, then read back each one's offset, length and ids checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer = Subwords.load(vocabulary_path(BYTE_VOCABULARY))
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer, FILE_END_ID
    )
    tokens = read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return their positions."""
    tokenizer = Subwords.load(vocabulary_path(WORD_VOCABULARY))
    pieces = split_into_pieces(
        read_documents(spark, data_dir), tokenizer, SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 size-balanced shards; ``slot`` is its position there."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    key_cols = ["doc_id", "text_crc32"]
    map_dir = new_scratch_path(spark, "slots")
    return assign_shards(records, col("size"), key_cols, N_SHARDS, map_dir).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the decoded text."""
    codec = PieceCodec.load(vocabulary_path(PIECE_VOCABULARY))
    return with_struct_fields(
        read_documents(spark, data_dir), codec.round_trip("text")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles trained on an 80% split."""
    docs = read_documents(spark, data_dir, "lang").withColumn(
        "held_out", assign_fold(5) == 0
    )
    profiles = train_language_profiles(docs.where("NOT held_out"))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), profiles, keep_text=False
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.75 on 5-word shingle sets."""
    return similar_groups(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under attention and unigram models trained on 90%."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    docs = docs.withColumn("held_out", assign_fold(10) == 0)
    word_counts = count_words(docs.where("NOT held_out"))
    tokenizer = Subwords.load(vocabulary_path(WORD_VOCABULARY))
    lookup = WordLookup(docs, word_counts, ids=subword_ids(tokenizer))
    model = train_language_model(lookup.rows.where("NOT held_out"), tokenizer)
    scored = lookup.with_scores(
        materialize(score_by_language_model(lookup.rows, model))
    )
    train_tokens = lit(word_counts.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the rules calibrated for its language."""
    docs = read_documents(spark, data_dir)
    docs = docs.select(
        *(name for name in ("doc_id", "lang", "text") if name in docs.columns)
    )
    signals = materialize(with_signals(docs).drop("text"))
    cutoffs = calibrate_rules(signals, read_labels(spark, data_dir))
    return apply_rules(signals, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "guarantee",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, with a classifier trained on 75%."""
    docs = read_documents(spark, data_dir).withColumn("held_out", assign_fold(4) == 2)
    model = train_quality_classifier(
        docs.where("NOT held_out"), read_labels(spark, data_dir)
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences and each source's top 200 distinctive terms by language."""
    return source_divergence(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds.

    An ``assign`` span runs from the start of the name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return scan_secrets(docs, REPORT_RULES).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def revision_report(texts: DataFrame) -> DataFrame:
    """Report the containment of each ``text`` in its revision (``edited``) and in ``next_text``.

    Fingerprints are hex-encoded. Null text is treated as empty, and empty text is contained only
    in empty text. Long text is not truncated, all rows are preserved, and input columns other than
    ``doc_id`` are dropped.
    """

    def to_hex_string(col_name: str) -> Column:
        return array_join(transform(col_name, lambda chunk: F.hex(chunk)), " ")

    fingerprints = texts.select(
        "doc_id",
        length(sanitize_text()).cast("long").alias("n_chars"),
        sha2(sanitize_text("edited"), 256).alias("edited_sha256"),
        fingerprint("text").alias("own"),
        fingerprint("edited").alias("of_edited"),
        fingerprint("next_text").alias("of_next"),
    )
    return fingerprints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        to_hex_string("own").alias("fingerprint"),
        to_hex_string("of_edited").alias("edited_fingerprint"),
        containment("own", "of_edited").alias("near_edited"),
        containment("own", "of_next").alias("near_next"),
    )


def prefix_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the ``prefix_trie`` nodes, each with a digest of the conversations that end there.

    Token savings assume one token per byte.
    """
    trie = prefix_trie(turns, conversations)
    return trie.nodes.join(
        hash_sorted_values(trie.ends, "node", "conv_id"), "node", "left"
    ).select(
        col("conv_id").cast("long"),
        "depth",
        col("parent_conv_id").cast("long"),
        "n_convs",
        "n_children",
        "n_leaves",
        col("saved_bytes").alias("saved_tokens"),
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )
