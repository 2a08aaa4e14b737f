"""Encode and decode a corpus with byte-level BPE.

Spark counts the words of the whole corpus. The most frequent are tokenized once and compiled with their ids into
a minimal transducer. It is written to the shared folder, fetched by every executor (including replacements for lost
ones) and memory-mapped by the workers. Words missing from the transducer fall back to exact BPE merging, so the ids
never depend on the lexicon: they match those of the tokenizers library without added special tokens.

Ids are packed in a binary column as little-endian unsigned 32-bit integers, the format training data loaders read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.llm.bpe.merges import ByteBpe, BpeMerger
from fourleaf.llm.bpe.splitting import WordSplitter
from fourleaf.llm.bpe.transducer import Transducer, compile_transducer
from fourleaf.llm.frames import sanitize_text
from fourleaf.llm.texts import (
    ChunkFunction,
    WordCache,
    buffers,
    chunks,
    concat_binary_rows,
    limit_arrow_batch_size,
    with_text_columns,
)
from fourleaf.workspace import materialize, generate_folder_path, scratch

MAX_LEXICON_WORDS = 100_000

_MAX_ENTRY_BYTES = 64
_CHUNK_BYTES = 2 << 20
_MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer's broadcast tables and the `SparkFiles` name of its transducer."""

    tables: Broadcast
    file_name: str
    n_words: int


def count_words(docs: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """Return each pre-tokenized `word` in the corpus with its count `n`. Counts are pre-aggregated within each task."""
    special_tokens = list(bpe.special_ids)

    def merge_counts(counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.concat_arrays(counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"word": sums["values"].cast(pa.binary()), "n": sums["counts_sum"]}
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(special_tokens)
        pending = []
        for batch in batches:
            for chunk in chunks(batch[0], _CHUNK_BYTES):
                pending.append(
                    splitter(batch[0][chunk])[0].cast(pa.binary()).value_counts()
                )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    yield from merge_counts(pending)
                    pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts_df = (
        limit_arrow_batch_size(docs)
        .select(sanitize_text(text))
        .mapInArrow(count_partition, "word binary, n bigint")
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def _collect_top_words(counts_df: DataFrame, limit: int) -> pa.Array:
    """Collect words down to the lowest count cutoff that selects at most `limit`, without sorting the words."""
    with scratch(counts_df.sparkSession):
        candidates_df = materialize(
            counts_df.filter(f"n > 1 AND length(word) <= {_MAX_ENTRY_BYTES}")
        )
        histogram = candidates_df.groupBy("n").count().orderBy(F.desc("n")).take(limit)
        cumulative_sizes = accumulate(n_words for _, n_words in histogram)
        cutoff = min(
            (n for (n, _), size in zip(histogram, cumulative_sizes) if size <= limit),
            default=None,
        )
        top_words = (
            candidates_df.filter(F.col("n") >= F.lit(cutoff)).select("word").toArrow()
        )
    return top_words["word"].combine_chunks().cast(pa.large_binary())


def _distribute_transducer(spark: SparkSession, serialized: bytes) -> str:
    location = generate_folder_path(spark, "lexicon")
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    try:
        stream.write(serialized)
    finally:
        stream.close()
    spark.sparkContext.addFile(location)
    return path.getName()


def build_lexicon(
    docs: DataFrame,
    bpe: ByteBpe,
    text: str = "text",
    max_words: int = MAX_LEXICON_WORDS,
) -> Lexicon:
    """Build a lexicon from the special tokens and up to `max_words` of the most frequent words in `docs`.

    The lexicon can be used with any corpus. If `docs` is empty, it contains only the special tokens.
    """
    words = _collect_top_words(count_words(docs, bpe, text), max_words)
    ids = (
        tuple(np.frombuffer(packed, "<u4").tolist())
        for packed in BpeMerger(bpe)(words).to_pylist()
    )
    entries = dict(zip(words.to_pylist(), ids)) | {
        token: (id_,) for token, id_ in bpe.special_ids.items()
    }
    spark = docs.sparkSession
    return Lexicon(
        spark.sparkContext.broadcast(tuple(bpe)),
        _distribute_transducer(spark, compile_transducer(entries)),
        len(entries),
    )


def make_text_encoder(
    bpe: ByteBpe, transducer: Transducer
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as packed token ids."""
    splitter = WordSplitter(bpe.special_ids)
    merger = BpeMerger(bpe)

    def encode_words(words: pa.Array) -> pa.Array:
        ids, is_known = transducer.translate(words)
        return pc.replace_with_mask(
            ids, pa.array(~is_known), merger(words.filter(~is_known))
        )

    cache = WordCache(encode_words)

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, offsets = splitter(texts)
        return concat_binary_rows(cache(words), offsets)

    return encode_texts


def make_text_decoder(bpe: ByteBpe) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes packed token ids to texts."""
    tokens = pa.array([*bpe.tokens, b""], pa.large_binary())

    def decode_ids(packed: pa.Array) -> pa.Array:
        data, offsets = buffers(packed)
        if (offsets % 4).any():
            raise ValueError("Packed ids must have four bytes each.")
        text_bytes = concat_binary_rows(
            tokens.take(np.minimum(data.view("<u4"), len(bpe.tokens))), offsets // 4
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
                pa.string(),
            )

    return decode_ids


def encode(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    ids: str = "ids",
    decoded: str | None = None,
) -> DataFrame:
    """Add an `ids` column with each full text's packed token ids. Set `decoded` to also decode them in the same task.

    Null or empty text produces no ids. A special token's string is encoded as that token. Neither texts nor words
    have a length limit, duplicate rows are encoded identically, and empty input gives empty output.
    """

    def init_task() -> ChunkFunction:
        bpe = ByteBpe(*lexicon.tables.value)
        encoder = make_text_encoder(
            bpe, Transducer(np.memmap(SparkFiles.get(lexicon.file_name), mode="r"))
        )
        decoder = make_text_decoder(bpe)

        def encode_chunk(texts: pa.Array) -> dict:
            packed = encoder(texts)
            return {ids: packed} | ({decoded: decoder(packed)} if decoded else {})

        return encode_chunk

    schema = f"`{ids}` binary" + (f", `{decoded}` string" if decoded else "")
    return with_text_columns(docs, text, schema, init_task, _CHUNK_BYTES)


def decode(
    df: DataFrame, bpe: ByteBpe, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Add a `text` column decoded from the packed `ids`, including special tokens.

    Null ids decode to the empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_tables = df.sparkSession.sparkContext.broadcast(tuple(bpe))

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = make_text_decoder(ByteBpe(*broadcast_tables.value))
        return (
            decoder(packed[chunk])
            for packed in batches
            for chunk in chunks(packed, _CHUNK_BYTES)
        )

    return df.withColumn(text, decode_batches(F.coalesce(ids, F.lit(b""))))
