"""Token ids in files of length-delimited binary records, with a separate index of their offsets.

A record is the payload's length (8 bytes), the masked checksum of these bytes
(4), the payload, its masked checksum (4) and a line feed. The payload is the
document id (8 bytes), the bytes per token id (1) and the ids; integers are
little-endian. Checksums are CRC-32, rotated and shifted by a constant so that
a checksum of data that holds checksums stays sound.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.storage import shared_folder, written
from cohortlens.llm.text_arrays import blocks, text_bytes

#: Bytes of text whose tokens go to one file, about. A file is read as a whole.
FILE_TEXT_BYTES = 12 << 20
#: Bytes of text whose distinct words are encoded together, about; a longer text is a block of its own.
BLOCK_TEXT_BYTES = 12 << 20
WORDS_PER_CALL = 2000
#: A word of letters that stay one letter each when normalised and lower-cased, and the ASCII punctuation after it.
LETTERS_AND_PUNCTUATION = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<ending>[[:punct:]]*)$"
_HEAD = struct.Struct("<QI")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(doc_id: int, ids: bytes, width: int) -> bytes:
    payload = struct.pack("<qB", doc_id, width) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload)), b"\n"])


def records(content: memoryview, at: int = 0) -> Iterator[tuple[int, int, np.ndarray]]:
    """Offset, document id and token ids of each record from a record's offset on; raises on a damaged one."""
    while at < len(content):
        length, checksum = _HEAD.unpack_from(content, at)
        payload = content[at + 12 : at + 12 + length]
        if checksum != masked_checksum(content[at : at + 8]) or content[at + 12 + length : at + 17 + length] != struct.pack("<I", masked_checksum(payload)) + b"\n":
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = struct.unpack_from("<qB", payload)
        yield at, doc_id, np.frombuffer(payload, dtype=f"<u{width}", offset=9)
        at += 17 + length


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Token ids of texts, word by word, for a tokenizer that drops white space.

    Arrow splits the texts at hand and numbers their distinct words, so each is
    encoded once, many in one call; a token's place in the call's text tells its
    word. Punctuation after plain letters is a part of its own, so "end." and "end,"
    share one. After other letters it stays, as normalising can split off a mark
    that the tokenizer joins with it. Nothing is kept between calls.
    """

    def __init__(self, tokenizer, width: int):
        self.tokenizer, self.type = tokenizer, f"<u{width}"

    def _encode_each(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and each word's first one, with one more at the end."""
        ids, firsts, count = [np.zeros(0, dtype=self.type)], [], 0
        for i in range(0, len(words), WORDS_PER_CALL):
            some = words.slice(i, WORDS_PER_CALL)
            text = pc.binary_join(pa.ListArray.from_arrays([0, len(some)], some), " ")[0].as_py()
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            lengths = pc.utf8_length(some).to_numpy().astype(np.int64) + 1
            places = np.fromiter((start for start, _ in encoding.offsets), dtype=np.int64, count=len(encoding.ids))
            firsts.append(count + np.searchsorted(places, np.cumsum(lengths) - lengths))
            ids.append(np.array(encoding.ids, dtype=self.type))
            count += len(encoding.ids)
        return np.concatenate(ids), np.concatenate([*firsts, [count]]).astype(np.int64)

    def encode(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = split.flatten().dictionary_encode()
        words = found.dictionary
        cut = pc.extract_regex(words, LETTERS_AND_PUNCTUATION)
        stems, endings = pc.if_else(cut.is_null(), words, cut.field("stem")), pc.if_else(cut.is_null(), "", cut.field("ending"))
        parts = pa.concat_arrays([stems, endings]).dictionary_encode()
        ids, first = self._encode_each(parts.dictionary)

        # Every word is its stem and its ending; then every text is its words.
        part = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        lengths = first[part + 1] - first[part]
        ids = ids[_spans(first[part], lengths)]
        lengths = lengths.reshape(-1, 2).sum(axis=1)
        word = found.indices.to_numpy()
        ids = ids[_spans((np.cumsum(lengths) - lengths)[word], lengths[word])]
        ends = np.concatenate([[0], np.cumsum(lengths[word])])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """Kept by the Python worker from task to task."""
    return Tokenizer.from_str(tokenizer_json)


def _encode(tokenizer_json: str, end_id: int, by_word: bool):
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        end = end_id.to_bytes(width, "little")
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for first, last in blocks(offsets, BLOCK_TEXT_BYTES):
                part = batch.slice(first, last - first)
                if by_word:
                    found = WordEncoder(tokenizer, width).encode(part.column("text"))
                else:
                    texts = (text or "" for text in part.column("text").to_pylist())
                    found = [np.array(tokenizer.encode(x, add_special_tokens=False).ids, dtype=f"<u{width}").tobytes() for x in texts]
                # The writer adds the line feed.
                out = [framed(doc_id, ids + end, width)[:-1] for doc_id, ids in zip(part.column("doc_id").to_pylist(), found)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
    """Encode every text, end it with ``end_id`` and write the records in ascending order of ``doc_id``.

    Files sort by name in that order. The tokenizer travels with the job, so
    only this process reads ``tokenizer_file``. ``by_word`` encodes every
    distinct word once; it is right only for tokenizers that drop white space.
    A null text is empty; repeated ids are written as often as they occur.
    Spark's text writer stores the records, as it commits each file once
    whatever becomes of its executor. The offsets go to ``path``-index.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    encoded = (
        texts.repartitionByRange(size // FILE_TEXT_BYTES + 1, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_encode(tokenizer_json, end_id, by_word), "record binary")
    )
    encoded.select(F.col("record").cast("string")).write.text(path, lineSep="\n")
    spark = documents.sparkSession
    read_token_files(spark, path, with_ids=False).drop("ids").write.parquet(f"{path}-index")


def _read(with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file"), batch.column("content")):
                rows, start = [], 0
                for offset, doc_id, ids in records(memoryview(content.as_buffer()).cast("B")):
                    rows.append((name.as_py(), offset, doc_id, start, len(ids), ids.astype("<u4").tobytes() if with_ids else None))
                    start += len(ids)
                    if len(rows) == 512:
                        yield _rows(rows)
                        rows = []
                if rows:
                    yield _rows(rows)

    return read


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["file", "offset", "doc_id", "start_in_file", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every record of the files, checked: ``file, offset, doc_id, start_in_file, n_tokens, ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, or
    null without ``with_ids``.
    """
    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInArrow(_read(with_ids), "file string, offset long, doc_id long, start_in_file long, n_tokens long, ids binary")


def read_records(index_rows: DataFrame, path: str) -> DataFrame:
    """Only the records that rows of the index (``file, offset``) name, such as a shuffled sample: ``doc_id, ids``.

    Files without a wanted record are not read, and records between are skipped.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offsets in zip(batch.column("content"), batch.column("offsets")):
                content = memoryview(content.as_buffer()).cast("B")
                found = [next(records(content, offset)) for offset in offsets.as_py()]
                ids = pa.array([ids.astype("<u4").tobytes() for _, _, ids in found], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([doc_id for _, doc_id, _ in found], pa.int64()), ids], ["doc_id", "ids"])

    spark = index_rows.sparkSession
    wanted = written(index_rows.groupBy("file").agg(F.collect_list("offset").alias("offsets")), "wanted")
    names = [row.file for row in wanted.select("file").collect()]
    if not names:
        return spark.createDataFrame([], "doc_id long, ids binary")
    files = spark.read.format("binaryFile").load([f"{path}/{name}" for name in names])
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.join(wanted, "file").select("content", "offsets").mapInArrow(pick, "doc_id long, ids binary")


def token_stream_positions(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document in the whole stream of token ids, with a checksum of its ids."""
    sizes = spark.read.parquet(f"{path}-index").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    read = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return read.join(starts, "file").select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def token_files_report(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report what the files hold for each of them."""
    path = shared_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, word_tokenizer(tokenizer_dir), end_id=1, by_word=True)
    return token_stream_positions(spark, path)


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """File of the tokenizer with word ends, in the given folder or in ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
