"""Tokenize full documents into token ids.

Ids are stored as little-endian unsigned 32-bit integers in a binary column, which is compact and can be
sliced and concatenated without a Python UDF.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from waycairn.llm.batches import map_rows, slice_by_size, utf8_values
from waycairn.llm.corpus import prepare_texts
from waycairn.llm.words import WordCache

TOKEN_DTYPE = np.dtype("<u4")

# Latin-1 letters, whose normalization does not depend on adjacent letters.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[[:punct:]]*)$"
_PROBE_TEXT = f" Two  words,\nÜber\tit's ÑANDÚ!? a1 {_LETTERS}{punctuation} "
# Encoding a batch uses about ten times its text size in memory.
_TEXT_BATCH_BYTES = 1 << 20
_LETTERS_CACHE_BYTES = 64 << 20
_REST_CACHE_BYTES = 16 << 20

# Maps an array of texts to the packed token ids of each.
_Encoder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file on the driver, and the end-of-document token id.

    Set ``by_words`` if the tokenizer ignores case and whitespace, and splits letters from punctuation.
    Each distinct word is then encoded once per task, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_words: bool = False


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` without truncation, append the end id, and return ``doc_id, ids``.

    Null or empty text produces only the end id. Rows with a null id are dropped, duplicate ids keep
    the minimum text, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(vocabulary.path).read_text(encoding="utf-8")
    )
    end_token = _pack_ids([vocabulary.end_id])
    make_encoder = _make_word_encoder if vocabulary.by_words else _make_text_encoder

    def make_encoder_check() -> Callable[[int], tuple]:
        tokenizer = _load_tokenizer(tokenizer_json.value)
        probe = pa.array([_PROBE_TEXT])
        return lambda _: (
            make_encoder(tokenizer)(probe) == _make_text_encoder(tokenizer)(probe),
        )

    # Validate on an executor: a loaded tokenizer uses over 20x its file size in memory, which the driver would never release.
    if not map_rows(
        spark.range(1, numPartitions=1), make_encoder_check, "agrees boolean"
    ).collect()[0]["agrees"]:
        raise ValueError(f"{vocabulary.path} cannot be applied word by word")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder(_load_tokenizer(tokenizer_json.value))
        for batch in batches:
            for rows in slice_by_size(batch, "text", _TEXT_BATCH_BYTES):
                ids = pc.binary_join_element_wise(encode(rows["text"]), end_token, b"")
                yield pa.record_batch({"doc_id": rows["doc_id"], "ids": ids})
        # Spark reuses this Python worker, and Arrow's memory pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    return prepare_texts(docs).mapInArrow(encode_batches, "doc_id long, ids binary")


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _make_elementwise_encoder(encode: Callable[[bytes], bytes]) -> _Encoder:
    return lambda texts: pa.array(list(map(encode, utf8_values(texts))), pa.binary())


def _encode_distinct(encode: _Encoder, texts: pa.Array) -> pa.Array:
    distinct = texts.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


def _make_text_encoder(tokenizer: Tokenizer) -> _Encoder:
    return _make_elementwise_encoder(partial(_encode_text, tokenizer))


def _make_word_encoder(tokenizer: Tokenizer) -> _Encoder:
    """Build an encoder that splits words and concatenates ids in Arrow, so Python encodes only distinct word parts.

    Most words are plain letters with optional trailing punctuation. The letters go directly to the
    tokenizer's model, since preprocessing them would double the cost. Punctuation and all other words
    go through the full tokenizer pipeline.
    """
    model = tokenizer.model
    translation_table = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _LETTERS
    }

    def tokenize_letters(letters: bytes) -> bytes:
        return _pack_ids(
            [
                token.id
                for token in model.tokenize(
                    letters.decode().translate(translation_table)
                )
            ]
        )

    encode_letters = _make_elementwise_encoder(
        WordCache(tokenize_letters, _LETTERS_CACHE_BYTES).__getitem__
    )
    encode_rest = _make_elementwise_encoder(
        WordCache(partial(_encode_text, tokenizer), _REST_CACHE_BYTES).__getitem__
    )

    def encode_words(words: pa.Array) -> pa.Array:
        letters, punct = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        letter_ids = _encode_distinct(
            encode_letters, pc.utf8_lower(letters.fill_null(""))
        )
        return pc.binary_join_element_wise(
            letter_ids, _encode_distinct(encode_rest, pc.coalesce(punct, words)), b""
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, _encode_distinct(encode_words, words.values)
            ),
            b"",
        )

    return encode_texts
