"""Encoders that match the tokenizer library's token ids exactly, without BOS/EOS tokens, truncation or padding."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tiercast.llm.arrays import (
    balanced_slices,
    from_list_array,
    lengths_to_offsets,
    row_sums,
    to_list_array,
)
from tiercast.llm.texts import TextBytes, in_range, is_alphanumeric, is_space

ENCODING_BATCH_BYTES = 2 * 2**20
MAX_REMEMBERED_PIECES = 400_000

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100, U+0101, ...
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoder(path: str, special_strings: bool = True) -> "Encoder":
    """Load a ``.model`` (sentencepiece) or ``.json`` (tokenizers) file. Executors do not need access to the file.

    If ``special_strings`` is false, special token strings in the input are encoded as ordinary text.
    """
    content = Path(path).read_bytes()
    if str(path).endswith(".model"):
        return SentencePieceEncoder(content)
    encoder_cls = (
        ByteLevelEncoder
        if ByteLevelEncoder.supports(json.loads(content))
        else TokenizersEncoder
    )
    return encoder_cls(content, special_strings)


class Encoder:
    """Base class for encoding a batch of texts without truncation."""

    vocabulary_size: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return from_list_array(_to_id_list_array(self._encode_each(texts.to_pylist())))

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(len, self._encode_each(texts.to_pylist())), np.int64, len(texts)
        )

    def token_id(self, token: str) -> int | None:
        raise NotImplementedError

    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        raise NotImplementedError


class SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = self._processor.get_piece_size()

    def token_id(self, token: str) -> int | None:
        piece_id = self._processor.piece_to_id(token)
        return piece_id if self._processor.id_to_piece(piece_id) == token else None

    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        return map(self._processor.encode, texts)


class TokenizersEncoder(Encoder):
    def __init__(self, content: bytes, special_strings: bool):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special_strings = special_strings
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

    def token_id(self, token: str) -> int | None:
        return self._tokenizer.token_to_id(token)

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = not self._special_strings
        for batch in batched(texts, 256):
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    list(batch), add_special_tokens=False
                )
            )


class ByteLevelEncoder(TokenizersEncoder):
    """Splits texts at guaranteed token boundaries and caches the token ids of each distinct piece.

    The standard byte-level regex always splits between a visible character and whitespace, and between an alphanumeric
    character and punctuation, and it never looks behind such a boundary. Concatenating the ids of the pieces therefore
    gives the same result as encoding the whole text.
    """

    def __init__(self, content: bytes, special_strings: bool):
        super().__init__(content, special_strings)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._may_begin_piece = ~is_alphanumeric(np.arange(256, dtype=np.uint8))
        self._may_begin_piece[list(added_token_chars.encode())] = False
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @staticmethod
    def supports(description: dict) -> bool:
        pre_tokenizer = description["pre_tokenizer"] or {}
        added_tokens = description["added_tokens"]
        return (
            description["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not description["model"].get("dropout")
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, offsets = self._split(TextBytes.of(texts))
        ids, piece_offsets = from_list_array(
            pa.chunked_array(self._encode_pieces(pieces), self._known_ids.type)
        )
        return ids, piece_offsets[offsets]

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces, offsets = self._split(TextBytes.of(texts))
        lengths = pa.chunked_array(
            (ids.value_lengths() for ids in self._encode_pieces(pieces)), pa.int32()
        )
        return row_sums(lengths.to_numpy().astype(np.int64), offsets)

    def _split(self, texts: TextBytes) -> tuple[TextBytes, np.ndarray]:
        data = texts.data
        after_visible, after_alnum = np.zeros((2, len(data)), bool)
        after_visible[1:] = in_range(data[:-1], 0x21, 0x7E)
        after_alnum[1:] = after_visible[1:] & is_alphanumeric(data[:-1])
        # Characters with these UTF-8 lead bytes are never whitespace.
        after_visible[2:] |= in_range(data[:-2], 0xC3, 0xDF)
        after_visible[3:] |= in_range(data[:-3], 0xE4, 0xEF)
        return texts.cut(
            self._may_begin_piece.take(data)
            & (after_alnum | (after_visible & is_space(data)))
        )

    def _encode_pieces(self, pieces: TextBytes) -> Iterator[pa.ListArray]:
        for start, stop in balanced_slices(pieces.offsets, ENCODING_BATCH_BYTES):
            # Frequent pieces tend to appear early, so keep the oldest cache entries and evict the rest.
            n_cached = min(len(self._known), MAX_REMEMBERED_PIECES)
            dict_encoded = pa.concat_arrays(
                [self._known[:n_cached], pieces.rows(start, stop).to_arrow()]
            ).dictionary_encode()
            new_pieces = (
                dict_encoded.dictionary[n_cached:]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            self._known_ids = pa.concat_arrays(
                [
                    self._known_ids[:n_cached],
                    _to_id_list_array(self._encode_each(new_pieces)),
                ]
            )
            self._known = dict_encoded.dictionary
            yield self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        """Encode each text. Single Latin words skip pre-tokenization and go straight to the model, which is much faster."""
        word_mask = [bool(_LATIN_WORD.fullmatch(text)) for text in texts]
        non_word_ids = super()._encode_each(
            [
                text
                for text, is_word in zip(texts, word_mask, strict=True)
                if not is_word
            ]
        )
        tokenize = self._tokenizer.model.tokenize
        for text, is_word in zip(texts, word_mask, strict=True):
            if is_word:
                yield [
                    token.id
                    for token in tokenize(
                        text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
            else:
                yield next(non_word_ids)


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    id_lists = list(map(tuple, id_lists))
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return to_list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32),
        lengths_to_offsets(lengths),
    )
