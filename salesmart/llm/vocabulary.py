"""Token ids from public tokenizer files, in batches, with repeated pieces encoded once.

A SentencePiece BPE vocabulary has no piece in which a space follows another
character, so no merge crosses the start of a run of spaces. Texts are split
there, which bounds what the library sees at once and lets each worker keep
the ids of pieces it has met. Other vocabularies encode whole texts.

The file's bytes travel with the job, so executors need no local copy.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from typing import NamedTuple

import numpy as np

KEPT_PIECES = 500_000
_SPACE = "▁"
_UNITS = re.compile(f"{_SPACE}({_SPACE}*[^{_SPACE}]*)")


def _units(text: str) -> list[str]:
    """A text split before each run of spaces, without the run's first space, which the library adds again."""
    if not text:
        return []
    if "  " in text or _SPACE in text or text[0] == " " or text[-1] == " ":
        return _UNITS.findall(_SPACE + text.replace(" ", _SPACE))
    return text.split(" ")


#: How byte-level rank files split a text before merging.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """A tokenizer file: ``.model`` for sentencepiece, ``.tiktoken`` for tiktoken, ``.json`` for tokenizers."""

    kind: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as f:
            return cls({"model": "sentencepiece", "tiktoken": "tiktoken"}.get(path.rpartition(".")[2], "tokenizers"), f.read())


class Encoder:
    """Encodes texts to little-endian token ids: 2 bytes each if the vocabulary allows, else 4."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.kind == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            self.model = SentencePieceProcessor(model_proto=vocabulary.content)
            size = self.model.get_piece_size()
            self.by_units = not any(re.search(f"[^{_SPACE}]{_SPACE}", self.model.id_to_piece(i)) for i in range(size))
            self.encode_all = lambda texts: self.model.encode(texts, num_threads=1)
        elif vocabulary.kind == "tiktoken":
            from tiktoken import Encoding

            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.content.splitlines())}
            self.model = Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={})
            size, self.by_units = max(ranks.values()) + 1, False
            self.encode_all = lambda texts: map(self.model.encode_ordinary, texts)
        else:
            from tokenizers import Tokenizer

            self.model = Tokenizer.from_str(vocabulary.content.decode())
            self.model.no_padding()
            self.model.no_truncation()
            size, self.by_units = self.model.get_vocab_size(), False
            self.encode_all = lambda texts: [e.ids for e in self.model.encode_batch(texts, add_special_tokens=False)]
        self.code = "H" if size <= 1 << 16 else "I"
        self.dtype = np.dtype("<u2" if self.code == "H" else "<u4")
        # the library drops a text that is one space, but a space at the end of a text is a token
        self.space = array(self.code, [self.model.piece_to_id(_SPACE)]).tobytes() if self.by_units else b""
        self.pieces: dict[str, bytes] = {"": self.space}

    def _packed(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, ids).tobytes() for ids in self.encode_all(texts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_units:
            return self._packed(texts)
        units = [_units(t) for t in texts]
        new = set().union(*units).difference(self.pieces)
        if len(self.pieces) + len(new) > KEPT_PIECES:
            self.pieces = {"": self.space}
            new = set().union(*units).difference(self.pieces)
        order = list(new)
        self.pieces.update(zip(order, self._packed(order), strict=True))
        return [b"".join(map(self.pieces.__getitem__, row)) for row in units]


_encoders: dict[Vocabulary, Encoder] = {}


def encoder(vocabulary: Vocabulary) -> Encoder:
    """The worker's encoder for a vocabulary; made once."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = Encoder(vocabulary)
    return _encoders[vocabulary]
