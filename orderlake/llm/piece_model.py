"""Load a SentencePiece model and inspect its vocabulary."""

import os
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto

DEFAULT_FILE = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def load_model(path: str | None = None) -> ModelProto:
    """Load the model at `path`, or the default model from `$TOKENIZER_DIR`."""
    return ModelProto.FromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
    )


def text_pieces(model: ModelProto) -> dict[str, int]:
    """Map each normal (text) piece to its id, replacing space marks with plain spaces."""
    pieces = enumerate(model.pieces)
    return {
        entry.piece.replace(SPACE_MARK, " "): piece_id
        for piece_id, entry in pieces
        if entry.type == entry.NORMAL
    }


def find_boundary_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of byte pairs that never occur inside a piece or character, and so are always token boundaries."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary
