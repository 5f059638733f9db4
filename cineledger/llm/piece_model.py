"""Lookup tables for encoding with a SentencePiece BPE model by piece matching and lattice relaxation.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). To check this for any pair, the model stores
each piece's merge trace: the sequence of merges that builds it from its characters.
"""

from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import sentencepiece

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """BPE lookup tables keyed by piece id. Pieces are stored as UTF-8 with the space marker replaced by a space."""

    serialized: bytes
    # The decoded bytes of each piece, in the middle of a text and at its start.
    surfaces: list[bytes]
    opening_surfaces: list[bytes]
    unknown_id: int
    byte_ids: np.ndarray
    # The pieces reachable through merges, and the byte pairs that are adjacent in any of them.
    reachable: np.ndarray
    adjacent_bytes: np.ndarray
    # Mergeable pairs, encoded as ``left * vocab_size + right`` in ascending order, and their merge scores.
    merges: np.ndarray
    merge_scores: np.ndarray
    # Indexed by piece and merge step: the score of the next merge, and the first and last parts before that merge.
    step_scores: np.ndarray
    first_parts: np.ndarray
    last_parts: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each pair, whether BPE encodes the concatenated text as exactly those two pieces.

        Both merge traces are replayed in score order, with ties going to the leftmost merge, until both finish or
        a merge across the boundary takes priority.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        max_steps = self.step_scores.shape[1]
        left = left.astype(np.int64) * max_steps
        right = right.astype(np.int64) * max_steps
        while len(active_pairs):
            boundary_pairs = self.last_parts.take(left).astype(np.int64) * len(
                self.surfaces
            ) + self.first_parts.take(right)
            merge_idx = np.searchsorted(self.merges, boundary_pairs).clip(
                max=len(self.merges) - 1
            )
            boundary_scores = np.where(
                self.merges[merge_idx] == boundary_pairs,
                self.merge_scores[merge_idx],
                -np.inf,
            )
            left_scores = self.step_scores.take(left)
            right_scores = self.step_scores.take(right)
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_compatible[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_first = left_scores >= right_scores
            active_pairs = active_pairs[is_active]
            left = (left + left_first)[is_active]
            right = (right + ~left_first)[is_active]
        return is_compatible


@lru_cache(maxsize=4)
def load_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file, which must be a BPE model with byte fallback."""
    serialized = Path(path).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    ids = list(range(processor.get_piece_size()))
    tokens = processor.id_to_piece(ids)
    scores = processor.get_score(ids)
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    # BPE scores are ranks, whereas unigram scores are log probabilities.
    if (
        not all(processor.is_byte(byte_ids))
        or any(processor.is_unused(ids))
        or any(score % 1 for score in scores)
    ):
        raise ValueError(f"{path} is not a plain BPE model with byte fallback.")
    special_surfaces = {
        piece_id: processor.decode([piece_id]).encode()
        for piece_id in ids
        if processor.is_control(piece_id)
    }
    special_surfaces |= {
        processor.unk_id(): processor.decode([processor.unk_id()]).encode()
    }
    special_surfaces |= {
        piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
    }
    vocab = {
        token.replace(SPACE_MARK, " "): piece_id
        for piece_id, token in enumerate(tokens)
        if piece_id not in special_surfaces
    }
    surfaces = [
        special_surfaces.get(piece_id, token.replace(SPACE_MARK, " ").encode())
        for piece_id, token in enumerate(tokens)
    ]
    dummy_prefix = b" " if processor.normalize("a").startswith(SPACE_MARK) else b""
    opening_surfaces = [
        text if piece_id in special_surfaces else text.removeprefix(dummy_prefix)
        for piece_id, text in enumerate(surfaces)
    ]

    merge_traces = {
        piece_id: steps
        for text, piece_id in vocab.items()
        if (steps := _trace_bpe_merges(text, vocab, scores))
    }
    shape = len(ids), max(map(len, merge_traces.values()))
    step_scores = np.full(shape, -np.inf, np.float32)
    first_parts, last_parts = (
        np.broadcast_to(np.int32(ids)[:, None], shape).copy() for _ in range(2)
    )
    adjacent_bytes = np.zeros((256, 256), bool)
    for piece_id, steps in merge_traces.items():
        trace_idx = piece_id, slice(len(steps))
        step_scores[trace_idx], first_parts[trace_idx], last_parts[trace_idx] = zip(
            *steps
        )
        adjacent_bytes[list(surfaces[piece_id][:-1]), list(surfaces[piece_id][1:])] = (
            True
        )
    merges = sorted(
        (vocab[text[:split]] * len(ids) + vocab[text[split:]], scores[piece_id])
        for text, piece_id in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    )
    return PieceModel(
        serialized=serialized,
        surfaces=surfaces,
        opening_surfaces=opening_surfaces,
        unknown_id=processor.unk_id(),
        byte_ids=np.int32(byte_ids),
        reachable=np.int32(sorted(merge_traces, key=surfaces.__getitem__)),
        adjacent_bytes=adjacent_bytes,
        merges=np.int64([pair for pair, _ in merges]),
        merge_scores=np.float32([score for _, score in merges]),
        step_scores=step_scores,
        first_parts=first_parts,
        last_parts=last_parts,
    )


def _trace_bpe_merges(
    text: str, vocab: dict[str, int], scores: list[float]
) -> list[tuple[float, int, int]] | None:
    """Return the BPE merge steps for ``text``, ending with the final state, or None if it never becomes one piece."""
    parts, steps = list(text), []
    if not all(part in vocab for part in parts):
        raise ValueError(f"The piece {text!r} has a character that is no piece itself.")
    while len(parts) > 1:
        pairs = enumerate(map(str.__add__, parts, parts[1:]))
        candidates = [
            (-scores[vocab[pair]], position)
            for position, pair in pairs
            if pair in vocab
        ]
        if not candidates:
            return None
        rank, position = min(candidates)
        steps.append((-rank, vocab[parts[0]], vocab[parts[-1]]))
        parts[position : position + 2] = [parts[position] + parts[position + 1]]
    return [*steps, (-np.inf, vocab[text], vocab[text])]
