"""Tokenize words into SentencePiece pieces with a Viterbi search that reuses common prefixes."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import inf
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL = "piece_bpe_32k.model"
# The symbol that model files use for the space at the start of a word.
SPACE_MARKER = "▁"
_MAX_CACHED_PAIRS = 400_000


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with space markers decoded. `surfaces` maps each id to its bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    by_merges: bool
    marks_first_word: bool


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    It must be a lossless BPE or unigram model: no text normalization, byte fallback enabled, and
    no user-defined pieces.
    """
    model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(model_path.read_bytes())
    piece_types = ModelProto.SentencePiece
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, entry in enumerate(model.pieces):
        piece = entry.piece.replace(SPACE_MARKER, " ")
        surface = model.trainer_spec.unk_surface.encode() * (
            entry.type == piece_types.UNKNOWN
        )
        if entry.type == piece_types.BYTE:
            surface = bytes.fromhex(piece[3:5])
            byte_ids[surface[0]] = piece_id
        elif entry.type == piece_types.NORMAL:
            ids[piece], scores[piece], surface = piece_id, entry.score, piece.encode()
        surfaces.append(surface)

    normalizer = model.normalizer_spec
    model_type = model.trainer_spec.model_type
    if (
        model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or len(byte_ids) < 256
        or any(entry.type == piece_types.USER_DEFINED for entry in model.pieces)
    ):
        raise ValueError(f"{model_path} is not a lossless BPE or unigram model")
    ids_by_byte = [byte_ids[byte] for byte in range(256)]
    return PieceModel(
        ids,
        scores,
        ids_by_byte,
        surfaces,
        model_type == TrainerSpec.BPE,
        normalizer.add_dummy_prefix,
    )


@dataclass
class Segmenter:
    """Per-task Viterbi search over the lattice of a model's pieces.

    For a unigram model, the forward score of a prefix is the maximum sum of piece scores. A BPE
    model's scores only rank merges, and summing them would give ids that it was not trained on.
    Instead, the BPE result is the unique path on which no adjacent pair would merge if encoded in
    isolation, so a transition scores 0 if its piece can follow the previous one and is otherwise
    disallowed.
    """

    model: PieceModel
    _beginnings: set[str] = field(init=False)
    _verdicts: dict[tuple[str, str], bool] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        self._beginnings = {p[:n] for p in self.model.ids for n in range(2, len(p) + 1)}

    def segment(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Yield each word's piece ids. Sorted input amounts to a depth-first trie traversal.

        `path` holds the nodes from the root to the current one, each with its forward score, its
        best last piece and the piece prefixes that end there. Only new nodes are computed.
        """
        path, prev_word = [(0.0, "", [])], ""
        viterbi_step = self._last_merged if self.model.by_merges else self._likeliest
        for word in words:
            prefix_length = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for char in word[prefix_length:]:
                prefixes = [
                    extended
                    for p in path[-1][2]
                    if (extended := p + char) in self._beginnings
                ]
                prefixes.append(char)
                path.append(viterbi_step(path, prefixes))
            prev_word = word
            yield self._read_back(path)

    def _likeliest(self, path: list[tuple], prefixes: list[str]) -> tuple:
        scores = self.model.scores
        candidates = [
            (path[-len(p)][0] + scores[p], len(p), p) for p in prefixes if p in scores
        ]
        score, _, piece = max(candidates, default=(path[-1][0], 1, prefixes[-1]))
        return score, piece, prefixes

    def _last_merged(self, path: list[tuple], prefixes: list[str]) -> tuple:
        for piece in prefixes[:-1]:
            if piece in self.model.ids:
                pair = (path[-len(piece)][1], piece)
                if (allowed := self._verdicts.get(pair)) is None:
                    if len(self._verdicts) >= _MAX_CACHED_PAIRS:
                        self._verdicts.clear()
                    allowed = self._verdicts[pair] = self._may_follow(*pair)
                if allowed:
                    return 0.0, piece, prefixes
        return 0.0, prefixes[-1], prefixes

    def _may_follow(self, left: str, right: str) -> bool:
        """Check whether BPE-encoding `left + right` produces `right` as the last piece."""
        symbols = list(left + right)
        get_score = self.model.scores.get
        merge_scores = [
            get_score(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while (best_score := max(merge_scores, default=-inf)) > -inf:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -inf)
        return symbols[-1] == right

    def _read_back(self, path: list[tuple]) -> list[int]:
        ids, depth = [], len(path) - 1
        while depth:
            piece = path[depth][1]
            if (piece_id := self.model.ids.get(piece)) is None:
                ids.extend(
                    self.model.byte_ids[byte] for byte in reversed(piece.encode())
                )
            else:
                ids.append(piece_id)
            depth -= len(piece)
        return ids[::-1]
