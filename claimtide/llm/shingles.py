"""Convert texts to word shingle sets and compare two bounded slices of those sets."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimtide.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each non-null text's distinct `width`-word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words
    yields one shingle containing all of them, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[non_empty]
    encoded = words.filter(non_empty).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * width] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    n_words = np.bincount(text_indices, minlength=len(texts))
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    signed = hashes.view(np.int64)
    starts = lengths_to_offsets(n_words + width)
    sorted_hashes = (
        np.sort(signed[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def to_list_array(sets: list[np.ndarray]) -> pa.Array:
    """Convert sets of hashes to an Arrow list array."""
    values = np.concatenate([np.empty(0, np.int64), *sets])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(hashes) for hashes in sets]), values
    )


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Similarity-join two slices of a block, or self-join one, without materializing the pairs.

    Returns one row per linked set: `source` (its name), `target` (the representative of its
    connected component in this tile) and `n_links` (the number of documents it links to in this
    tile). Links within a `clique` are already known and are skipped.
    """
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for probe, matches in _iter_similar_sets(tile, threshold):
        n_links[probe] += copies[matches].sum()
        n_links[matches] += copies[probe]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = roots[probe]
    columns = {
        "source": tile["name"],
        "target": tile["name"].take(roots),
        "n_links": n_links,
    }
    return pa.table(columns).filter(n_links > 0)


def _iter_similar_sets(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left-slice row index with the right-slice rows that meet the Jaccard threshold."""
    sizes, prefix_sizes, levels, slices = (
        tile[name].to_numpy().astype(np.int64)
        for name in ("size", "prefix", "level", "slice")
    )
    left, right = (
        np.flatnonzero(slices == tile[side][0].as_py()) for side in ("left", "right")
    )
    if not len(left) or not len(right):
        return
    starts = lengths_to_offsets(sizes)[:-1]
    _, tokens = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    bitsets = _build_bitsets(tokens, sizes)

    # Inverted index of the right slice's prefixes: one boolean row per token, plus an empty row.
    indexed_tokens, rows = np.unique(
        tokens[concat_ranges(starts[right], prefix_sizes[right])], return_inverse=True
    )
    index = np.zeros((len(indexed_tokens) + 1, len(right)), bool)
    index[rows, np.repeat(np.arange(len(right)), prefix_sizes[right])] = True
    token_to_row = np.full(tokens.max() + 1, len(indexed_tokens))
    token_to_row[indexed_tokens] = np.arange(len(indexed_tokens))

    numerator, denominator = threshold.as_integer_ratio()
    entries = tile["entries"].to_numpy()
    cliques = tile["clique"].fill_null(-1).to_numpy()
    for probe in left:
        hits = index[
            token_to_row[tokens[starts[probe] : starts[probe] + prefix_sizes[probe]]]
        ]
        # A pair can appear in several blocks. Count it only in its rarest shared token's block.
        in_block = np.zeros(len(hits), bool)
        in_block[entries[probe]] = True
        candidates = right[
            (hits.sum(axis=0) >= np.minimum(levels[right], levels[probe]))
            & in_block[hits.argmax(axis=0)]
            & ((right > probe) | (slices[right] != slices[probe]))
            & ((cliques[right] != cliques[probe]) | (cliques[probe] < 0))
        ]
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
            axis=1, dtype=np.int64
        )
        yield probe, candidates[
            denominator * overlap
            >= numerator * (sizes[candidates] + sizes[probe] - overlap)
        ]


def _build_bitsets(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the tokens that occur in more than one set."""
    is_shared = np.bincount(tokens) > 1
    mask = is_shared[tokens]
    word, bit = np.divmod((np.cumsum(is_shared) - 1)[tokens[mask]], 64)
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * bitsets.shape[1], sizes)[mask] + word
    )
    np.add.at(bitsets.reshape(-1), flat_indices, np.uint64(1) << bit.astype(np.uint64))
    return bitsets
