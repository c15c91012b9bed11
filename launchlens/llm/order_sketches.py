"""Order MinHash text sketches (Marçais et al., 2019) and exact similarity checks on a bounded set of texts.

A text is represented as its sequence of k-mers (shingles of consecutive words). The similarity of two texts is
``aligned / (all - aligned)``, where ``aligned`` is the length of their longest common subsequence and ``all`` is their
combined k-mer count. This equals their Jaccard similarity when shared passages appear in the same order.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from launchlens.llm.alignment import has_common_subsequence

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Maximum number of cells in an intermediate matrix.
_MAX_CELLS = 2**22


@dataclass(frozen=True)
class SketchSettings:
    """Sketch and LSH parameters.

    With the defaults, long texts at the threshold match on 13 sketches on average, with a false negative rate of 1 in
    80,000. Sketches sample k-mers without replacement, so short texts match less often. Texts with at most
    ``few_shingles`` shingles therefore need only one match, which keeps the rate within 1 in 60,000 at any length.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 32
    kmers_per_sketch: int = 4
    min_agreeing: int = 3
    few_shingles: int = 128


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_FIRST
    values = (values ^ values >> 27) * _MIX_SECOND
    return values ^ values >> 31


def _combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine several arrays element-wise into an order-dependent hash."""
    combined = parts[0]
    for part in parts[1:]:
        combined = combined * _GOLDEN + part
    return _mix_hashes(combined)


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Hash each text's words to 32 bits, ignoring case and surrounding punctuation. A blank text counts as one word."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = words.flatten().dictionary_encode()
    stripped = pc.ascii_trim(encoded.dictionary, string.punctuation)
    normalized = pc.utf8_lower(
        pc.if_else(pc.equal(stripped, ""), encoded.dictionary, stripped)
    ).cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxh32_intdigest, normalized.to_numpy(zero_copy_only=False)),
        np.uint32,
        len(normalized),
    )
    return np.split(hashes[encoded.indices.to_numpy()], words.offsets.to_numpy()[1:-1])


def kmers(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` words. A shorter text yields a single k-mer."""
    words, size = words.astype(np.uint64), min(size, len(words))
    return _combine_hashes(
        [words[offset : len(words) - size + 1 + offset] for offset in range(size)]
    )


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make a text's k-mers distinct by labelling each with its occurrence index."""
    sorted_hashes = np.sort(hashes)
    if not (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        return hashes
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[np.argsort(hashes, kind="stable")] = np.arange(
        len(hashes)
    ) - np.searchsorted(sorted_hashes, sorted_hashes)
    return np.where(occurrence == 0, hashes, _combine_hashes([hashes, occurrence]))


def sketch(words: np.ndarray, settings: SketchSettings) -> np.ndarray:
    """Return one hash per permutation, combining the smallest k-mers under that permutation in text order."""
    labelled = label_occurrences(kmers(words, settings.shingle_words))
    multipliers = (
        _mix_hashes(np.arange(1, settings.sketches + 1, dtype=np.uint64) * _GOLDEN) | 1
    )
    count = min(settings.kmers_per_sketch, len(labelled))
    batch_size = max(_MAX_CELLS // len(labelled), 1)
    min_indices = [
        np.sort(
            np.argpartition(
                multipliers[start : start + batch_size, None] * labelled, count - 1
            )[:, :count]
        )
        for start in range(0, len(multipliers), batch_size)
    ]
    return _combine_hashes(
        [multipliers, *labelled[np.concatenate(min_indices).T]]
    ).view(np.int64)


def lsh_buckets(words: np.ndarray, settings: SketchSettings) -> tuple[np.ndarray, int]:
    """Return a text's LSH buckets and how many it must share with other texts to become a candidate.

    Very short texts match too rarely on even one sketch, so they also get a bucket for every possible k-mer sample.
    """
    buckets = sketch(words, settings)
    num_shingles = len(words) - settings.shingle_words + 1
    if settings.kmers_per_sketch <= num_shingles <= settings.kmers_per_sketch + 1:
        samples = np.array(
            list(
                combinations(
                    kmers(words, settings.shingle_words), settings.kmers_per_sketch
                )
            )
        )
        buckets = np.concatenate(
            [buckets, np.unique(_combine_hashes(samples.T)).view(np.int64)]
        )
    return buckets, (
        1 if num_shingles <= settings.few_shingles else settings.min_agreeing
    )


def _intersection_sizes(sets: Sequence[np.ndarray], num_active: int) -> np.ndarray:
    """Return the intersection size of each of the first ``num_active`` sets with every other set."""
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1) & (
        np.bincount(element_ids[set_ids < num_active], minlength=len(counts)) > 0
    )
    set_ids = set_ids[is_shared[element_ids]]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    overlaps = np.zeros((num_active, len(sets)))
    num_shared = int(is_shared.sum())
    width = max(_MAX_CELLS // len(sets), 1)
    for start in range(0, num_shared, width):
        membership = np.zeros((len(sets), min(width, num_shared - start)), np.float32)
        in_block = (columns >= start) & (columns < start + width)
        membership[set_ids[in_block], columns[in_block] - start] = 1
        overlaps += membership[:num_active] @ membership.T
    return overlaps


def spanning_edges(
    texts: Sequence[np.ndarray],
    num_active: int,
    components: np.ndarray,
    settings: SketchSettings,
) -> Iterator[tuple[int, int]]:
    """Compare the first ``num_active`` texts with all texts and yield only similar pairs that merge ``components``.

    The k-mer overlap is an upper bound on the alignment length, so pairs with too little overlap skip alignment.
    """
    sequences = [kmers(words, settings.shingle_words) for words in texts]
    sizes = np.array([len(sequence) for sequence in sequences])
    components = components.copy()
    overlaps = _intersection_sizes(
        [label_occurrences(sequence) for sequence in sequences], num_active
    )
    for i in range(num_active):
        min_aligned = np.ceil(
            (sizes[i] + sizes) * settings.threshold / (1 + settings.threshold) - 1e-9
        )
        for j in np.flatnonzero(
            (overlaps[i] >= min_aligned) & (components != components[i])
        ).tolist():
            if components[j] != components[i] and has_common_subsequence(
                sequences[i], sequences[j], int(min_aligned[j])
            ):
                components[components == components[j]] = components[i]
                yield i, j
