import cProfile
import heapq
import pstats

import numpy as np
import pytest

from forumpulse.llm.word_tree import WIDTH, WordTree

FREQUENCY_GENERATORS = {
    "equal": np.ones,
    "rare": lambda vocab_size: np.random.default_rng(0).integers(1, 5, vocab_size),
    "skewed": lambda vocab_size: np.random.default_rng(0).zipf(1.5, vocab_size),
    "tied with nodes": lambda vocab_size: WIDTH
    ** np.random.default_rng(0).integers(0, 3, vocab_size),
    "fractions": lambda vocab_size: 1 / np.arange(1, vocab_size + 1),
}


@pytest.mark.parametrize("kind", FREQUENCY_GENERATORS)
@pytest.mark.parametrize(
    "words", [1, 2, WIDTH, WIDTH + 1, 2 * WIDTH - 1, WIDTH * WIDTH, 5000]
)
def test_tree_matches_reference_huffman_construction(kind, words):
    frequencies = FREQUENCY_GENERATORS[kind](words)
    heap = sorted(zip(frequencies.tolist(), range(words)))
    expected_branches = [-1] * words
    while len(heap) > 1:
        children = [
            heapq.heappop(heap) for _ in range((len(heap) - 2) % (WIDTH - 1) + 2)
        ]
        for branch, (_, child) in enumerate(
            children, (len(expected_branches) - words) * WIDTH
        ):
            expected_branches[child] = branch
        heapq.heappush(
            heap, (sum(weight for weight, _ in children), len(expected_branches))
        )
        expected_branches.append(-1)

    tree = WordTree.of(frequencies)
    assert [*tree.to_leaf, *tree.to_node] == expected_branches
    leaves, path_branches = tree.paths(np.arange(words))
    log_probs = np.bincount(leaves, tree.priors.ravel()[path_branches], words)
    assert np.allclose(log_probs, np.log(frequencies / frequencies.sum()))


def test_large_tree_builds_with_fewer_function_calls_than_nodes():
    frequencies = FREQUENCY_GENERATORS["skewed"](100_000)
    profiler = cProfile.Profile()
    tree = profiler.runcall(WordTree.of, frequencies)
    assert pstats.Stats(profiler).total_calls < len(tree.priors)
