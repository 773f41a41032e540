"""Exchange clustering of words into the classes of a bigram model (Martin, Liermann and Ney, 1998)."""

import numpy as np

# Reserved ids for end of text and for words too rare to cluster. Each has a singleton class with the same id.
END, RARE = 0, 1
FIRST_WORD_ID = 2


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def compute_class_gains(
    class_bigrams: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_loops: float = 0,
) -> np.ndarray:
    """Return the log-likelihood gain of assigning a word to each class, up to an additive constant.

    `left_counts` and `right_counts` count the word's neighbours by class, and `self_loops` how often it follows itself.
    `class_bigrams` counts all other bigrams by class pair.
    """
    baseline = _n_log_n(class_bigrams)
    row_gains = _n_log_n(class_bigrams + right_counts) - baseline
    column_gains = _n_log_n(class_bigrams + left_counts[:, None]) - baseline
    diagonal_gains = (
        _n_log_n(class_bigrams.diagonal() + left_counts + right_counts + self_loops)
        - baseline.diagonal()
    )
    gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + column_gains.sum(axis=0)
        - column_gains.diagonal()
        + diagonal_gains
    )
    for totals, word_count in (
        (class_bigrams.sum(axis=1) + left_counts, right_counts.sum()),
        (class_bigrams.sum(axis=0) + right_counts, left_counts.sum()),
    ):
        gains -= _n_log_n(totals + word_count + self_loops) - _n_log_n(totals)
    gains[:FIRST_WORD_ID] = -np.inf
    return gains


def run_exchange_clustering(
    bigrams: np.ndarray, class_count: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily move each word to the class that maximises the likelihood. Return the classes and their bigram counts.

    `bigrams` counts pairs of tokens. Words are ordered by frequency, and initially assigned to classes round-robin.
    """
    classes = np.arange(len(bigrams))
    classes[FIRST_WORD_ID:] = FIRST_WORD_ID + (
        classes[FIRST_WORD_ID:] - FIRST_WORD_ID
    ) % (class_count - FIRST_WORD_ID)
    class_bigrams = np.zeros((class_count, class_count))
    np.add.at(class_bigrams, (classes[:, None], classes), bigrams)

    def update_counts(
        class_id: int,
        left_counts: np.ndarray,
        right_counts: np.ndarray,
        self_loops: float,
    ) -> None:
        class_bigrams[:, class_id] += left_counts
        class_bigrams[class_id] += right_counts
        class_bigrams[class_id, class_id] += self_loops

    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for word in range(FIRST_WORD_ID, len(bigrams)):
            self_loops, current_class = bigrams[word, word], classes[word]
            left_counts, right_counts = (
                np.bincount(classes, weights, class_count)
                for weights in (bigrams[:, word], bigrams[word])
            )
            left_counts[current_class] -= self_loops
            right_counts[current_class] -= self_loops
            update_counts(current_class, -left_counts, -right_counts, -self_loops)
            gains = compute_class_gains(
                class_bigrams, left_counts, right_counts, self_loops
            )
            if gains.max() > gains[current_class] + 1e-9 * max(
                1, abs(gains[current_class])
            ):
                classes[word] = gains.argmax()
            update_counts(classes[word], left_counts, right_counts, self_loops)
        if np.array_equal(previous_classes, classes):
            break
    return classes, class_bigrams
