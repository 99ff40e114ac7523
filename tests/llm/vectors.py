"""Synthetic test embeddings and reference similarity scoring in integer arithmetic."""

import math
import random

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_edge_case_embeddings():
    """Build coarse vectors with many tied scores (a third are duplicates), plus edge-case rows."""
    rng = random.Random(5)

    def make_vector(dim=7):
        return [rng.choice([-0.301, -0.1, 0.0, 0.1, 0.2, 0.45]) for _ in range(dim)]

    duplicate = make_vector()
    rows = [
        (n, duplicate if n % 3 == 0 else make_vector(), rng.choice([0, 0, 1, 2]))
        for n in range(-20, 220)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 7,
        make_vector(3),
        make_vector(9),
        [0.1, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    rows += [(1000 + 10 * n, embedding, 1) for n, embedding in enumerate(edge_cases)]
    rows += [
        (2000, make_vector(), None),
        (2010, make_vector(), 77),
        (None, make_vector(), 0),
    ]
    return [*rows, *rows[:30], (10, [-1.0], 0)]


def reference_vectors(rows, labelled=False):
    """Return the label and quantized vector for each ID, skipping invalid rows."""
    vectors = {}
    for vec_id, embedding, label in rows:
        if vec_id is None or embedding is None or (labelled and label is None):
            continue
        if all(x is not None and abs(x) < 1e7 for x in embedding):
            candidate = (
                label if labelled else 0,
                [math.floor(256 * x) for x in embedding],
            )
            vectors[vec_id] = min(candidate, vectors.get(vec_id, candidate))
    return vectors


def rank_neighbors(vectors, query_id):
    """Return (id, score, label) for all other vectors, ordered by descending dot product, then ID."""
    neighbors = [
        (vec_id, sum(x * y for x, y in zip(vectors[query_id][1], vector)), label)
        for vec_id, (label, vector) in vectors.items()
        if vec_id != query_id
    ]
    return sorted(neighbors, key=lambda neighbor: (-neighbor[1], neighbor[0]))
