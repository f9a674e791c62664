"""Vector codes against plain k-means in whole numbers, on made-up vectors with copies, ties and broken rows."""

import math

import numpy as np
import pytest

from sluice.llm import vector_codes

SCHEMA = "vec_id long, vector array<float>, label int, codes string"


def _plain(rows, how):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    at = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * how.scale).astype(np.int64).reshape(len(kept), how.parts, -1)
    books = [at[: how.entries, p].copy() for p in range(how.parts)]
    for final in [False] * how.rounds + [True]:
        apart = [((at[:, p, None] - books[p]) ** 2).sum(2) for p in range(how.parts)]
        if not final:
            for p, book in enumerate(books):
                near = apart[p].argmin(1)
                for e in set(near.tolist()):
                    book[e] = at[near == e, p].sum(0) // (near == e).sum()
    codes, error = np.stack([x.argmin(1) for x in apart], 1), sum(x.min(1) for x in apart)
    return {i: (bytes(c.tolist()), int(e)) for (i, _), c, e in zip(kept, codes, error)}, np.stack(books)


def _rows(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (9, 16))
    vectors = (centres[rng.integers(0, 9, n)] + rng.normal(0, 0.05, (n, 16))).astype(np.float32)
    vectors[:: 5] = vectors[0]  # one very common vector, also among the first entries
    vectors[1::7] = np.round(vectors[1::7] * 4) / 4  # many ties
    rows = [(i, v.tolist(), int(i) % 3 or None, "x") for i, v in enumerate(vectors)]
    broken = [None, [None] * 16, [float("nan")] * 16, [0.0] * 15 + [float("-inf")]]
    return rows + [(-i, v, 1, None) for i, v in enumerate(broken, 1)]


@pytest.mark.parametrize("n", [1, 10, 3000])
def test_codes_equal_plain_k_means(spark, scratch, n):
    rows, how = _rows(n, n), vector_codes.Codes(parts=4)
    found, books = vector_codes.encode(spark.createDataFrame(rows, SCHEMA).repartition(3), str(scratch / "v"), how)
    codes, want = _plain(rows, how)
    got = found.collect()
    assert (books == want).all()
    assert {x.vec_id: (bytes(x.codes), x.error) for x in got} == codes and len(got) == n
    assert {x.vec_id: x.label for x in got} == {i: label for i, _, label, _ in rows if i >= 0}


def test_balls_find_the_nearest_entry_of_every_point():
    rng = np.random.default_rng(2)
    for spread in (3, 50, 5000):
        at = rng.integers(-spread, spread, (2000, 3)) + rng.integers(-3, 3, (2000, 1)) * 9 * spread
        entries = np.vstack((at[:9], at[:1], rng.integers(-spread, spread, (6, 3))))
        tree, owner, whole_balls = {k: np.asarray(v) for k, v in vector_codes._tree(at).items()}, np.full(len(at), -1), 0
        for whole, who, entry in vector_codes._owners(tree, at, entries):
            for x, e in zip(who, entry):
                points = tree["points"][tree["begins"][x] : tree["ends"][x]] if whole else [x]
                assert (owner[points] == -1).all()
                owner[points] = e
            whole_balls += whole and len(who)
        assert (owner == ((at[:, None] - entries) ** 2).sum(2).argmin(1)).all() and whole_balls


def test_no_vectors_give_no_rows_and_unequal_lengths_an_error(spark, scratch):
    assert vector_codes.encode(spark.createDataFrame([(1, None, 1, "")], SCHEMA), str(scratch / "none"))[0].count() == 0
    with pytest.raises(Exception, match="one length"):
        vector_codes.encode(spark.createDataFrame([(1, [1.0] * 8, 1, ""), (2, [1.0] * 16, 1, "")], SCHEMA).coalesce(1), str(scratch / "odd"))
