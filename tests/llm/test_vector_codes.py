"""Vector codes against Lloyd's rounds that compare everything with everything."""

import numpy as np
import pytest

from shelfwise.llm import vector_codes


def lloyd(x, parts, entries, rounds):
    x = np.floor(np.array(x, np.float64) * 256).astype(np.int64).reshape(len(x), parts, -1)
    books = x[:entries].copy()

    def assign():
        distance = ((x[:, None] - books[None]) ** 2).sum(-1)
        return distance.argmin(1), distance.min(1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(len(books)):
                own = x[codes[:, p] == e, p]
                if len(own):
                    books[e, p] = own.sum(0) // len(own)
    codes, distance = assign()
    return codes, distance.sum(1), books.transpose(1, 0, 2)


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_codes_equal_full_scans(spark, rounds):
    rng = np.random.default_rng(rounds)
    # Few different values make many ties and entries that stay where they are.
    x = (rng.integers(-6, 6, (400, 8)) / 256).astype(np.float32)
    x[:5] = x[0]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(x)]
    rows += [(-1, None, 1, "x"), (-2, [float("nan")] * 8, 1, "x"), (-3, [None] + [1.0] * 7, 1, "x"), (-4, [float("inf")] * 8, None, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string").repartition(5)
    found, books = vector_codes.vector_codes(vectors, parts=4, entries=10, rounds=rounds)
    codes, error, want = lloyd(x, 4, 10, rounds)
    assert (books == want).all()
    assert {r["id"]: (r["label"], list(r["codes"]), r["error"]) for r in found.collect()} == {i: (i % 3 or None, codes[i].tolist(), error[i]) for i in range(400)}


def test_fewer_vectors_than_entries_and_none(spark):
    schema = "vec_id long, embedding array<float>, label int"
    found, books = vector_codes.vector_codes(spark.createDataFrame([(3, [1.0] * 16, 1), (2, [0.5] * 16, 1)], schema))
    assert books.shape == (16, 2, 1) and {r["id"]: (bytes(r["codes"]), r["error"]) for r in found.collect()} == {2: (bytes(16), 0), 3: (b"\1" * 16, 0)}
    assert vector_codes.vector_codes(spark.createDataFrame([(1, None, 1)], schema))[0].isEmpty()
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [1.0] * 5, 1)], schema))
