import numpy as np

from panelmart.llm.vector_codes import compress_vectors, decode, nearest, whole_numbers


def plain_search(rows, parts, entries, rounds):
    """Codes, distances and codebooks by comparing every part with every entry in each round."""
    ints = {i: np.floor(np.array(v) * 256).astype(int).reshape(parts, -1) for i, v in rows}
    books = np.stack([ints[i] for i in sorted(ints)[:entries]], axis=1)

    def assign():
        return {i: [min((int(((x[p] - e) ** 2).sum()), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, x in ints.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(books.shape[1]):
                mine = [ints[i][p] for i in ints if found[i][p][1] == k]
                if mine:
                    books[p, k] = np.sum(mine, axis=0) // len(mine)
    return assign(), books


def test_equals_plain_search(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(400, 8)), 1)  # coarse values, so that distances tie
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-5, None), (-4, [1.0, None] * 4), (-3, [float("nan")] * 8), (-2, [float("inf")] * 8), (-1, [])]
    table = [(i, v, None if i % 7 == 0 else i % 5, "x") for i, v in odd + rows]
    data = spark.createDataFrame(table, "vec_id bigint, embedding array<double>, label int, codes string").repartition(5)
    for rounds in (1, 3):
        coded, books = compress_vectors(data, parts=4, entries=16, rounds=rounds)
        found, expected = plain_search(rows, 4, 16, rounds)
        assert (books == expected).all()
        got = {r.vec_id: list(zip(r.distances, r.codes, strict=True)) for r in coded.collect()}
        assert got == found


def test_active_entries_equal_full_search():
    rng = np.random.default_rng(8)
    x, entries = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (20, 3))
    codes, distances = nearest(x, entries)
    for moves in (0, 1, 7, 20):
        after = entries.copy()
        after[rng.permutation(20)[:moves]] += rng.integers(-1, 2, (moves, 3))
        moved = (after != entries).any(axis=1)
        again = nearest(x, after, moved, codes, distances)
        full = ((x[:, None] - after[None]) ** 2).sum(axis=2)
        assert (again[0] == full.argmin(axis=1)).all() and (again[1] == full.min(axis=1)).all()


def test_few_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    coded, books = compress_vectors(spark.createDataFrame([(1, [0.5] * 16, None), (1, [0.5] * 16, None)], schema))
    assert [tuple(r) for r in coded.select("vec_id", "distances").collect()] == [(1, [0] * 16)] * 2
    assert (decode(coded.first().codes, books) == 0.5).all()
    assert compress_vectors(spark.createDataFrame([(1, None, 2)], schema))[0].count() == 0


def test_all_values_round_down():
    assert whole_numbers(np.array([0.0, 0.0039, -0.0001, -1.0, 1e30])).tolist() == [0, 0, -1, -256, 2**25]
