"""Vector codes against a plain computation that measures every distance."""

import hashlib

import numpy as np
import pytest

from roomledger.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, codes string, error string"


def plain_codes(rows, parts, entries, rounds, scale=256):
    rows = sorted(rows, key=lambda r: r[0])
    values = np.floor(np.array([r[1] for r in rows], dtype=np.float64) * scale).astype(np.int64).reshape(len(rows), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((values[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if last:
            return {r[0]: (bytes(c.tolist()), int(d)) for r, c, d in zip(rows, codes, distances.min(axis=2).sum(axis=1), strict=True)}, books
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                mine = values[codes[:, p] == e, p]
                books[p, e] = mine.sum(axis=0) // len(mine)


@pytest.mark.parametrize(("parts", "entries", "rounds", "spread"), [(4, 40, 5, 0.1), (16, 64, 2, 0.01), (2, 3, 4, 30.0), (4, 40, 0, 0.1)])
def test_bounds_never_change_the_codes(spark, parts, entries, rounds, spread):
    draw = np.random.default_rng(parts)
    middles = draw.normal(size=(9, 32))
    vectors = (middles[draw.integers(9, size=700)] + draw.normal(size=(700, 32)) * spread).astype(np.float32)
    vectors[100:140] = vectors[0]  # ties
    rows = [(i * 3 % 701, v.tolist(), i % 5) for i, v in enumerate(vectors)]
    coded, books = vector_codes.compress(spark.createDataFrame([(*r, "", "") for r in rows], VECTORS), parts, entries, rounds)
    wanted, wanted_books = plain_codes(rows, parts, entries, rounds)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == wanted
    assert (books == wanted_books).all()


def test_unusable_vectors_take_no_part(spark):
    good = [(i, [float(i % 7), -0.001, 0.5, 2.0 + i], i % 2 or None) for i in range(10, 30)]
    bad = [(1, None, 0), (2, [], 0), (3, [1.0, None, 1.0, 1.0], 0), (4, [float("nan"), 1.0, 1.0, 1.0], 0),
           (5, [float("-inf"), 1.0, 1.0, 1.0], 0), (6, [1e9, 1.0, 1.0, 1.0], 0), (7, [1.0, 2.0, 3.0], 0), (40, [1.0] * 8, 0)]
    coded, _ = vector_codes.compress(spark.createDataFrame([(*r, "", "") for r in good + bad], VECTORS), parts=2, entries=4, rounds=2)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == plain_codes(good, 2, 4, 2)[0]
    nothing, books = vector_codes.compress(spark.createDataFrame([(*r, "", "") for r in bad[:6]], VECTORS), parts=2)
    assert nothing.count() == 0 and books.size == 0


def test_packaged_job_sums_errors_by_label(spark, small_dir):
    found = vector_codes.vector_codes(spark, small_dir).collect()
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    wanted, books = plain_codes([(r.vec_id, r.embedding) for r in rows], 16, 64, 2)
    labels = {r.vec_id: r.label for r in rows}
    assert {r.vec_id: (bytes.fromhex(r.code), r.error) for r in found} == wanted
    assert all(r.label_error == sum(e for i, (_, e) in wanted.items() if labels[i] == labels[r.vec_id]) for r in found)
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()}
