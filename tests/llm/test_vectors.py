import itertools

import numpy as np
import pytest

from ragline.llm import vector_dedup
from ragline.llm.components import connected_components
from ragline.llm.prefix_forest import nearest_vectors
from ragline.llm.vector_dedup import link_vectors

NAN, INF = float("nan"), float("inf")
VECTOR_ROWS = "vec_id long, embedding array<float>, label int, v int"


def made_vectors(n, seed=3):
    """Groups of near copies around random vectors, equal rows, and rows that cannot be compared."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(n // 6, 12))
    rows = centres[random.integers(0, len(centres), n)] + random.normal(size=(n, 12)) * 0.07
    rows[5:9] = rows[4]
    made = [(i, [float(np.float32(x)) for x in r], int(random.integers(0, 2)), 0) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 12, [1.0, None], [NAN] * 12, [INF] * 12, [1.0, 2.0], [1.0, 2.0]]
    return made + [(n + i, v, 1, 0) for i, v in enumerate(odd)] + [(n + 20, made[4][1], None, 0)]


def usable(v):
    return bool(v) and None not in v and np.isfinite(v).all() and any(v)


def cosine(a, b):
    return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)


@pytest.mark.parametrize("cell_rows,block_rows", [(4000, 2048), (20, 2048), (60, 7)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    rows = made_vectors(240)
    links = {r[0]: set() for r in rows}
    for a, v, label, _ in rows:
        for b, w, other, _ in rows:
            if a != b and label is not None and label == other and usable(v) and usable(w) and len(v) == len(w):
                if cosine(v, w) >= 0.98:
                    links[a].add(b)
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, VECTOR_ROWS).repartition(5), 0.98).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(s) for i, s in links.items()}
    assert sum(map(len, links.values())) > 200
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert found[i].component_id == min(reached)
        assert found[i].kept == (i == min(reached))


def test_empty_tables(spark):
    none = spark.createDataFrame([], VECTOR_ROWS)
    assert link_vectors(none, 0.98).count() == 0
    assert nearest_vectors(none, none, 5).count() == 0


def test_nearest_vectors_are_found(spark):
    rows = made_vectors(900)
    vectors = spark.createDataFrame(rows, VECTOR_ROWS)
    found = nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    hits = wanted = 0
    for i, v, *_ in rows[::10]:
        if not usable(v):
            assert not any(r.query_id == i for r in found)
            continue
        near = sorted((-cosine(v, w), j) for j, w, *_ in rows if j != i and usable(w) and len(w) == len(v))[:5]
        mine = sorted((r for r in found if r.query_id == i), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(cosine(v, rows[r.vec_id][1]) - r.score) < 1e-12 for r in mine if r.vec_id < 900)
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits, wanted = hits + len({j for _, j in near} & {r.vec_id for r in mine}), wanted + 5
    assert hits >= 0.9 * wanted


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 4), (4, 5), (5, 3), (9, 9)]
    found = connected_components(spark.createDataFrame([*links, *links[:9], (None, 1)], "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert roots == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(20, 60)}, 4: 3, 5: 3}


def test_equal_vectors_are_ranked_by_id(spark):
    # Many copies of few made-up vectors, in another order than their ids.
    random = np.random.default_rng(9)
    kinds = random.normal(size=(6, 37)).tolist()
    table = spark.createDataFrame([(i, kinds[i * 7 % 6 if i % 2 else 0]) for i in range(400, 0, -1)], "vec_id long, embedding array<double>").repartition(3)
    for query, found in itertools.groupby(sorted(nearest_vectors(table, table.where("vec_id % 9 = 0"), k=5).collect()), key=lambda r: r.query_id):
        found = list(found)
        assert len({r.score for r in found}) == 1 and [r.vec_id for r in found] == sorted(r.vec_id for r in found)
        own = kinds[query * 7 % 6 if query % 2 else 0]
        assert [r.vec_id for r in found] == [i for i in range(1, 401) if i != query and kinds[i * 7 % 6 if i % 2 else 0] == own][:5]
