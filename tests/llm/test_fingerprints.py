"""Fingerprints of texts and the groups they link, against a plain computation over made-up rows."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roomledger.llm import fingerprints

DOCS = "doc_id long, text string, component string, fingerprint int, least int"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = {i: i for i, _ in enumerate(prints)}
    for _ in range(6):
        for a, b in itertools.combinations(group, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_documents_match_a_plain_computation(spark):
    draw = random.Random(3)
    base = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "One Two", "a b c", "A  b\x0bc", "a b c d", "größe Ünder Öl İ"]
    for i in range(25):
        copy = base[:]
        copy[i * 11] = f"word{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 4 + [" ".join(base * 250)]  # the last one is longer than a block of hashes
    rows = [(i + 1, t, "x", 1, 2) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprints.similar_fingerprints(spark.createDataFrame(rows, DOCS)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints, 2)
    assert [found[i + 1].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i + 1].component_id for i in range(len(texts))] == [groups[i] + 1 for i in range(len(texts))]


def test_rows_without_an_id_and_repeated_ids(spark):
    rows = [(None, "a b c d", "", 0, 0), (7, "a b c d", "", 0, 0), (7, "quite another text", "", 0, 0), (None, "alone here", "", 0, 0)]
    found = fingerprints.similar_fingerprints(spark.createDataFrame(rows, DOCS))
    assert sorted(r.component_id or -1 for r in found.collect()) == [-1, 7, 7, 7]
    assert fingerprints.similar_fingerprints(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_tiles_and_blocks_lose_no_link(spark, radius):
    draw = np.random.default_rng(5)
    values = draw.integers(0, 1 << 64, 40, dtype=np.uint64).tolist() + [0, (1 << 64) - 1]
    for _ in range(360):
        flips = draw.choice(64, size=int(draw.integers(1, 4)), replace=False).tolist()
        values.append(values[int(draw.integers(len(values)))] ^ sum(1 << b for b in flips))
    values = sorted(set(values))
    signed = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    links = fingerprints.fingerprint_links(signed, radius, block=7).collect()
    ends = {v: i for i, v in enumerate(values)}
    pairs = [(int(np.int64(r.u).view(np.uint64)), int(np.int64(r.v).view(np.uint64))) for r in links]
    assert all((u ^ v).bit_count() <= radius for u, v in pairs)
    group = list(range(len(values)))
    for _ in range(len(values)):
        before = group[:]
        for u, v in pairs:
            a, b = ends[u], ends[v]
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    wanted = list(range(len(values)))
    near = [(a, b) for a, b in itertools.combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= radius]
    for _ in range(len(values)):
        before = wanted[:]
        for a, b in near:
            wanted[a] = wanted[b] = min(wanted[a], wanted[b])
        if wanted == before:
            break
    assert group == wanted


def test_a_crowd_keeps_few_links():
    crowd = np.array([1 << a | 1 << b for a, b in itertools.combinations(range(20), 2)], dtype=np.uint64)
    links = fingerprints.close_pairs(crowd, crowd, 4)
    assert len(crowd) - 1 <= len(links) <= 2 * len(crowd)


def test_packaged_job_covers_every_document(spark, small_dir):
    found = fingerprints.document_fingerprints(spark, small_dir)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert found.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert found.where(F.col("component_id") > F.col("doc_id")).count() == 0
