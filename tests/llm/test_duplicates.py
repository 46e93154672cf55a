"""Near copies and repeated text against brute force."""

import numpy as np
import xxhash

from tests.llm.rows import documents, odd_rows, words
from trackjoin.llm import repeats, simhash


def _fingerprint(text, shingle=4):
    found = (text or "").encode().lower().split()
    parts = [b" ".join(found[i : i + shingle]) for i in range(max(1, len(found) - shingle + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _groups(values, bits=4):
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= bits and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_fingerprints_and_groups(spark):
    rows = odd_rows() + [(100 + i, words(9, 300) + f" tail{i}", "d") for i in range(80)]
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    want = {(i, f"{_fingerprint(t):016x}") for i, t, _ in rows}
    assert {(r["doc_id"], r["fingerprint"]) for r in got} == want
    prints = sorted({f for _, f in want})
    label = dict(zip(prints, _groups([int(f, 16) for f in prints])))
    first = {}
    for i, f in want:
        if i is not None:
            first[label[f]] = min(i, first.get(label[f], i))
    assert all(r["component_id"] == first.get(label[r["fingerprint"]]) for r in got)


def test_links_of_large_and_small_groups_connect_all_close_values():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    values = np.unique([b ^ np.uint64(1 << int(x)) ^ np.uint64(1 << int(y)) for b in base for x, y in rng.integers(0, 63, (15, 2))])
    edges = simhash.spanning_links(values, 4)
    label = {int(v): int(v) for v in values}
    for a, b in edges:
        for x, y in zip(a.tolist(), b.tolist()):
            old, new = label[x], label[y]
            label = {k: new if v == old else v for k, v in label.items()}
    want = _groups([int(v) for v in values])
    assert len(set(label.values())) == len(set(want)) == len(set(zip(want, label.values())))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_rows())
    kept = simhash.keep_one(docs)
    groups = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == groups and kept.count() == len(groups)
    assert simhash.keep_one(docs.limit(0)).count() == 0


def _removed(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            if part in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(part)
        spans = sum(g > before for g, before in zip(gone, b"\0" + gone))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def test_repeated_text_is_removed_exactly(spark, tmp_path):
    shared = words(5, 40)
    rows = odd_rows() + [(20 + i, words(50 + i, i) + shared[i : 99 + 3 * i] + words(80 + i, 9), "d") for i in range(30)]
    rows += [(60, "ab" * 400, "e"), (61, "x" * 99, "e"), (62, "x" * 100, "e"), (63, "x" * 101, "e")]
    documents(spark, rows).coalesce(1).write.parquet(str(tmp_path / "docs"))
    got = repeats.remove_repeats(spark.read.parquet(str(tmp_path / "docs"))).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    want = [(i, *x) for (i, _, _), x in zip(order, _removed([t for _, t, _ in order]))]
    assert sorted(map(str, want)) == sorted(str((r[0], r[1], r[2], r[3], bytes(r[4]))) for r in got)
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


def test_long_texts_are_cut_into_the_same_strings(monkeypatch):
    data = np.frombuffer(words(4, 900).encode(), np.uint8)
    whole = sum((last - start + 1).sum() for _, _, start, last in repeats.runs(data))
    monkeypatch.setattr(repeats, "_STRETCH", 512)
    assert sum((last - start + 1).sum() for _, _, start, last in repeats.runs(data)) == whole == len(data) - 99
