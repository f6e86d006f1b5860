"""The manifest against hashes computed one by one."""

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from landfall.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(nodes):
    """Root of a list of digests, and for each of them the siblings before and after it, level by level."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[a:a + 8], groups[a:a + 8]) for a in range(0, len(nodes), 8)]
        for run, members in runs:
            for place, own in enumerate(members):
                for i in own:
                    proofs[i].append(("".join(run[:place]), "".join(run[place + 1:])))
        nodes, groups = [sha("".join(run)) for run, _ in runs], [sum(members, []) for _, members in runs]
    return nodes[0], proofs


def expected(rows):
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(row)
    trees = []
    for lang in sorted(by_lang, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees.append((own, *tree([leaf(r, r[4]) for r in own])))
    root, upper = tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, proofs), above in zip(trees, upper):
        for row, proof in zip(own, proofs):
            doc_id, text = row[0], row[4]
            if doc_id is not None and text is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for before, after in proof + above:
                folded = sha(before + folded + after)
            siblings = sha("".join(before + after for before, after in proof + above))
            out.append((doc_id, leaf(row, row[4]), subroot, root, siblings, folded, folded == root))
    return sorted(out, key=str)


def check(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = manifest.proven_documents(spark, folder)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == (expected(rows) if rows else [])


def test_proofs_equal_hashes_computed_one_by_one(spark, tmp_path):
    rows = [(i * 7 % 600, f"s{i % 3}", "en" if i % 3 else "de", i, f"Text {i} ÄÉ", "x") for i in range(600)]
    rows += [(700 + i, None, f"l{i}", None, "Alone", None) for i in range(9)]  # more languages than one run holds
    rows += [(1, "s", None, 3, None, None), (None, None, "en", None, "", None), (None, None, None, None, None, None)]
    rows += [(5, "s0", "en", 1, "same", None)] * 30 + [(5, "s0", "en", 1, "OTHER " * 5000, None)]
    check(spark, f"{tmp_path}/many", rows)
    check(spark, f"{tmp_path}/lone", rows[:1])
    check(spark, f"{tmp_path}/none", [])


def test_a_changed_row_fails_its_proof(spark):
    rows = spark.range(100).select("id", F.lit("g").alias("group"))
    proven = manifest.prove_rows(rows, manifest.row_digest(F.col("id")), F.col("group"), [F.col("id")])
    changed = F.when(F.col("row.id") == 42, manifest.row_digest(F.lit(43))).otherwise(manifest.row_digest(F.col("row.id")))
    wrong = proven.where(manifest.fold(changed, F.col("proof")) != F.col("root"))
    assert [r.id for r in wrong.select("row.id").collect()] == [42]
