"""Components, embedding groups and the corpus pipeline."""

from __future__ import annotations

import random
import time
from pathlib import Path

import numpy as np

import corpus_pipeline
from custscope.llm.components import connected_components
from custscope.llm.embeddings import near_vectors
from custscope.llm.store import FILTER_BITS, SHUFFLE_CLEANUP, membership, passing, written
from tests.llm.texts import ODD, by_id, paragraph, table


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    rows: list = [list(map(float, v)) for v in rng.standard_normal((300, 32))]
    for i in range(12):
        rows += [list(map(float, np.array(rows[i]) * 3 + rng.standard_normal(32) * 0.3)) for _ in range(i)]
    rows += [rows[5]] * 4 + [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [2.0, 4.0]]
    sound = [v for v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    cosine = {}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a in sound and b in sound and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                cosine[i, j] = True
    root = list(range(len(rows)))
    for _ in rows:
        for i, j in cosine:
            root[i] = root[j] = min(root[i], root[j])
    found = by_id(near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")))
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (sum(i in pair for pair in cosine), root[i], root[i] == i), i


def test_pipeline_drops_what_its_stages_reject_and_keeps_the_rest(spark, scratch):
    rng = random.Random(9)
    clean = [paragraph(rng, 6) for _ in range(30)]
    item = paragraph(rng, 3)
    near = clean[3].replace(clean[3].split()[20], "changed", 1)
    texts = [*clean, clean[0], near, paragraph(rng, 2) + " " + item, *ODD[:4]]
    folder = scratch / "corpus"
    table(spark, texts, "xx").select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(folder))
    assert {row.doc_id for row in result.collect()} == set(range(len(clean)))
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(folder)).schema == docs.schema


def test_pipeline_leaves_no_fragments_of_near_copies(spark, scratch):
    rng = random.Random(2)
    clean = ["\n".join(paragraph(rng, 1) * 2 for _ in range(12)) for _ in range(10)]
    near = []
    for text in clean[:6]:  # most lines are the same, one differs
        lines = text.split("\n")
        lines[5] = lines[5].replace(lines[5].split()[3], "changed", 1)
        near.append("\n".join(lines))
    folder = scratch / "near-copies"
    docs = table(spark, [*clean, *near], "xx").select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, "unheard")], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(folder)).collect()} == set(range(len(clean)))


def test_near_duplicates_are_sought_among_the_texts_that_are_left(spark, scratch):
    rng = random.Random(4)
    same, other, bridge = paragraph(rng, 4), paragraph(rng, 4), paragraph(rng, 30).split()
    folder = scratch / "edited"
    # Documents 0 and 1 became alike by editing; 2 and 4 are alike only through 3, which was dropped before.
    chain = [" ".join(bridge), " ".join(bridge[45:]), " ".join(bridge[90:])]
    table(spark, [f"{same}\n{paragraph(rng, 9)}", f"{same}\n{paragraph(rng, 9)}", chain[0], chain[1], chain[2], other]).write.parquet(
        str(folder / "documents.parquet")
    )
    left = table(spark, [same, same, chain[0], None, chain[2], other]).where("doc_id != 3")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, left, str(folder))
    assert {row.doc_id for row in kept.collect()} == {0, 2, 4, 5}


def test_short_benchmark_items_drop_only_documents_they_mostly_fill(spark, scratch):
    rng = random.Random(5)
    item = paragraph(rng, 3)
    items = [(1, "Paris"), (2, "the capital of France"), (3, item), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(scratch / "short-items" / "benchmark.parquet"))
    texts = [f"{paragraph(rng, 3)} Paris", "Paris!", "It is the capital of France.", "we saw Paris", f"{paragraph(rng, 2)} {item}", None]
    kept = corpus_pipeline.drop_contaminated(spark, table(spark, texts), str(scratch / "short-items"))
    assert {row.doc_id for row in kept.collect()} == {0, 3, 5}


def test_a_membership_filter_takes_a_bit_per_slot(spark):
    values = np.random.default_rng(5).integers(0, 2**64, 400, np.uint64)
    held = membership(spark.createDataFrame([(int(v),) for v in values[:200].view(np.int64)], "value long"))
    assert held.nbytes == 2**FILTER_BITS // 8
    assert passing(held, values[:200]).all() and passing(held, values[200:]).sum() < 5


def test_shuffle_files_go_when_their_query_ends(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {path for folder in folders for path in Path(folder).rglob("shuffle_*")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = written(spark.range(1000).selectExpr("id % 10 as key").groupBy("key").count(), "counted")
    found = connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
    for _ in range(50):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert rows.count() == 10 and found.count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
