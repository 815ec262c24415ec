"""Operators that compare or order documents, against plain Python."""

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cosmoseg.llm import packing, repeats, simhash, tables, token_files, tokens
from cosmoseg.llm.components import components
from cosmoseg.session import checkpoint_dir
from tests.conftest import data_dir


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (3, 2)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {k: 1 for k in range(2, 41)} | {k: 100 for k in range(101, 160)}


def test_of_several_stored_steps_only_the_result_stays(spark):
    def build():
        first = tables.stored(spark.range(5), "first-step")
        return tables.stored(first.filter("id > 2"), "second-step").filter("id > 3")

    earlier = tables.stored(spark.range(1), "first-step-of-others")
    result = tables.only_result(build, "whole-result")
    assert [r.id for r in result.collect()] == [4] and earlier.count() == 1
    names = [p.name for p in Path(urlparse(checkpoint_dir(spark)).path).glob("*-*")]
    assert sum(n.startswith("whole-result") for n in names) == 1
    assert [n for n in names if "-step-" in n and "of-others" not in n] == []


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_near_duplicates_equal_a_search_of_all_pairs(spark, folder):
    docs = spark.read.parquet(data_dir(folder) + "/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    codes = np.array([simhash.fingerprint(r.text) for r in rows], np.int64).view(np.uint64)
    root = np.array([r.doc_id for r in rows])
    changed = True
    while changed:
        before = root.copy()
        for k in range(len(rows)):
            near = np.bitwise_count(codes ^ codes[k]) <= 4
            root[near] = root[near].min()
        changed = (root != before).any()
    got = simhash.group_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == sorted(
        (r.doc_id, int(c)) for r, c in zip(rows, root))


def test_one_document_of_each_group_stays(spark):
    text = "a long enough text about nothing much at all that is repeated"
    docs = spark.createDataFrame([(3, text, 1), (2, text.upper(), 1), (5, "other words entirely", 1),
                                  (8, None, 1), (9, " ", 1)], "doc_id long, text string, code int")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [2, 5, 8]


def without_repeats(docs, min_words):
    """Deletes every line in a run of enough words that also begins at an earlier line."""
    lines = [(d, i, x.strip(" "), len(x.split())) for d, t in docs for i, x in enumerate(t.split("\n"))]
    cut = set()
    for a in range(len(lines)):
        longest = 0
        for b in range(a):
            n = 0
            while (a + n < len(lines) and lines[a + n][0] == lines[a][0]
                   and lines[b + n][0] == lines[b][0] and lines[a + n][2] == lines[b + n][2]):
                n += 1
            longest = max(longest, n)
        if sum(x[3] for x in lines[a:a + longest]) >= min_words:
            cut |= {x[:2] for x in lines[a:a + longest]}
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in cut) for d, t in docs}


def test_repeated_lines(spark):
    rng, docs = random.Random(3), []
    for d in range(50):
        lines = [rng.choice(["a b", "c d e", "f", "", "g h i j", "k "]) for _ in range(rng.randint(0, 14))]
        if docs and rng.random() < 0.5:
            other = rng.choice(docs)[1].split("\n")
            a = rng.randint(0, len(other))
            lines[3:3] = other[a:a + rng.randint(1, 9)]
        docs.append((d, "\n".join(lines)))
    frame = spark.createDataFrame([*docs, (99, None)], "doc_id long, text string")
    want = without_repeats(docs, 7) | {99: None}
    got = repeats.drop_repeated_lines(frame, 7, "removed").collect()
    assert {r.doc_id: r.text for r in got} == want
    empty = {d for d, t in docs if want[d] != t and not want[d].split()}
    left = {r.doc_id for r in repeats.drop_repeated_lines(frame, 7).collect()}
    assert not left & empty and 99 in left


@pytest.mark.parametrize("capacity", [12, 30, 2048])
def test_packing_plan_places_every_piece_once(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        counts = {rng.randint(1, capacity): rng.randint(0, 9) for _ in range(rng.randint(0, 12))}
        rows, sequences = packing.plan(counts, capacity), {}
        for length, n in counts.items():
            own = rows[rows["length"] == length]
            for k in range(n):
                r = own[own["first"] <= k].iloc[-1]
                bins, slot = divmod(k - r["first"], r["per"])
                sequences.setdefault(r["sequence"] + bins, []).append((r["offset"] + slot * length, length))
        assert sum(map(len, sequences.values())) == sum(counts.values())
        for places in sequences.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_and_filed_tokens_are_those_of_the_texts(spark, tmp_path):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    encoded = Tokenizer.from_file(path).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    ids = [np.array([*e.ids, 5], "<u4") for e in encoded]
    want = sorted((r.doc_id, len(x), zlib.crc32(x.tobytes())) for r, x in zip(rows, ids))

    token_files.write_tokens(docs, str(tmp_path / "files"), path, end=5, spaces=True)
    filed = sorted(token_files.read_tokens(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in filed] == sorted(r.doc_id for r in rows)
    assert [r.start for r in filed] == np.cumsum([0] + [r.n_tokens for r in filed])[:-1].tolist()
    assert sorted((r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in filed) == want

    packed = packing.pack(docs, path, end=5).toPandas().sort_values(["sequence_id", "offset"])
    assert packed["length"].sum() == sum(map(len, ids))
    by_sequence = packed.groupby("sequence_id")["length"]
    assert (packed["offset"] == by_sequence.cumsum() - packed["length"]).all()
    assert by_sequence.sum().max() <= 2048
    assert packed["sequence_id"].nunique() <= 1.01 * packed["length"].sum() / 2048 + 1


def test_pipeline_stages_keep_the_columns_and_take_an_empty_table(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(folder + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 500
